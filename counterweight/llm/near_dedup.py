"""Cluster near-duplicates using an inverted index over MinHash signatures with prefix filtering.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two
documents that collide on ``t`` of ``n`` coordinates must share one of the ``n - t + 1`` shortest
posting lists of each (its prefix), so only those lists generate candidates. Collisions in the long
lists, which boilerplate produces, are counted by comparing signatures. Pairs that meet the
collision threshold are verified by exact Jaccard similarity on their full shingle sets.

A large cluster of near-duplicates is never expanded into all its pairs. Each document is first
compared with one hub document from its posting lists, and candidate generation then skips pairs
that are already connected through a hub.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from counterweight.llm.arrays import from_list_array
from counterweight.llm.batches import map_text_batches, rebatch_by_group
from counterweight.llm.components import connected_components
from counterweight.llm.minhash import (
    MinHashConfig,
    symmetric_difference_lower_bound,
    parity_sketch,
)
from counterweight.llm.tables import (
    broadcast_if_few,
    deduplicate_by_doc_id,
    aggregate_for_skew_join,
    materialize,
)
from counterweight.runtime import union_all

_SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, signature array<int>"
_PROFILE_SCHEMA = (
    "n_shingles bigint, signature array<int>, sketch binary, shingles binary"
)
# A hub linked to this many documents may mask another cluster, so hub selection is repeated.
_LARGE_CLUSTER_SIZE = 256
_COORDINATES_PER_BATCH = 64


def find_near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), tile_rows: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates,
    and the document with that id is the one kept. Posting lists are self-joined in tiles of about
    ``tile_rows`` by ``tile_rows`` documents; the tile size does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Long texts are not
    truncated. Rows that share an id are deduplicated, keeping the maximum text value. Rows with a
    null id are omitted. Other columns are ignored.
    """
    return _assign_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity, tile_rows
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), tile_rows: int = 1024
) -> DataFrame:
    """Return ``docs`` with one row per near-duplicate cluster. Rows with a null id are all kept."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _assign_components(docs, similarity, tile_rows)
        .filter(~col("kept"))
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_few(materialize(duplicate_ids, "near-copies"))
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _assign_components(
    docs: DataFrame, similarity: MinHashConfig, tile_rows: int
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = texts.select(
        "doc_id",
        map_text_batches(
            partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
        ).alias("set"),
    )
    signatures = materialize(signatures.select("doc_id", "set.*"), "signatures")

    non_empty = signatures.filter("n_shingles > 0")
    canonical_ids = aggregate_for_skew_join(
        non_empty, "digest", F.min("doc_id").alias("twin")
    )
    exact_duplicates = (
        non_empty.join(canonical_ids, "digest")
        .filter("doc_id > twin")
        .select("doc_id", "twin")
    )
    exact_duplicates = broadcast_if_few(materialize(exact_duplicates, "equal-sets"))
    prefixes = materialize(
        _build_prefix_index(
            non_empty.join(exact_duplicates, "doc_id", "anti"), similarity
        ),
        "prefixes",
    )

    profiles = texts.join(
        broadcast_if_few(prefixes.select("doc_id")), "doc_id", "semi"
    ).select(
        "doc_id",
        map_text_batches(partial(_compute_profiles, similarity), _PROFILE_SCHEMA).alias(
            "set"
        ),
    )
    profiles = materialize(profiles.select("doc_id", "set.*"), "shingle-sets")
    hub_edges = _find_hub_edges(prefixes, profiles, similarity)
    candidate_pairs = _generate_candidate_pairs(
        _assign_tiles(prefixes, hub_edges, tile_rows), profiles, similarity
    )
    components = connected_components(
        hub_edges.union(_verify_pairs(candidate_pairs, profiles, similarity))
    )

    return (
        signatures.join(exact_duplicates, "doc_id", "left")
        .withColumn("node", coalesce("twin", "doc_id"))
        .join(broadcast_if_few(components), "node", "left")
        .select("doc_id", "n_shingles", coalesce("root", "node").alias("component_id"))
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _build_prefix_index(signatures: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the ``prefix`` of each document that shares enough posting lists to have a match.

    Each posting list is keyed by a ``token``, with the coordinate in the high 32 bits and the value
    in the low 32 bits. Single-document lists sort first in every prefix and are omitted. ``reach``
    is the total length of a document's shared lists, which is highest at the centre of a cluster.
    """
    postings = signatures.selectExpr("doc_id", "posexplode(signature)").selectExpr(
        "doc_id", "shiftleft(bigint(pos), 32) | (col & 4294967295) AS token"
    )
    shared_tokens = materialize(
        postings.groupBy("token").count().filter("count > 1"), "shared-lists"
    )
    allowed_mismatches = size("lists") - similarity.min_collisions
    return (
        postings.join(shared_tokens, "token")
        .groupBy("doc_id")
        .agg(
            expr("collect_list((count, token)) AS lists"), F.sum("count").alias("reach")
        )
        .filter(allowed_mismatches >= 0)
        .withColumn(
            "prefix", F.slice(sort_array("lists")["token"], 1, allowed_mismatches + 1)
        )
        .drop("lists")
    )


def _find_hub_edges(
    prefixes: DataFrame, profiles: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return at most one verified edge per document, pointing to its hub.

    A document's hub is the document with the highest ``reach`` in its prefix posting lists.
    """
    edges_by_round = []
    while True:
        postings = prefixes.select("doc_id", "reach", explode("prefix").alias("token"))
        token_hubs = aggregate_for_skew_join(
            postings, "token", F.max(struct("reach", "doc_id")).alias("hub")
        )
        doc_hubs = (
            postings.join(token_hubs, "token")
            .groupBy("doc_id")
            .agg(F.max("hub").alias("hub"))
        )
        pairs = doc_hubs.selectExpr("doc_id", "hub.doc_id AS partner").filter(
            "doc_id != partner"
        )
        edges = materialize(_verify_pairs(pairs, profiles, similarity), "hub-links")
        edges_by_round.append(edges)
        if (
            not edges.groupBy("partner")
            .count()
            .filter(col("count") >= _LARGE_CLUSTER_SIZE)
            .count()
        ):
            return union_all(edges_by_round)
        matched_ids = edges.select(
            explode(array("doc_id", "partner")).alias("doc_id")
        ).distinct()
        prefixes = materialize(prefixes.join(matched_ids, "doc_id", "anti"), "prefixes")


def _assign_tiles(
    prefixes: DataFrame, hub_edges: DataFrame, tile_rows: int
) -> DataFrame:
    """Partition posting lists that span multiple hub clusters into tiles for a blocked self-join.

    A hub cluster (``family``) is a hub and the documents linked to it. Documents outside a list's
    largest cluster (``stray``) form the probe side, and all documents form the build side. Both
    sides are replicated over a grid so that each probe/build pair lands in exactly one tile.
    """
    postings = prefixes.join(hub_edges, "doc_id", "left").selectExpr(
        "doc_id",
        "nvl(partner, doc_id) AS family",
        "prefix",
        "posexplode(prefix) AS (place, token)",
    )
    cluster_sizes = postings.groupBy("token", "family").count()
    largest_cluster = F.max(struct("count", "family")).alias("largest")
    grids = (
        aggregate_for_skew_join(
            cluster_sizes, "token", largest_cluster, F.sum("count").alias("length")
        )
        .filter("length > largest.count")
        .selectExpr(
            "token",
            "largest.family AS largest",
            f"ceil((length - largest.count) / {tile_rows}) AS n_rows",
            f"ceil(length / {tile_rows}) AS n_columns",
        )
    )
    outside_largest = col("family") != col("largest")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    tile = col("tile")
    row_start = pmod(xxhash64("doc_id"), n_rows) * n_columns
    column = pmod(xxhash64("doc_id"), n_columns)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    row_tiles = sequence(row_start, row_start + n_columns - 1)
    assigned_tiles = when(
        outside_largest, array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        postings.join(grids, "token")
        .withColumn("tile", explode(assigned_tiles))
        .select(
            "doc_id",
            "token",
            "tile",
            "family",
            outside_largest.alias("stray"),
            (outside_largest & (tile - tile % n_columns == row_start)).alias("probes"),
            (tile % n_columns == column).alias("probed"),
            expr(
                "transform(slice(prefix, 1, place), t -> int(shiftright(t, 32))) AS earlier"
            ),
        )
    )


def _generate_candidate_pairs(
    tiles: DataFrame, profiles: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return cross-cluster pairs that meet the collision threshold and pass the sketch filter."""

    def join_within_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tile_offsets in rebatch_by_group(batches, ["token", "tile"]):
            pairs = np.array(
                list(_find_colliding_pairs(batch, tile_offsets, similarity)), np.int64
            )
            yield pa.record_batch(list(pairs.reshape(-1, 2).T), ["doc_id", "partner"])

    return (
        tiles.join(profiles.drop("shingles"), "doc_id")
        .repartition("token", "tile")
        .sortWithinPartitions("token", "tile")
        .mapInArrow(join_within_tiles, "doc_id bigint, partner bigint")
    )


def _find_colliding_pairs(
    batch: pa.RecordBatch, tile_offsets: np.ndarray, similarity: MinHashConfig
) -> Iterator[tuple[int, int]]:
    doc_ids, cluster_ids, sizes, outside_largest, is_probe, is_build, sketches = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in (
            "doc_id",
            "family",
            "n_shingles",
            "stray",
            "probes",
            "probed",
            "sketch",
        )
    )
    signatures = from_list_array(batch["signature"])[0].reshape(len(batch), -1)
    earlier_coords, earlier_offsets = from_list_array(batch["earlier"])
    for start, end in pairwise(tile_offsets.tolist()):
        build_rows = start + np.flatnonzero(is_build[start:end])
        for probe_row in start + np.flatnonzero(is_probe[start:end]):
            is_canonical_order = ~outside_largest[build_rows] | (
                doc_ids[build_rows] < doc_ids[probe_row]
            )
            candidates = build_rows[
                is_canonical_order & (cluster_ids[build_rows] != cluster_ids[probe_row])
            ]
            # Emit each pair only from the first posting list that contains both documents.
            probe_coords = earlier_coords[
                earlier_offsets[probe_row] : earlier_offsets[probe_row + 1]
            ]
            already_seen = (
                signatures[candidates[:, None], probe_coords]
                == signatures[probe_row, probe_coords]
            ).any(axis=1)
            candidates = _meets_collision_threshold(
                signatures, probe_row, candidates[~already_seen], similarity
            )
            max_differences = similarity.max_difference(
                sizes[probe_row], sizes[candidates]
            )
            for candidate, max_difference in zip(
                candidates.tolist(), max_differences.tolist()
            ):
                if (
                    symmetric_difference_lower_bound(
                        sketches[probe_row], sketches[candidate]
                    )
                    <= max_difference
                ):
                    yield doc_ids[probe_row], doc_ids[candidate]


def _meets_collision_threshold(
    signatures: np.ndarray,
    probe_row: int,
    candidates: np.ndarray,
    similarity: MinHashConfig,
) -> np.ndarray:
    """Return the candidates with enough collisions, pruning early on too many mismatches."""
    mismatch_budget = np.full(
        len(candidates), similarity.coordinates - similarity.min_collisions
    )
    for start in range(0, similarity.coordinates, _COORDINATES_PER_BATCH):
        coords = slice(start, start + _COORDINATES_PER_BATCH)
        mismatch_budget -= (
            signatures[candidates, coords] != signatures[probe_row, coords]
        ).sum(axis=1)
        candidates = candidates[mismatch_budget >= 0]
        mismatch_budget = mismatch_budget[mismatch_budget >= 0]
    return candidates


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the (``doc_id``, ``partner``) pairs that pass the collision and exact Jaccard checks."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch["ours"], batch["theirs"]
            is_collision = (
                from_list_array(left.field(0))[0] == from_list_array(right.field(0))[0]
            )
            collisions = is_collision.reshape(-1, similarity.coordinates).sum(axis=1)
            is_match = collisions >= similarity.min_collisions
            for row in np.flatnonzero(is_match):
                shingle_buffers = [side.field(1)[row].as_py() for side in (left, right)]
                is_match[row] = similarity.holds(
                    *[np.frombuffer(data, np.uint64) for data in shingle_buffers]
                )
            yield batch.select(["doc_id", "partner"]).filter(is_match)

    def select_profiles(join_key: str, struct_col: str) -> DataFrame:
        keyed_profiles = profiles.select(
            "doc_id", struct("signature", "shingles")
        ).toDF(join_key, struct_col)
        return keyed_profiles.join(
            broadcast_if_few(pairs.select(join_key)), join_key, "semi"
        )

    pairs = materialize(pairs, "pairs")
    return (
        pairs.join(select_profiles("doc_id", "ours"), "doc_id")
        .join(select_profiles("partner", "theirs"), "partner")
        .mapInArrow(verify_batches, "doc_id bigint, partner bigint")
    )


def _compute_signatures(similarity: MinHashConfig, texts: list[bytes]) -> list[tuple]:
    shingle_sets = similarity.shingle_sets(texts)
    return [
        (len(shingles), hashlib.blake2b(shingles, digest_size=16).digest(), signature)
        for shingles, signature in zip(
            shingle_sets, similarity.signatures(shingle_sets)
        )
    ]


def _compute_profiles(similarity: MinHashConfig, texts: list[bytes]) -> list[tuple]:
    shingle_sets = similarity.shingle_sets(texts)
    return [
        (len(shingles), signature, parity_sketch(shingles), shingles.tobytes())
        for shingles, signature in zip(
            shingle_sets, similarity.signatures(shingle_sets)
        )
    ]
