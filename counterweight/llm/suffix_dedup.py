"""Exact substring deduplication of a corpus, using a bucketed suffix sort.

Only the first ``min_bytes`` bytes of a suffix, its window, determine whether it is a duplicate.
Suffixes are bucketed by the minimizer of their window: the substring of about a third of its length
with the smallest hash. Equal windows have equal minimizers, so they land in the same bucket.
Consecutive suffixes usually share a minimizer, so each run is shuffled as one text segment (the
``piece`` column) instead of one row per suffix.

1. Count minimizers. A suffix with a unique minimizer cannot be a duplicate and is skipped.
2. Extract segments for the remaining suffixes. Identical segments are combined before the shuffle,
   and oversized buckets are split by progressively longer context around the minimizer.
3. Sort the suffixes in each bucket, resolving long ties with the ranks of a difference-cover
   sample. Equal windows are then adjacent, and the first occurrence of each is kept.
4. Remove the bytes covered by the windows of all later occurrences.

Hashes are only used to bucket the suffixes. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from counterweight.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    mix64,
    sliding_uint64_view,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
)
from counterweight.llm.batches import (
    text_digest,
    iter_text_chunks,
    utf8_bytes,
    rebatch_by_group,
)
from counterweight.llm.difference_cover import MIN_DEPTH, SuffixSorter
from counterweight.llm.tables import (
    broadcast_if_few,
    deduplicate_by_doc_id,
    aggregate_for_skew_join,
    materialize,
)
from counterweight.runtime import union_all

# A run of ``n`` consecutive suffixes from ``start``, with their minimizer at ``start + lead``.
_SUFFIX_RUN_SCHEMA = "bucket bigint, doc_id bigint, start int, n int, lead int"
_SEGMENT_SCHEMA = f"{_SUFFIX_RUN_SCHEMA}, piece binary"
_FIRST_OCCURRENCES_SCHEMA = "doc_id bigint, start int, n int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

_WINDOWS_PER_BATCH = 1 << 15
_SUFFIXES_PER_BATCH = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 14
_BUCKET_SPLIT_FACTOR = 4


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_pieces: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then offset; they may overlap but never span documents.
    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes, which
    may begin or end mid-character. No task sorts a bucket of more than ``bucket_pieces`` segments;
    this limit does not affect the result.

    Nothing is removed from null, empty or short texts, and long texts are never truncated. Rows are
    deduplicated by id, keeping the lexicographically greatest text. Rows with a null id cannot be
    ordered and are returned unchanged. Other columns are ignored.
    """
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_DEPTH}")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), utf8_bytes().alias("text")
    )
    texts = deduplicate_by_doc_id(texts)
    eligible_texts = texts.filter(
        col("doc_id").isNotNull() & (length("text") >= min_bytes)
    )
    exact_duplicates = materialize(
        _find_exact_duplicate_suffixes(eligible_texts, min_bytes), "later-copies"
    )
    distinct_texts = eligible_texts.join(
        broadcast_if_few(exact_duplicates.select("doc_id")), "doc_id", "anti"
    )

    candidate_runs = materialize(
        _find_candidate_suffix_runs(distinct_texts, min_bytes), "shared-stretches"
    )
    segments = eligible_texts.join(candidate_runs, "doc_id").mapInArrow(
        partial(_extract_segments, min_bytes), _SEGMENT_SCHEMA
    )
    first_occurrences = (
        _split_oversized_buckets(segments, min_bytes, bucket_pieces)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "start")
        .mapInArrow(
            partial(_find_first_occurrences, min_bytes), _FIRST_OCCURRENCES_SCHEMA
        )
    )

    candidates = (
        candidate_runs.selectExpr("inline(stretches)")
        .select(*exact_duplicates.columns)
        .union(exact_duplicates)
    )
    signed_runs = candidates.withColumn("sign", lit(1)).union(
        materialize(first_occurrences, "originals").withColumn("sign", lit(-1))
    )
    runs_by_doc = signed_runs.groupBy("doc_id").agg(
        expr("collect_list((start, n, sign)) AS changes")
    )
    return texts.join(runs_by_doc, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, min_bytes), _RESULT_SCHEMA
    )


def _minimizer_length(min_bytes: int) -> int:
    return max(min_bytes // 24, 1) * 8


def _num_minimizer_positions(min_bytes: int) -> int:
    return min_bytes - _minimizer_length(min_bytes) + 1


def _find_exact_duplicate_suffixes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return all suffixes of exact duplicates of earlier documents; these need no sorting."""
    n_windows = (length("text") - (min_bytes - 1)).alias("n")
    digests = materialize(
        texts.select("doc_id", text_digest().alias("digest"), n_windows), "digests"
    )
    earliest = aggregate_for_skew_join(
        digests, "digest", F.min("doc_id").alias("earliest")
    )
    duplicates = digests.join(earliest, "digest").filter("doc_id > earliest")
    return duplicates.selectExpr("doc_id", "0 AS start", "n")


def _find_candidate_suffix_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    runs = texts.mapInArrow(partial(_find_suffix_runs, min_bytes), _SUFFIX_RUN_SCHEMA)
    shared_buckets = aggregate_for_skew_join(
        runs, "bucket", count("*").alias("count")
    ).filter("count > 1")
    return (
        runs.join(shared_buckets, "bucket", "semi")
        .groupBy("doc_id")
        .agg(collect_list(struct(*runs.columns)).alias("stretches"))
    )


def _split_oversized_buckets(
    segments: DataFrame, min_bytes: int, bucket_pieces: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and split buckets larger than ``bucket_pieces``.

    A bucket narrowed to one minimizer position is keyed by a full window and holds one segment.
    """
    completed = []
    n_positions = _num_minimizer_positions(min_bytes)
    while True:
        earliest = segments.groupBy("bucket", "n", "lead", "piece").agg(
            F.min(struct("doc_id", "start")).alias("at")
        )
        segments = materialize(
            earliest.select("bucket", "at.*", "n", "lead", "piece"), "pieces"
        )
        bucket_sizes = segments.groupBy("bucket").count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > bucket_pieces).select("bucket"),
            "crowded",
        )
        if n_positions == 1 or oversized.isEmpty():
            return union_all([*completed, segments])
        oversized = broadcast_if_few(oversized)
        completed.append(segments.join(oversized, "bucket", "anti"))
        n_positions = max(n_positions // _BUCKET_SPLIT_FACTOR, 1)
        segments = _rebucket_segments(
            segments.join(oversized, "bucket", "semi"), min_bytes, n_positions
        )


def _rebucket_segments(
    segments: DataFrame, min_bytes: int, n_positions: int
) -> DataFrame:
    """Rebucket suffixes by band of ``n_positions`` minimizer positions and the band's shared bytes."""
    bands = segments.selectExpr(
        "*",
        f"explode(sequence((lead - n + 1) div {n_positions}, lead div {n_positions})) AS band",
    )
    low = (col("band") * n_positions).cast("int")
    high = least(low + n_positions, lit(_num_minimizer_positions(min_bytes))) - 1
    segment, lead = col("piece"), col("lead")
    shared_bytes = substring(segment, lead - low + 1, min_bytes - (high - low))
    first_lead = least(lead, high)
    last_lead = greatest(lead - col("n") + 1, low)
    return bands.select(
        xxhash64("bucket", "band", shared_bytes).alias("bucket"),
        "doc_id",
        (col("start") + lead - first_lead).alias("start"),
        (first_lead - last_lead + 1).alias("n"),
        first_lead.alias("lead"),
        substring(
            segment, lead - first_lead + 1, first_lead - last_lead + min_bytes
        ).alias("piece"),
    )


def _find_minimizers(data: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer position in ``data``, and the k-mer hash at every position."""
    hashes = base_hashes = mix64(sliding_uint64_view(data).copy())
    for offset in range(8, _minimizer_length(min_bytes), 8):
        hashes = hashes[:-8] * GOLDEN_GAMMA + base_hashes[offset:]
    # Pack the position into the low bits so that ties resolve to the leftmost hash.
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    n_positions = _num_minimizer_positions(min_bytes)
    while width < n_positions:
        step = min(width, n_positions - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32), hashes


def _find_suffix_runs(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            data = b"".join(texts)
            offsets = counts_to_offsets([len(text) for text in texts])
            run_chunks = []
            for base in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
                minimizers, hashes = _find_minimizers(
                    data[base : base + _WINDOWS_PER_BATCH + min_bytes - 1], min_bytes
                )
                is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
                is_run_start[
                    offsets[(offsets >= base) & (offsets < base + len(minimizers))]
                    - base
                ] = True
                run_starts = np.flatnonzero(is_run_start)
                lengths = np.diff(run_starts, append=len(minimizers))
                run_chunks.append(
                    (
                        hashes[minimizers[run_starts]],
                        base + run_starts,
                        lengths,
                        minimizers[run_starts] - run_starts,
                    )
                )
            buckets, starts, lengths, leads = map(np.concatenate, zip(*run_chunks))
            text_idx = np.searchsorted(offsets, starts, side="right") - 1
            lengths = np.minimum(
                lengths, offsets[text_idx + 1] - min_bytes + 1 - starts
            )
            runs = {
                "bucket": buckets.view(np.int64),
                "doc_id": batch["doc_id"][rows].to_numpy()[text_idx],
                "start": (starts - offsets[text_idx]).astype(np.int32),
                "n": lengths.astype(np.int32),
                "lead": leads.astype(np.int32),
            }
            yield pa.record_batch(runs).filter(lengths > 0)


def _extract_segments(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        runs = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        rows = pc.list_parent_indices(batch["stretches"]).to_numpy()
        for offset in range(0, len(rows), _SEGMENTS_PER_BATCH):
            chunk = runs.slice(offset, _SEGMENTS_PER_BATCH)
            starts = chunk["start"].to_numpy()
            ends = starts + chunk["n"].to_numpy() + min_bytes - 1
            spans = zip(
                rows[offset : offset + len(chunk)].tolist(),
                starts.tolist(),
                ends.tolist(),
            )
            segments = [texts[row][start:end] for row, start, end in spans]
            yield chunk.append_column("piece", pa.array(segments, pa.binary()))


def _find_first_occurrences(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments, offsets in rebatch_by_group(batches, ["bucket"], step=1024):
        # Single-segment buckets need no sort: each window has the minimizer at a different offset,
        # so the windows are all distinct.
        is_singleton = np.diff(offsets)[offsets_to_segment_ids(offsets)] == 1
        yield segments.select(["doc_id", "start", "n"]).filter(is_singleton)
        if not is_singleton.all():
            yield _first_occurrences_by_suffix_sort(
                segments.filter(~is_singleton), min_bytes
            )


def _first_occurrences_by_suffix_sort(
    segments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Return the runs of suffixes that are the first occurrence of their window.

    ``segments`` must be in corpus order within each bucket.
    """
    counts = segments["n"].to_numpy()
    byte_offsets = counts_to_offsets(counts + min_bytes - 1)
    suffix_offsets = counts_to_offsets(counts)
    sorter = SuffixSorter(b"".join(segments["piece"].to_pylist()), min_bytes)
    bucket_offsets = find_run_offsets(segments["bucket"].to_numpy())
    is_first = np.zeros(byte_offsets[-1], bool)
    for low, high in pairwise(
        find_run_offsets(suffix_offsets[bucket_offsets[:-1]] // _SUFFIXES_PER_BATCH)
    ):
        block = slice(bucket_offsets[low], bucket_offsets[high])
        bounds = (
            suffix_offsets[bucket_offsets[low : high + 1]] - suffix_offsets[block.start]
        )
        order, run_starts = sorter.sort(
            ranges(byte_offsets[block], counts[block]), bounds
        )
        is_first[np.minimum.reduceat(order, run_starts)] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    segment_idx = np.searchsorted(byte_offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(segment_idx),
            "start": (
                segments["start"].to_numpy()[segment_idx]
                + starts
                - byte_offsets[segment_idx]
            ).astype(np.int32),
            "n": (ends - starts).astype(np.int32),
        }
    )


def _compute_duplicate_spans(
    signed_runs: pa.StructArray, min_bytes: int
) -> list[tuple[int, int]]:
    """Return the merged byte spans covered by candidate windows that are not first occurrences."""
    starts, counts, signs = (field.to_numpy() for field in signed_runs.flatten())
    positions, inverse = np.unique(
        np.append(starts, starts + counts), return_inverse=True
    )
    duplicate_idx = np.flatnonzero(
        np.cumsum(np.bincount(inverse, np.append(signs, -signs))) > 0
    )
    if not len(duplicate_idx):
        return []
    starts = positions[duplicate_idx]
    ends = positions[duplicate_idx + 1] + min_bytes - 1
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _remove_duplicate_spans(
    min_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            removed_spans = [
                (
                    _compute_duplicate_spans(signed_runs.values, min_bytes)
                    if signed_runs.is_valid
                    else []
                )
                for signed_runs in batch["changes"][rows]
            ]
            deduplicated_texts = [
                b"".join(
                    text[start:end]
                    for (_, start), (end, _) in pairwise([(0, 0), *spans, (None, None)])
                )
                for text, spans in zip(texts, removed_spans)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                    "kept": pa.array(deduplicated_texts, pa.binary()),
                }
            )
