"""Split Arrow batches into chunks of bounded size for processing with NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, sha2, unhex
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from counterweight.llm.arrays import find_run_offsets

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(name).cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return the text's SHA-256 digest, the key for joining per-text results back to their rows."""
    return unhex(sha2(utf8_bytes(), 256))


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about ``CHUNK_BYTES``, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    for start, stop in pairwise(find_run_offsets(end_offsets // CHUNK_BYTES).tolist()):
        yield slice(start, stop), texts[start:stop].to_pylist()


def map_text_batches(
    func: Callable[..., pa.Array | Sequence],
    return_type: str,
    *extra_cols: Column,
    name: str = "text",
) -> Column:
    """Apply ``func`` to chunks of the text column in an Arrow UDF of SQL type ``return_type``.

    ``func`` receives a list of texts as bytes, then a list of values for each of ``extra_cols``.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                func(chunk, *[column[row_slice].to_pylist() for column in columns]),
                arrow_type,
            )
            for row_slice, chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it in filters on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(
        utf8_bytes(name), *extra_cols
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], step: int = 4096
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``keys`` at group boundaries, yielding (batch, group offsets).

    A batch holds at most ``step`` rows plus one group, so callers must limit their group sizes.
    """
    pending = None
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            chunk = batch.slice(start, step)
            chunk = chunk if pending is None else pa.concat_batches([pending, chunk])
            offsets = find_run_offsets(*[chunk[key].to_numpy() for key in keys])[:-1]
            pending = chunk.slice(offsets[-1])
            if offsets[-1]:
                yield chunk.slice(0, offsets[-1]), offsets
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
