"""Utilities for processing text in Python using size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20
ROWS_PER_BATCH = 1024

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` while keeping off-heap memory overhead low.

    Each batch is copied several times during transfer to Python, so this limits batches to about
    ``CHUNK_BYTES`` for the rest of the session, unless a limit is already set. Larger rows are not split.

    Python workers are reused, and their allocators would otherwise retain the peak memory of any task.
    Unused memory is therefore released to the OS at the end of each task.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)

    def run_and_release(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The system pool lets Arrow reuse memory freed by NumPy and the tokenizers, and one release covers all three.
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from func(batches)
        finally:
            # PyArrow releases the active pool regardless of which pool release_unused() is called on.
            system_pool.release_unused()
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()

    return df.mapInArrow(run_and_release, schema)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(chunk, texts)`` pairs with about ``CHUNK_BYTES`` of text. Nulls in ``texts`` become empty strings."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            chunk = batch[start:end]
            yield chunk, pa.concat_arrays([chunk["text"].fill_null("")])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep_text: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each chunk of texts, without a shuffle."""
    added_schema = StructType.fromDDL(schema)
    added_types = to_arrow_schema(added_schema).types
    passthrough_fields = [
        field for field in df.schema if keep_text or field.name != "text"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(texts), added_types, strict=True)
            ]
            yield pa.record_batch(
                [*chunk.select(passthrough_cols).columns, *results],
                [*passthrough_cols, *added_schema.names],
            )

    return map_batches(
        df, append_columns, StructType([*passthrough_fields, *added_schema])
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting at most ``ROWS_PER_BATCH`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                ),
                strict=True,
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int] = len
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into Arrow batches, flushing at ``ROWS_PER_BATCH`` rows or a total ``size`` of ``CHUNK_BYTES``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += size(row)
        if buffer_size >= CHUNK_BYTES or len(buffer) == ROWS_PER_BATCH:
            yield rows_to_batch(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield rows_to_batch(buffer, schema)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty sequence of rows to an Arrow batch."""
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result.

    The cache is the worker's copy of a broadcast variable, so it is freed when the worker drops that broadcast.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
