"""Spark execution helpers: size-limited Arrow batches and scratch tables that truncate lineage.

Models and vocabularies are bounded in size and serialized with the closures that use them. Spark
broadcasts these closures, so executors need neither the model files nor this package.
"""

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from vaultloom.llm.ragged import bounds_from_lengths, run_bounds
from vaultloom.sources.scratch import new_scratch_path
from vaultloom.sources.storage import Storage

BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_MEMORY_CONF = "spark.vaultloom.releaseWorkerMemory"

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]
Materializer = Callable[[DataFrame], DataFrame]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a null-safe join key from the document id and a hash of its text."""
    return struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _slice_batch(
    batch: pa.RecordBatch, split_points: np.ndarray, batch_bytes: int
) -> Batches:
    """Return slices of about ``batch_bytes`` that start and end at rows in ``split_points``."""
    selected = run_bounds(
        bounds_from_lengths(_row_bytes(batch))[split_points[:-1]] // batch_bytes
    )
    return (
        batch[start:end] for start, end in pairwise(split_points[selected].tolist())
    )


def limit_batch_size(batches: Batches, batch_bytes: int = BATCH_BYTES) -> Batches:
    """Split batches so that each exceeds ``batch_bytes`` by at most one row."""
    for batch in batches:
        yield from _slice_batch(batch, np.arange(batch.num_rows + 1), batch_bytes)


def rebatch_by_group(
    batches: Batches, key: str, batch_bytes: int = BATCH_BYTES
) -> Batches:
    """Rebatch rows already sorted by ``key`` without splitting groups.

    Each batch exceeds ``batch_bytes`` by at most one group.
    """
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_bounds(batch[key].to_numpy())[:-1]
        yield from _slice_batch(batch, group_starts, batch_bytes)
        pending = batch[int(group_starts[-1]) :]
    if pending is not None:
        yield pending


def work_and_release(work: BatchTransform, batches: Batches) -> Batches:
    """Apply ``work`` to a task's batches, then release unused memory to the OS."""
    yield from work(batches)
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _with_memory_release(df: DataFrame, work: BatchTransform) -> BatchTransform:
    release_enabled = df.sparkSession.conf.get(_RELEASE_MEMORY_CONF, "false") == "true"
    return partial(work_and_release, work) if release_enabled else work


def map_batches(
    df: DataFrame, work: BatchTransform, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``work`` to each partition in size-limited Arrow batches."""
    transform = _with_memory_release(df, work)
    return df.mapInArrow(
        lambda batches: transform(limit_batch_size(batches, batch_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    order_by: list[str],
    work: BatchTransform,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, with rows sorted by ``order_by`` and grouped by its first column.

    A batch can hold many groups, which is efficient for small ones. The caller must limit group size.
    """
    key = order_by[0]
    transform = _with_memory_release(df, work)
    sorted_df = df.repartition(key).sortWithinPartitions(*order_by)
    return sorted_df.mapInArrow(
        lambda batches: transform(rebatch_by_group(batches, key, batch_bytes)), schema
    )


def append_batch_columns(
    df: DataFrame,
    inputs: list[Column],
    work: BatchTransform,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns that ``work`` computes from ``inputs``, without a shuffle.

    ``work`` must return one row per input row, in the same order.
    """
    transform = _with_memory_release(df, work)

    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = limit_batch_size(
            map(pa.RecordBatch.from_struct_array, structs), batch_bytes
        )
        for result in transform(batches):
            yield result.to_struct_array()

    result_schema = StructType.fromDDL(schema)
    result_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for filters on its result.
    compute_udf = arrow_udf(compute_columns, result_schema).asNondeterministic()
    return (
        df.withColumn(result_col, compute_udf(struct(*inputs)))
        .withColumns({field: col(result_col)[field] for field in result_schema.names})
        .drop(result_col)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters documents or rewrites text, preserving the input columns.

    Only ``doc_id`` and ``text`` are exposed directly, so columns added by the transform cannot
    collide with the others. Null text stays null. ``n_chars``, if present, is recomputed for rows
    whose text changed.
    """
    columns = [col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    result = transform(
        docs.select("doc_id", "text", struct(*columns).alias("original"))
    )
    text_changed = col("text") != col("original.text")
    updates = {"text": col("text"), "n_chars": length("text")}

    def restore_column(field: StructField) -> Column:
        value = col("original")[field.name]
        if field.name in updates:
            value = when(
                text_changed, updates[field.name].cast(field.dataType)
            ).otherwise(value)
        return value.alias(field.name)

    return result.select(*map(restore_column, docs.schema))


@contextmanager
def frugal_workers(spark: SparkSession) -> Iterator[None]:
    """Reduce Python worker memory usage on executors that run several operators in sequence.

    Jobs run in this context send rows to Python in size-limited batches. Otherwise, both the JVM
    and Python buffer up to 10,000 texts before the batch is split. Transforms planned in this
    context release memory after each task. Otherwise, a reused worker retains its peak memory
    usage, even while it is idle and the JVM heap is growing.
    """
    prev_batch_bytes = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    prev_release = spark.conf.get(_RELEASE_MEMORY_CONF, "false")
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    spark.conf.set(_RELEASE_MEMORY_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, prev_batch_bytes)
        spark.conf.set(_RELEASE_MEMORY_CONF, prev_release)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to shared scratch storage and reads it back.

    Checkpoints survive executor loss and are deleted on exit. Within the context, shuffle files
    are cleaned up as soon as each query finishes, since later queries cannot reuse them.
    """
    scratch_path = new_scratch_path(spark)
    prev_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with Storage(spark, scratch_path).temporary_folder(scratch_path) as temp_dir:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield checkpoint
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, prev_cleanup)
