"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from vaultloom.sources.storage import Storage

SMALL_SCAN_BYTES = 256 << 20
_SMALL_SCAN_FILES = 32
_SCRATCH_SCOPE_CONF = "spark.vaultloom.scratchScope"

Materializer = Callable[[DataFrame], DataFrame]


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultloom-"))
    return sc.getCheckpointDir()


def _application_scratch_folder(spark: SparkSession) -> str:
    return f"{_scratch_root(spark)}/vaultloom-{spark.sparkContext.applicationId}"


def _write_and_scan(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_application_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the scratch folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a cache or an RDD checkpoint, the
    result has accurate size statistics, so Spark broadcasts it only if it is small, and it supports
    column pruning. It is deleted when the enclosing :func:`scratch_scope` exits, if there is one.
    """
    spark = df.sparkSession
    parent = spark.conf.get(_SCRATCH_SCOPE_CONF, "") or _application_scratch_folder(
        spark
    )
    return _write_and_scan(spark, df, f"{parent}/{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything the session materializes inside the block on exit, even after an error.

    A result may read from these tables, so write or collect it inside the block. State folders and
    exports are not affected. The scope covers all threads and streams of the session, so concurrent
    jobs that finish at different times each need their own session.
    """
    parent = _application_scratch_folder(spark)
    outer_scope = spark.conf.get(_SCRATCH_SCOPE_CONF, "")
    with Storage(spark, parent).temporary_folder(parent) as folder:
        spark.conf.set(_SCRATCH_SCOPE_CONF, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_SCOPE_CONF, outer_scope)


def is_small_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame's input files are few and small enough to be cheap to scan."""
    files = [unquote(file) for file in df.inputFiles()]
    sizes = (Storage(df.sparkSession, file).size(file) for file in files)
    return len(files) <= _SMALL_SCAN_FILES and sum(sizes) <= SMALL_SCAN_BYTES


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    The tables are read through ``spark``, regardless of which session a DataFrame belongs to.
    """
    parent = _application_scratch_folder(spark)
    with Storage(spark, parent).temporary_folder(parent) as folder:
        yield lambda df: _write_and_scan(spark, df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def materialized(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a temporary table for the duration of the block."""
    with temporary_tables(spark) as materializer:
        yield materializer(df)
