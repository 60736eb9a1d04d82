"""Parquet layouts for large tables: bucketing, Bloom filters and monthly partitioning.

Spark reads bucketing metadata only from the catalog. The tables registered here are external and
exist just long enough to write or to plan a scan, so a folder does not depend on a metastore.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, isnull, trunc
from pyspark.sql.types import DateType, StructField, StructType

from vaultloom.sources.storage import Storage

# A 1 MB Bloom filter achieves this false positive rate for a row group of this size. A lookup of
# 1,000 keys then reads about 1% of the row groups that contain none of them.
ROWS_PER_GROUP = 200_000
_FALSE_POSITIVES = "0.00001"


def bloom_filter_options(columns: Sequence[str]) -> dict[str, str]:
    """Return writer options for a Bloom filter on each column, sized adaptively per row group."""
    options = {}
    for column in columns:
        options |= {
            "parquet.block.row.count.limit": str(ROWS_PER_GROUP),
            "parquet.bloom.filter.adaptive.enabled": "true",
            f"parquet.bloom.filter.enabled#{column}": "true",
            f"parquet.bloom.filter.fpp#{column}": _FALSE_POSITIVES,
            f"parquet.bloom.filter.candidates.number#{column}": "10",
        }
    return options


def _month_partition_column(time: str) -> str:
    return f"{time}_month"


def month_partitioned_writer(rows: DataFrame, time: str) -> DataFrameWriter:
    """Return a writer that partitions by the month of ``time`` and sorts each file by that column.

    Every task writes its own rows, so there is no shuffle and a high-volume month causes no skew.
    """
    month = _month_partition_column(time)
    df = rows.withColumn(month, trunc(col(time).cast("date"), "month"))
    return df.sortWithinPartitions(month, time).write.partitionBy(month)


def scan_month_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    time: str,
    first: date,
    last: date,
) -> DataFrame:
    """Read the month partitions that overlap the dates from ``first`` to ``last``, inclusive.

    A folder not written by :func:`month_partitioned_writer` cannot be pruned and is fully scanned.
    """
    month = _month_partition_column(time)
    df = spark.read.schema(
        StructType([*schema, StructField(month, DateType())])
    ).parquet(folder)
    in_range = col(month).between(first.replace(day=1), last)
    return df.filter(isnull(month) | in_range).drop(month)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"vaultloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> None:
    """Write a new folder with one file per non-empty bucket, sorted by the key."""
    spark = rows.sparkSession
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    with _temporary_catalog_table(spark) as name:
        writer.saveAsTable(
            name, format="parquet", path=Storage(spark, folder).qualified(folder)
        )


def scan_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read the output of :func:`write_bucketed`. A join on the key shuffles only the other side."""
    location = (
        Storage(spark, folder)
        .qualified(folder)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_catalog_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)
