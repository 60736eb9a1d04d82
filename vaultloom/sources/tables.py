"""Readers for the Parquet tables in the input directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaultloom.schemas import Table
from vaultloom.sources.storage import Storage


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame for the table. ``limit(0)`` lets the optimizer prune its joins."""
    return spark.createDataFrame([], table.schema).limit(0)


@dataclass(frozen=True)
class Inputs:
    """An input directory that stores each table as ``NAME.parquet``, a file or a directory.

    In addition to the feeds and the vault, it may contain state from previous syncs, which is read
    only if ``carry_over`` is set.
    """

    spark: SparkSession
    folder: str
    carry_over: bool = True

    def path(self, table: Table) -> str:
        """Return the table's input path."""
        return f"{self.folder}/{table.source}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the input directory."""
        return Storage(self.spark, self.folder).exists(self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A missing optional table is treated as empty."""
        if table.required or self._has_earlier(table):
            return self.spark.read.schema(table.schema).parquet(self.path(table))
        return empty_table(self.spark, table)

    def read_files(self, table: Table, paths: list[str]) -> DataFrame:
        """Read only the given files of a table."""
        escaped_paths = (re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
        return self.spark.read.schema(table.schema).parquet(*escaped_paths)

    def list_files(self, table: Table) -> DataFrame:
        """List each table file's ``path``, ``length`` and ``modified`` time without opening it."""
        files_df = self.spark.read.format("binaryFile").load(self.path(table))
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def stored_fields(self, table: Table) -> StructType:
        """Return the merged schema of the table's files, including undeclared columns."""
        if (table.required or self.carry_over) and self.has(table):
            return self.spark.read.parquet(self.path(table), mergeSchema=True).schema
        return StructType()

    def stamp(self, table: Table) -> list[int]:
        """Return a fingerprint of the table's file metadata for change detection."""
        return Storage(self.spark, self.folder).stamp(self.path(table))

    def _has_earlier(self, table: Table) -> bool:
        return self.carry_over and table.source is not None and self.has(table)
