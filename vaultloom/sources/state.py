"""Snapshot-based state directory for Parquet tables that are committed atomically.

::

    tables/<table>/<random name>/   immutable Parquet directories (parts)
    snapshots/<version>.json        manifest listing each table's parts in that version

Writes are staged as new parts that no snapshot references yet. Publishing commits them by writing
a single manifest file. If a job fails before publishing, the previous snapshot remains current and
intact. Readers are always isolated from writers.

Deletes from a keyed table are recorded in a separate tombstone table. Appended rows and tombstones
carry a change sequence number, so a deleted key can be reinserted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from vaultloom.functions.times import in_period
from vaultloom.operators.frames import align_schema, union_all
from vaultloom.schemas import LONG, Table, struct
from vaultloom.sources import layouts
from vaultloom.sources.storage import Storage
from vaultloom.sources.tables import Inputs, empty_table

# Number of appended parts at the same compaction level that triggers a merge into one part.
MERGED_AT_ONCE = 8

_CHANGE_SCHEMA = struct(_change=LONG)
_TOMBSTONE_NAME_FORMAT = "{}_removed"


def _tombstone_table(table: Table) -> Table:
    return Table(
        _TOMBSTONE_NAME_FORMAT.format(table.name),
        StructType([table.schema[table.key], *_CHANGE_SCHEMA]),
    )


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published a snapshot since this state was opened."""


class State:
    """The latest snapshot of a state directory, plus any changes staged since it was opened.

    Attributes:
        version: The snapshot version, or 0 if nothing has been published.
        marks: Small JSON metadata values published with the tables, such as the last run time.
    """

    def __init__(
        self, spark: SparkSession, root: str, fallback: Inputs | State | None = None
    ):
        """Open a state directory. Missing tables are read from ``fallback``, or else are empty."""
        self.spark = spark
        self.root = root
        self._fallback = fallback
        self._storage = Storage(spark, root)
        self._parts: dict[str, list[str]] = {}
        self._levels: dict[str, int] = {}
        self._changes: dict[str, int] = {}
        # Bucket count for each bucketed part; 0 marks an empty, schema-only part.
        self._buckets: dict[str, int] = {}
        self._bucket_scans: dict[str, DataFrame] = {}
        self.marks: dict[str, Any] = {}
        self.version = 0
        if snapshot_files := self._storage.names_in(f"{root}/snapshots"):
            snapshot = json.loads(
                self._storage.read_text(f"{root}/snapshots/{snapshot_files[-1]}")
            )
            self.version = snapshot["version"]
            self._parts = snapshot["tables"]
            self._levels = snapshot.get("levels", {})
            self._changes = snapshot.get("changes", {})
            self._buckets = snapshot.get("buckets", {})
            self.marks = snapshot["marks"]

    def reopened(self) -> State:
        """Return a new state at this directory's latest snapshot, with no staged changes."""
        return State(self.spark, self.root, self._fallback)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table or document, or an empty list if it was never written."""
        return [f"{self.root}/{part}" for part in self._parts.get(name, [])]

    def revision(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table is modified."""
        names = table.name, _TOMBSTONE_NAME_FORMAT.format(table.name)
        return hashlib.sha256(
            repr([self._parts.get(name) for name in names]).encode()
        ).hexdigest()

    def superseded_folders(self) -> list[str]:
        """Return the table directories that this snapshot does not reference.

        These are left over from earlier snapshots and interrupted jobs. They are safe to delete
        once no job is running and no reader needs an earlier snapshot.
        """
        referenced_parts = {
            "/".join(part.split("/")[:3])
            for parts in self._parts.values()
            for part in parts
        }
        stored_parts = (
            f"tables/{table}/{part}"
            for table in self._storage.names_in(f"{self.root}/tables")
            for part in self._storage.names_in(f"{self.root}/tables/{table}")
        )
        return [
            f"{self.root}/{part}"
            for part in stored_parts
            if part not in referenced_parts
        ]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, excluding deleted rows."""
        if table.sections:
            sections = (
                replace(section, schema=table.schema) for section in table.sections
            )
            return union_all(*map(self.read, sections))
        if not (parts := self._parts.get(table.name)):
            return (
                self._fallback.read(table)
                if self._fallback
                else empty_table(self.spark, table)
            )
        if not self.locations(_TOMBSTONE_NAME_FORMAT.format(table.name)):
            return self._scan(table, parts)
        df = self._scan(table.widened(_CHANGE_SCHEMA), parts)
        tombstones_df = self.read(_tombstone_table(table)).toDF(
            "_removed_key", "_removed_by"
        )
        is_deleted = expr(
            f"{table.key} = _removed_key AND coalesce(_change, 0) < _removed_by"
        )
        return df.join(tombstones_df, is_deleted, "left_anti").drop("_change")

    def read_period(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read a dated table's rows in ``[start, end)``, pruning month partitions if possible."""
        time_col = table.dated_by
        paths = self.locations(table.name)
        period_filter = in_period(time_col, start, end)
        if not paths or table.key:
            return self.read(table).filter(period_filter)
        scans = (
            layouts.scan_month_partitions(
                self.spark, path, table.schema, time_col, start.date(), end.date()
            )
            for path in paths
        )
        return union_all(*scans).filter(period_filter)

    def replace(self, table: Table, df: DataFrame, by_month: bool = False) -> DataFrame:
        """Stage an overwrite and return the updated table. ``df`` may derive from the same table.

        ``by_month`` partitions a dated table by month for :meth:`read_period`.
        """
        part = self._write(table, df, anew=True, by_month=by_month)
        self.forget(table.name)
        self._parts[table.name] = [part]
        return self.read(table)

    def take_over(self, table: Table) -> None:
        """Stage a copy of the fallback table if the table does not exist in this state."""
        if table.name not in self._parts:
            self.replace(table, self.read(table))

    def append(
        self, table: Table, df: DataFrame, removed: DataFrame | None = None
    ) -> DataFrame:
        """Stage an append without rewriting existing rows and return the full updated table.

        Existing rows whose key appears in ``removed`` are excluded from subsequent reads. If the
        table does not exist in this state, it is first initialized from the fallback.
        """
        if table.name not in self._parts:
            existing_df = self.read(table)
            if removed is not None:
                existing_df = existing_df.join(removed, table.key, "left_anti")
            return self.replace(
                table, existing_df.unionByName(align_schema(df, table.schema))
            )
        if table.key is None:
            self._add_part(table, df)
            return self.read(table)
        self._changes[table.name] = self._changes.get(table.name, 0) + 1
        change_cols = {"_change": lit(self._changes[table.name])}
        self._add_part(table.widened(_CHANGE_SCHEMA), df.withColumns(change_cols))
        if removed is not None:
            self._add_part(_tombstone_table(table), removed.withColumns(change_cols))
        return self.read(table)

    def replace_split(
        self, tables: Mapping[str, Table], df: DataFrame, partition_col: str
    ) -> None:
        """Stage overwrites in one pass; ``partition_col`` holds each row's key in ``tables``."""
        base_dir = self._new_part("-".join(table.name for table in tables.values()))
        df.write.partitionBy(partition_col).parquet(f"{self.root}/{base_dir}")
        for key, table in tables.items():
            part = f"{base_dir}/{partition_col}={key}"
            if self._storage.exists(f"{self.root}/{part}"):
                self._parts[table.name] = [part]
            else:
                self.replace(table, empty_table(self.spark, table))

    def replace_document(self, name: str, path: str, sorted_lines: DataFrame) -> None:
        """Stage a text document from a sorted, single-column DataFrame of lines.

        Executors write ranges of lines in parallel. Concatenating their output files in filename
        order yields the document.
        """
        document_path = f"{self._new_part(name)}/{path.lstrip('/')}"
        sorted_lines.write.text(f"{self.root}/{document_path}")
        self._parts[name] = [document_path]

    def forget(self, *names: str) -> None:
        """Drop tables or documents from the next snapshot without deleting their files."""
        for name in (*names, *map(_TOMBSTONE_NAME_FORMAT.format, names)):
            for part in self._parts.pop(name, []):
                self._levels.pop(part, None)
                self._buckets.pop(part, None)

    def publish(self) -> None:
        """Atomically commit all staged changes as a new snapshot."""
        version = self.version + 1
        snapshot = {
            "version": version,
            "tables": self._parts,
            "levels": self._levels,
            "changes": self._changes,
            "buckets": self._buckets,
            "marks": self.marks,
        }
        try:
            self._storage.create_text(
                f"{self.root}/snapshots/{version:010d}.json",
                json.dumps(snapshot, indent=1),
            )
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"{self.root} already has a snapshot {version}"
            ) from exc
        self.version = version

    def _add_part(self, table: Table, df: DataFrame, level: int = 0) -> None:
        """Add a part. Compaction merges only within a level, rewriting each row once per level."""
        new_part = self._write(table, df)
        if self._buckets.get(new_part) == 0:
            del self._buckets[new_part]
            return
        parts = self._parts.setdefault(table.name, [])
        parts.append(new_part)
        self._levels[new_part] = level
        same_level_parts = [part for part in parts if self._levels.get(part) == level]
        if len(same_level_parts) >= MERGED_AT_ONCE:
            self._add_part(table, self._scan(table, same_level_parts), level + 1)
            for part in same_level_parts:
                parts.remove(part)
                del self._levels[part]
                self._buckets.pop(part, None)

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        bucket_counts = [self._buckets.get(part) for part in parts]
        if None in bucket_counts or not any(bucket_counts):
            paths = (f"{self.root}/{part}" for part in parts)
            reader = self.spark.read.schema(table.schema)
            return reader.parquet(*paths, recursiveFileLookup=bool(table.dated_by))
        non_empty_scans = (
            self._scan_buckets(table, part) for part in parts if self._buckets[part]
        )
        # Spark only aligns buckets across a union when its inputs are projections; for bare scans
        # it just assumes alignment. An always-true filter on a dropped column forces a projection.
        return (
            union_all(*non_empty_scans)
            .filter("coalesce(_change, 0) >= 0")
            .select(table.schema.names)
        )

    def _scan_buckets(self, table: Table, part: str) -> DataFrame:
        if part not in self._bucket_scans:
            schema = (
                table
                if "_change" in table.schema.names
                else table.widened(_CHANGE_SCHEMA)
            ).schema
            self._bucket_scans[part] = layouts.scan_bucketed(
                self.spark,
                f"{self.root}/{part}",
                schema,
                table.key,
                self._buckets[part],
            )
        return self._bucket_scans[part]

    def _write(
        self, table: Table, df: DataFrame, anew: bool = False, by_month: bool = False
    ) -> str:
        """Write a part. ``anew`` resets the bucket count to the number of shuffle partitions."""
        part = self._new_part(table.name)
        df = align_schema(df, table.schema)
        path = f"{self.root}/{part}"
        if not table.bucketed:
            writer = (
                layouts.month_partitioned_writer(df, table.dated_by)
                if by_month
                else df.write
            )
            writer.options(**layouts.bloom_filter_options(table.looked_up_by)).parquet(
                path
            )
            return part
        existing_parts = [] if anew else self._parts.get(table.name, [])
        num_buckets = max(
            (self._buckets.get(existing_part, 0) for existing_part in existing_parts),
            default=0,
        )
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        layouts.write_bucketed(df, path, table.key, num_buckets)
        self._buckets[part] = num_buckets if self._storage.has_data(path) else 0
        if anew and not self._buckets[part]:
            empty_table(self.spark, table).write.mode("append").parquet(path)
        return part

    @staticmethod
    def _new_part(name: str) -> str:
        return f"tables/{name}/{uuid.uuid4().hex}"
