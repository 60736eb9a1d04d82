"""Scan the vault for folders, links, tags and task ids, and build tombstones for deleted ids.

:func:`parse_notes` is the only step that reads note text. Its result, called *notes* throughout
the library, has one narrow row per note, so downstream joins and aggregations never shuffle text.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    contains,
    explode_outer,
    isnotnull,
    lit,
    posexplode_outer,
    replace,
)

from vaultloom.functions import ColumnLike, markdown, paths
from vaultloom.functions.text import strip
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed, keep_first_per_key

_FILE_VERSION = ["path", "ctime", "mtime"]


def filter_notes(files: DataFrame) -> DataFrame:
    """Return only the files that are notes."""
    return files.filter(paths.is_note("path"))


def parse_notes(files: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Return one row per note: path, name, timestamps, and ``ids``, ``tags`` and ``links`` arrays.

    Spark prunes the arrays that a query does not use, so they cost nothing. ``extra_cols`` are
    computed from the file in the same pass.
    """
    return filter_notes(files).select(
        "path",
        paths.note_name("path").alias("fname"),
        "ctime",
        "mtime",
        markdown.extract_task_ids("text").alias("ids"),
        markdown.extract_tags("text").alias("tags"),
        markdown.extract_link_targets("text").alias("links"),
        *extra_cols,
    )


def folder_catalog(dirs: DataFrame) -> DataFrame:
    """List visible directories by base name, removing the ``+`` used to pin a folder to the top."""
    name = strip(replace(paths.file_name("path"), lit("+")))
    return dirs.filter(paths.is_visible_directory("path")).select(
        name.alias("folder"), "path"
    )


def notes_with_marker(files: DataFrame, marker: str) -> DataFrame:
    """Return the notes whose text contains ``marker``."""
    matching_notes = filter_notes(files).filter(contains("text", lit(marker)))
    return matching_notes.select(
        "path", paths.file_name("path").alias("title"), "mtime"
    )


def extract_links(notes: DataFrame) -> DataFrame:
    """Build the edge table: one row per link, with its 1-based position within the note.

    A note without links gets a single row with a null link at position 0.
    """
    links = notes.select(col("path").alias("file"), posexplode_outer("links"))
    return links.selectExpr(
        "file", "coalesce(pos + 1, 0) AS position", "col AS outlinks"
    )


def explode_task_ids(notes: DataFrame, *keep_cols: ColumnLike) -> DataFrame:
    """Return one row for each distinct task ``id`` in each note."""
    return unnest(notes, array_distinct("ids"), "id", "path", *keep_cols)


def notes_snapshot(notes: DataFrame) -> DataFrame:
    """Build a scan snapshot: one row per note and task id, with null ``ids`` if a note has none."""
    return notes.select(
        paths.file_name("path").alias("title"),
        *_FILE_VERSION,
        explode_outer(array_distinct("ids")).alias("ids"),
        "tags",
    )


def detect_deleted(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return previous scan rows whose task id is no longer in any note. Moves are not deletions."""
    current_ids = current.select("ids").distinct()
    return join_skewed(
        previous.filter(isnotnull("ids")), current_ids, "ids", "left_anti"
    ).select(previous.columns)


def merge_tombstones(new: DataFrame, old: DataFrame) -> DataFrame:
    """Keep one tombstone per task id, preferring new over old, then the smallest path."""
    combined = new.withColumn("age", lit(0)).unionByName(old.withColumn("age", lit(1)))
    return keep_first_per_key(combined, ["ids"], ["age", "path"]).drop("age")


def changed_paths(files: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the paths of notes that are new or have different timestamps since the snapshot."""
    scanned_versions = snapshot.select(_FILE_VERSION).distinct()
    return (
        filter_notes(files)
        .join(scanned_versions, _FILE_VERSION, "left_anti")
        .select("path")
    )


def reusable_scan_rows(files: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the distinct snapshot rows for notes whose file timestamps are unchanged."""
    current_versions = filter_notes(files).select(_FILE_VERSION)
    return join_skewed(
        snapshot.distinct(), current_versions, _FILE_VERSION, "left_semi"
    ).select(snapshot.columns)
