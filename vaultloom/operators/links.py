"""Degrees in the link graph. A link points from a note to a *name*, which notes may share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, size

from vaultloom.functions import ColumnLike
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed
from vaultloom.rules import DEFAULT_RULES, Rules


def without_index(notes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exclude the archive index, whose generated links point to every archived note."""
    return notes.filter(col("fname") != rules.index_name)


def distinct_links(notes: DataFrame, *extra_cols: ColumnLike) -> DataFrame:
    """Return one row per note (``path``) and distinct ``target``, without a shuffle."""
    return unnest(notes, array_distinct("links"), "target", "path", *extra_cols)


def linked_names(notes: DataFrame) -> DataFrame:
    """Return the distinct names (``fname``) that the notes link to."""
    return unnest(notes, "links", "fname").distinct()


def out_degree(notes: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Count each note's distinct link targets, including dangling links and self-links.

    ``split`` holds additional notes, each split across several rows with disjoint targets.
    """
    note_cols = (col("path").alias("file"), "fname")
    degree = size(array_distinct("links"))
    degrees = notes.select(*note_cols, degree.cast("long").alias("outlink_cnt"))
    return (
        degrees
        if split is None
        else degrees.union(split.groupBy(*note_cols).agg(F.sum(degree)))
    )


def in_degree(notes: DataFrame) -> DataFrame:
    """Count the notes that link to each name, whether or not a note with that name exists."""
    return (
        distinct_links(notes)
        .groupBy(col("target").alias("fname"))
        .agg(count("*").alias("inlink_cnt"))
    )


def link_degrees(notes: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Return the in- and out-degree of all notes, including ``split``; see :func:`out_degree`."""
    all_notes = notes if split is None else notes.union(split.select(notes.columns))
    return (
        join_skewed(out_degree(notes, split), in_degree(all_notes), "fname", "left")
        .fillna({"inlink_cnt": 0})
        .select("file", "fname", "outlink_cnt", "inlink_cnt")
    )


def orphan_notes(notes: DataFrame, also_linked: DataFrame | None = None) -> DataFrame:
    """Return notes with no links in or out. ``also_linked`` lists names linked from elsewhere."""
    linked = linked_names(notes)
    if also_linked is not None:
        linked = linked.unionByName(also_linked)
    without_outlinks = notes.filter(size("links") == 0).drop("links")
    return join_skewed(without_outlinks, linked, "fname", "left_anti")
