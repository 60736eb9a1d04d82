"""Vault reports: changes since the last scan, folder sizes, idle times and broken links."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    spark_partition_id,
    substring_index,
    when,
)

from vaultloom.functions import paths
from vaultloom.functions.text import strip
from vaultloom.functions.times import idle_days
from vaultloom.operators.corpus import notes_snapshot, filter_notes
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed
from vaultloom.operators.links import in_degree, without_index
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

_SKETCH_GROUPS = 256


def snapshot_changes(notes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the notes added, removed, edited or moved since a previous snapshot.

    A removed path and an added path count as a move if they share a task id. Each id is aggregated
    to its minimum path on either side, so a widely shared id does not cause a many-to-many join.
    """
    previous = snapshot.groupBy("path").agg(F.max("mtime").alias("old_mtime"))
    changed = materialize(
        previous.join(notes.select("path", "mtime"), "path", "full")
        .filter("NOT (old_mtime <=> mtime)")
        .selectExpr(
            "path", "mtime IS NULL AS vanished", "old_mtime IS NULL AS appeared"
        )
    )
    ids = snapshot.select("path", "ids").unionByName(
        notes_snapshot(notes).select("path", "ids")
    )
    move_candidates = materialize(
        join_skewed(
            ids.filter("ids != ''"), changed.filter("vanished OR appeared"), "path"
        )
    )
    paths_by_id = move_candidates.groupBy("ids").agg(
        expr("min(path) FILTER (WHERE vanished) AS old_path"),
        expr("min(path) FILTER (WHERE appeared) AS new_path"),
    )
    move_matches = (
        join_skewed(move_candidates, paths_by_id, "ids")
        .groupBy("path")
        .agg(expr("min(if(vanished, new_path, old_path)) AS other_path"))
    )
    is_moved = isnotnull("other_path")
    change_type = (
        when(col("vanished"), when(is_moved, "moved_away").otherwise("removed"))
        .when(col("appeared"), when(is_moved, "moved_here").otherwise("added"))
        .otherwise("edited")
    )
    return changed.join(move_matches, "path", "left").select(
        "path", change_type.alias("change"), "other_path"
    )


def folder_rollup(dirs: DataFrame, notes: DataFrame) -> DataFrame:
    """Roll up note counts, bytes and last modified time over each visible directory's subtree.

    Notes are pre-aggregated per directory, so only those totals are exploded to the ancestors.
    """
    per_directory = notes.groupBy(paths.directory("path").alias("directory")).agg(
        count("*").alias("notes"),
        F.sum("size_bytes").alias("bytes"),
        F.max("mtime").alias("mtime"),
    )
    totals = (
        unnest(per_directory, paths.directory_and_ancestors("directory"), "path", "*")
        .groupBy("path")
        .agg(
            expr("sum(notes) FILTER (WHERE directory = path) AS own_notes"),
            F.sum("notes").alias("total_notes"),
            F.sum("bytes").alias("total_bytes"),
            F.max("mtime").alias("last_modified"),
        )
    )
    return (
        dirs.filter(paths.is_visible_directory("path"))
        .join(totals, "path", "left")
        .fillna(0)
    )


def approx_idle_quantiles(
    files: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the 50th, 90th and 99th percentiles of note idle days per top-level folder.

    Idle times are whole days, so a histogram summarises a folder in less space than a quantile
    sketch would, and with no approximation error.
    """
    folder = paths.top_folder("path", rules.vault_root).alias("folder")
    histogram = (
        filter_notes(files).groupBy(folder, idle_days(as_of).alias("days")).count()
    )
    window = Window.partitionBy("folder")
    cumulative_share = F.sum("count").over(window.orderBy("days")) / F.sum(
        "count"
    ).over(window)
    quantiles = [
        expr(f"min(days) FILTER (WHERE share >= {percentile} / 100) AS p{percentile}")
        for percentile in (50, 90, 99)
    ]
    return (
        histogram.withColumn("share", cumulative_share)
        .groupBy("folder")
        .agg(F.sum("count").alias("notes"), *quantiles)
    )


def approx_top_link_targets(notes: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every target with at least ``min_share`` of all links, and none below half of that.

    A fixed-size frequent-items sketch avoids shuffling every distinct target. Its error is under a
    quarter of ``min_share``, so a threshold of ``0.75 * min_share`` is safe.
    Sketches are merged in two levels, so that no task receives one from every partition.
    """
    top_k = round(2 / min_share)
    partial_sketches = (
        unnest(notes, "links", "target")
        .withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(target, {10 * top_k}) AS sketch"),
            expr("count(*) AS links"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {10 * top_k}) AS sketch"),
            expr("sum(links) AS links"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "links")
        .filter(col("count") >= col("links") * (0.75 * min_share))
        .selectExpr("item AS target", "count AS occurrences")
    )


def broken_links(
    notes: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the link targets that match no note, with a suggested note where one is found.

    A target is ``archived`` if it is in the archive log, ``repairable`` if it matches a note when
    heading, folder, whitespace, suffix and case are ignored, and ``missing`` otherwise.
    """
    dangling = in_degree(without_index(notes, rules)).join(
        notes.select("fname").distinct(), "fname", "left_anti"
    )
    base_name = strip(paths.file_name(substring_index("fname", "#", 1)))
    normalized = dangling.join(log.select("fname", "file"), "fname", "left").withColumn(
        "loose_name", nullif(lower(paths.strip_note_suffix(base_name)), lit(""))
    )
    suggestions = notes.groupBy(lower("fname").alias("loose_name")).agg(
        F.min("path").alias("suggestion")
    )
    kind = (
        when(isnotnull("file"), "archived")
        .when(isnotnull("suggestion"), "repairable")
        .otherwise("missing")
    )
    return join_skewed(normalized, suggestions, "loose_name", "left").select(
        col("fname").alias("target"),
        col("inlink_cnt").alias("sources"),
        kind.alias("kind"),
        "suggestion",
    )
