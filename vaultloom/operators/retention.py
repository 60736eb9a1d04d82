"""Selection of notes to archive or restore, and maintenance of the archive log and index."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    desc,
    explode_outer,
    format_string,
    isnotnull,
    lit,
)

from vaultloom.functions import paths
from vaultloom.functions.times import idle_days
from vaultloom.operators.frames import with_run_timestamp
from vaultloom.operators.keyed import keep_first_per_key
from vaultloom.operators.links import linked_names, without_index
from vaultloom.operators.ordering import number_rows
from vaultloom.rules import DEFAULT_RULES, Rules


def orphan_details(orphans: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per orphan and task id (null if it has none), with ``idle_time`` in days."""
    return orphans.select(
        col("path").alias("file"),
        "fname",
        "ctime",
        "mtime",
        explode_outer(array_distinct("ids")).alias("todoist_id"),
        idle_days(as_of).alias("idle_time"),
    )


def archive_candidates(
    orphans: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build archive log rows for the orphans idle for longer than ``rules.max_idle_days``."""
    expired = orphans.filter(idle_days(as_of) > rules.max_idle_days)
    return with_run_timestamp(
        orphan_details(expired, as_of), "archival_timestamp", as_of
    )


def archive_members(store: DataFrame) -> DataFrame:
    """Return the distinct note names (``fname``) in the archive store."""
    return store.select(paths.note_name("path").alias("fname")).distinct()


def relinked_entries(
    notes: DataFrame, log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the log rows of archived notes linked from a live note other than the index."""
    return log.join(linked_names(without_index(notes, rules)), "fname", "left_semi")


def restore_plan(
    notes: DataFrame, log: DataFrame, store: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the notes to restore, their logged locations, and whether they are ``stored``."""
    archived_names = archive_members(store).withColumn("member", lit(True))
    return (
        relinked_entries(notes, log, rules)
        .join(archived_names, "fname", "left")
        .select(
            "fname",
            paths.file_name("file").alias("file"),
            paths.directory("file").alias("dir_path"),
            isnotnull("member").alias("stored"),
        )
    )


def merge_archive_log(new: DataFrame, old: DataFrame) -> DataFrame:
    """Merge two archive logs, keeping the latest row for each note name."""
    combined = new.withColumn("age", lit(0)).unionByName(old.withColumn("age", lit(1)))
    latest_first = [
        desc("archival_timestamp"),
        "file",
        asc_nulls_last("todoist_id"),
        "age",
    ]
    return keep_first_per_key(combined, ["fname"], latest_first).drop("age")


def reconcile_archive_log(log: DataFrame, archived_names: DataFrame) -> DataFrame:
    """Keep the log rows whose note name is still in the archive store."""
    return log.join(archived_names, "fname", "left_semi").select(log.columns)


def archive_index(archived_names: DataFrame) -> DataFrame:
    """Build the index note's lines: one numbered link per archived name, ordered by name."""
    return number_rows(archived_names, ["fname"]).withColumn(
        "line", format_string("%d. [[%s]]", "position", "fname")
    )
