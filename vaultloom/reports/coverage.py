"""Coverage and consistency reports comparing tasks with notes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    startswith,
    when,
)

from vaultloom.functions import paths
from vaultloom.functions.text import strip
from vaultloom.functions.times import parse_date
from vaultloom.operators.corpus import explode_task_ids
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import join_skewed
from vaultloom.operators.links import in_degree
from vaultloom.operators.tasks import root_tasks


def _assign_status_by_priority(**ids_by_status: DataFrame) -> DataFrame:
    """Set each id's ``status`` to the name of the first single-column DataFrame containing it."""
    ranked_dfs = [
        ids.toDF("id").withColumn("rank", lit(i))
        for i, ids in enumerate(ids_by_status.values())
    ]
    status = get(lit(list(ids_by_status)), F.min("rank"))
    return union_all(*ranked_dfs).groupBy("id").agg(status.alias("status"))


def note_coverage_by_label(
    routed_tasks: DataFrame,
    notes: DataFrame,
    archive_log: DataFrame,
    tombstones: DataFrame,
) -> DataFrame:
    """Count the routed tasks per label whose note is live, archived, deleted or missing."""
    statuses = _assign_status_by_priority(
        live=explode_task_ids(notes).select("id"),
        archived=archive_log.select("todoist_id"),
        deleted=tombstones.select("ids"),
    )
    status_counts = [
        count_if(col("status") == status).alias(status)
        for status in ("live", "archived", "deleted", "missing")
    ]
    return (
        routed_tasks.filter(isnotnull("label"))
        .join(statuses, "id", "left")
        .fillna({"status": "missing"})
        .groupBy("label", "folder")
        .agg(count("*").alias("tasks"), *status_counts)
    )


def misfiled_notes(
    routed_tasks: DataFrame, notes: DataFrame, files: DataFrame
) -> DataFrame:
    """Return notes outside their task's folder, with the expected path and whether it exists."""
    folder_prefix = concat("folder", lit("/"))
    misfiled = (
        join_skewed(explode_task_ids(notes), routed_tasks, "id")
        .filter(~startswith("path", folder_prefix))
        .withColumn("new_path", concat(folder_prefix, paths.file_name("path")))
    )
    existing_paths = files.select(
        col("path").alias("new_path"), lit(True).alias("exists")
    )
    return join_skewed(misfiled, existing_paths, "new_path", "left").select(
        "path", "id", "label", "folder", "new_path", isnotnull("exists").alias("taken")
    )


def task_id_audit(
    notes: DataFrame, details: DataFrame, active_tasks: DataFrame
) -> DataFrame:
    """Find task ids in notes that are blank, padded, unknown, subtasks or in several notes."""
    known_tasks = (
        details.unionByName(active_tasks)
        .groupBy("id")
        .agg((count("parent_id") > 0).alias("is_subtask"))
    )
    problem = (
        when(strip("id") == "", "blank")
        .when(strip("id") != col("id"), "padded")
        .when(isnull("is_subtask"), "unknown")
        .when(col("is_subtask"), "subtask")
        .when(col("notes") > 1, "shared")
    )
    task_refs = explode_task_ids(notes)
    invalid_ids = (
        task_refs.groupBy("id")
        .agg(count("*").alias("notes"))
        .join(known_tasks, "id", "left")
        .select("id", problem.alias("problem"), "notes")
        .filter(isnotnull("problem"))
    )
    return join_skewed(task_refs, invalid_ids, "id").selectExpr(
        "path", "id AS task_id", "problem", "notes"
    )


def tombstone_audit(
    tombstones: DataFrame,
    notes: DataFrame,
    archive_log: DataFrame,
    active_tasks: DataFrame,
) -> DataFrame:
    """Classify each tombstoned task id, flagging those ``blocking`` a note for an open task."""
    statuses = _assign_status_by_priority(
        live_again=explode_task_ids(notes).select("id"),
        archived=archive_log.select("todoist_id"),
        blocking=root_tasks(active_tasks).select("id"),
    )
    return (
        tombstones.groupBy(col("ids").alias("id"))
        .agg(F.min("path").alias("path"), count("*").alias("stored_rows"))
        .join(statuses, "id", "left")
        .fillna({"status": "settled"})
        .withColumnRenamed("id", "task_id")
    )


def overdue_tasks(
    active_tasks: DataFrame, notes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return open tasks due before today with their note path, falling back to the parent's."""
    today = lit(as_of.date())
    overdue = (
        active_tasks.select(
            "id", "parent_id", "content", parse_date("due.date").alias("due_date")
        )
        .filter(col("due_date") < today)
        .distinct()
    )
    first_notes = (
        explode_task_ids(notes).groupBy("id").agg(F.min("path").alias("own_note"))
    )
    with_own_note = overdue.join(first_notes, "id", "left")
    return join_skewed(
        with_own_note, first_notes.toDF("parent_id", "parent_note"), "parent_id", "left"
    ).select(
        "id",
        "content",
        "due_date",
        datediff(today, "due_date").cast("long").alias("days_overdue"),
        coalesce("own_note", "parent_note").alias("note_path"),
    )


def finished_task_notes(
    notes: DataFrame, completions: DataFrame, active_tasks: DataFrame
) -> DataFrame:
    """Return notes whose tasks are all completed, with inbound link counts excluding self-links."""
    finished_tasks = (
        completions.groupBy(col("task_id").alias("id"))
        .agg(F.max("completed_at").alias("completed_at"))
        .join(active_tasks.select("id").distinct(), "id", "left_anti")
    )
    with_self_links = notes.withColumn(
        "own_links", expr("int(array_contains(links, fname))")
    )
    finished_notes = (
        join_skewed(
            explode_task_ids(with_self_links, "fname", "mtime", "own_links"),
            finished_tasks,
            "id",
            "left",
        )
        .groupBy("path", "fname", "mtime", "own_links")
        .agg(
            count("*").alias("tasks"),
            count("completed_at").alias("finished"),
            F.max("completed_at").alias("finished_at"),
        )
        .filter("finished = tasks")
    )
    return join_skewed(finished_notes, in_degree(notes), "fname", "left").selectExpr(
        "path",
        "tasks",
        "finished_at",
        "mtime > finished_at AS edited_since",
        "coalesce(inlink_cnt, 0) - own_links AS linked_from",
    )
