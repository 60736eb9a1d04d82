"""Plan note creation: find tasks that need a note and determine each note's path and content."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from vaultloom.functions import paths, titles
from vaultloom.functions.times import timestamp_ntz_literal
from vaultloom.operators.corpus import explode_task_ids
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import join_salted, join_skewed, keep_first_per_key
from vaultloom.operators.moves import filter_accepted, resolve_path_conflicts
from vaultloom.operators.tasks import root_tasks, row_count
from vaultloom.rules import DEFAULT_RULES, Rules


def reconcile_tasks_notes(tasks: DataFrame, notes: DataFrame) -> DataFrame:
    """Join top-level tasks to notes on task id, keeping unmatched rows from both sides.

    Spark cannot split a hot key in a full outer join, so this uses a left join plus an anti join.
    """
    task_counts = (
        root_tasks(tasks).groupBy("id").agg(row_count(tasks).alias("task_rows"))
    )
    note_task_ids = notes.select(
        "path", explode_outer(array_distinct("ids")).alias("id")
    )
    unmatched_tasks = task_counts.join(
        note_task_ids.select("id").distinct(), "id", "left_anti"
    )
    status = (
        when(isnull("path"), "task_only")
        .when(isnull("task_rows"), "note_only")
        .otherwise("paired")
    )
    return (
        join_skewed(note_task_ids, task_counts, "id", "left")
        .unionByName(unmatched_tasks, allowMissingColumns=True)
        .select(
            col("id").alias("task_id"),
            "path",
            status.alias("status"),
            zeroifnull("task_rows").alias("task_rows"),
        )
    )


def tasks_without_notes(
    tasks: DataFrame,
    notes: DataFrame,
    archive_log: DataFrame,
    tombstones: DataFrame,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the top-level task rows that have no live, archived or deleted note.

    Tombstones count as notes so that a note deleted by the user is never recreated.
    """
    ids_with_notes = union_all(
        explode_task_ids(notes).select("id"),
        archive_log.select(col("todoist_id").alias("id")),
        tombstones.select(col("ids").alias("id")),
    ).distinct()
    roots = root_tasks(tasks).select(
        "id", "uid", "content", "created_at", "labels", "url"
    )
    return join_salted(
        roots, ids_with_notes, "id", "left_anti", hot=hot_keys, spread_by=["uid"]
    )


def route_labels(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``label`` that routes each task to a folder, or null if all its labels are skipped."""
    return tasks.withColumn("label", titles.routing_label("labels", rules))


def lookup_folders(routed_tasks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``folder``: the smallest directory path whose name matches ``label``, or null if none."""
    folders = catalog.groupBy(col("folder").alias("label")).agg(
        F.min("path").alias("folder")
    )
    return join_skewed(routed_tasks, folders, "label", "left").select(
        *routed_tasks.columns, "folder"
    )


def render_notes(routed_tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep tasks that have a label and add the note's ``title``, ``file_name`` and ``text``."""
    with_titles = routed_tasks.filter(isnotnull("label")).withColumn(
        "title", titles.title_for_create("content")
    )
    return with_titles.withColumns(
        {
            "file_name": concat(titles.sanitize_title("title"), lit(paths.NOTE_SUFFIX)),
            "text": titles.render_note_text("id", "label", "url", rules),
        }
    )


def create_plan(
    unmatched_tasks: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per title that needs a note, based on the oldest task with that content.

    ``status`` is ``ok`` or the reason no file is created: ``no_folder``, ``bad_title`` or
    ``path_conflict``.
    """
    oldest_tasks = keep_first_per_key(
        unmatched_tasks, ["content"], [asc_nulls_last("created_at"), "id", "uid"]
    )
    rendered = render_notes(route_labels(oldest_tasks, rules), rules)
    with_folders = lookup_folders(
        keep_first_per_key(rendered, ["title"], ["content"]), catalog
    )
    name = titles.sanitize_title("title")
    reject_reason = when(isnull("folder"), "no_folder").when(
        titles.is_invalid_name(name), "bad_title"
    )
    requests = with_folders.select(
        "title",
        "id",
        "label",
        paths.note_path("folder", name).alias("path"),
        reject_reason.alias("status"),
        "text",
    )
    return resolve_path_conflicts(requests, "path", ["id", "title"], files)


def created_files(plan: DataFrame, as_of: datetime) -> DataFrame:
    """Return a file row for each accepted entry in a create plan."""
    run_timestamp = timestamp_ntz_literal(as_of)
    return filter_accepted(plan).select(
        "path", "text", run_timestamp.alias("ctime"), run_timestamp.alias("mtime")
    )


def apply_creates(files: DataFrame, plan: DataFrame, as_of: datetime) -> DataFrame:
    """Append the plan's new notes to ``files``. The plan must have been built for these files."""
    return files.unionByName(created_files(plan, as_of))
