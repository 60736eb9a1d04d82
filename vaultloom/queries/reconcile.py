"""Task and note reconciliation: note creation, renames and coverage audits."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions import titles
from vaultloom.operators import creation, renaming
from vaultloom.operators.corpus import folder_catalog
from vaultloom.operators.tasks import root_tasks
from vaultloom.plans import sync as jobs
from vaultloom.plans.running import Run
from vaultloom.plans.tasks import preview_condensed_tasks, preview_tasks
from vaultloom.queries import load_files, load_notes, load_materialized_notes, start
from vaultloom.reports import coverage
from vaultloom.schemas import (
    ACTIVE_TASKS,
    ARCHIVE_LOG,
    CREATE_PLAN,
    DIRS,
    NOTE_FILES,
    NOTES,
    RELINKED_NOTES,
    RENAME_PLAN,
    TASK_DETAILS,
    TOMBSTONES,
)


def _label_open_tasks(run: Run) -> DataFrame:
    open_root_tasks = root_tasks(run.read(ACTIVE_TASKS))
    return creation.route_labels(open_root_tasks, run.rules).select(
        "id", "label", "content", "url"
    )


def _route_open_tasks(run: Run) -> DataFrame:
    labelled = _label_open_tasks(run).select("id", "label").distinct()
    return creation.lookup_folders(labelled, folder_catalog(run.read(DIRS)))


def _read_notes_and_tombstones(run: Run) -> DataFrame:
    """Union the snapshot and tombstones to cover task ids that have or once had a note."""
    return run.read(NOTES).unionByName(run.read(TOMBSTONES))


def create_missing_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Create a note for each task title without one, publish the files and return the plan."""
    run = start(spark, data_dir, **settings)
    return jobs.create_missing_notes(run).read(CREATE_PLAN)


def apply_creates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Create the missing notes and return all files."""
    run = start(spark, data_dir, **settings)
    return jobs.create_missing_notes(run).read(NOTE_FILES)


def rename_stale_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rename notes to match updated task titles, publish the files and return the plan."""
    run = start(spark, data_dir, **settings)
    return jobs.rename_stale_notes(run).read(RENAME_PLAN)


def apply_renames(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Rename the stale notes and return all files."""
    run = start(spark, data_dir, **settings)
    return jobs.rename_stale_notes(run).read(NOTE_FILES)


def rewrite_renamed_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Repair links broken by renames; return the notes whose text changed.

    If no published renames are pending link repair, stale notes are renamed first. ``path`` is
    the note's path before the renames.
    """
    relinked = jobs.repair_renamed_links(start(spark, data_dir, **settings)).read(
        RELINKED_NOTES
    )
    return relinked.selectExpr("former_path AS path", "links_changed", "text")


def repair_links_across_syncs(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Repair links using the stored rename log; return the notes whose text changed.

    Links are resolved through rename chains of any length. A link is left unchanged if, when the
    linking note was last modified, its target was ambiguous or already referred to another note
    that still has that name.
    """
    relinked = jobs.repair_links(start(spark, data_dir, **settings)).read(
        RELINKED_NOTES
    )
    return relinked.select("path", "links_changed", "text")


def route_labels(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the label and destination folder for each open top-level task's note."""
    run = start(spark, data_dir, **settings)
    return _route_open_tasks(run)


def render_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Render the note title, file name and text for each open top-level task."""
    run = start(spark, data_dir, **settings)
    rendered = creation.render_notes(_label_open_tasks(run).distinct(), run.rules)
    return rendered.select("id", "label", "title", "file_name", "text")


def tasks_without_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return top-level task rows that have no live, archived or deleted note."""
    run = start(spark, data_dir, **settings)
    tasks = preview_tasks(run, "labels", "url")
    return creation.tasks_without_notes(
        tasks,
        load_notes(run),
        run.read(ARCHIVE_LOG),
        _read_notes_and_tombstones(run),
        run.hot_tasks,
    )


def reconcile_tasks_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Join top-level tasks to their notes, keeping unmatched rows from both sides."""
    run = start(spark, data_dir, **settings)
    return creation.reconcile_tasks_notes(
        preview_condensed_tasks(run), load_materialized_notes(run, "ids")
    )


def note_coverage_by_label(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count open top-level tasks with a live, archived, deleted or missing note, per label."""
    run = start(spark, data_dir, **settings)
    return coverage.note_coverage_by_label(
        _route_open_tasks(run),
        load_notes(run),
        run.read(ARCHIVE_LOG),
        _read_notes_and_tombstones(run),
    )


def misfiled_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return notes stored outside the folder that their open task's labels map to."""
    run = start(spark, data_dir, **settings)
    return coverage.misfiled_notes(
        _route_open_tasks(run), load_notes(run), load_files(run)
    )


def task_id_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report task ids in notes that are blank, padded, unknown, duplicated or refer to subtasks."""
    run = start(spark, data_dir, **settings)
    notes = load_materialized_notes(run, "ids")
    return coverage.task_id_audit(notes, run.read(TASK_DETAILS), run.read(ACTIVE_TASKS))


def tombstone_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Report which tombstones still block note creation for an open task."""
    run = start(spark, data_dir, **settings)
    return coverage.tombstone_audit(
        run.read(TOMBSTONES),
        load_notes(run),
        run.read(ARCHIVE_LOG),
        run.read(ACTIVE_TASKS),
    )


def lookup_folders(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Look up the label and folder of every task record, including completed tasks and subtasks."""
    run = start(spark, data_dir, **settings)
    labelled = creation.route_labels(run.read(TASK_DETAILS), run.rules).select(
        "id", "label"
    )
    return creation.lookup_folders(labelled, folder_catalog(run.read(DIRS)))


def titles_for_create(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Derive the title for a new note from each task record."""
    run = start(spark, data_dir, **settings)
    return run.read(TASK_DETAILS).select(
        "id", titles.title_for_create("content").alias("title")
    )


def titles_for_rename(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Derive the title for a renamed note from each task record."""
    run = start(spark, data_dir, **settings)
    return run.read(TASK_DETAILS).select(
        "id", titles.title_for_rename("content").alias("title")
    )


def task_children(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each top-level task row with its child row count and latest child creation time."""
    run = start(spark, data_dir, **settings)
    return renaming.task_children(preview_tasks(run), run.hot_tasks)


def task_last_modified(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Derive each top-level task's last-modified time from the task and its direct children."""
    run = start(spark, data_dir, **settings)
    return renaming.task_last_modified(preview_condensed_tasks(run))


def stale_note_names(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the rename candidates before conflict resolution."""
    run = start(spark, data_dir, **settings)
    return renaming.stale_names(preview_condensed_tasks(run), load_notes(run))
