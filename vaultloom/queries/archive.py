"""Retention queries: orphan detection, the archive cycle, and archive reports."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.functions.times import last_touched
from vaultloom.operators import links, moves, retention
from vaultloom.operators.ordering import number_rows
from vaultloom.plans import sync as jobs
from vaultloom.plans.index import indexed_names
from vaultloom.plans.running import Run
from vaultloom.plans.vault import stage_index, stage_log
from vaultloom.queries import load_files, load_notes, load_materialized_notes, start
from vaultloom.reports import archive
from vaultloom.schemas import ARCHIVE_INDEX, ARCHIVE_LOG, ARCHIVE_STORE, NOTE_FILES


def _find_orphans(run: Run) -> DataFrame:
    notes = load_materialized_notes(run, "ctime", "ids", "links", "size_bytes")
    return links.orphan_notes(notes, indexed_names(run))


def _find_archive_candidates(run: Run) -> DataFrame:
    return retention.archive_candidates(_find_orphans(run), run.as_of, run.rules)


def archive_cycle(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Archive idle orphans and restore linked notes; return both tiers with each file's action."""
    run = start(spark, data_dir, **settings)
    files = jobs.files_with_last_action(jobs.cycle_archive(run))
    return files.select("tier", "path", "action", "text", "ctime", "mtime")


def merge_archive_log(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write and return the log an archive cycle would produce, without moving files."""
    run = start(spark, data_dir, **settings)
    return jobs.preview_archive_cycle(run, stage_log).read(ARCHIVE_LOG)


def archive_index(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Write and return the index lines an archive cycle would produce, without moving files."""
    run = start(spark, data_dir, **settings)
    return jobs.preview_archive_cycle(run, stage_index).read(ARCHIVE_INDEX)


def archive_candidates(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return orphan notes that have been idle longer than the retention period."""
    run = start(spark, data_dir, **settings)
    return _find_archive_candidates(run)


def orphans_by_idle(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all orphan notes, numbered by ascending idle time."""
    run = start(spark, data_dir, **settings)
    sort_cols = ["idle_time", "file", "todoist_id"]
    orphans = retention.orphan_details(_find_orphans(run), run.as_of)
    return number_rows(
        orphans.select("file", "fname", "todoist_id", "idle_time"), sort_cols
    )


def restore_plan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return archived notes that live notes link to, with their restore locations."""
    run = start(spark, data_dir, **settings)
    log = run.read(ARCHIVE_LOG)
    store = run.read(ARCHIVE_STORE)
    return retention.restore_plan(load_notes(run), log, store, run.rules)


def archive_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Audit the archive log against the archive store and the live vault by note name."""
    run = start(spark, data_dir, **settings)
    return archive.archive_audit(
        load_files(run), run.read(ARCHIVE_LOG), run.read(ARCHIVE_STORE)
    )


def retention_forecast(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Forecast the notes and bytes archived per daily run, assuming the vault does not change."""
    run = start(spark, data_dir, **settings)
    return archive.retention_forecast(_find_orphans(run), run.as_of, run.rules)


def orphan_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return notes that have no incoming or outgoing links, with their last-touched time."""
    run = start(spark, data_dir, **settings)
    orphans = _find_orphans(run).withColumnRenamed("path", "file")
    return orphans.select("file", "fname", last_touched().alias("last_touched"))


def orphan_details(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each orphan note with its file timestamps, task ids and idle days."""
    run = start(spark, data_dir, **settings)
    return retention.orphan_details(_find_orphans(run), run.as_of)


def archive_members(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the distinct note names in the archive store."""
    run = start(spark, data_dir, **settings)
    return retention.archive_members(run.read(ARCHIVE_STORE))


def reconcile_archive_log(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Filter the archive log to notes that are still in the archive store."""
    run = start(spark, data_dir, **settings)
    members = retention.archive_members(run.read(ARCHIVE_STORE))
    return retention.reconcile_archive_log(run.read(ARCHIVE_LOG), members)


def move_to_archive(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Preview all files in both tiers after the archive step only. Nothing is published."""
    run = start(spark, data_dir, **settings)
    files = run.read(NOTE_FILES)
    store = run.read(ARCHIVE_STORE)
    return moves.move_to_archive(files, store, _find_archive_candidates(run), run.as_of)


def restore_from_archive(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Preview all files in both tiers after the restore step only. Nothing is published."""
    run = start(spark, data_dir, **settings)
    files = run.read(NOTE_FILES)
    store = run.read(ARCHIVE_STORE)
    relinked = retention.relinked_entries(
        load_notes(run), run.read(ARCHIVE_LOG), run.rules
    )
    return moves.restore_from_archive(files, store, relinked, run.as_of)
