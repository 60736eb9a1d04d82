"""Vault scans and reports on notes, folders and tags."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from vaultloom.functions import times
from vaultloom.operators import corpus, frames
from vaultloom.operators.keyed import join_skewed
from vaultloom.plans import sync as jobs
from vaultloom.plans.index import parse_run_notes, with_index
from vaultloom.plans.running import Run
from vaultloom.queries import load_files, load_notes, start
from vaultloom.reports import tags, vault
from vaultloom.schemas import CHANGED_NOTES, DIRS, NOTE_FILES, NOTES, TOMBSTONES


def corpus_snapshot(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish a vault snapshot; return its ``live`` rows and ``deleted`` tombstones."""
    run = start(spark, data_dir, **settings)
    state = jobs.snapshot_corpus(run)
    live = state.read(NOTES).select(lit("live").alias("state"), "*")
    return live.unionByName(state.read(TOMBSTONES).withColumn("state", lit("deleted")))


def incremental_rescan(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Update the snapshot by parsing only changed notes; ``reused`` flags unchanged rows."""
    run = start(spark, data_dir, **settings)
    state = jobs.rescan_changed_notes(run)
    changed_notes = state.read(CHANGED_NOTES).withColumn("mined", lit(True))
    return join_skewed(state.read(NOTES), changed_notes, "path", "left").select(
        *NOTES.schema.names, isnull("mined").alias("reused")
    )


def folder_catalog(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each visible directory with the folder name used as its label lookup key."""
    run = start(spark, data_dir, **settings)
    return corpus.folder_catalog(run.read(DIRS))


def extract_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Extract every link of every note as the edge table of the link graph."""
    run = start(spark, data_dir, **settings)
    return with_index(
        run, corpus.extract_links(parse_run_notes(run)), lambda index: index.edges
    )


def extract_tags(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Extract the tags of each note."""
    run = start(spark, data_dir, **settings)
    return load_notes(run).select("path", "tags")


def extract_task_ids(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Extract the task ids referenced by each note."""
    run = start(spark, data_dir, **settings)
    return load_notes(run).select("path", "ids")


def notes_with_marker(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return notes that contain the sync marker tag anywhere in their text."""
    run = start(spark, data_dir, **settings)
    filter_marked = partial(corpus.notes_with_marker, marker=run.rules.marker)
    files = filter_marked(run.read(NOTE_FILES))
    return with_index(
        run, files, lambda index: filter_marked(index.line_files()).distinct()
    )


def snapshot_changes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return notes added, removed, edited or moved since the previous snapshot."""
    run = start(spark, data_dir, **settings)
    return vault.snapshot_changes(load_notes(run), run.read(NOTES))


def tag_usage(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the usage counts and last-used time of each tag."""
    run = start(spark, data_dir, **settings)
    return tags.tag_usage(load_notes(run))


def tag_pairs(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return co-occurring tag pairs with their lift."""
    run = start(spark, data_dir, **settings)
    return tags.tag_pairs(load_notes(run))


def folder_rollup(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Roll up note counts, bytes and last-modified time over each directory's subtree."""
    run = start(spark, data_dir, **settings)
    return vault.folder_rollup(run.read(DIRS), load_notes(run))


def approx_idle_quantiles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate idle-time quantiles per top-level folder to help choose the retention period."""
    run = start(spark, data_dir, **settings)
    return vault.approx_idle_quantiles(load_files(run), run.as_of, run.rules)


def notes_snapshot(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Preview the snapshot a scan would store, with one row per note and task id."""
    run = start(spark, data_dir, **settings)
    return corpus.notes_snapshot(load_notes(run))


def _find_deleted_notes(run: Run) -> DataFrame:
    return corpus.detect_deleted(
        run.read(NOTES), corpus.notes_snapshot(load_notes(run))
    )


def detect_deleted(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return rows of the previous snapshot whose task id is no longer in the vault."""
    run = start(spark, data_dir, **settings)
    return _find_deleted_notes(run)


def merge_tombstones(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Preview the tombstones a scan would store: one per task id ever removed from the vault."""
    run = start(spark, data_dir, **settings)
    return corpus.merge_tombstones(_find_deleted_notes(run), run.read(TOMBSTONES))


def idle_days(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the number of whole days since each note was last touched."""
    run = start(spark, data_dir, **settings)
    return load_notes(run).select("path", times.idle_days(run.as_of).alias("idle_time"))


def path_parts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Split each file path into directory, file name, note name and extension."""
    run = start(spark, data_dir, **settings)
    return frames.with_path_parts(load_files(run).select("path"), "path")
