"""Task ingestion queries: the completion history, the task snapshot and intermediate steps."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.operators import frames, ingest, tasks
from vaultloom.plans import all_tasks
from vaultloom.plans import tasks as jobs
from vaultloom.plans.running import Run
from vaultloom.queries import start
from vaultloom.schemas import (
    ACTIVE_TASKS,
    ALL_TASKS,
    COMPLETIONS,
    HISTORY,
    TASK_DETAILS,
)
from vaultloom.sources.reply_fields import explode_field_values
from vaultloom.sources.scratch import materialize


def ingest_completions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Append completions at or after the cursor to the stored history, and return the history."""
    run = start(spark, data_dir, **settings)
    return jobs.ingest_completions(run).read(HISTORY)


def task_snapshot(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Ingest, publish and return all open and completed tasks with title collisions resolved."""
    run = start(spark, data_dir, **settings)
    return all_tasks.snapshot_tasks(run).read(ALL_TASKS)


def carry_task_fields(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Take a task snapshot that preserves unknown API response fields, and return those fields.

    Open tasks and new completions get the fields of their task's latest raw record. The result has
    one row per task row and ``field``, or a single row for a task row with no such fields.
    ``value`` holds strings as they are and all other types as JSON.
    """
    state = all_tasks.carry_task_fields(start(spark, data_dir, **settings))
    return explode_field_values(
        state.read(jobs.with_task_fields(state, ALL_TASKS)), "id", "uid", "content"
    )


def compact_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish and return a copy of the stored history, deduplicated by event.

    If the state folder has no history, it is first imported from the input folder.
    """
    run = start(spark, data_dir, **settings)
    if not run.state.locations(HISTORY.name):
        jobs.import_history(run)
    return jobs.compact_history(run).reopened().read(HISTORY)


def completions_since(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the page of completions that the next poll would fetch, with its cursor."""
    run = start(spark, data_dir, **settings)
    return ingest.next_page(run.read(COMPLETIONS), run.read(HISTORY), run.rules)


def title_collisions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return titles shared by different tasks, with the retained task and dropped row count."""
    run = start(spark, data_dir, **settings)
    return tasks.title_collisions(jobs.preview_condensed_rows(run))


def read_state(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the stored history unchanged, or an empty DataFrame if there is none."""
    run = start(spark, data_dir, **settings)
    return run.read(HISTORY)


def write_state(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Publish the input history as a snapshot in the state folder, and read it back."""
    run = start(spark, data_dir, **settings)
    return jobs.import_history(run).reopened().read(HISTORY)


def completion_cursor(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the latest stored completion time, in local time and as the UTC string for polling."""
    run = start(spark, data_dir, **settings)
    return ingest.completion_cursor(run.read(HISTORY), run.rules)


def first_loads(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Deduplicate the stored history, keeping the earliest load of each event."""
    run = start(spark, data_dir, **settings)
    return ingest.first_loads(run.read(HISTORY))


def flat_due_fields(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the task records with the ``due`` struct flattened into columns."""
    run = start(spark, data_dir, **settings)
    return ingest.flatten_due(run.read(TASK_DETAILS))


def normalized_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Flatten the task records and parse their timestamp strings."""
    run = start(spark, data_dir, **settings)
    return ingest.flatten_tasks(run.read(TASK_DETAILS), run.rules)


def aligned_open_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Align the open tasks to the history schema, filling missing columns with nulls."""
    run = start(spark, data_dir, **settings)
    flat_tasks = ingest.flatten_tasks(run.read(ACTIVE_TASKS), run.rules)
    return frames.align_schema(flat_tasks, HISTORY.schema)


def stamped_feed(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the completion feed with the run time as ``load_timestamp``."""
    run = start(spark, data_dir, **settings)
    return frames.with_run_timestamp(run.read(COMPLETIONS), "load_timestamp", run.as_of)


def _enrich_feed(run: Run) -> DataFrame:
    events = ingest.parse_valid_events(run.read(COMPLETIONS), run.rules)
    details = run.read(TASK_DETAILS)
    return ingest.enrich_completions(
        events, details, run.as_of, run.rules, run.hot_tasks
    )


def enrich_completions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Join every valid feed event, including redeliveries, to its task record as a history row."""
    run = start(spark, data_dir, **settings)
    return _enrich_feed(run)


def append_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the history backfilled with all missing feed events, including late arrivals."""
    run = start(spark, data_dir, **settings)
    return ingest.append_history(
        ingest.first_loads(run.read(HISTORY)), _enrich_feed(run)
    )


def unify_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the union of completed and open task rows, before title collisions are resolved."""
    run = start(spark, data_dir, **settings)
    return jobs.preview_task_rows(run)


def flag_title_collisions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all task rows with title collisions flagged."""
    run = start(spark, data_dir, **settings)
    return tasks.flag_title_collisions(
        materialize(jobs.preview_task_rows(run)), run.hot_tasks
    )


def resolve_title_collisions(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return the task rows left after resolving title collisions, without publishing them."""
    run = start(spark, data_dir, **settings)
    return jobs.preview_tasks(run, *ALL_TASKS.schema.names)


def root_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the top-level task rows of the task snapshot."""
    run = start(spark, data_dir, **settings)
    return tasks.root_tasks(jobs.preview_tasks(run, *ALL_TASKS.schema.names))
