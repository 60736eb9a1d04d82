"""Streaming jobs. Each processes the available input, stops, and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.plans.tasks import read_history
from vaultloom.queries import start
from vaultloom.schemas import ALL_TASKS
from vaultloom.streaming import feed, notes


def stream_completions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Append deduplicated completions, including late arrivals, and return the history."""
    run = start(spark, data_dir, **settings)
    feed.stream_completions(run).awaitTermination()
    return read_history(run.state.reopened())


def stream_all_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return all open and completed tasks, re-resolving title collisions as completions arrive."""
    run = start(spark, data_dir, **settings)
    feed.stream_all_tasks(run).awaitTermination()
    return run.state.reopened().read(ALL_TASKS)


def stream_landed_responses(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return deduplicated events from landed completion pages, with their first fetch time."""
    run = start(spark, data_dir, **settings)
    feed.stream_landed_responses(run).awaitTermination()
    return feed.LANDED_EVENTS.read(run.state.reopened()).drop("response_id", "position")


def stream_daily_completions(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return running completion counts per local day and label."""
    run = start(spark, data_dir, **settings)
    feed.stream_daily_completions(run).awaitTermination()
    return feed.DAILY_COMPLETIONS.read(run.state.reopened())


def stream_task_progress(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each task's completion count, active days, and first and last completion times."""
    run = start(spark, data_dir, **settings)
    feed.stream_task_progress(run).awaitTermination()
    return feed.TASK_PROGRESS.read(run.state.reopened())


def stream_orphans(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the ingested notes that have no inbound or outbound links so far."""
    run = start(spark, data_dir, **settings)
    notes.stream_orphans(run).awaitTermination()
    return notes.ORPHANS.read(run.state.reopened())


def stream_restore_requests(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Return one restore request per ingested note and archived note that it links to."""
    run = start(spark, data_dir, **settings)
    notes.stream_restore_requests(run).awaitTermination()
    return notes.read_restore_requests(run.state)
