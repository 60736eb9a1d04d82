"""Reports on the completion feed, the history and the task trees."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from vaultloom.graph import task_trees
from vaultloom.plans.running import Run
from vaultloom.plans.tasks import read_history_between, history_cursor, preview_history
from vaultloom.queries import load_materialized_notes, start
from vaultloom.reports import activity, coverage, feed
from vaultloom.schemas import ACTIVE_TASKS, COMPLETIONS, HISTORY, TASK_DETAILS


def load_completion_times(run: Run) -> DataFrame:
    """Load all completion timestamps from the history and the feed."""
    return activity.completion_times(
        run.read(COMPLETIONS), run.read(HISTORY), run.rules
    )


def history_by_recency(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return the full stored history, ranked by completion time with the latest first."""
    run = start(spark, data_dir, **settings)
    return activity.history_by_recency(run.read(HISTORY))


def feed_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count feed events by status, mainly to detect late-arriving events that the cursor skips."""
    run = start(spark, data_dir, **settings)
    return feed.feed_audit(
        *map(run.read, (COMPLETIONS, TASK_DETAILS, HISTORY)), run.rules
    )


def completion_streaks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each task's longest and current streak of consecutive days with a completion."""
    run = start(spark, data_dir, **settings)
    return activity.completion_streaks(load_completion_times(run), run.as_of)


def task_title_versions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each completed task's title versions with their validity periods (SCD Type 2)."""
    run = start(spark, data_dir, **settings)
    return activity.task_title_versions(
        run.read(HISTORY), run.read(TASK_DETAILS), run.as_of
    )


def weekly_completions_by_label(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Count completions per label and week, with the week-over-week change."""
    run = start(spark, data_dir, **settings)
    return activity.weekly_completions_by_label(preview_history(run), run.rules)


def task_momentum(
    spark: SparkSession, data_dir: str, days: int = 28, **settings
) -> DataFrame:
    """Compare each task's completions in the latest period with those in the previous period.

    Each period is ``days`` long, and the latest ends on the day of the last stored completion.
    If ``compact_history`` wrote the history, only the overlapping month partitions are read.
    """
    run = start(spark, data_dir, **settings)
    period = timedelta(days)
    end = datetime.combine(history_cursor(run) or run.as_of, time()) + timedelta(1)
    return activity.task_momentum(
        read_history_between(run.state, end - 2 * period, end), end - period
    )


def approx_active_task_counts(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Estimate the number of distinct tasks completed per day and over a trailing 30-day window."""
    run = start(spark, data_dir, **settings)
    return activity.approx_active_task_counts(load_completion_times(run))


def overdue_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return active tasks that are past their due date, each with its associated note."""
    run = start(spark, data_dir, **settings)
    return coverage.overdue_tasks(
        run.read(ACTIVE_TASKS), load_materialized_notes(run, "ids"), run.as_of
    )


def finished_task_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return live notes whose tasks are all completed, with the number of notes linking to each."""
    run = start(spark, data_dir, **settings)
    notes = load_materialized_notes(run, "ids", "links")
    return coverage.finished_task_notes(
        notes, load_completion_times(run), run.read(ACTIVE_TASKS)
    )


def task_tree_roots(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each task's root ancestor and depth, flagging broken parent chains and cycles."""
    run = start(spark, data_dir, **settings)
    return task_trees.task_tree_roots(run.read(TASK_DETAILS))


def task_subtree_rollup(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Aggregate subtask, open subtask and completion counts over each root task's tree."""
    run = start(spark, data_dir, **settings)
    tables = map(run.read, (TASK_DETAILS, ACTIVE_TASKS, COMPLETIONS))
    return task_trees.task_subtree_rollup(*tables, run.rules)
