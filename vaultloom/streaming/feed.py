"""Streaming jobs for the completion feed and the task service's raw API responses."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from vaultloom import schemas
from vaultloom.operators import ingest
from vaultloom.operators.keyed import semi_join_batch, join_skewed
from vaultloom.plans import all_tasks, tasks
from vaultloom.plans.running import Run
from vaultloom.sources import responses
from vaultloom.sources.scratch import temporary_tables
from vaultloom.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_input_stream,
    publish_batches,
)
from vaultloom.streaming.upserts import KeyedTable

LANDED_EVENTS = KeyedTable(schemas.LANDED_EVENTS, ("uid",))
DAILY_COMPLETIONS = KeyedTable(schemas.DAILY_COMPLETIONS, ("day", "label"))
TASK_PROGRESS = KeyedTable(schemas.TASK_PROGRESS, ("task_id",))


def _ingest_batch(
    run: Run,
    batch: DataFrame,
    stage_events: Callable[[Run, DataFrame, list[str]], object],
) -> None:
    """Quarantine invalid events and pass new events and hot task IDs to ``stage_events``."""
    history_df = run.read(schemas.HISTORY)
    hot_task_ids = ingest.hot_tasks(batch)
    existing_uids_df, quarantined_uids_df, _ = run.together(
        lambda: semi_join_batch(history_df.select("uid"), batch, "uid"),
        lambda: semi_join_batch(
            run.read(schemas.REJECTED_COMPLETIONS).select("uid"), batch, "uid"
        ),
        lambda: tasks.compacted_history(run),
    )
    new_events_df = ingest.deduplicate_new_events(
        ingest.parse_valid_events(batch, run.rules), existing_uids_df
    )
    invalid_df = ingest.rejected_completions(
        batch, run.read(schemas.TASK_DETAILS), hot_task_ids
    )
    rejected_df = ingest.deduplicate_new_events(
        invalid_df, existing_uids_df.union(quarantined_uids_df)
    )
    run.together(
        lambda: stage_events(run, new_events_df, hot_task_ids),
        lambda: tasks.stage_quarantine(run, rejected_df, new_events_df, hot_task_ids),
    )


def _stage_completions(run: Run, batch: DataFrame) -> None:
    _ingest_batch(run, batch, tasks.stage_events)


def stream_completions(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Append each completion to the history once. No cursor is used, so late events are kept."""
    feed_df = read_input_stream(run, schemas.COMPLETIONS, pace)
    return publish_batches(run, feed_df, "stream_completions", _stage_completions, pace)


def _stage_history_rows(run: Run, events: DataFrame, hot: list[str]) -> None:
    with temporary_tables(run.spark) as materialize:
        all_tasks.stage_arrivals(
            run, materialize(tasks.build_history_rows(run, events, hot)), materialize
        )


def _stage_all_tasks(run: Run, batch: DataFrame) -> None:
    all_tasks.prepare_for_arrivals(run)
    _ingest_batch(run, batch, _stage_history_rows)


def stream_all_tasks(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Ingest completions like :func:`stream_completions` and update the all-tasks table per batch.

    A completion can delete or restore the rows of other tasks with the same title. The table is
    initialized before the first batch, and a new open-task listing is applied with the next batch.
    """
    if all_tasks.prepare_for_arrivals(run):
        run.state.publish()
    feed_df = read_input_stream(run, schemas.COMPLETIONS, pace)
    return publish_batches(run, feed_df, "stream_all_tasks", _stage_all_tasks, pace)


def _deduplicate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate landed events by ``uid``, keeping the first fetch and summing delivery counts."""
    first_delivery = F.min(
        struct("first_fetched_at", "response_id", "position", "task_id", "completed_at")
    )
    return (
        deliveries_df.groupBy("uid")
        .agg(first_delivery.alias("first"), F.sum("deliveries").alias("deliveries"))
        .select("uid", "first.*", "deliveries")
    )


def _stage_landed_events(run: Run, entries: DataFrame) -> None:
    deliveries_df = (
        responses.filter_valid(entries)
        .withColumnRenamed("fetched_at", "first_fetched_at")
        .withColumn("deliveries", lit(1))
    )
    existing_df = LANDED_EVENTS.lookup(
        run.state, deliveries_df.select("uid").distinct()
    )
    run.together(
        lambda: LANDED_EVENTS.upsert(
            run.state, _deduplicate_deliveries(existing_df.unionByName(deliveries_df))
        ),
        lambda: run.state.append(
            schemas.REJECTED_DELIVERIES, responses.get_rejected_records(entries)
        ),
    )


def stream_landed_responses(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert one row per event in the raw responses, with its first fetch and delivery count."""
    entries_df = responses.parse_completion_entries(
        read_input_stream(run, schemas.API_RESPONSES, pace)
    )
    flagged_df = responses.mark_incomplete(
        ingest.normalize_timestamps(entries_df, run.rules),
        "uid",
        "task_id",
        "completed_at",
    )
    return publish_batches(
        run, flagged_df, "stream_landed_responses", _stage_landed_events, pace
    )


def _read_deduplicated_events(run: Run, pace: Pace) -> DataFrame:
    """Read valid feed events with their local ``day``, deduplicated through Spark's state store."""
    events = ingest.parse_valid_events(
        read_input_stream(run, schemas.COMPLETIONS, pace), run.rules
    )
    return events.dropDuplicates(["uid"]).withColumn(
        "day", col("completed_at").cast("date")
    )


def _stage_daily_completions(run: Run, events: DataFrame) -> None:
    first_label = coalesce(get("labels", 0), lit(run.rules.default_label))
    labels_df = run.read(schemas.TASK_DETAILS).select(
        col("id").alias("task_id"), first_label.alias("label")
    )
    task_counts_df = events.groupBy("task_id", "day").agg(
        count("*").alias("completions")
    )
    new_counts_df = join_skewed(task_counts_df, labels_df, "task_id").drop("task_id")
    existing_counts_df = DAILY_COMPLETIONS.lookup(
        run.state, new_counts_df.select("day", "label").distinct()
    )
    grouped_counts = existing_counts_df.unionByName(new_counts_df).groupBy(
        "day", "label"
    )
    DAILY_COMPLETIONS.upsert(
        run.state, grouped_counts.agg(F.sum("completions").alias("completions"))
    )


def stream_daily_completions(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain completion counts by local day and first task label."""
    events = _read_deduplicated_events(run, pace).select("task_id", "day")
    return publish_batches(
        run, events, "stream_daily_completions", _stage_daily_completions, pace
    )


def _stage_task_progress(run: Run, changed: DataFrame) -> None:
    TASK_PROGRESS.upsert(run.state, changed)


def stream_task_progress(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain each task's completion count, active days, and first and last completion times.

    The aggregation state is one row per task, whose set of days has at most one entry per
    calendar day.
    """
    progress_df = (
        _read_deduplicated_events(run, pace)
        .groupBy("task_id")
        .agg(
            count("*").alias("completions"),
            size(collect_set("day")).alias("active_days"),
            F.min("completed_at").alias("first_completed"),
            F.max("completed_at").alias("last_completed"),
        )
    )
    return publish_batches(
        run, progress_df, "stream_task_progress", _stage_task_progress, pace, "update"
    )
