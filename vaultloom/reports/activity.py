"""Task activity reports built from the completion history.

Completions are aggregated to one row per task and day, or per label and week, before any window
function runs, so window partition size is bounded by the date range however often a task recurs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    negative,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from vaultloom.functions.times import timestamp_ntz_literal
from vaultloom.operators.ingest import first_loads, parse_valid_events
from vaultloom.operators.ordering import number_rows
from vaultloom.rules import DEFAULT_RULES, Rules

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def completion_times(
    completions: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the ``(task_id, completed_at)`` rows of the history and feed, keeping duplicates."""
    history_times = history.select(col("id").alias("task_id"), "completed_at")
    return history_times.unionByName(parse_valid_events(completions, rules).drop("uid"))


def history_by_recency(history: DataFrame) -> DataFrame:
    """Return the deduplicated history with row numbers, starting from the latest completion."""
    events = first_loads(history).select("uid", "id", "content", "completed_at")
    return number_rows(events, [desc("completed_at"), "uid"])


def completion_streaks(completions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each task's longest daily completion streak and the streak that includes yesterday."""
    days = completions.select(
        "task_id", col("completed_at").cast("date").alias("day")
    ).distinct()
    # Gaps and islands: the day minus its row number is constant within a streak.
    anchor = date_sub(
        "day", row_number().over(Window.partitionBy("task_id").orderBy("day"))
    )
    streaks = (
        days.withColumn("anchor", anchor)
        .groupBy("task_id", "anchor")
        .agg(
            count("*").alias("days"),
            F.min("day").alias("start"),
            F.max("day").alias("end"),
        )
    )
    is_ongoing = lit(as_of.date() - timedelta(days=1)).between(col("start"), col("end"))
    return streaks.groupBy("task_id").agg(
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        min_by("start", struct(negative("days"), "start")).alias("longest_start"),
        zeroifnull(F.max(when(is_ongoing, col("days")))).alias("current_streak"),
    )


def _detect_title_changes(titles: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose title differs from that of the previous row, partitioning by ``keys``."""
    prev_title = lag("content").over(
        Window.partitionBy(*keys).orderBy("is_current", "valid_from")
    )
    return (
        titles.withColumn("before", prev_title)
        .filter("NOT (before <=> content)")
        .drop("before")
    )


def task_title_versions(
    history: DataFrame, details: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each completed task's title history (SCD type 2), with validity based on load times.

    Consecutive duplicate titles are dropped within each month first, so the per-task window
    processes little more than the actual changes.
    """
    loads = history.groupBy("id", col("load_timestamp").alias("valid_from")).agg(
        max_by("content", "uid").alias("content")
    )
    monthly = loads.withColumns(
        {
            "is_current": lit(False),
            "month": trunc(col("valid_from").cast("date"), "month"),
        }
    )
    current_titles = details.join(
        history.select("id").distinct(), "id", "left_semi"
    ).select(
        "id",
        timestamp_ntz_literal(as_of).alias("valid_from"),
        "content",
        lit(True).alias("is_current"),
    )
    titles = (
        _detect_title_changes(monthly, "id", "month")
        .drop("month")
        .unionByName(current_titles)
    )
    task_window = Window.partitionBy("id").orderBy("is_current", "valid_from")
    return _detect_title_changes(titles, "id").select(
        "id",
        row_number().over(task_window).alias("version"),
        "content",
        "valid_from",
        lead("valid_from").over(task_window).alias("valid_to"),
    )


def weekly_completions_by_label(
    history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count completions per raw label and week, with the week-over-week change."""
    labelled = history.select(
        trunc(col("completed_at").cast("date"), "week").alias("week"),
        explode_outer(array_distinct(array_compact("labels"))).alias("label"),
        "id",
        "due_is_recurring",
    ).fillna({"label": rules.default_label})
    weekly_counts = labelled.groupBy("week", "label").agg(
        count("*").alias("completions"),
        count_distinct("id").alias("tasks"),
        count_if("due_is_recurring").alias("recurring"),
    )
    prev_week_window = (
        Window.partitionBy("label").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly_counts.withColumn(
        "change",
        col("completions") - zeroifnull(F.sum("completions").over(prev_week_window)),
    )


def task_momentum(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each task's completions at or after the midnight ``cutoff`` with those before it.

    ``events`` holds the history rows of two equal-length periods on either side of the cutoff.
    ``trend`` is ``started`` or ``stopped`` if a task has completions in only one period, and
    otherwise ``rising``, ``falling`` or ``steady``. ``content`` is its title at last completion.
    """
    daily_counts = events.groupBy(
        "id", col("completed_at").cast("date").alias("day")
    ).agg(
        count("*").alias("n"),
        F.max(struct("completed_at", "uid", "content")).alias("last"),
    )
    is_recent = col("day") >= cutoff.date()
    totals = daily_counts.groupBy("id").agg(
        F.max("last").alias("last"),
        F.sum(when(is_recent, col("n")).otherwise(0)).alias("completions"),
        count_if(is_recent).alias("active_days"),
        F.sum(when(is_recent, 0).otherwise(col("n"))).alias("completions_before"),
    )
    recent_count = col("completions")
    prev_count = col("completions_before")
    trend = (
        when(prev_count == 0, "started")
        .when(recent_count == 0, "stopped")
        .when(recent_count > prev_count, "rising")
        .when(recent_count < prev_count, "falling")
        .otherwise("steady")
    )
    last_ts = col("last.completed_at").alias("last_completed_at")
    return totals.select(
        "id",
        "last.content",
        last_ts,
        recent_count,
        "active_days",
        prev_count,
        trend.alias("trend"),
    )


def approx_active_task_counts(
    completions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate the distinct tasks completed per day and over the trailing ``window_days``.

    Completions are read once into daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches = completions.groupBy(
        col("completed_at").cast("date").alias("seen")
    ).agg(hll_sketch_agg(xxhash64("task_id"), _SKETCH_BITS).alias("tasks"))
    covered_days = sequence("seen", date_add("seen", window_days - 1))
    same_day_estimate = when(expr("seen = day"), hll_sketch_estimate("tasks"))
    return (
        daily_sketches.withColumn("day", explode(covered_days))
        .groupBy("day")
        .agg(
            F.max(same_day_estimate).alias("tasks_day"),
            hll_sketch_estimate(hll_union_agg("tasks")).alias(
                f"tasks_{window_days}_days"
            ),
        )
        .filter(isnotnull("tasks_day"))
    )
