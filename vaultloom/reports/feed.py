"""Data quality audits for the task service feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from vaultloom.operators.ingest import (
    completion_cursor,
    hot_tasks,
    mark_known_tasks,
    normalize_timestamps,
)
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.responses import COMPLETED, with_pages


def response_audit(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count malformed, empty and full (possibly truncated) pages per day and endpoint."""
    page_sizes = with_pages(responses).select(
        col("fetched_at").cast("date").alias("day"),
        "endpoint",
        array_size("page").alias("size"),
    )
    is_full_page = (col("endpoint") == COMPLETED) & (col("size") >= rules.page_limit)
    return page_sizes.groupBy("day", "endpoint").agg(
        count("*").alias("responses"),
        count_if(isnull("size")).alias("bad_pages"),
        count_if(col("size") == 0).alias("empty_pages"),
        count_if(is_full_page).alias("full_pages"),
        zeroifnull(F.sum("size")).alias("records"),
    )


def feed_audit(
    completions: DataFrame,
    details: DataFrame,
    history: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the feed's events and deliveries per local day and ingestion status.

    The status is ``stored`` (already ingested), ``bad_time`` (invalid timestamp), ``missed``
    (arrived after the cursor had passed it), ``no_task`` (no matching task record) or ``new``.
    """
    events = completions.groupBy("uid", "task_id", "completed_at").agg(
        count("*").alias("deliveries")
    )
    stored_uids = history.select("uid", lit(True).alias("stored")).distinct()
    cursor = completion_cursor(history, rules).select("cursor").scalar()
    status = (
        when(col("stored"), "stored")
        .when(isnull("completed_at"), "bad_time")
        .when(col("completed_at") < cursor, "missed")
        .when(isnull("has_record"), "no_task")
        .otherwise("new")
    )
    flagged_events = normalize_timestamps(events, rules).join(
        stored_uids, "uid", "left"
    )
    return (
        mark_known_tasks(flagged_events, details, hot_tasks(completions))
        .select(
            col("completed_at").cast("date").alias("day"),
            status.alias("status"),
            "deliveries",
        )
        .groupBy("day", "status")
        .agg(count("*").alias("events"), F.sum("deliveries").alias("deliveries"))
    )
