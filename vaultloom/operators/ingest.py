"""From the completion feed to the completion history."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, row_number, when
from pyspark.sql.types import StructType

from vaultloom.functions.times import (
    add_minutes,
    format_iso_timestamp,
    parse_time,
    timestamp_ntz_literal,
)
from vaultloom.operators.frames import (
    align_schema,
    flatten_struct,
    with_run_timestamp,
    with_column_no_pushdown,
)
from vaultloom.operators.keyed import (
    flag_possible_keys,
    find_hot_keys,
    join_salted,
    keep_first_per_key,
)
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.schemas import HISTORY, TASK_DETAILS


def flatten_due(tasks: DataFrame) -> DataFrame:
    """Lift a task's ``due`` fields to ``due_*`` columns, leaving out the zone name."""
    return flatten_struct(tasks, "due", prefix="due_", exclude={"timezone"})


def normalize_timestamps(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse whichever time texts a frame has; unreadable ones become null.

    ``completed_at`` and ``created_at`` become local time. ``due_datetime`` stays in UTC.
    """
    offsets = {
        "completed_at": rules.utc_offset_minutes,
        "created_at": rules.utc_offset_minutes,
        "due_datetime": 0,
    }
    return df.withColumns(
        {
            name: parse_time(name, offsets[name])
            for name in df.columns
            if name in offsets
        }
    )


def flatten_tasks(tasks: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Task records as the service sends them, made flat and typed."""
    return normalize_timestamps(flatten_due(tasks), rules)


def extra_fields(*schemas: StructType) -> StructType:
    """The fields that are neither declared for a task nor named like a column of the history."""
    taken = {*TASK_DETAILS.schema.names, *HISTORY.schema.names}
    extra = StructType()
    for field in chain(*schemas):
        if field.name.lower() not in taken:
            taken.add(field.name.lower())
            extra.add(field.name, field.dataType)
    return extra


def first_loads(history: DataFrame) -> DataFrame:
    """The history with each event once, as the run that first stored it saw it."""
    return keep_first_per_key(history, ["uid"], ["load_timestamp"])


def find_duplicate_uids(events: DataFrame) -> DataFrame:
    """Each ``uid`` that occurs more than once."""
    return events.groupBy("uid").count().filter("count > 1").select("uid")


def completion_cursor(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: the newest stored completion as ``cursor``, and as the UTC text ``since``.

    Both are null for an empty history.
    """
    cursor = F.max("completed_at")
    since = format_iso_timestamp(add_minutes(cursor, -rules.utc_offset_minutes))
    return history.agg(cursor.alias("cursor"), since.alias("since"))


def parse_valid_events(
    completions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The feed's deliveries whose time is readable, with ``completed_at`` as local time."""
    local_time = parse_time("completed_at", rules.utc_offset_minutes)
    return with_column_no_pushdown(completions, "completed_at", local_time).dropna(
        subset="completed_at"
    )


def deduplicate_new_events(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each event once, unless the history has it."""
    return events.dropDuplicates(["uid"]).join(
        history.select("uid").distinct(), "uid", "left_anti"
    )


def events_since(
    completions: DataFrame, cursor: datetime | None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The readable deliveries from a cursor on; all of them without one.

    The cursor is inclusive, because several events can share a second.
    """
    if cursor is None:
        return parse_valid_events(completions, rules)
    # Time text sorts by its date, and no two offsets are two days apart. A bound on the text
    # reaches the scan, which then skips the old part of the feed.
    earliest_date = (cursor - timedelta(days=2)).date().isoformat()
    recent = parse_valid_events(
        completions.filter(col("completed_at") >= earliest_date), rules
    )
    return recent.filter(col("completed_at") >= timestamp_ntz_literal(cursor))


def completions_since(
    completions: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The events that the history lacks, from its cursor on."""
    cursor, _ = completion_cursor(history, rules).first()
    return deduplicate_new_events(events_since(completions, cursor, rules), history)


def next_page(
    completions: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """What one poll from the cursor returns: the oldest new events, up to the page limit.

    Taking the oldest lets the cursor advance without passing over an event.
    """
    oldest_first = ["completed_at", "uid"]
    cursor, since = completion_cursor(history, rules).first()
    page = deduplicate_new_events(
        events_since(completions, cursor, rules), history
    ).orderBy(oldest_first)
    return page.limit(rules.page_limit).select(
        row_number().over(Window.orderBy(oldest_first)).alias("position"),
        "uid",
        "task_id",
        add_minutes(col("completed_at"), -rules.utc_offset_minutes).alias(
            "completed_utc"
        ),
        lit(since).cast("string").alias("since"),
    )


def hot_tasks(completions: DataFrame, history: DataFrame | None = None) -> list[str]:
    """The ids of the tasks that recur so often that joins must spread their rows."""
    ids = completions.select("task_id")
    return find_hot_keys(
        ids if history is None else ids.union(history.select("id")), "task_id"
    )


def enrich_completions(
    events: DataFrame,
    details: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    hot: Sequence[str] = (),
) -> DataFrame:
    """History rows for events: each with its task's record. Events without one give no row.

    Fields of the record beyond the declared ones follow the history's columns.
    """
    by_task = events.withColumnRenamed("task_id", "id")
    rows = join_salted(
        by_task,
        flatten_tasks(details, rules),
        "id",
        "inner",
        hot=hot,
        spread_by=["uid"],
    )
    history = HISTORY.widened(extra_fields(details.schema))
    return align_schema(
        with_run_timestamp(rows, "load_timestamp", as_of), history.schema
    )


def mark_known_tasks(
    events: DataFrame, details: DataFrame, hot: Sequence[str] = ()
) -> DataFrame:
    """Add ``has_record``: true if the event's task has a record, else null."""
    known = details.selectExpr("id AS task_id", "true AS has_record")
    return join_salted(events, known, "task_id", "left", hot=hot, spread_by=["uid"])


def append_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """The history plus those of the rows that it lacks. Appending them again adds nothing."""
    return history.unionByName(deduplicate_new_events(rows, history))


def find_reject_candidates(completions: DataFrame, details: DataFrame) -> DataFrame:
    """All deliveries that would be rejected, and few others. Only task ids are shuffled."""
    # An anti join would be moved ahead of the distinct, where a recurring task is a hot key.
    named = completions.select("task_id").distinct()
    known = details.select("id")
    unknown = (
        named.join(known, expr("task_id = id"), "left").filter("id IS NULL").drop("id")
    )
    flagged = flag_possible_keys(completions, "task_id", unknown, "_doubtful")
    unreadable = isnull(parse_time("completed_at"))
    return flagged.filter(col("_doubtful") | unreadable).drop("_doubtful")


def rejected_completions(
    completions: DataFrame, details: DataFrame, hot: Sequence[str] = ()
) -> DataFrame:
    """The deliveries that cannot become history rows, with the ``reason``."""
    unreadable = isnull(parse_time("completed_at"))
    reason = when(unreadable, "bad_time").when(isnull("has_record"), "no_task")
    return (
        mark_known_tasks(completions, details, hot)
        .select("uid", "task_id", "completed_at", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )
