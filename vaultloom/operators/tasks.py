"""The unified table of open and completed tasks, and the resolution of title collisions.

A note is named after its task, so only one of several tasks with the same title can have one. A
row is *flagged* as a title collision if it is top-level, its lowercased title occurs in several
rows, and its own task occurs only once with that title. The last condition distinguishes collisions
from repeated completions of one recurring task.

Those completions mostly duplicate the same task record. Operators that work per task therefore
also accept *condensed* (pre-aggregated) rows, where ``copies`` is the number of source rows and
``uid`` is their minimum uid.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, isnull, lower

from vaultloom.operators.frames import align_schema, with_run_timestamp, union_all
from vaultloom.operators.ingest import flatten_tasks, normalize_timestamps
from vaultloom.operators.keyed import (
    HOT_ROWS,
    HOT_SHARE,
    find_hot_keys,
    join_salted,
    join_skewed,
)
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.schemas import ALL_TASKS
from vaultloom.sources.scratch import Materializer, materialize

# Ascending sort keys equivalent to created_at DESC NULLS LAST.
NEWEST_FIRST = "created_at IS NULL, TIMESTAMP_NTZ '1970-01-01' - created_at"

_RECORD_COLUMNS = ["id", "parent_id", "content", "created_at", "labels", "url"]


def root_tasks(tasks: DataFrame) -> DataFrame:
    """Return the top-level tasks. Subtasks never get notes."""
    return tasks.filter(isnull("parent_id"))


def unify_tasks(
    active: DataFrame, history: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the history with the deduplicated open tasks (null ``uid`` and ``completed_at``)."""
    open_tasks = flatten_tasks(active, rules)
    deduped = open_tasks.dropDuplicates(
        sorted({*open_tasks.columns} & {*ALL_TASKS.schema.names})
    )
    return history.union(
        align_schema(
            with_run_timestamp(deduped, "load_timestamp", as_of), history.schema
        )
    )


def condense(rows: DataFrame) -> DataFrame:
    """Aggregate history rows, which may already be condensed, into one row per task record."""
    return rows.groupBy(_RECORD_COLUMNS).agg(
        F.min("uid").alias("uid"), row_count(rows).alias("copies")
    )


def condensed_tasks(
    active: DataFrame,
    history: DataFrame,
    new_events: DataFrame,
    details: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return condensed rows for the open tasks, the history and the events not yet appended to it.

    New events are aggregated per task before the join with task details, so it has no hot keys.
    """
    aggregates = [F.min("uid").alias("uid"), count("*").alias("copies")]
    event_counts = new_events.groupBy(col("task_id").alias("id")).agg(*aggregates)
    open_tasks, records = (
        normalize_timestamps(df.select(_RECORD_COLUMNS), rules)
        for df in (active, details)
    )
    return union_all(
        condense(history),
        records.join(event_counts, "id"),
        open_tasks.distinct().selectExpr("*", "NULL AS uid", "1 AS copies"),
    )


def row_count(tasks: DataFrame) -> Column:
    """Return an aggregate expression that counts task rows, whether or not they are condensed."""
    return F.sum("copies") if "copies" in tasks.columns else count("*")


def with_title(tasks: DataFrame) -> DataFrame:
    """Add ``title``, the lowercased content used to compare titles."""
    return tasks.withColumn("title", lower("content"))


def _group_by_title_and_task(tasks: DataFrame) -> DataFrame:
    """Aggregate by title and task. A ``contender`` is flagged if its title has other rows."""
    return (
        with_title(tasks)
        .groupBy("title", "id")
        .agg(
            row_count(tasks).alias("rows"),
            expr("every(parent_id IS NULL) AS is_root"),
            expr("max(created_at) AS created_at"),
        )
        .withColumn("contender", expr("is_root AND rows = 1"))
    )


def title_collisions(tasks: DataFrame) -> DataFrame:
    """Return one row per colliding title, with the newest flagged task as ``kept_id``."""
    return (
        _group_by_title_and_task(tasks)
        .groupBy("title")
        .agg(
            expr("count_if(contender) AS flagged"),
            expr("count(*) AS tasks"),
            expr(
                f"min_by(id, ({NEWEST_FIRST}, id)) FILTER (WHERE contender) AS kept_id"
            ),
            expr("sum(rows) - 1 AS dropped_rows"),
        )
        .filter("flagged > 0 AND dropped_rows > 0")
    )


def flag_title_collisions(tasks: DataFrame, hot: Sequence[str] = ()) -> DataFrame:
    """Add ``flagged``, true for title collisions. The join is salted for ``hot`` task ids."""
    colliding_titles = title_collisions(tasks).select("title")
    colliding_tasks = join_skewed(
        _group_by_title_and_task(tasks).filter("contender"),
        colliding_titles,
        "title",
        "left_semi",
    ).select("title", "id", "contender")
    joined = join_salted(
        with_title(tasks),
        colliding_tasks,
        ["id", "title"],
        "left",
        hot=hot,
        spread_by=["uid"],
    )
    return joined.select(*tasks.columns, isnotnull("contender").alias("flagged"))


def title_winners(tasks: DataFrame, keep: Materializer = materialize) -> DataFrame:
    """Materialize and return each colliding ``title`` with its ``kept_id``.

    If the result is small enough to broadcast, joining it does not shuffle the wide task rows.
    """
    return keep(title_collisions(tasks).select("title", "kept_id"))


def diff_title_winners(earlier: DataFrame, winners: DataFrame) -> DataFrame:
    """Compute how the new winners affect the ``earlier`` condensed rows.

    ``earlier`` must include every row of each title it contains. For each title whose winner was
    added, removed or changed, the result has one row per ``id``, ``content`` and ``completed``
    status, with its ``copies`` and whether it is ``kept``.
    """
    previous_winners = title_collisions(earlier).selectExpr(
        "title", "kept_id AS former_id"
    )
    changed = previous_winners.join(winners, "title", "full").filter(
        "NOT former_id <=> kept_id"
    )
    return (
        join_skewed(with_title(earlier), changed, "title")
        .groupBy("id", "content", expr("uid IS NOT NULL AS completed"))
        .agg(
            expr("sum(copies) AS copies"),
            expr("every(coalesce(kept_id, id) = id) AS kept"),
        )
    )


def hot_ids(condensed: DataFrame) -> list[str]:
    """Return up to 100 task ids with enough ``copies`` to need a salted join."""
    recurring = condensed.filter(col("copies") >= HOT_ROWS).orderBy(desc("copies"))
    return [row.id for row in recurring.head(round(1 / HOT_SHARE))]


def hot_titles(tasks: DataFrame) -> list[str]:
    """Return the titles frequent enough to need salting in the join with the winners."""
    return find_hot_keys(tasks, lower("content"))


def resolve_title_collisions(
    tasks: DataFrame, winners: DataFrame | None = None, hot: Sequence[str] = ()
) -> DataFrame:
    """Drop all rows of a colliding title except the winner, including subtasks and recurrences."""
    winners = title_winners(tasks) if winners is None else winners
    titled = tasks.withColumn("_title", lower("content"))
    winner_lookup = winners.toDF("_title", "_kept_id")
    return (
        join_salted(
            titled, winner_lookup, "_title", "left", hot=hot, spread_by=["id", "uid"]
        )
        .filter("_kept_id IS NULL OR _kept_id = id")
        .drop(*winner_lookup.columns)
    )
