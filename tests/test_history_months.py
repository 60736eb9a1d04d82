"""Tests for monthly partitioning of the compacted history and partition pruning in reports."""

from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_by_key,
    event,
    make_task_row,
    task,
    collect_tuples,
    write_tables,
)
from vaultloom.queries import activity, activity_sql, tasks
from vaultloom.schemas import HISTORY
from vaultloom.sources.state import State

NEW_YEAR = datetime(2024, 1, 1)


def make_history_rows(task_id, *days_ago, content="task"):
    """Build history rows completed at midnight, the given numbers of days before ``NEW_YEAR``."""
    return [
        make_task_row(
            f"{task_id} {content} {n}",
            task_id,
            content,
            completed_at=NEW_YEAR - timedelta(days),
        )
        for n, days in enumerate(days_ago)
    ]


def test_task_momentum_trends_and_period_boundaries(spark, tmp_path):
    history = [
        *make_history_rows("started", 27, 56),
        *make_history_rows("stopped", 28, 55),
        *make_history_rows("rising", 0, 0, content="New title"),
        *make_history_rows("rising", 5, 30, content="Old title"),
        *make_history_rows("falling", 3, 40, 41),
        *make_history_rows("steady", 1, 29),
        *make_history_rows("too old", 56),
    ]
    reloaded_rows = [
        row | dict(load_timestamp=NEW_YEAR, content="again") for row in history
    ]
    data_dir = write_tables(tmp_path, completed_tasks_history=history + reloaded_rows)
    assert collect_by_key(
        activity.task_momentum(spark, data_dir).drop("last_completed_at")
    ) == {
        "started": ("task", 1, 1, 0, "started"),
        "stopped": ("task", 0, 0, 2, "stopped"),
        "rising": ("New title", 3, 2, 1, "rising"),
        "falling": ("task", 1, 1, 2, "falling"),
        "steady": ("task", 1, 1, 1, "steady"),
    }


def test_report_includes_later_ingests_and_prunes_other_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        completed_tasks_history=make_history_rows("daily", *range(1, 366)),
        task_details=[task("daily", "Water plants")],
        completions=[event("new", "daily", "2024-01-10T00:00:00Z")],
    )
    state_dir = str(tmp_path / "state")
    compacted = collect_tuples(
        tasks.compact_history(spark, data_dir, state_dir=state_dir)
    )
    partitions = sorted(
        Path(*State(spark, state_dir).locations(HISTORY.name)).glob("*_month=*")
    )
    assert [partition.name[-10:] for partition in partitions] == [
        f"2023-{n:02}-01" for n in range(1, 13)
    ]
    ingested = tasks.ingest_completions(spark, data_dir, state_dir=state_dir)
    assert_rows(ingested.filter("uid != 'new'"), compacted)

    # Corrupt the partitions that should be pruned, so that reading any of them would fail.
    for file in (
        file for partition in partitions[:10] for file in partition.glob("part-*")
    ):
        file.write_bytes(b"not Parquet")
    assert_rows(
        activity.task_momentum(spark, data_dir, state_dir=state_dir),
        [
            (
                "daily",
                "Water plants",
                datetime(2024, 1, 10, 5, 30),
                19,
                19,
                28,
                "falling",
            )
        ],
    )


def test_report_on_partitioned_history_matches_unpartitioned(
    spark, small_data, tmp_path
):
    tasks.compact_history(spark, small_data, state_dir=str(tmp_path))
    report = activity.task_momentum(spark, small_data, state_dir=str(tmp_path))
    assert_matches_sql(report, small_data, activity_sql.TASK_MOMENTUM)


def test_empty_history_yields_empty_compacted_table_and_report(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    assert_rows(tasks.compact_history(spark, data_dir, state_dir=state_dir), [])
    assert_rows(activity.task_momentum(spark, data_dir, state_dir=state_dir), [])
