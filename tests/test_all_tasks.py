"""Tests that the all-tasks table is updated incrementally and matches a full rebuild."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.messy import generate_messy_tables
from tests.support import (
    NOW,
    append_parquet_file,
    assert_matches_sql,
    event,
    make_task_row,
    task,
    collect_tuples,
    write_tables,
)
from vaultloom import schemas
from vaultloom.operators import ingest
from vaultloom.operators import tasks as operators
from vaultloom.plans.tasks import history_cursor
from vaultloom.queries import start, streams, tasks, tasks_sql

DAILY_TASK_ROWS = [make_task_row(f"d{n}", "daily", "Water plants") for n in range(500)]
NEWER_FIELDS = dict(created_at="2024-01-05T00:00:00Z")


def count_written_rows(state_dir, table) -> int:
    files = Path(state_dir, "tables", table.name).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def collect_other_rows(df) -> list[tuple]:
    rows = collect_tuples(df.filter("id != 'daily'").select("id", "uid"))
    return sorted(rows, key=str)


def test_new_events_retract_replace_and_restore_rows(spark, tmp_path):
    records = [
        task("old", "Gym"),
        task("new", "GYM", **NEWER_FIELDS),
        task("daily", "Water plants"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        completed_tasks_history=[
            *DAILY_TASK_ROWS,
            make_task_row("s1", "sub", "gym", parent_id="old"),
        ],
        task_details=records,
        active_tasks=[task("sub", "gym", parent_id="old")],
    )
    subtask_rows = [("sub", "s1"), ("sub", None)]
    all_rows = [
        ("new", "n1"),
        ("new", "n2"),
        ("old", "o1"),
        ("old", "o2"),
        *subtask_rows,
    ]
    for new_events, expected in [
        ([], subtask_rows),
        (
            [event("o1", "old"), event("n1", "new"), event("d", "daily")],
            [("new", "n1")],
        ),
        ([event("n2", "new"), event("n1", "new")], [("old", "o1")]),
        ([event("o2", "old", "2020-01-01T00:00:00Z")], all_rows),
    ]:
        append_parquet_file(data_dir, "completions", new_events)
        result = streams.stream_all_tasks(
            spark, data_dir, state_dir=str(tmp_path / "state")
        )
        assert collect_other_rows(result) == expected
        assert_matches_sql(result, data_dir, tasks_sql.STREAMED_TASKS)
    assert (
        count_written_rows(tmp_path / "state", schemas.COMPLETED_TASKS)
        == len(DAILY_TASK_ROWS) + 9
    )


def test_incremental_snapshot_avoids_full_aggregation_rewrite_and_cursor_scan(
    spark, tmp_path, monkeypatch
):
    state_dir = str(tmp_path / "state")
    history = [
        *DAILY_TASK_ROWS,
        *(make_task_row(uid, "walk", "Walk") for uid in "ab"),
        make_task_row("c", "once", "Read"),
    ]
    tables = dict(
        completed_tasks_history=history, task_details=[task("daily", "Water plants")]
    )
    initial_dir = write_tables(
        tmp_path / "a", **tables, active_tasks=[task("rival", "walk")]
    )
    assert collect_other_rows(
        tasks.task_snapshot(spark, initial_dir, state_dir=state_dir)
    ) == [
        ("once", "c"),
        ("rival", None),
    ]

    condense_inputs, condense = [], operators.condense
    monkeypatch.setattr(
        operators, "condense", lambda df: condense_inputs.append(df) or condense(df)
    )
    monkeypatch.delattr(ingest, "completion_cursor")
    updated_dir = write_tables(
        tmp_path / "b",
        **tables,
        active_tasks=[task("rival", "read", **NEWER_FIELDS)],
        completions=[
            event("late", "daily", "2020-01-01T00:00:00Z"),
            event("new", "daily"),
        ],
    )
    result = tasks.task_snapshot(spark, updated_dir, state_dir=state_dir)
    assert collect_other_rows(result) == [("rival", None), ("walk", "a"), ("walk", "b")]
    assert_matches_sql(result, updated_dir, tasks_sql.TASK_SNAPSHOT)
    assert [df.count() for df in condense_inputs] == [3]
    assert (
        count_written_rows(state_dir, schemas.COMPLETED_TASKS)
        == len(DAILY_TASK_ROWS) + 4
    )
    assert history_cursor(start(spark, updated_dir, state_dir=state_dir)) == datetime(
        2024, 1, 10, 5, 30
    )


def test_table_is_rebuilt_after_standalone_ingest(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    data_dir = write_tables(
        tmp_path / "data",
        task_details=[task("1", "Gym", **NEWER_FIELDS)],
        active_tasks=[task("2", "gym")],
    )
    tasks.task_snapshot(
        spark, data_dir, state_dir=state_dir, as_of=NOW - timedelta(days=1)
    )
    append_parquet_file(data_dir, "completions", [event("a", "1"), event("b", "1")])
    tasks.ingest_completions(spark, data_dir, state_dir=state_dir)
    append_parquet_file(data_dir, "task_details", [task("2", "gym")])
    append_parquet_file(data_dir, "completions", [event("c", "2")])
    result = tasks.task_snapshot(spark, data_dir, state_dir=state_dir)
    assert collect_other_rows(result) == [
        ("1", "a"),
        ("1", "b"),
        ("2", "c"),
        ("2", None),
    ]
    assert_matches_sql(result, data_dir, tasks_sql.TASK_SNAPSHOT)


def test_alternating_snapshot_and_streaming_runs_match_sql_on_messy_data(
    spark, tmp_path
):
    state_dir = str(tmp_path / "state")
    tables = generate_messy_tables(seed=4)

    def write_inputs(seed, events):
        overrides = dict(
            active_tasks=generate_messy_tables(seed)["active_tasks"], completions=events
        )
        return write_tables(tmp_path / str(seed), **tables | overrides)

    tasks.task_snapshot(
        spark, write_inputs(5, tables["completions"][:50]), state_dir=state_dir
    )
    for seed, query in [(6, streams.stream_all_tasks), (7, tasks.task_snapshot)]:
        data_dir = write_inputs(seed, tables["completions"])
        assert_matches_sql(
            query(spark, data_dir, state_dir=state_dir),
            data_dir,
            tasks_sql.STREAMED_TASKS,
        )
