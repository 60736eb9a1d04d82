"""Tests that incremental runs on published state process only new data."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    LONG_AGO,
    NOW,
    append_parquet_file,
    assert_rows,
    collect_by_key,
    event,
    note,
    task,
    write_tables,
)
from vaultloom import schemas
from vaultloom.plans.sync import published_files
from vaultloom.plans.tasks import with_task_fields
from vaultloom.queries import notes, reconcile, start, streams, tasks
from vaultloom.sources.state import State
from vaultloom.sources.tables import Inputs

TOMORROW = NOW + timedelta(days=1)


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


def write_vault_with_task(data_dir, title):
    files = [
        note("Home", "[[Old title|it]]"),
        note("Old title", "taskid: 1\n[[Home]]", LONG_AGO),
    ]
    archived = [note("Cold", "cold text", LONG_AGO)]
    active = [task("1", title)]
    return write_tables(
        data_dir, note_files=files, archive_store=archived, active_tasks=active
    )


def test_links_are_rewritten_after_published_rename(spark, tmp_path, state_dir):
    data_dir = write_vault_with_task(tmp_path / "data", "New title")
    reconcile.rename_stale_notes(spark, data_dir, state_dir=state_dir)
    rewritten_df = reconcile.rewrite_renamed_links(spark, data_dir, state_dir=state_dir)
    assert_rows(rewritten_df, [("/vault/Home.md", 1, "[[New title|it]]")])
    rerun_df = reconcile.rewrite_renamed_links(
        spark, data_dir, state_dir=state_dir, as_of=TOMORROW
    )
    assert rerun_df.isEmpty()
    assert collect_by_key(
        State(spark, state_dir).read(schemas.NOTE_FILES).select("path", "text")
    ) == {
        "/vault/Home.md": "[[New title|it]]",
        "/vault/New title.md": "taskid: 1\n[[Home]]",
    }


def test_incremental_rescan_prunes_scan_and_updates_edges(
    spark, tmp_path, state_dir, monkeypatch
):
    unchanged = note("Same", "[[A]]", LONG_AGO)
    initial_files = [
        unchanged,
        note("Edited", "[[B]]", LONG_AGO),
        note("Removed", "[[C]]", LONG_AGO),
    ]
    initial_dir = write_tables(tmp_path / "a", note_files=initial_files)
    notes.corpus_snapshot(spark, initial_dir, state_dir=state_dir)
    updated_dir = write_tables(
        tmp_path / "b", note_files=[unchanged, note("Edited", "[[D]]"), note("Added")]
    )

    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    notes.incremental_rescan(spark, updated_dir, state_dir=state_dir)
    (parsing_plan,) = [plan for plan in plans if "text#" in plan]
    assert ">= 2024-01-31" in parsing_plan
    assert_rows(
        State(spark, state_dir).read(schemas.OUTLINKS),
        [
            ("/vault/Same.md", 1, "A"),
            ("/vault/Edited.md", 1, "D"),
            ("/vault/Added.md", 0, None),
        ],
    )


def test_ingest_validates_only_new_files(spark, tmp_path, state_dir, monkeypatch):
    validated_files = []
    read_files = Inputs.read_files

    def read_and_record(inputs, table, files):
        validated_files.append([Path(file).name for file in files])
        return read_files(inputs, table, files)

    monkeypatch.setattr(Inputs, "read_files", read_and_record)
    data_dir = write_tables(tmp_path / "my data", completions=[event("a", "1", "n/a")])
    tasks.ingest_completions(spark, data_dir, state_dir=state_dir)
    append_parquet_file(
        data_dir, "completions", [event("a", "1", "n/a"), event("b", "1", "n/a")]
    )
    for _ in range(2):
        tasks.ingest_completions(spark, data_dir, state_dir=state_dir)
    assert validated_files == [["0.parquet"], ["1.parquet"], []]
    assert_rows(
        State(spark, state_dir).read(schemas.REJECTED_COMPLETIONS).select("uid"),
        zip("ab"),
    )


@pytest.mark.parametrize(
    "ingest", [tasks.ingest_completions, streams.stream_completions]
)
def test_ingested_event_is_removed_from_quarantine(spark, tmp_path, state_dir, ingest):
    data_dir = write_tables(
        tmp_path / "data", completions=[event("a", "late"), event("b", "never")]
    )
    ingest(spark, data_dir, state_dir=state_dir)
    append_parquet_file(data_dir, "task_details", [task("late", "here now")])
    append_parquet_file(data_dir, "completions", [event("a", "late")])
    assert_rows(ingest(spark, data_dir, state_dir=state_dir).select("uid"), zip("a"))
    assert_rows(
        State(spark, state_dir).read(schemas.REJECTED_COMPLETIONS).select("uid"),
        zip("b"),
    )


def test_undeclared_task_fields_are_persisted(spark, tmp_path, state_dir):
    data_dir = write_tables(
        tmp_path / "data",
        completions=[event("a", "1")],
        task_details=[task("1", "done")],
        active_tasks=[task("2", "open")],
    )
    for name, field, value in [
        ("task_details", "priority", 4),
        ("active_tasks", "title", "own"),
    ]:
        file = Path(data_dir, f"{name}.parquet/0.parquet")
        pq.write_table(pq.read_table(file).append_column(field, [[value]]), file)

    assert (
        tasks.task_snapshot(spark, data_dir, state_dir=state_dir).schema
        == schemas.ALL_TASKS.schema
    )
    state = State(spark, state_dir)
    for table, expected in [
        (schemas.HISTORY, [("1", 4, None)]),
        (schemas.ALL_TASKS, [("1", 4, None), ("2", None, "own")]),
    ]:
        stored_df = state.read(with_task_fields(state, table))
        assert_rows(stored_df.select("id", "priority", "title"), expected)
