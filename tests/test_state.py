"""Tests for the state directory and the shared scratch directory for intermediate results."""

from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows,
    read_document_text,
    create_df,
    settings,
    write_tables,
)
from vaultloom.schemas import DIRS, HISTORY, NOTE_FILES
from vaultloom.sources.scratch import materialize, materialized
from vaultloom.sources.state import ConcurrentPublishError, State
from vaultloom.sources.tables import Inputs


def create_dirs_df(spark, *paths):
    return create_df(spark, DIRS, [dict(path=path) for path in paths])


def test_missing_state_reads_as_empty_but_missing_vault_raises(spark, tmp_path):
    state = State(spark, str(tmp_path / "state"), Inputs(spark, str(tmp_path)))
    history_df = state.read(HISTORY)
    assert history_df.schema == HISTORY.schema and history_df.isEmpty()
    with pytest.raises(AnalysisException):
        state.read(NOTE_FILES)


def test_readers_see_only_published_snapshots(spark, tmp_path):
    writer = State(spark, str(tmp_path))
    writer.replace(DIRS, create_dirs_df(spark, "a"))
    writer.publish()
    reader = writer.reopened()

    writer.replace(DIRS, writer.read(DIRS).selectExpr("path || '2' AS path"))
    writer.append(DIRS, create_dirs_df(spark, "b"))
    assert_rows(writer.reopened().read(DIRS), [("a",)])

    writer.publish()
    assert_rows(writer.reopened().read(DIRS), [("a2",), ("b",)])
    assert_rows(reader.read(DIRS), [("a",)])
    assert writer.superseded_folders() == reader.locations(DIRS.name)


def test_write_is_exactly_once_when_tasks_are_retried(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(100, numPartitions=3).selectExpr("string(id) AS path")
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    assert_rows(
        State(spark, str(tmp_path)).replace(DIRS, flaky_df), zip(map(str, range(100)))
    )


def test_appends_preserve_input_rows_and_compact_at_threshold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaultloom.sources.state.MERGED_AT_ONCE", 3)
    inputs = Inputs(spark, write_tables(tmp_path / "data", dirs=[dict(path="a")]))
    state = State(spark, str(tmp_path / "state"), inputs)
    for path in "bcde":
        state.append(DIRS, create_dirs_df(spark, path))
    assert len(state.locations(DIRS.name)) == 2
    assert_rows(state.read(DIRS), zip("abcde"))

    previous_locations = state.locations(DIRS.name)
    for path in "fgh":
        state.append(DIRS, create_dirs_df(spark, path))
    assert state.locations(DIRS.name)[:-1] == previous_locations
    assert_rows(state.read(DIRS), zip("abcdefgh"))


def test_key_can_be_deleted_and_reinserted_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaultloom.sources.state.MERGED_AT_ONCE", 2)
    table = replace(DIRS, key="path")
    state = State(spark, str(tmp_path))
    for added, removed in [("abc", ""), ("d", "a"), ("ab", "bd"), ("", "c")]:
        state.append(
            table,
            create_dirs_df(spark, *added),
            removed=create_dirs_df(spark, *removed),
        )
        state.publish()
        state = state.reopened()
    assert_rows(state.read(table), zip("ab"))
    assert_rows(state.replace(table, create_dirs_df(spark, "c")), zip("c"))


def test_second_concurrent_writer_cannot_publish(spark, tmp_path):
    first = State(spark, str(tmp_path))
    second = State(spark, str(tmp_path))
    first.marks["writer"], second.marks["writer"] = "first", "second"
    first.publish()
    with pytest.raises(ConcurrentPublishError):
        second.publish()
    assert second.reopened().marks == {"writer": "first"}


@pytest.mark.parametrize("lines", [0, 1, 500])
def test_replace_document_preserves_line_order(spark, tmp_path, lines):
    state = State(spark, str(tmp_path))
    lines_df = spark.range(lines, numPartitions=12).selectExpr("'é' || id")
    state.replace_document("list", "A list.md", lines_df)
    assert read_document_text(state, "list") == "\n".join(
        f"é{number}" for number in range(lines)
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with materialized(spark, create_dirs_df(spark, "a")) as temp_df:
                assert_rows(temp_df, [("a",)])
            assert not list(tmp_path.rglob("*.parquet"))
            materialized_df = materialize(create_dirs_df(spark, "a"))
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert_rows(materialized_df, [("a",)])
