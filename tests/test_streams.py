"""Tests that streaming output is independent of input order, batching and restarts."""

import random

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    NOW,
    append_parquet_file,
    assert_matches_sql,
    assert_rows,
    create_df,
    write_tables,
)
from vaultloom import schemas
from vaultloom.plans.running import Run
from vaultloom.queries import archive_sql, streams, streams_sql, tasks_sql
from vaultloom.sources.state import State
from vaultloom.streaming import feed, notes
from vaultloom.streaming.batches import Pace
from vaultloom.streaming.upserts import KeyedTable

STREAMS = {
    feed.stream_completions: ("completions", tasks_sql.BACKFILLED_HISTORY),
    feed.stream_all_tasks: ("completions", tasks_sql.STREAMED_TASKS),
    feed.stream_landed_responses: ("api_responses", streams_sql.LANDED_EVENTS),
    feed.stream_daily_completions: ("completions", streams_sql.DAILY_COMPLETIONS),
    feed.stream_task_progress: ("completions", streams_sql.TASK_PROGRESS),
    notes.stream_orphans: ("note_files", archive_sql.ORPHAN_NOTES),
    notes.stream_restore_requests: ("note_files", streams_sql.RESTORE_REQUESTS),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_output_is_independent_of_batching_and_restarts(spark, tmp_path, stream):
    source, expected_sql = STREAMS[stream]
    tables = generate_messy_tables(seed=3)
    input_rows = random.Random(0).sample(tables[source], len(tables[source]))
    data_dir = write_tables(tmp_path / "data", **tables | {source: input_rows[0::3]})
    append_parquet_file(data_dir, source, input_rows[1::3])
    state_dir = tmp_path / "state"

    query = stream(
        Run.open(spark, data_dir, NOW, str(state_dir)), Pace(files_per_batch=1)
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1

    # Delete the second batch's commit file to simulate a crash right after the sink finished.
    commits_dir = state_dir / "checkpoints" / stream.__name__ / "commits"
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    append_parquet_file(data_dir, source, input_rows[2::3])

    resumed_df = getattr(streams, stream.__name__)(
        spark, data_dir, state_dir=str(state_dir)
    )
    assert_matches_sql(resumed_df, data_dir, expected_sql)
    assert (commits_dir / "2").exists()


def test_keyed_table_keeps_latest_rows_after_compaction(spark, tmp_path):
    table = KeyedTable(schemas.VAULT_FOLDERS, ("path",), max_parts=2)
    state = State(spark, str(tmp_path))

    def create_folders_df(**folders):
        records = [dict(path=path, folder=folder) for path, folder in folders.items()]
        return create_df(spark, schemas.VAULT_FOLDERS, records)

    for updates_df, deletes_df in [
        (create_folders_df(a="1", b="1", c="1"), None),
        (create_folders_df(a="2"), create_folders_df(b="1")),
        (create_folders_df(d="3"), None),
        (create_folders_df(c="4"), create_folders_df(d="3")),
    ]:
        table.upsert(state, updates_df, deletes_df)
        state.publish()
    assert len(state.locations(schemas.VAULT_FOLDERS.name)) == 2
    assert_rows(table.read(state), [("2", "a"), ("4", "c")])
    assert_rows(table.lookup(state, create_folders_df(c="", d="")), [("4", "c")])
