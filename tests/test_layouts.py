"""Tests that bucketing avoids shuffling unmoved note text and Bloom filters skip row groups."""

import random

import pytest

from tests.support import (
    assert_rows,
    create_df,
    note,
    count_scanned_rows,
    settings,
    task,
    collect_tuples,
)
from vaultloom.operators import keyed
from vaultloom.plans.vault import TIERS
from vaultloom.schemas import HISTORY, NOTE_FILES
from vaultloom.sources import layouts
from vaultloom.sources.scratch import materialize
from vaultloom.sources.state import State

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Random padding cannot compress below this size, so shuffling even one note's text is detectable.
PADDING_BYTES = 500_000


def random_padding(seed):
    return random.Random(seed).randbytes(PADDING_BYTES).hex()


def test_appends_preserve_bucket_count_across_sessions_and_merges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaultloom.sources.state.MERGED_AT_ONCE", 2)

    def create_files_df(names, text):
        return create_df(spark, NOTE_FILES, [note(name, text) for name in names])

    state = State(spark, str(tmp_path))
    state.replace(NOTE_FILES, create_files_df("", ""))
    for num_partitions, added, removed in [
        (3, "abcd", ""),
        (5, "ae", "ab"),
        (2, "", "c"),
        (7, "c", ""),
    ]:
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            state.append(
                NOTE_FILES,
                create_files_df(added, str(num_partitions)),
                removed=create_files_df(removed, ""),
            )
        state.publish()
        state = state.reopened()
    with settings(spark, NO_BROADCASTS):
        expected = [(f"/vault/{name}.md", text) for name, text in zip("acde", "5735")]
        assert_rows(state.read(NOTE_FILES).select("path", "text"), expected)
    bucket_files = (tmp_path / "tables/note_files").glob("*/part-*_*")
    assert {int(file.name.rpartition("_")[2][:5]) for file in bucket_files} <= {0, 1, 2}
    assert not spark.catalog.listTables()


def test_union_of_bucketed_tables_groups_correctly_by_path(spark, tmp_path):
    state = State(spark, str(tmp_path))
    files = create_df(spark, NOTE_FILES, map(note, "abcdef"))
    live_df, archived_df = (state.replace(table, files) for table in TIERS.values())
    assert_rows(
        live_df.union(archived_df).groupBy("path").count().select("count"), [(2,)] * 6
    )


@pytest.mark.parametrize("max_pushed_keys, most_rows", [(1_000, 20_000), (10, 200_000)])
def test_small_batch_of_random_uids_skips_most_row_groups(
    spark, tmp_path, monkeypatch, max_pushed_keys, most_rows
):
    monkeypatch.setattr(layouts, "ROWS_PER_GROUP", 2_000)
    monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", max_pushed_keys)

    def create_events_df(start, end):
        return spark.range(start, end).selectExpr(
            "md5(string(id)) AS uid", "string(id) AS content"
        )

    history = State(spark, str(tmp_path)).replace(HISTORY, create_events_df(0, 200_000))
    batch = materialize(create_events_df(199_998, 200_198).select("uid"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed.semi_join_batch(history, batch, "uid").select("content")
        assert most_rows / 10 <= count_scanned_rows(matched_df, "content") <= most_rows
    assert sorted(collect_tuples(matched_df)) == [("199998",), ("199999",)]
