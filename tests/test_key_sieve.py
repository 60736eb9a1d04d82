"""Tests that rows unaffected by a transformation bypass its shuffles."""

import random

import pytest

from tests.support import (
    assert_rows,
    settings,
    shuffled_bytes,
    make_task_row,
    task,
    write_tables,
)
from vaultloom.operators import keyed
from vaultloom.queries import tasks

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("words", [1, keyed._SIEVE_WORDS])
def test_apply_to_keys_covers_all_keys_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keyed, "_SIEVE_WORDS", words)
    df = spark.range(1_200).selectExpr("nullif(string(id % 1000), '0') AS key")
    duplicate_keys = df.groupBy("key").count().filter("count > 1").select("key")
    deduplicated_df = keyed.apply_to_keys(
        df, "key", duplicate_keys, lambda subset: subset.distinct()
    )
    assert_rows(deduplicated_df, [(str(n) if n else None,) for n in range(1_000)])


def test_compaction_does_not_shuffle_unique_events(spark, tmp_path):
    rng = random.Random(0)
    history = [
        make_task_row(f"u{n}", str(n), rng.randbytes(1_000).hex()) for n in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        completed_tasks_history=history + history[:2],
        task_details=[task("1", "Call")],
    )
    with settings(spark, NO_BROADCASTS), shuffled_bytes(spark) as bytes_written:
        assert tasks.compact_history(spark, data_dir).count() == 300
    assert bytes_written[0] < 100_000
