"""Tests for looking up the task records of new completions."""

import random

from tests.support import (
    NOW,
    event,
    create_df,
    settings,
    shuffled_bytes,
    task,
    write_tables,
)
from vaultloom.plans import tasks
from vaultloom.plans.running import Run
from vaultloom.schemas import COMPLETIONS, HISTORY


def test_task_records_without_new_completions_are_not_shuffled(spark, tmp_path):
    rng = random.Random(0)
    records = [task(str(n), rng.randbytes(1_000).hex()) for n in range(300)]
    run = Run.open(spark, write_tables(tmp_path, task_details=records), NOW)
    events_df = create_df(spark, COMPLETIONS, [event("u", "7")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_size:
            (history_row,) = tasks.build_history_rows(run, events_df, []).collect()
            (condensed_row,) = tasks.get_condensed_rows(
                run, run.read(HISTORY), events_df
            ).collect()
    assert history_row.content == condensed_row.content == records[7]["content"]
    assert shuffle_size[0] < 100_000
