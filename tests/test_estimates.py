"""Tests that sketch-based reports stay within their error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.support import collect_by_key, sql, collect_tuples
from vaultloom.queries import activity, activity_sql, notes, notes_sql
from vaultloom.reports.vault import approx_top_link_targets


@pytest.fixture(params=["messy_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_active_task_counts(spark, data):
    exact = collect_by_key(sql(data, activity_sql.EXACT_ACTIVE_TASK_COUNTS))
    estimates = collect_by_key(activity.approx_active_task_counts(spark, data))
    assert estimates == {
        day: pytest.approx(counts, rel=0.03, abs=1) for day, counts in exact.items()
    }


def test_idle_quantiles(spark, data):
    idle_days = defaultdict(list)
    for path, days in collect_tuples(sql(data, notes_sql.NOTE_IDLE_DAYS)):
        idle_days["".join(path.rpartition("/")[0].split("/")[2:3])].append(days)
    estimates = collect_by_key(notes.approx_idle_quantiles(spark, data))
    assert estimates.keys() == idle_days.keys()
    for folder, (count, *quantiles) in estimates.items():
        assert count == len(idle_days[folder])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in idle_days[folder]
            assert (
                sum(days < value for days in idle_days[folder]) / count
                <= probability + 0.01
            )
            assert (
                sum(days <= value for days in idle_days[folder]) / count
                >= probability - 0.01
            )


def test_finds_top_targets_when_cardinality_exceeds_sketch_capacity(spark):
    links_expr = "array('a' || id, 'tier ' || int(log2(id + 1)), if(id % 100 = 0, '', 'b' || id))"
    links_df = spark.range(100_000, numPartitions=5).select(
        expr(links_expr).alias("links")
    )
    exact = Counter(
        target for (targets,) in collect_tuples(links_df) for target in targets
    )
    estimates = collect_by_key(approx_top_link_targets(links_df))
    assert {target for target, n in exact.items() if n >= 600} <= estimates.keys()
    assert all(
        exact[t] >= 300 and abs(exact[t] - n) <= 300 for t, n in estimates.items()
    )
