"""Test the query plan properties required for large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_by_key,
    get_executed_plan,
    settings,
    collect_tuples,
)
from vaultloom.operators import keyed
from vaultloom.operators.links import link_degrees, orphan_notes
from vaultloom.operators.ordering import number_rows
from vaultloom.operators.tasks import flag_title_collisions
from vaultloom.queries import (
    activity,
    activity_sql,
    archive,
    links,
    notes,
    load_notes,
    reconcile,
    reconcile_sql,
    start,
    tasks,
    tasks_sql,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
ROW_COUNT = 240_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 on a third of its rows, with Spark set to treat it as large."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=8).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 3000) AS key"
        )


def max_partition_rows(df):
    return max(
        row_count
        for _, row_count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


def test_skew_join_splits_hot_key_between_two_aggregations(skewed):
    def join_and_aggregate(join_fn):
        counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
        return (
            join_fn(skewed, counts_df, "key", "left")
            .groupBy("key")
            .agg(expr("max(size + id)"))
        )

    baseline_df = join_and_aggregate(type(skewed).join)
    skew_join_df = join_and_aggregate(keyed.join_skewed)
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert collect_by_key(skew_join_df) == collect_by_key(baseline_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed, how):
    assert keyed.find_hot_keys(skewed, "key") == [0]
    lookup_df = spark.range(int(how == "left_anti"), 3000, 2).selectExpr(
        "id AS key", "-id AS value"
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        salted_df = keyed.join_salted(
            skewed, lookup_df, "key", how, hot=[0, 7], spread_by=["id"]
        )
        assert max_partition_rows(salted_df) < ROW_COUNT / 10
        assert_rows(salted_df, collect_tuples(skewed.join(lookup_df, "key", how)))


SALTED_QUERIES = {
    tasks.task_snapshot: tasks_sql.TASK_SNAPSHOT,
    activity.feed_audit: activity_sql.FEED_AUDIT,
    reconcile.tasks_without_notes: reconcile_sql.TASKS_WITHOUT_NOTES,
    tasks.flag_title_collisions: tasks_sql.FLAGGED_TASKS,
    reconcile.task_children: reconcile_sql.TASK_CHILDREN,
}


@pytest.mark.parametrize("query", SALTED_QUERIES)
def test_salted_queries_match_reference_sql(spark, small_data, query, monkeypatch):
    monkeypatch.setattr(keyed, "HOT_ROWS", 1)
    assert start(spark, small_data).hot_tasks
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, small_data), small_data, SALTED_QUERIES[query])


def test_keep_first_per_key_applies_group_limit_before_shuffle(skewed):
    deduplicated_df = keyed.keep_first_per_key(skewed, ["key"], [desc("id")])
    assert re.search(r"WindowGroupLimit .* Partial", get_executed_plan(deduplicated_df))
    assert collect_by_key(deduplicated_df.select("key", "id"))[0] == ROW_COUNT - 3


def test_flag_first_per_key_avoids_partition_skew(skewed):
    flagged_df = keyed.flag_first_per_key(
        skewed, "key", ["id"], col("id") > 5000, "first"
    )
    expected_df = skewed.filter("id > 5000").groupBy("key").agg(F.min("id"))
    assert collect_by_key(
        flagged_df.filter("first").select("key", "id")
    ) == collect_by_key(expected_df)
    assert max_partition_rows(flagged_df.filter("NOT first")) < ROW_COUNT / 10


def test_rows_are_numbered_across_range_partitions(skewed):
    numbered_df = number_rows(skewed, [desc("key"), "id"])
    assert len(numbered_df.inputFiles()) > 8
    sorted_rows = sorted(collect_tuples(skewed), key=lambda row: (-row[1], row[0]))
    assert sorted(collect_tuples(numbered_df)) == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize(
    "query", [notes.extract_links, notes.extract_tags, notes.notes_snapshot]
)
def test_note_parsing_uses_no_shuffle_or_python_udf(spark, small_data, query):
    assert not re.search("Exchange|Python", get_executed_plan(query(spark, small_data)))


@pytest.mark.parametrize("operator", [orphan_notes, link_degrees])
def test_links_are_extracted_once_per_scan(spark, small_data, operator):
    notes_df = load_notes(start(spark, small_data)).select("path", "fname", "links")
    plan = re.sub("FileScan.*", "FileScan", get_executed_plan(operator(notes_df)))
    assert plan.count("regexp_extract_all(coalesce(text") == plan.count("FileScan")


@pytest.mark.parametrize("query", [archive.archive_candidates, links.link_degrees])
def test_note_text_is_not_scanned_twice(spark, small_data, query):
    assert "text#" not in get_executed_plan(query(spark, small_data))


@pytest.mark.parametrize("operator", [flag_title_collisions])
def test_salting_distributes_recurring_task_rows_across_partitions(
    spark, skewed, operator
):
    tasks_df = skewed.selectExpr(
        "string(id) AS uid",
        "string(if(key = 0, 0, id)) AS id",
        "if(id % 10 = 1, string(id - 1), NULL) AS parent_id",
        "string(key) AS content",
        "TIMESTAMP_NTZ '2024-01-01' AS created_at",
    )
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        # Reference every column in the filter so the optimizer cannot eliminate the join.
        unsalted_df, salted_df = (
            operator(tasks_df, hot_keys).filter("xxhash64(*) != 0")
            for hot_keys in ([], ["0"])
        )
        assert max_partition_rows(unsalted_df) > ROW_COUNT / 4
        assert max_partition_rows(salted_df) < ROW_COUNT / 10


def test_archive_audit_prunes_text_column(spark, small_data):
    assert "text#" not in get_executed_plan(archive.archive_audit(spark, small_data))


def test_cursor_filter_is_pushed_down_to_feed_scan(spark, small_data):
    plan = get_executed_plan(tasks.completions_since(spark, small_data))
    assert "GreaterThanOrEqual(completed_at,20" in plan
