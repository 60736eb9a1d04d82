"""Exact prefix filtering for sets that could still match a set in another group.

Shingles shared by multiple groups are ordered globally by ascending frequency. The overlap of two
sets is bounded by the number of shingles either has left from their first common shingle onward
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
gives each set a size bound per shingle, ``room``: the maximum size of a matching set if that is
their first common shingle. The set's *prefix* ends where no match can satisfy the bound.

For pages built from the same template, the first common shingle is in the template, after their
page-specific shingles. The size bound prunes them without generating any candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, row_number

from vaultloom.llm.running import Materializer
from vaultloom.operators.keyed import join_skewed, top_per_key


def _explode_shingles(sets: DataFrame) -> DataFrame:
    size = F.size("shingles").cast("long").alias("size")
    return sets.select("*", size).selectExpr(
        "vertex", "label", "size", "explode(shingles) AS shingle"
    )


def _shared_shingles(postings: DataFrame) -> DataFrame:
    """Return each ``shingle`` shared by multiple groups and the count of ``sets`` containing it."""
    aggregates = expr("count(*) AS sets"), expr("min(label) != max(label) AS mixed")
    return postings.groupBy("shingle").agg(*aggregates).filter("mixed").drop("mixed")


def filter_candidate_sets(
    sets: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return the sets ``(vertex, label, shingles)`` with a non-empty prefix. Requires no sort."""
    postings = sets.select("vertex", "label", explode("shingles").alias("shingle"))
    shared = materialize(_shared_shingles(postings).select("shingle"))
    counts = postings.join(shared, "shingle", "left_semi").groupBy("vertex").count()
    meets_threshold = 100 * col("count") >= min_percent * F.size("shingles").cast(
        "long"
    )
    return sets.join(counts, "vertex").filter(meets_threshold).drop("count")


def build_prefix_entries(
    sets: DataFrame, min_percent: int, materialize: Materializer
) -> DataFrame:
    """Return ``vertex``, ``label``, ``size`` and ``room`` per ``shingle`` in each set's prefix."""
    postings = _explode_shingles(sets)
    by_frequency_desc = Window.partitionBy("vertex").orderBy(desc("sets"), "shingle")
    return (
        join_skewed(postings, materialize(_shared_shingles(postings)), "shingle")
        .withColumn("rest", row_number().over(by_frequency_desc).cast("long"))
        .filter(f"100 * rest >= {min_percent} * size")
        .withColumn(
            "room", expr(f"{100 + min_percent} * rest div {min_percent} - size")
        )
        .drop("sets", "rest")
    )


def with_best_candidates(entries: DataFrame) -> DataFrame:
    """Keep prefix entries within another group's size bound and add their best candidate.

    The candidate, ``rival``, is the set from another group with the largest ``room``. Both sets in
    a cross-group match retain the entry for their first common shingle. Each shingle is reduced to
    its top two groups by ``room``, so the cost stays linear however many sets contain it.
    """
    group_stats = entries.groupBy("shingle", "label").agg(
        expr("max(struct(room, vertex, label)) AS best"), expr("min(size) AS smallest")
    )
    top_groups = (
        top_per_key(group_stats, ["shingle"], [desc("best")], 2)
        .groupBy("shingle")
        .agg(expr("max(best) AS leader"), expr("min(best) AS second"))
        .filter("leader != second")
        .join(
            group_stats.groupBy("shingle").agg(expr("min(smallest) AS smallest")),
            "shingle",
        )
    )
    return (
        join_skewed(entries, top_groups, "shingle")
        .withColumn("other", expr("if(label = leader.label, second, leader)"))
        .filter("size <= other.room AND smallest <= room")
        .selectExpr(
            "shingle", "vertex", "label", "size", "room", "other.vertex AS rival"
        )
    )
