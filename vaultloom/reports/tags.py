"""Tag usage and co-occurrence reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    equal_null,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed, repartition_across_cores
from vaultloom.sources.scratch import materialize

TAGS_PER_TILE = 256


def tag_usage(notes: DataFrame) -> DataFrame:
    """Return the note count, occurrence count and last-used time of each non-empty tag."""
    # Sorting a note's tags makes duplicates adjacent, so notes can be counted by first occurrence
    # without shuffling a row per note and tag.
    sorted_tags = notes.select(
        "mtime", sort_array(array_remove("tags", "")).alias("tags")
    )
    flagged_tags = transform(
        "tags",
        lambda tag, i: struct(
            tag.alias("tag"), (~equal_null(tag, get("tags", i - 1))).alias("is_first")
        ),
    )
    return (
        sorted_tags.select("mtime", inline(flagged_tags))
        .groupBy("tag")
        .agg(
            count_if("is_first").alias("notes"),
            count("*").alias("occurrences"),
            F.max("mtime").alias("last_used"),
        )
    )


def _count_tag_pairs(tag_sets: DataFrame, tile_size: int) -> DataFrame:
    """Count the notes for each pair of co-occurring tags.

    The report needs every such pair. Each tag set's pairs are split into square tiles and
    repartitioned across the cluster, so a note with very many tags does not skew a single task.
    """
    starts = sequence(lit(1), greatest(size("tags"), lit(1)), lit(tile_size))
    tag_blocks = tag_sets.filter(size("tags") > 1).select(
        "notes",
        transform(starts, lambda pos: F.slice("tags", pos, tile_size)).alias("blocks"),
    )
    tiles = tag_blocks.select(
        "*", posexplode("blocks").alias("row", "left")
    ).selectExpr(
        "notes", "left", "explode(slice(blocks, row + 1, size(blocks))) AS right"
    )
    return (
        repartition_across_cores(tiles)
        .selectExpr("notes", "explode(left) AS tag_a", "right")
        .selectExpr("notes", "tag_a", "explode(right) AS tag_b")
        .filter("tag_a < tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("notes").alias("notes"))
    )


def tag_pairs(notes: DataFrame, tile_size: int = TAGS_PER_TILE) -> DataFrame:
    """Return co-occurring tag pairs with their ``lift`` (observed over expected frequency).

    Pairs are generated once per distinct tag set, since notes from one template often share a set.
    """
    tag_set = sort_array(array_distinct(array_remove("tags", ""))).alias("tags")
    tag_sets = materialize(
        notes.select(tag_set).groupBy("tags").agg(count("*").alias("notes"))
    )
    tag_counts = (
        unnest(tag_sets, "tags", "tag", "notes").groupBy("tag").agg(F.sum("notes"))
    )
    total_notes = tag_sets.agg(F.sum("notes").cast("double")).scalar()
    pairs = _count_tag_pairs(tag_sets, tile_size)
    for side in ("a", "b"):
        pairs = join_skewed(
            pairs, tag_counts.toDF(f"tag_{side}", f"notes_{side}"), f"tag_{side}"
        )
    lift = total_notes * col("notes") / expr("double(notes_a) * notes_b")
    return pairs.select("tag_a", "tag_b", "notes", lift.alias("lift"))
