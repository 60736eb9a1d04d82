"""Co-citation analysis: find notes that are linked from the same source notes.

Counting co-citations with a self-join is quadratic in a note's link count, which is expensive for
a *hub* (a note with a high out-degree). This module computes exact counts without that cost. Names
linked from the same hubs have the same top co-cited names within those hubs, so these are computed
once per hub combination instead of once per name. If too few names share a combination to make
that cheaper, its links fall back to the self-join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed, repartition_across_cores, top_per_key
from vaultloom.operators.links import without_index
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

# A note with more links than this is a hub. This bounds the self-join fan-out of non-hub links.
HUB_LINKS = 64
HUBS_PER_NAME = 16


def _build_mentions(notes: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per ``source`` and linked note name.

    A source is a distinct set of links. ``copies`` is the number of notes with exactly that set,
    and ``size`` is the number of links in it.
    """
    link_set = sort_array(array_distinct("links")).alias("links")
    sources = materialize(
        without_index(notes, rules)
        .select(link_set)
        .groupBy("links")
        .agg(F.count("*").alias("copies"))
        .withColumns({"source": monotonically_increasing_id(), "size": size("links")})
    )
    mentions = unnest(
        sources.filter("size > 1"), "links", "fname", "source", "copies", "size"
    )
    return materialize(
        join_skewed(mentions, notes.select("fname").distinct(), "fname", "left_semi")
    )


def _join_related_names(rows: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join each row to every name its ``source`` links to, exposed as ``related``."""
    related_names = mentions.selectExpr(
        "source", "fname AS related", "copies AS shared_sources"
    )
    return join_skewed(repartition_across_cores(rows), related_names, "source").drop(
        "source"
    )


def _total(pairs: DataFrame) -> DataFrame:
    group_keys = [column for column in pairs.columns if column != "shared_sources"]
    return pairs.groupBy(group_keys).agg(
        F.sum("shared_sources").alias("shared_sources")
    )


def _add_hub_counts(pairs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Increase each pair's count by the copies of its ``hubs`` that link to ``related``."""
    probes = pairs.select("*", posexplode_outer("hubs").alias("slot", "source"))
    hub_targets = mentions.selectExpr("source", "fname AS related", "copies")
    return _total(
        join_skewed(probes, hub_targets, ["source", "related"], "left")
        .withColumn(
            "shared_sources", expr("if(slot > 0, 0, shared_sources) + nvl(copies, 0)")
        )
        .select(pairs.columns)
    )


def _best(pairs: DataFrame, key: str, count: int) -> DataFrame:
    return top_per_key(pairs, [key], [desc("shared_sources"), "related"], count)


def _select_top_hubs(
    mentions: DataFrame, hub_mentions: DataFrame, count: int, hubs_per_name: int
) -> DataFrame:
    """Select the lowest-cost prefix of each name's hubs, ordered by descending size.

    Each row has a hub as ``source`` and the prefix ending at that hub as ``hubs``. A prefix costs
    one join probe per hub for each name in its last hub (amortised over all names that share the
    prefix) and for each name co-cited through other sources. The prefix with the lowest estimated
    row count is chosen. A name is omitted if no prefix is cheaper than the plain self-join.
    """
    largest_hubs = top_per_key(
        hub_mentions, ["fname"], [desc("size"), "source"], hubs_per_name
    )
    name_window = Window.partitionBy("fname")
    cumulative_window = name_window.orderBy("position")
    hub_prefixes = largest_hubs.withColumn(
        "hubs", collect_list("source").over(cumulative_window)
    )
    prefix_counts = hub_prefixes.groupBy("hubs").agg(F.count("*").alias("sharers"))
    self_join_costs = mentions.groupBy("fname").agg(F.sum("size").alias("plain_rows"))

    probe_count = col("position") + 1
    candidate_count = col("plain_rows") - F.sum(col("size") - count - 1).over(
        cumulative_window
    )
    estimated_rows = probe_count * candidate_count + F.sum(
        probe_count * col("size") / col("sharers")
    ).over(cumulative_window)
    return (
        join_skewed(hub_prefixes, prefix_counts, "hubs")
        .join(self_join_costs, "fname")
        .withColumn("rows", estimated_rows)
        .withColumn("cheapest", F.min(struct("rows", "position")).over(name_window))
        .filter("cheapest.rows < plain_rows AND position <= cheapest.position")
        .select(
            "fname", "hubs", "source", expr("position = cheapest.position AS is_last")
        )
    )


def _count_pairs_with_hubs(
    mentions: DataFrame, hub_mentions: DataFrame, top_hubs: DataFrame, count: int
) -> DataFrame:
    """Compute exact counts for a candidate set that includes every name's top pairs.

    If a top pair is co-cited only by the name's selected hubs, the related name also ranks among
    the top names of the last hub they share, scored over the prefix ending at that hub. This
    ranking is computed once for all names with that prefix. All other sources use the self-join.
    """
    zero_count = {"shared_sources": lit(0)}
    hub_prefixes = top_hubs.select("hubs", "source").distinct()
    candidates = _join_related_names(hub_prefixes, hub_mentions).withColumns(zero_count)
    # Keep one extra candidate, because the ranking may include the name itself.
    top_candidates = _best(_add_hub_counts(candidates, hub_mentions), "hubs", count + 1)
    hub_pairs = join_skewed(top_hubs, top_candidates, "hubs").select("fname", "related")
    remaining_mentions = mentions.select("fname", "source").join(
        top_hubs, ["fname", "source"], "left_anti"
    )
    pairs = _total(
        _join_related_names(remaining_mentions, mentions).unionByName(
            hub_pairs.withColumns(zero_count)
        )
    )
    hubs_by_name = top_hubs.filter("is_last").select("fname", "hubs")
    return _add_hub_counts(
        join_skewed(pairs, hubs_by_name, "fname", "left"), hub_mentions
    )


def related_notes(
    notes: DataFrame,
    count: int = 5,
    rules: Rules = DEFAULT_RULES,
    hub_links: int = HUB_LINKS,
    hubs_per_name: int = HUBS_PER_NAME,
) -> DataFrame:
    """Return the top ``count`` other names most often co-cited with each note name.

    ``hub_links`` and ``hubs_per_name`` only tune performance and never affect the result.
    """
    mentions = _build_mentions(notes, rules)
    hub_mentions = mentions.filter(col("size") > hub_links)
    top_hubs = materialize(
        _select_top_hubs(mentions, hub_mentions, count, hubs_per_name)
    )
    if top_hubs.isEmpty():
        pairs = _total(
            _join_related_names(mentions.select("fname", "source"), mentions)
        )
    else:
        pairs = _count_pairs_with_hubs(mentions, hub_mentions, top_hubs, count)
    top_pairs = _best(pairs.filter("fname != related"), "fname", count)
    return top_pairs.select("fname", "position", "related", "shared_sources")
