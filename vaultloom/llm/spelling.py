"""Group rare spelling variants in a corpus under their more frequent canonical forms.

Two words are *neighbors* if their edit distance is 1: one code point inserted, deleted or replaced.
Neighbors are found with a frequency-vector trie. Each word traverses the upper levels map-side and
is shuffled to every node it reaches. The task holding that node's words then completes the search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    split,
    translate,
    when,
    xxhash64,
)

from vaultloom.llm.frequency_trie import (
    NOTHING,
    LetterGroups,
    SearchFrontier,
    WordBatch,
    Trie,
    descend,
)
from vaultloom.llm.running import (
    Batches,
    Materializer,
    map_batches,
    map_groups,
    sanitized_text,
    workspace,
)
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed, repartition_across_cores
from vaultloom.sources.scratch import materialize

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

_WORDS_PER_NODE = 32_768


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Return each ``word`` that meets the length and count thresholds, with its total count ``n``.

    A word is a maximal run of the character class ``letter_pattern``, with A to Z lowercased. Null
    and empty texts have no words, long texts are not truncated, and duplicate rows are all counted.
    """
    matches = regexp_extract_all(
        sanitized_text(), lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    raw_counts = unnest(docs, matches, "word").groupBy("word").count()
    by_lowercase = raw_counts.groupBy(ascii_lower(col("word")).alias("word"))
    return by_lowercase.agg(F.sum("count").alias("n")).filter(col("n") >= min_count)


def _walk_upper_levels(groups: LetterGroups, depth: int, batches: Batches) -> Batches:
    for batch in batches:
        root_frontier = SearchFrontier(
            np.arange(len(batch)), np.zeros(len(batch), np.uint64), NOTHING
        )
        for word_indices, nodes, spent in descend(
            WordBatch(batch["word"], groups), root_frontier, range(depth)
        ):
            visits = batch.take(word_indices).append_column(
                "node", pa.array(nodes.view(np.int64))
            )
            yield visits.append_column(
                "spent", pa.array(np.full(len(word_indices), spent, np.int8))
            )


def _search_lower_levels(groups: LetterGroups, depth: int, batches: Batches) -> Batches:
    """Find neighbors under each node, indexing the words that reached it with no edit budget spent."""
    for batch in batches:
        word_batch = WordBatch(batch["word"], groups)
        spent = batch["spent"].to_numpy()
        nodes = batch["node"].to_numpy().view(np.uint64)
        member_indices = np.flatnonzero(spent == NOTHING)
        trie = Trie(
            word_batch, member_indices, nodes[member_indices], range(depth, groups.size)
        )
        word_counts = batch.select(["word", "n"]).to_struct_array()
        for cost in np.unique(spent).tolist():
            query_indices = np.flatnonzero(spent == cost)
            for words, neighbors in trie.search(
                SearchFrontier(query_indices, nodes[query_indices], cost)
            ):
                yield pa.record_batch(
                    {
                        "one": word_counts.take(words),
                        "other": word_counts.take(neighbors),
                    }
                )


def _split_skewed_nodes(visits: DataFrame, keep: Materializer) -> DataFrame:
    """Split oversized nodes into hash buckets and route each visit to at most four of them.

    Neighbors share their first or second half, so both land in the bucket for that half.
    """
    node_sizes = visits.filter(col("spent") == NOTHING).groupBy("node").count()
    num_slices = ceil(col("count") / _WORDS_PER_NODE).alias("slices")
    skewed_nodes = keep(node_sizes.select("node", num_slices).filter("slices > 1"))
    halves = [
        half
        for length in ("length(word)", "(length(word) - 1)")
        for half in (
            f"left(word, {length} div 2)",
            f"right(word, ({length} + 1) div 2)",
        )
    ]
    word_buckets = array(
        *(expr(f"pmod(xxhash64({half}), 4 * slices)") for half in halves)
    )
    target_buckets = when(isnotnull("slices"), array_distinct(word_buckets))
    return (
        join_skewed(visits, skewed_nodes, "node", "left")
        .withColumn("slice", explode_outer(target_buckets))
        .select(xxhash64("node", "slice").alias("node"), "spent", "word", "n")
    )


def _near_pairs(words: DataFrame, letter_groups: int, keep: Materializer) -> DataFrame:
    """Return distinct neighbor pairs as the (word, count) structs ``one`` and ``other``."""
    letters = words.select(explode(split("word", "")).alias("letter")).groupBy("letter")
    groups = LetterGroups.balanced(dict(letters.count().collect()), letter_groups)
    # Each level roughly halves the size of the largest node.
    depth = min((words.count() // _WORDS_PER_NODE).bit_length(), letter_groups)
    visits = map_batches(
        words,
        partial(_walk_upper_levels, groups, depth),
        "word string, n long, node long, spent byte",
    )
    pairs = map_groups(
        _split_skewed_nodes(visits, keep),
        ["node"],
        partial(_search_lower_levels, groups, depth),
        "one struct<word: string, n: long>, other struct<word: string, n: long>",
    )
    return pairs.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_ratio: float
) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, one.word, other, other.word, one) AS (word, near)"
    )
    neighbor_stats = symmetric_pairs.groupBy("word").agg(
        expr("count(*) AS n_near"), expr("min_by(near, (-near.n, near.word)) AS best")
    )
    form = when(col("best.n") >= col("n") * min_ratio, col("best"))
    return words.join(neighbor_stats, "word", "left").select(
        "word",
        form["word"].alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        form["n"].alias("form_n"),
    )


def _resolve_roots(word_forms: DataFrame, keep: Materializer) -> DataFrame:
    """Resolve the ``root`` of each word that has a canonical form, using pointer doubling."""
    roots = word_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not roots.filter("moved").isEmpty():
        next_hops = roots.selectExpr("word AS root", "root AS further")
        updated_roots = join_skewed(
            roots.filter("moved"), next_hops, "root", "left"
        ).selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        )
        roots = keep(updated_roots.union(roots.filter("NOT moved")))
    return roots.drop("moved")


def group_variants(
    counts: DataFrame, min_ratio: float = 2, letter_groups: int = 12
) -> DataFrame:
    """Group spelling variants in a table of ``word`` and ``n``, as returned by :func:`count_words`.

    Returns one row per word: ``word``; ``form``, its most frequent neighbor if that occurs at least
    ``min_ratio`` times as often, else null; ``root``, the end of its chain of forms, or the word
    itself if it has no form; ``n``; ``n_near``, its number of neighbors; and ``form_n``, the form's
    count. Ties between equally frequent neighbors go to the first in code-point order.

    Counts of duplicate words are summed. Rows with a null or empty word, or a null or non-positive
    count, are dropped. Word length is unlimited. Empty input returns no rows, and extra columns
    are ignored. ``letter_groups`` sets the trie depth and does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    valid_counts = counts.filter("word != '' AND n > 0").select(
        "word", col("n").cast("long")
    )
    with workspace(counts.sparkSession) as materializer:
        words = materializer(
            repartition_across_cores(valid_counts, "word")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        word_forms = materializer(
            _with_canonical_forms(
                words, _near_pairs(words, letter_groups, materializer), min_ratio
            )
        )
        return materialize(
            word_forms.join(
                _resolve_roots(word_forms, materializer), "word", "left"
            ).selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
        )


def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Count words with :func:`count_words` and group them with :func:`group_variants`."""
    return group_variants(count_words(docs, min_length, min_count))
