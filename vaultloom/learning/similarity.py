"""Near-duplicate title detection by trigram similarity, without an all-pairs comparison.

MinHash LSH hashes similar texts into the same buckets. Titles generated from one template can skew
a bucket without being similar, so oversized buckets are split by prefix filtering on each text's
rarest trigrams, which adds no false negatives (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008). Within a bucket, a 64-bit parity bitmap per text prunes most candidate
pairs, again without false negatives, and the remaining pairs are verified exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vaultloom.functions.text import trigrams
from vaultloom.operators.corpus import explode_task_ids
from vaultloom.operators.frames import unnest, with_column_no_pushdown
from vaultloom.operators.keyed import join_skewed, repartition_across_cores
from vaultloom.operators.tasks import root_tasks
from vaultloom.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.7
BUCKET_SPLIT_THRESHOLD = 512
BAND_LENGTHS = range(4, 9)

# Probability of missing a pair exactly at the threshold; it is far lower for more similar pairs.
_FALSE_NEGATIVE_RATE = 0.01

# Expected number of texts sampled from a bucket at the split threshold when detecting skew.
_SAMPLED_PER_BUCKET = 16


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _sketch(text_col: str, hashes_per_band: int, threshold: float) -> Column:
    """Compute a text's MinHash ``buckets`` (one per band), trigram count and ``parity`` bitmap.

    Each trigram flips one parity bit, so the Hamming distance between two bitmaps is a lower bound
    on the number of trigrams in which the texts differ.
    """
    collision_prob = min(threshold**hashes_per_band, 1 - _FALSE_NEGATIVE_RATE)
    num_bands = math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-collision_prob))

    @arrow_udf("buckets array<bigint>, size int, parity bigint")
    def compute_sketch(gram_hashes: pa.Array) -> pa.Array:
        grams = gram_hashes.flatten().to_numpy().view(np.uint64)
        sizes = gram_hashes.value_lengths().to_numpy()
        starts = sizes.cumsum() - sizes
        band_keys = np.zeros((num_bands, len(sizes)), np.uint64)
        multipliers = (
            _mix_hash(np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64))
            | 1
        )
        for index, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(grams * multiplier, starts)
            band_keys[index % num_bands] = _mix_hash(
                band_keys[index % num_bands] + min_hashes
            )
        offsets = np.arange(len(sizes) + 1, dtype=np.int32) * num_bands
        buckets = pa.ListArray.from_arrays(offsets, band_keys.T.ravel().view(np.int64))
        parity = np.bitwise_xor.reduceat(np.uint64(1) << grams % 64, starts).view(
            np.int64
        )
        return pa.StructArray.from_arrays(
            [buckets, sizes, parity], ["buckets", "size", "parity"]
        )

    return compute_sketch(transform(trigrams(text_col), lambda gram: xxhash64(gram)))


def _prefix_filter_trigrams(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix of rarest trigrams; similar texts share at least one of them.

    At least one shared trigram is always marked ``indexed`` for the smaller of the two texts.
    """
    grams = unnest(texts, trigrams("text"), "gram", "id")
    frequencies = grams.groupBy("gram").agg(count("*").alias("frequency"))
    sorted_grams = (
        join_skewed(grams, frequencies, "gram")
        .groupBy("id")
        .agg(
            sort_array(collect_list(struct("frequency", "gram")))["gram"].alias("grams")
        )
    )

    def prefix_length(overlap_ratio: float) -> Column:
        size = F.size("grams")
        return (size - ceil(size * overlap_ratio - 1e-9) + 1).cast("int")

    return sorted_grams.select(
        "id",
        prefix_length(2 * threshold / (1 + threshold)).alias("indexed_grams"),
        posexplode(F.slice("grams", 1, prefix_length(threshold))).alias("rank", "gram"),
    ).selectExpr("id", "gram", "rank < indexed_grams AS indexed")


def _build_postings(
    texts: DataFrame, threshold: float, crowded_bucket: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per text and ``bucket``, splitting oversized buckets by prefix filtering."""
    sketches = materialize(
        repartition_across_cores(texts)
        .withColumn("sketch", _sketch("text", hashes_per_band, threshold))
        .select("id", "is_left", "is_right", "sketch.*")
    )
    postings = unnest(
        sketches, "buckets", "bucket", "id", "is_left", "is_right", "size", "parity"
    )
    fraction = min(1.0, _SAMPLED_PER_BUCKET / crowded_bucket)
    sample_counts = (
        unnest(sketches.sample(fraction, seed=0), "buckets", "bucket")
        .groupBy("bucket")
        .count()
    )
    hot_buckets = materialize(
        sample_counts.filter(col("count") > crowded_bucket * fraction)
    )
    if hot_buckets.isEmpty():
        return postings.withColumn("indexed", lit(True))
    regular_postings = join_skewed(
        postings, hot_buckets, "bucket", "left_anti"
    ).withColumn("indexed", lit(True))
    hot_postings = join_skewed(postings, hot_buckets, "bucket", "left_semi")
    prefix_grams = _prefix_filter_trigrams(
        materialize(texts.join(hot_postings, "id", "left_semi")), threshold
    )
    split_postings = hot_postings.join(prefix_grams, "id").withColumn(
        "bucket", xxhash64("bucket", "gram")
    )
    return regular_postings.unionByName(materialize(split_postings.drop("gram")))


def similar_texts(
    df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    crowded_bucket: int = BUCKET_SPLIT_THRESHOLD,
    hashes_per_band: int = BAND_LENGTHS.start,
) -> DataFrame:
    """Return pairs ``text_a < text_b`` whose trigram Jaccard ``similarity`` meets the threshold.

    ``df`` has the columns ``text``, ``is_left`` and ``is_right``; only pairs with one text from
    each side are returned. Identical texts are deduplicated before matching.

    ``hashes_per_band`` must be in ``BAND_LENGTHS``. Longer bands reduce random bucket collisions,
    which helps with many millions of texts. The number of bands is always chosen to give 99% recall
    for pairs exactly at the threshold.
    """
    if hashes_per_band not in BAND_LENGTHS:
        raise ValueError(f"hashes_per_band must be one of {list(BAND_LENGTHS)}")
    texts = materialize(
        df.filter(length("text") >= 3)
        .groupBy("text")
        .agg(bool_or("is_left").alias("is_left"), bool_or("is_right").alias("is_right"))
        .withColumn("id", monotonically_increasing_id())
    )
    postings = _build_postings(texts, threshold, crowded_bucket, hashes_per_band)
    indexed_postings = postings.filter("indexed").alias("a")
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9
    candidates = (
        postings.alias("b")
        .join(indexed_postings.hint("merge"), "bucket")
        .filter("a.size < b.size OR a.size = b.size AND a.id < b.id")
        .filter(
            f"bit_count(a.parity ^ b.parity) <= (a.size + b.size) * {max_diff_ratio}D"
        )
        .filter(f"a.size / b.size >= {threshold}D")
        .filter("a.is_left AND b.is_right OR a.is_right AND b.is_left")
        .selectExpr("a.id AS id_a", "b.id AS id_b", "a.size + b.size AS sizes")
    )
    pairs = repartition_across_cores(candidates, "id_a", "id_b").distinct()
    for side in ("a", "b"):
        lookup = texts.selectExpr(f"id AS id_{side}", f"text AS text_{side}")
        pairs = join_skewed(pairs, lookup, f"id_{side}")
    intersection_size = F.size(array_intersect(trigrams("text_a"), trigrams("text_b")))
    return (
        with_column_no_pushdown(pairs, "common", intersection_size)
        .selectExpr(
            "least(text_a, text_b) AS text_a",
            "greatest(text_a, text_b) AS text_b",
            "common / (sizes - common) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def similar_task_titles(tasks: DataFrame, **search_options) -> DataFrame:
    """Return pairs of near-duplicate, lowercased root task titles that would get separate notes.

    ``search_options`` are passed to :func:`similar_texts`.
    """
    titles = root_tasks(tasks).selectExpr(
        "lower(content) AS text", "true AS is_left", "true AS is_right"
    )
    return similar_texts(titles, **search_options).toDF(
        "title_a", "title_b", "similarity"
    )


def match_untracked_notes(
    notes: DataFrame, tasks: DataFrame, **search_options
) -> DataFrame:
    """Fuzzy-match notes without a task ID, by name, to root tasks that no note references.

    ``search_options`` are passed to :func:`similar_texts`.
    """
    notes = materialize(notes.select("path", "fname", "ids"))
    untracked_notes = notes.filter("size(ids) = 0").selectExpr(
        "path", "lower(fname) AS text"
    )
    unmatched_tasks = materialize(
        root_tasks(tasks)
        .join(explode_task_ids(notes).select("id").distinct(), "id", "left_anti")
        .selectExpr("id", "lower(content) AS text")
    )
    texts = untracked_notes.selectExpr(
        "text", "true AS is_left", "false AS is_right"
    ).unionByName(
        unmatched_tasks.selectExpr("text", "false AS is_left", "true AS is_right")
    )
    fuzzy_matches = similar_texts(texts, **search_options).selectExpr(
        "stack(2, text_a, text_b, text_b, text_a) AS (text, title)", "similarity"
    )
    note_names = untracked_notes.filter(length("text") >= 3).select("text").distinct()
    exact_matches = note_names.selectExpr("text", "text AS title", "1D AS similarity")
    note_matches = join_skewed(
        untracked_notes, fuzzy_matches.unionByName(exact_matches), "text"
    )
    task_titles = unmatched_tasks.withColumnRenamed("text", "title")
    return join_skewed(note_matches, task_titles, "title").select(
        "path", "id", "similarity"
    )
