"""Joins and per-key ranking that handle data skew, where one key holds a large share of rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from vaultloom.functions import ColumnLike
from vaultloom.sources.scratch import is_small_scan

# A key is hot if it reaches both this share of all rows and this row count.
HOT_SHARE = 0.01
HOT_ROWS = 50_000

# Maximum number of keys pushed down to a scan as an IN filter.
MAX_PUSHED_KEYS = 1_000

_SAMPLE_FRACTION = 0.01
_JOIN_SALTS = 128
_RANKING_SALTS = 4096
_SIEVE_WORDS = 1 << 19


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split the hot keys of ``rows``.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A lookup that was just aggregated by the join key breaks
    the first condition, and grouping the result by that key breaks the second. Joining on the key
    and its hash matches the same rows but forces dedicated shuffles for the join. A lookup that
    Spark measures to be small is still broadcast. Key types must match on both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def find_hot_keys(scan: DataFrame, key: ColumnLike) -> list:
    """Return up to 100 hot values of ``key``, estimated from a sample of a table scan."""
    sampled = scan.sample(_SAMPLE_FRACTION, seed=0).select(key).toDF("key").dropna()
    # The rollup adds the total sample size as the count of the null key.
    key_counts = sampled.rollup("key").count().orderBy(desc("count"))
    top_counts = dict(key_counts.head(round(1 / HOT_SHARE) + 1))
    threshold = max(HOT_SHARE * top_counts.pop(None, 0), HOT_ROWS * _SAMPLE_FRACTION)
    return [value for value, count in top_counts.items() if count >= threshold]


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    *,
    hot: Sequence,
    spread_by: list[str],
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the known ``hot`` keys.

    AQE detects skew by size in bytes, and the near-identical rows of a recurring task compress so
    well that millions of them do not look skewed. Only the lookup rows of hot keys are replicated.
    ``hot`` holds values of the first join column and does not affect the result.
    """
    if not hot:
        return join_skewed(rows, lookup, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    num_salts = when(col(keys[0]).isin(*hot), _JOIN_SALTS).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), num_salts) + 1)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(1), num_salts)))
    return join_skewed(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a stored table by the keys of a materialized batch, using predicate pushdown.

    A small batch pushes down an IN filter, so Bloom filters and bucket pruning skip most of the
    table regardless of key distribution. A larger batch pushes down its min/max key range.
    """
    keys = batch.select(key)
    min_key, max_key, num_rows = keys.agg(F.min(key), F.max(key), F.count("*")).first()
    if num_rows > MAX_PUSHED_KEYS:
        return stored.filter(col(key).between(min_key, max_key))
    return stored.filter(
        col(key).isin({value for (value,) in keys.collect()} if num_rows else [])
    )


def semi_join_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in a materialized batch.

    An anti join against a full table would shuffle it. This reduces the table first, and Spark
    broadcasts the batch keys if their files are small.
    """
    return prefilter_by_batch_keys(stored, batch, key).join(
        batch.select(key), key, "left_semi"
    )


def flag_possible_keys(
    rows: DataFrame, key: ColumnLike, keys: DataFrame, flag: str
) -> DataFrame:
    """Add column ``flag``, true if the key may be in the single-column ``keys``.

    Key hashes are broadcast as a bitmap of bounded size, so ``rows`` is not shuffled. The false
    positive rate is about 3% per million keys, and there are no false negatives.
    """

    def get_word_and_mask(value: ColumnLike) -> tuple[Column, Column]:
        bit_index = pmod(xxhash64(value), lit(64 * _SIEVE_WORDS))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return shiftright(bit_index, 6), mask

    word_index, mask = get_word_and_mask(*keys.columns)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word_index, mask = get_word_and_mask(key)
    return (
        rows.join(broadcast(bitmap), word_index == col("_word"), "left")
        .withColumn(flag, coalesce("_bits", lit(0)).bitwiseAND(mask) != 0)
        .drop("_word", "_bits")
    )


def filter_possible_keys(
    rows: DataFrame, key: ColumnLike, keys: DataFrame
) -> DataFrame:
    """Keep rows whose key is in ``keys``, plus a few false positives, to reduce a join shuffle."""
    return (
        flag_possible_keys(rows, key, keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


def apply_to_keys(
    scan: DataFrame,
    key: ColumnLike,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform``, which must only change rows whose key is in ``keys``.

    Nearly all other rows bypass the transform and its shuffles. The table is scanned twice.
    """
    flagged = flag_possible_keys(scan, key, keys, "_possible")
    unmatched = flagged.filter("NOT _possible").drop("_possible")
    return unmatched.unionByName(
        transform(flagged.filter("_possible").drop("_possible"))
    )


def keep_first_per_key(
    df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    count: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each input
    partition sends at most ``count`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def flag_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], eligible: Column, flag: str
) -> DataFrame:
    """Keep all rows and add column ``flag``, true for the first eligible row of each key.

    Rows are first ranked within salted buckets. The top rows of those buckets are then ranked per
    key, while the other rows stay partitioned by salt, so no task processes an entire hot key.
    """

    def is_first_candidate(is_candidate: Column, salt: Column) -> Column:
        window = Window.partitionBy(key, salt).orderBy(is_candidate.desc(), *order_by)
        return is_candidate & (F.row_number().over(window) == 1)

    salt_bucket = pmod(xxhash64(*order_by), lit(_RANKING_SALTS))
    return df.withColumn(flag, is_first_candidate(eligible, salt_bucket)).withColumn(
        flag, is_first_candidate(col(flag), when(~col(flag), salt_bucket))
    )


def repartition_across_cores(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_if_small(scan: DataFrame) -> DataFrame:
    """Repartition a plain table scan only if it is too small to use all cores.

    A large table is already read in parallel, so a shuffle would only add overhead.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_across_cores(scan)
        if len(scan.inputFiles()) < cores and is_small_scan(scan)
        else scan
    )
