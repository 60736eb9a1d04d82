"""Document sharding with jump consistent hashing.

A key's shard depends only on the key and the shard count, so no lookup table is needed (Lamping
and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014). When shards are appended,
each row either stays or moves to a new shard, and only the new shards' proportional share moves.

Within a shard, rows are ordered by a second hash of the key, which randomizes them for training. A
shard is far too large for one task, so rows are numbered in *blocks*, which are ranges of that hash.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from vaultloom.llm.running import unique_column_name

_MULTIPLIER = np.uint64(2862933555777941757)
_MAX_SHARDS = 2**31 - 1
_ROWS_PER_BLOCK = 16_384


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key.

    Each key seeds a sequence of about ``ln(num_shards)`` jumps to increasing shard ids, and is
    assigned the last one below ``num_shards``.
    """
    shard_ids = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _MULTIPLIER + 1
        target = (shard_ids[active] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = target < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = target[in_range]
    return shard_ids


def shard_id(key: str, num_shards: int) -> Column:
    """Compute the zero-based shard id from the ``key`` column.

    The jump hash input is the XXH64 (seed 42) of the value cast to a string, so 7 and ``"7"`` share
    a shard and other programs can reproduce the assignment. All nulls map to the same shard.
    """
    if not 1 <= num_shards <= _MAX_SHARDS:
        raise ValueError(
            f"There must be from 1 to {_MAX_SHARDS} shards, not {num_shards}"
        )

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return arrow_udf(compute_shard_ids, "int")(xxhash64(col(key).cast("string")))


def _block_bits(docs: DataFrame, num_shards: int) -> int:
    """Return the number of leading sort hash bits needed to limit block size and use all tasks."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(docs.count() // _ROWS_PER_BLOCK, 2 * num_partitions) // num_shards
    ).bit_length()


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    ``seed`` controls slot order but not shard assignment. Neither depends on input order or
    partitioning. Rows with the same key, including null, share a shard and are spread across its
    slots by text; rows with the same key and text get consecutive slots. Text may be null or of any
    length. Empty input returns no rows. The input is scanned more than once, and its rows are
    shuffled once.
    """
    sort_col, block_col, offset_col = (
        unique_column_name(docs, name) for name in ("ticket", "block", "first_slot")
    )
    sort_hash = shiftrightunsigned(
        xxhash64(lit(seed), col(key).cast("string"), "text"), 1
    )
    sharded = docs.withColumns(
        {"shard": shard_id(key, num_shards), sort_col: sort_hash}
    ).withColumn(block_col, shiftright(sort_col, 63 - _block_bits(docs, num_shards)))
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    block_counts = sharded.groupBy("shard", block_col).count()
    offsets = block_counts.select(
        "shard", block_col, (running_total - col("count")).alias(offset_col)
    )
    block_window = Window.partitionBy("shard", block_col).orderBy(sort_col, key, "text")
    return (
        sharded.join(offsets, ["shard", block_col])
        .withColumn("slot", col(offset_col) + row_number().over(block_window) - 1)
        .drop(sort_col, block_col, offset_col)
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory and read it back.

    Each non-empty shard is a ``shard=N`` partition of Parquet files, each sorted by slot.
    """
    sharded = assign_shards(docs, num_shards, key, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def with_target_shard(
    sharded: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add ``grown_shard``, each row's target shard after resharding to ``num_shards``."""
    return sharded.withColumn("grown_shard", shard_id(key, num_shards))


def rows_to_move(sharded: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are appended."""
    return with_target_shard(sharded, num_shards, key).filter("grown_shard != shard")


def append_shards(
    sharded: DataFrame, folder: str, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Expand a written dataset to ``num_shards`` shards and return a DataFrame of all its rows.

    Only reassigned rows are shuffled and written, as additional shards in a new ``folder``. With
    the same ``key`` and ``seed``, these match the shards :func:`write_shards` would produce from the
    full dataset. Existing files are not modified: reassigned rows are filtered out on read, and the
    rest keep their slots, leaving gaps. The result can be expanded again. If no rows move, as with
    empty input, no shards are written. Raises ``ValueError`` if ``num_shards`` would drop a
    non-empty shard.
    """
    if not sharded.filter(col("shard") >= num_shards).isEmpty():
        raise ValueError(
            f"Shards can only be appended, and there are more than {num_shards} already"
        )
    shard_unchanged = shard_id(key, num_shards) == col("shard")
    return sharded.filter(shard_unchanged).unionByName(
        write_shards(sharded.filter(~shard_unchanged), folder, num_shards, key, seed)
    )
