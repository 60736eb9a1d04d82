"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the sets by an independent MinHash signature, so similar sets share long prefixes.
Sets that share the first few values form a bucket, or *region*. A small region is a single leaf. An
oversized (``crowded``) region is split on longer prefixes until each node is small enough.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from vaultloom.llm import ragged
from vaultloom.llm.running import map_groups
from vaultloom.operators.keyed import join_skewed, top_per_key

# Number of signature values after the region prefix, each truncated to one byte.
_LEVELS = 7
_SHINGLES_PER_CHUNK = 512
# Nodes with more members have their subtrees hash-partitioned into slices of about this size.
_MAX_SLICE_MEMBERS = 2048
_LEAF, _LONGEST_PREFIX, _CENTRE = range(3)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters.

    Two sets of similarity ``s`` share no region with probability ``(1 - s**min_depth)**trees``.
    With the defaults that is 2e-8 at 0.85 and 3e-6 at 0.8.
    """

    trees: int = 24
    min_depth: int = 4
    leaf_size: int = 6
    seed: int = 0

    def signatures(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region key and the path below it for each shingle set in each tree."""
        depth = self.min_depth + _LEVELS
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(1 << 32, size=(depth * self.trees, 1), dtype=np.uint32) | 1
        )
        minhashes = np.full(
            (len(shingle_sets), len(multipliers)), (1 << 32) - 1, np.uint32
        )
        for signature, hashes in zip(minhashes, shingle_sets):
            for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
                chunk = (
                    hashes[start : start + _SHINGLES_PER_CHUNK].astype(np.uint32) | 1
                )
                np.minimum(signature, (multipliers * chunk).min(axis=1), out=signature)

        values = (
            ragged.mix64(minhashes.astype(np.uint64))
            .reshape(-1, depth, self.trees)
            .swapaxes(0, 1)
        )
        regions = np.arange(self.trees, dtype=np.uint64)
        paths = np.uint64(0)
        for value in values[: self.min_depth]:
            regions = ragged.mix64(regions + value)
        for value in values[self.min_depth :]:
            paths = paths << 8 | value & 0xFF
        return regions.view(np.int64), paths.view(np.int64)

    def members(self, signatures_df: DataFrame) -> DataFrame:
        """Explode ``(vertex, size, regions, paths)`` into one row per set and shared region.

        A set is ``crowded`` if any of its regions exceeds ``leaf_size``. Its ``weight`` is the sum
        of its region sizes, and is highest for the most central set in a near-duplicate cluster.
        """
        members_df = signatures_df.select(
            "vertex", "size", inline(arrays_zip("regions", "paths"))
        )
        members_df = members_df.toDF("vertex", "size", "region", "path")
        region_sizes_df = members_df.groupBy("region").agg(
            count("*").alias("population")
        )
        vertex_window = Window.partitionBy("vertex")
        return join_skewed(
            members_df, region_sizes_df.filter("population > 1"), "region"
        ).withColumns(
            {
                "weight": F.sum("population").over(vertex_window),
                "crowded": F.max("population").over(vertex_window) > self.leaf_size,
            }
        )

    def candidates(self, members_df: DataFrame, min_percent: int) -> DataFrame:
        """Return distinct ``(src, dst)`` pairs whose sizes allow a similarity of ``min_percent``.

        Every pair that shares a region is included, unless both sets are ``crowded``. Such a set
        is paired with its longest-common-prefix neighbour and with the centres of its regions.
        This connects most clusters cheaply; the caller must resolve any that remain disconnected.
        """
        pairs_df = map_groups(
            assign_slices(members_df, max(_MAX_SLICE_MEMBERS, self.leaf_size)).drop(
                "region", "population"
            ),
            ["slice", "path", "vertex"],
            partial(map, partial(_find_candidate_pairs, self.leaf_size, min_percent)),
            "vertex long, other long, kind long, merit long",
        )
        pairs_df = pairs_df.groupBy("vertex", "kind", "other").agg(
            F.max("merit").alias("merit")
        )
        # Upper bound on leaf candidates per set, so the top-k filter never drops one.
        top_k = max(2, self.trees * self.leaf_size)
        ranked_df = top_per_key(
            pairs_df, ["vertex", "kind"], [desc("merit"), "other"], top_k
        )
        max_rank = get(lit([top_k, 1, 2]), col("kind").cast("int"))
        return (
            ranked_df.filter(col("position") <= max_rank)
            .selectExpr("least(vertex, other) AS src", "greatest(vertex, other) AS dst")
            .distinct()
        )


def _node_key(depth: str) -> Column:
    """Return the hash key of the node ``depth`` levels down a set's path."""
    return expr(
        f"xxhash64(region, {depth}, shiftright(path, 8 * ({_LEVELS} - ({depth}))))"
    )


def assign_slices(members_df: DataFrame, limit: int) -> DataFrame:
    """Add a ``slice`` partition key, with at most about ``limit`` members per slice.

    Each member's path is followed to the deepest node that exceeds ``limit``. That node's subtrees
    are hash-partitioned whole, so sets sharing a longer prefix stay co-located. Only sets with
    identical signatures are partitioned individually.
    """
    large_df = members_df.filter(col("population") > limit)
    leaves_df = large_df.groupBy("region", "path").count()
    nodes_df = leaves_df.selectExpr("*", f"explode(sequence(0, {_LEVELS})) AS depth")
    nodes_df = nodes_df.withColumn("node", _node_key("depth"))
    oversized_df = (
        nodes_df.groupBy("node")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > limit)
    )
    deepest_df = (
        join_skewed(nodes_df, oversized_df, "node", "left_semi")
        .groupBy(leaves_df.columns)
        .agg(F.max("depth").alias("depth"))
        .withColumn("node", _node_key("depth"))
    )
    slice_counts_df = deepest_df.groupBy("node").agg(
        ceil(F.sum("count") / limit).alias("slices")
    )
    subtree_key = when(col("depth") < _LEVELS, _node_key("depth + 1")).otherwise(
        col("vertex")
    )
    sliced_df = join_skewed(
        large_df, join_skewed(deepest_df, slice_counts_df, "node"), ["region", "path"]
    ).select(
        *members_df.columns,
        xxhash64("node", pmod(xxhash64("node", subtree_key), "slices")),
    )
    small_df = members_df.filter(col("population") <= limit)
    return small_df.withColumn("slice", col("region")).union(sliced_df)


def _find_candidate_pairs(
    leaf_size: int, min_percent: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Generate candidate pairs from a batch of complete slices, each sorted by path."""
    slice_id, path, vertex, size, weight, is_crowded = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("slice", "path", "vertex", "size", "weight", "crowded")
    )
    row_idx = np.arange(len(batch))

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        suffix_length = np.searchsorted(
            256 ** np.arange(_LEVELS), path[left] ^ path[right], "right"
        )
        return np.where(slice_id[left] == slice_id[right], _LEVELS - suffix_length, -1)

    adjacent_prefix_lengths = np.append(
        -1, common_prefix_length(row_idx[:-1], row_idx[1:])
    )
    leaf_depth = np.full(len(row_idx), _LEVELS)
    for depth in reversed(range(_LEVELS)):
        node_id = np.cumsum(adjacent_prefix_lengths < depth)
        leaf_depth[np.bincount(node_id)[node_id] <= leaf_size] = depth

    slice_bounds = ragged.run_bounds(slice_id)
    max_weight_idx = np.lexsort((vertex, -weight, ragged.owners(slice_bounds)))[
        slice_bounds[:-1]
    ]
    centre = np.repeat(max_weight_idx, np.diff(slice_bounds))
    non_centre = row_idx[is_crowded & (centre != row_idx)]
    pairs = [
        (
            non_centre,
            centre[non_centre],
            np.full(len(non_centre), _CENTRE),
            weight[centre[non_centre]],
        )
    ]
    for offset in range(1, max(2, leaf_size)):
        depth = common_prefix_length(row_idx[:-offset], row_idx[offset:])
        # Always pair adjacent rows in a slice, so sets in singleton leaves still get candidates.
        left = np.flatnonzero(depth >= (leaf_depth[:-offset] if offset > 1 else 0))
        kind = np.where(
            is_crowded[left] & is_crowded[left + offset], _LONGEST_PREFIX, _LEAF
        )
        pairs += (left, left + offset, kind, depth[left]), (
            left + offset,
            left,
            kind,
            depth[left],
        )

    left, right, kind, score = map(np.concatenate, zip(*pairs))
    min_size, max_size = np.sort([size[left], size[right]], axis=0)
    columns = {
        "vertex": vertex[left],
        "other": vertex[right],
        "kind": kind,
        "merit": score,
    }
    return pa.record_batch(columns).filter(100 * min_size >= min_percent * max_size)
