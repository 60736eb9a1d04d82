"""Connected components using iterative graph contraction.

Each task computes the local components of a bounded batch of edges. A vertex that appears in
several batches connects their components, and those connections form the next, much smaller graph.
The number of passes is logarithmic in the graph's size rather than dependent on its diameter.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vaultloom.functions.times import idle_days
from vaultloom.graph.link_graph import LinkGraph, relabel
from vaultloom.operators.keyed import join_skewed
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import Materializer, materialize

EDGES_PER_BATCH = 2_000_000


def merge_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each vertex to its component's root using a vectorized union-find.

    Roots are chosen pseudo-randomly by a seeded hash. Always choosing the smallest vertex would
    shorten a chain whose edges are in different batches by only one vertex per pass.
    """
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    hashes = (endpoints.astype(np.uint64) + np.uint64(seed)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    _, first_indices, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    vertices = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = local_ids.reshape(2, -1)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"vertex": vertices, "root": vertices[parent]})


def _merge_batches(
    limit: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= limit:
            table = pa.Table.from_batches(buffer)
            yield from (
                merge_edges(table.slice(i, limit), seed)
                for i in range(0, n_edges, limit)
            )
            buffer, n_edges = [], 0
    if n_edges:
        yield merge_edges(pa.Table.from_batches(buffer), seed)


def connected_components(
    edges: DataFrame,
    edges_per_batch: int = EDGES_PER_BATCH,
    keep: Materializer = materialize,
) -> DataFrame:
    """Assign a component ``label`` to each ``vertex`` of the materialized ``(src, dst)`` edges.

    The result reads from the tables ``keep`` writes in each pass and is valid while they exist.
    """
    levels, n_edges = [], edges.count()
    while True:
        # A pass only contracts edges within a batch, so give each task about one full batch.
        partitioned_edges = edges.hint("rebalance", "src").coalesce(
            1 + n_edges // edges_per_batch
        )
        merge_partition = partial(_merge_batches, edges_per_batch, len(levels))
        roots = keep(
            partitioned_edges.mapInArrow(merge_partition, "vertex long, root long")
        )
        levels.append(roots.groupBy("vertex").agg(F.min("root").alias("label")))
        root_edges = join_skewed(roots, levels[-1], "vertex").filter("root != label")
        edges = keep(root_edges.selectExpr("root AS src", "label AS dst").distinct())
        if not (n_edges := edges.count()):
            return reduce(lambda acc, level: relabel(level, "label", acc), levels[::-1])


def note_components(notes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each note's ``component``, identified by its smallest path, and component ``size``."""
    graph = LinkGraph.of(notes, rules=rules)
    return graph.groups(
        connected_components(graph.links.select("src", "dst")), "component"
    )


def stale_islands(
    notes: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the notes in connected components where every note exceeds the idle threshold.

    These notes link to each other, so they are not orphans and retention never archives them.
    """
    graph = LinkGraph.of(notes, idle_days(as_of).alias("idle_time"), rules=rules)
    components = connected_components(graph.links.select("src", "dst"))
    linked_notes = materialize(join_skewed(graph.members, components, "vertex"))
    islands = (
        linked_notes.groupBy("label")
        .agg(
            F.min("path").alias("island"),
            count("*").alias("size"),
            F.min("idle_time").alias("least"),
        )
        .filter(col("least") > rules.max_idle_days)
    )
    return join_skewed(linked_notes, islands, "label").select(
        "path", "island", "size", "idle_time"
    )
