"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Starting from random links, each pass adds
reverse links, compares the nodes in each neighbourhood pairwise (a *local join*), and keeps each
node's nearest candidates. Nodes are partitioned into fixed-size blocks, which exchange vectors and
candidates in one batch per block pair. Each vector is sent once to each block that needs it.

A new link is *fresh* for one pass. Two nodes form a candidate pair only if at least one was reached
through a fresh link. Local joins without fresh links are skipped, so passes get cheaper as the
graph converges.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    explode_outer,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from vaultloom.llm import ragged
from vaultloom.llm.running import workspace
from vaultloom.operators.keyed import top_per_key
from vaultloom.operators.ordering import number_rows
from vaultloom.sources.scratch import materialize

_LOCAL_JOINS_PER_CHUNK = 32
_CANDIDATES_PER_LOCAL_JOIN = 4
# Random links let a search escape a cluster whose nearest neighbours are all inside the cluster.
_RANDOM_LINKS = 4


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for NN-descent graph construction.

    Attributes:
        degree: Number of neighbours to keep per node.
        max_passes: Maximum number of NN-descent passes.
        min_change: Stop early when a pass replaces at most this fraction of the links.
        block_values: Target number of vector elements or links per block, whichever is larger.
            A task may need the vectors of ``2 * degree`` blocks.
    """

    degree: int = 32
    max_passes: int = 12
    min_change: float = 0.2
    block_values: int = 1 << 17
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph-based vector index.

    Attributes:
        nodes: One row per distinct ``vector``, with its zero-based ``node`` id, the smallest
            ``ids`` that share the vector, and its ``links``: its neighbours, its nearest reverse
            neighbours, and a few random nodes.
        size: Number of nodes.
        dimensions: Vector dimensionality.
        block_nodes: Number of consecutive nodes per block.
        max_k: Maximum number of neighbours a search can request.
    """

    nodes: DataFrame
    size: int
    dimensions: int
    block_nodes: int
    max_k: int


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per ``vec_id``, choosing the smallest if there are several."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    is_float32 = (
        embeddings.schema["embedding"].dataType.simpleString() == "array<float>"
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("vector"))


def node_block_id(node: str, block_nodes: int) -> Column:
    """Return the block id for the node id in column ``node``."""
    return expr(f"{node} DIV {block_nodes}")


def random_nodes(key: Column, count: int, size: int) -> Column:
    """Sample up to ``count`` distinct nodes by hashing ``key``; return all if ``size <= count``."""
    if size <= count:
        return lit(list(range(size))).cast("array<long>")
    draws = sequence(lit(1), lit(count))
    return array_distinct(transform(draws, lambda n: pmod(xxhash64(key, n), lit(size))))


def vectors_to_matrix(vectors: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Reshape an Arrow list column into a matrix with the given number of rows."""
    return ragged.from_lists(vectors)[0].reshape(rows, -1)


def lookup_block_vectors(
    block: pa.Table, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's vector matrix and the row indices of ``nodes`` in that matrix."""
    node_ids = block["node"].to_numpy()
    return (
        vectors_to_matrix(block["vector"], len(block)),
        np.argsort(node_ids)[nodes - node_ids.min()],
    )


def _serve_vector_requests(requests: pa.Table, block: pa.Table) -> pa.Table:
    """Return this block's requested vectors and distance bounds, one row per requesting block."""
    requested_nodes, bounds = ragged.from_lists(requests["guests"])
    vectors, rows = lookup_block_vectors(block, requested_nodes)
    return pa.table(
        {
            "block": requests["block"],
            "guests": ragged.to_lists(requested_nodes, bounds),
            "reaches": ragged.to_lists(block["reach"].to_numpy()[rows], bounds),
            "vectors": ragged.to_lists(
                vectors[rows].ravel(), bounds * vectors.shape[1]
            ),
        }
    )


def _select_nearest(
    one: np.ndarray, dists: np.ndarray, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and group bounds of each node's ``degree`` nearest pairs.

    Pairs must be sorted by their source node, given in ``one``.
    """
    group_bounds = ragged.run_bounds(one)
    counts = np.minimum(np.diff(group_bounds), degree)
    return np.lexsort((dists, one))[
        ragged.ranges(group_bounds[:-1], counts)
    ], ragged.bounds_from_lengths(counts)


def _generate_candidate_pairs(
    member_idx: np.ndarray,
    valid_mask: np.ndarray,
    fresh: np.ndarray,
    vectors: np.ndarray,
    reaches: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (node, candidate neighbour) index arrays, given one neighbourhood per row.

    The centre node, in column 0, is paired with all fresh members. Each member is also paired with
    its nearest few others, provided that one of the two is fresh and their distance is below the
    member's bound in ``reaches`` (the distance to its farthest current neighbour).
    """
    yield np.broadcast_to(member_idx[:, :1], member_idx.shape)[fresh], member_idx[fresh]
    positions = np.arange(member_idx.shape[1])
    centred = vectors[member_idx].astype(np.float64)
    centred -= centred[:, :1].copy()
    dot_products = centred @ centred.transpose(0, 2, 1)
    sq_norms = np.where(valid_mask, dot_products[:, positions, positions], np.inf)
    # Squared distances minus each row's own squared norm.
    partial_sq_dists = sq_norms[:, None] - 2 * dot_products
    partial_sq_dists[:, positions, positions] = np.inf
    partial_sq_dists[~fresh[:, None] & ~fresh[..., None]] = np.inf
    for _ in range(_CANDIDATES_PER_LOCAL_JOIN):
        nearest = partial_sq_dists.argmin(axis=2, keepdims=True)
        within_bound = (
            np.take_along_axis(partial_sq_dists, nearest, axis=2)[..., 0] + sq_norms
            < reaches[member_idx] ** 2
        )
        np.put_along_axis(partial_sq_dists, nearest, np.inf, axis=2)
        yield member_idx[within_bound], np.take_along_axis(
            member_idx, nearest[..., 0], axis=1
        )[within_bound]


def _run_local_joins(
    degree: int, block_nodes: int, neighbourhoods: pa.Table, vector_batches: pa.Table
) -> pa.Table:
    """Compute pairwise distances in each neighbourhood and batch the candidates by target block."""
    nodes, reaches = (
        ragged.from_lists(vector_batches[name])[0] for name in ("guests", "reaches")
    )
    node_order = np.argsort(nodes)
    vectors = vectors_to_matrix(vector_batches["vectors"], len(nodes))[node_order]
    nodes = nodes[node_order]
    reaches = reaches[node_order]
    members, bounds = ragged.from_lists(neighbourhoods["guests"])
    valid_mask = np.arange(2 * degree + 1) < np.diff(bounds)[:, None]
    member_idx = np.zeros(valid_mask.shape, np.int64)
    member_idx[valid_mask] = np.searchsorted(nodes, members)
    fresh = valid_mask & (
        np.arange(2 * degree + 1) > neighbourhoods["regulars"].to_numpy()[:, None]
    )

    pairs = []
    for start in range(0, len(neighbourhoods), _LOCAL_JOINS_PER_CHUNK):
        chunk = slice(start, start + _LOCAL_JOINS_PER_CHUNK)
        chunk_arrays = member_idx[chunk], valid_mask[chunk], fresh[chunk]
        for src, dst in _generate_candidate_pairs(*chunk_arrays, vectors, reaches):
            pairs.append((src * len(nodes) + dst)[src != dst])
    pairs = np.sort(np.concatenate(pairs))
    src, dst = np.divmod(pairs[ragged.run_bounds(pairs)[:-1]], len(nodes))
    dists = distances(vectors, src, vectors, dst)
    nearest, _ = _select_nearest(src, dists, degree)
    nearest = nearest[dists[nearest] <= reaches[src[nearest]]]
    block_ids = nodes[src[nearest]] // block_nodes
    bounds = ragged.run_bounds(block_ids)
    return pa.table(
        {
            "home": block_ids[bounds[:-1]],
            "nodes": ragged.to_lists(nodes[src[nearest]], bounds),
            "others": ragged.to_lists(nodes[dst[nearest]], bounds),
            "distances": ragged.to_lists(dists[nearest], bounds),
        }
    )


def _merge_candidates(degree: int, candidates: pa.Table, block: pa.Table) -> pa.Table:
    """Merge candidates into each node's links, keeping the nearest and marking new ones fresh."""
    block = block.sort_by("node")
    src, dst, dists = (
        ragged.from_lists(column)[0] for column in candidates.columns[1:]
    )
    old_links, old_bounds = ragged.from_lists(block["links"])
    src = np.concatenate([ragged.owners(old_bounds), src - block["node"][0].as_py()])
    dst = np.concatenate([old_links, dst])
    dists = np.concatenate([ragged.from_lists(block["distances"])[0], dists])
    _, unique_idx = np.unique(src * (dst.max() + 1) + dst, return_index=True)
    nearest, bounds = _select_nearest(src[unique_idx], dists[unique_idx], degree)
    nearest = unique_idx[nearest]
    is_new = nearest >= len(old_links)
    return pa.table(
        {
            "node": block["node"],
            "vector": ragged.to_lists(*ragged.from_lists(block["vector"])),
            "links": ragged.to_lists(dst[nearest], bounds),
            "distances": ragged.to_lists(dists[nearest], bounds),
            "reach": np.where(
                np.diff(bounds) < degree, np.inf, dists[nearest[bounds[1:] - 1]]
            ),
            "fresh": ragged.to_lists(
                dst[nearest[is_new]], ragged.bounds_from_lengths(is_new)[bounds]
            ),
        }
    )


def distances(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, others: np.ndarray
):
    """Compute row-wise Euclidean distances from ``left[rows]`` to ``right[others]`` in float64."""
    sq_dists = np.empty(len(rows))
    chunk_size = 1 + (1 << 15) // left.shape[1]
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        diffs = left.take(rows[chunk], axis=0).astype(np.float64)
        diffs -= right.take(others[chunk], axis=0)
        sq_dists[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(sq_dists)


def _add_reverse_links(graph: DataFrame, degree: int, order_by: Column) -> DataFrame:
    """Extend each node's links with its top ``degree`` reverse neighbours, ranked by ``order_by``.

    ``fresh`` lists the neighbours connected by a fresh link in either direction.
    """
    graph = graph.select("node", array_union("links", "fresh").alias("links"), "fresh")
    edges = graph.selectExpr(
        "node AS source", "fresh", "posexplode(links) AS (place, node)"
    )
    edges = edges.withColumn("fresh", array_contains("fresh", col("node")))
    reverse_links = (
        top_per_key(edges, ["node"], [order_by, "source"], degree)
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(source)) AS links_in"),
            expr("sort_array(collect_list(if(fresh, source, NULL))) AS fresh_in"),
        )
    )
    union_exprs = (
        f"coalesce(array_union({name}, {name}_in), {name}) AS {name}"
        for name in ("links", "fresh")
    )
    return graph.join(reverse_links, "node", "left").selectExpr("node", *union_exprs)


def _generate_candidates(
    graph: DataFrame, block_nodes: int, degree: int, seed: int
) -> DataFrame:
    """Run one pass of local joins and return candidate batches keyed by target block (``home``)."""
    adjacency = _add_reverse_links(graph, degree, xxhash64("source", "node", lit(seed)))
    neighbourhoods = (
        adjacency.filter("size(fresh) > 0")
        .select(
            node_block_id("node", block_nodes).alias("block"),
            concat(array("node"), array_except("links", "fresh"), "fresh").alias(
                "guests"
            ),
            (F.size("links") - F.size("fresh")).alias("regulars"),
        )
        .repartition("block")
    )
    requests = (
        neighbourhoods.select("block", explode_outer("guests").alias("guest"))
        .groupBy(node_block_id("guest", block_nodes).alias("home"), "block")
        .agg(collect_set("guest").alias("guests"))
    )
    nodes_by_block = graph.withColumn(
        "home", node_block_id("node", block_nodes)
    ).groupBy("home")
    vector_type = graph.schema["vector"].dataType.simpleString()
    vector_batches = (
        requests.groupBy("home")
        .cogroup(nodes_by_block)
        .applyInArrow(
            _serve_vector_requests,
            f"block long, guests array<long>, reaches array<double>, vectors {vector_type}",
        )
    )
    return (
        neighbourhoods.groupBy("block")
        .cogroup(vector_batches.groupBy("block"))
        .applyInArrow(
            lambda block_neighbourhoods, batches: _run_local_joins(
                degree, block_nodes, block_neighbourhoods, batches
            ),
            "home long, nodes array<long>, others array<long>, distances array<double>",
        )
    )


def _descend(graph: DataFrame, block_nodes: int, degree: int, seed: int) -> DataFrame:
    """Run one NN-descent pass, keeping each node's nearest ``links`` sorted by distance."""
    vector_type = graph.schema["vector"].dataType.simpleString()
    return (
        _generate_candidates(graph, block_nodes, degree, seed)
        .groupBy("home")
        .cogroup(
            graph.withColumn("home", node_block_id("node", block_nodes)).groupBy("home")
        )
        .applyInArrow(
            lambda candidates, block: _merge_candidates(degree, candidates, block),
            f"node long, vector {vector_type}, links array<long>, distances array<double>, "
            "reach double, fresh array<long>",
        )
    )


def build_graph(
    embeddings: DataFrame, max_k: int = 10, descent: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index ``(vec_id, embedding)`` rows for searches of up to ``max_k`` neighbours.

    A row is excluded if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimensionality. Duplicate rows count once,
    and any number of rows with identical vectors share one node. Empty input produces an empty
    graph, and other columns are ignored.
    """
    degree = descent.degree
    with workspace(embeddings.sparkSession) as keep:
        # Ties are broken by smallest id, so a search can only return a vector's first max_k + 1 ids.
        top_ids = top_per_key(
            select_valid_vectors(embeddings), ["vector"], ["vec_id"], max_k + 1
        )
        ids = sort_array(collect_list("vec_id")).alias("ids")
        distinct_vectors = keep(top_ids.groupBy("vector").agg(ids))
        dimension_counts = distinct_vectors.groupBy(
            F.size("vector").alias("length")
        ).count()
        dimensions, size = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        indexable_vectors = distinct_vectors.filter(F.size("vector") == dimensions)
        nodes = number_rows(indexable_vectors, [xxhash64("vector"), "ids"], "node")
        nodes = nodes.withColumn("node", col("node") - 1)
        block_nodes = max(1, descent.block_values // max(dimensions, 2 * degree))

        def sample_links(count: int, salt: str) -> Column:
            key = xxhash64("node", lit(descent.seed), lit(salt))
            offsets = random_nodes(key, count, size - 1)
            return transform(offsets, lambda offset: (col("node") + offset + 1) % size)

        # The random nodes become links once the first pass has computed their distances.
        initial_columns = {
            "links": array().cast("array<long>"),
            "distances": array().cast("array<double>"),
            "reach": lit(float("inf")),
            "fresh": sample_links(degree, "start"),
        }
        graph = keep(nodes.drop("ids").withColumns(initial_columns))
        for iteration in range(descent.max_passes if size > 1 else 0):
            graph = keep(_descend(graph, block_nodes, degree, iteration))
            if (
                graph.agg(F.sum(F.size("fresh"))).first()[0]
                <= descent.min_change * size * degree
            ):
                break

        linked_nodes = nodes.join(
            _add_reverse_links(graph, degree, col("place")), "node"
        )
        links = array_union("links", sample_links(_RANDOM_LINKS, "escape"))
        indexed_nodes = materialize(
            linked_nodes.withColumn("links", links).drop("fresh")
        )
    return NeighbourGraph(indexed_nodes, size, dimensions, block_nodes, max_k)
