"""Greedy beam search over a neighbour graph, run for all queries in parallel.

Each query keeps a *beam* of the nearest nodes visited so far. Each step expands the beam's
unexpanded nodes and computes distances to the newly reached nodes in the blocks that store them. A
query finishes when expansion yields no new nodes. Beams use sort-merge joins, because a broadcast
would collect them in driver memory at every step.

A finished search can be resumed with a wider beam, which expands from the nodes already found.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from vaultloom.llm import ragged
from vaultloom.llm.neighbour_graph import (
    NeighbourGraph,
    node_block_id,
    distances,
    vectors_to_matrix,
    random_nodes,
    select_valid_vectors,
    lookup_block_vectors,
)
from vaultloom.llm.running import Materializer, workspace
from vaultloom.operators.keyed import join_skewed, top_per_key
from vaultloom.sources.scratch import materialize

BEAM_WIDTH = 128
# Blocks with more visits than this in one step are replicated and salted across several tasks.
VISITS_PER_TASK = 50_000
_HOT_BLOCKS = 256
# Number of visited nodes a query tracks per beam slot. An evicted node is scored again if it is
# revisited, and is rejected from the beam just as before.
_SEEN_PER_PLACE = 64

_VECTOR_AS_DOUBLE = "CAST(vector AS array<double>) AS vector"
_CANDIDATES_TYPE = pa.list_(pa.struct({"distance": pa.float64(), "node": pa.int64()}))


def _compute_distances(visits: pa.Table, block: pa.Table) -> pa.Table:
    """Compute query-to-node distances, keeping only nodes close enough to enter the beam."""
    if not len(visits):
        return pa.table(
            {"query": visits["query"], "found": pa.array([], _CANDIDATES_TYPE)}
        )
    nodes, bounds = ragged.from_lists(visits["nodes"])
    visit_idx = ragged.owners(bounds)
    dists = distances(
        vectors_to_matrix(visits["vector"], len(visits)),
        visit_idx,
        *lookup_block_vectors(block, nodes),
    )
    within_bound = dists <= visits["reach"].to_numpy()[visit_idx]
    candidates = {"distance": dists[within_bound], "node": nodes[within_bound]}
    return pa.table(
        {
            "query": visits["query"],
            "found": ragged.to_lists(
                candidates, ragged.bounds_from_lengths(within_bound)[bounds]
            ),
        }
    )


def _distance_at(position: int) -> Column:
    """Return the distance at a 1-based beam position, or infinity if the beam is shorter."""
    return coalesce(get("beam", position - 1).distance, lit(float("inf")))


def _group_by_block(nodes: str, block_nodes: int) -> Column:
    """Group a sorted array of node ids into an array of ``(block, nodes)`` structs."""

    def block_at(index: Column) -> Column:
        return call_function("div", get(nodes, index), lit(block_nodes))

    def find_boundaries(direction: int) -> Column:
        indexes = transform(nodes, lambda _, index: index)
        return F.filter(
            indexes,
            lambda index: ~block_at(index).eqNullSafe(block_at(index + direction)),
        )

    def build_group(first: Column, last: Column) -> Column:
        group_nodes = F.slice(nodes, first + 1, last - first + 1)
        return struct(block_at(first).alias("block"), group_nodes.alias("nodes"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_group)


def _visit_nodes(
    state: DataFrame, graph: NeighbourGraph, replica_counts: dict[int, int], width: int
) -> DataFrame:
    """Score the planned nodes and update the beams.

    ``replica_counts`` maps each hot block to its number of salted replicas.
    """
    replica_map = map_from_arrays(
        lit(list(replica_counts)), lit(list(replica_counts.values()))
    ).cast("map<long, int>")
    num_replicas = coalesce(try_element_at(replica_map, col("block")), lit(1))
    max_distance = _distance_at(width).alias("reach")
    visits = state.select("query", "vector", max_distance, "visits").select(
        "*", inline("visits")
    )
    visits = visits.drop("visits").withColumn(
        "lane", pmod(F.hash("query"), num_replicas) + 1
    )
    blocks = (
        graph.nodes.select("node", "vector")
        .withColumn("block", node_block_id("node", graph.block_nodes))
        .withColumn("lane", explode(sequence(lit(1), num_replicas)))
    )
    candidates = (
        visits.groupBy("block", "lane")
        .cogroup(blocks.groupBy("block", "lane"))
        .applyInArrow(
            _compute_distances,
            "query long, found array<struct<distance: double, node: long>>",
        )
        .groupBy("query")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    beam = F.slice(sort_array(concat("beam", "found")), 1, width)
    return state.join(candidates.hint("merge"), "query").select(
        "query",
        "vector",
        "seen",
        col("beam.node").alias("followed"),
        beam.alias("beam"),
    )


def _follow_links(state: DataFrame, graph: NeighbourGraph) -> DataFrame:
    frontier = state.select(
        "query", explode(array_except("beam.node", "followed")).alias("node")
    )
    neighbours = (
        frontier.join(graph.nodes.select("node", "links"), "node")
        .groupBy("query")
        .agg(flatten(collect_list("links")).alias("reached"))
    )
    return state.join(neighbours.hint("merge"), "query", "left")


def _plan_visits(state: DataFrame, graph: NeighbourGraph, width: int) -> DataFrame:
    unvisited = array_except(coalesce("reached", "seen"), concat("seen", "beam.node"))
    return state.withColumn("new", sort_array(unvisited)).select(
        "query",
        "vector",
        "beam",
        F.slice(concat("new", "seen"), 1, _SEEN_PER_PLACE * width).alias("seen"),
        _group_by_block("new", graph.block_nodes).alias("visits"),
    )


class BeamSearch:
    """Resumable beam search whose state is valid as long as the tables from ``keep`` exist."""

    def __init__(
        self,
        graph: NeighbourGraph,
        queries: DataFrame,
        keep: Materializer,
        visits_per_task: int = VISITS_PER_TASK,
    ):
        self._graph = graph
        self._keep = keep
        self._visits_per_task = visits_per_task
        valid_queries = select_valid_vectors(queries).filter(
            size("vector") == graph.dimensions
        )
        self._asked = keep(
            valid_queries.selectExpr("vec_id AS query_id", _VECTOR_AS_DOUBLE)
        )
        self._beams: DataFrame | None = None

    def nearest(self, k: int, width: int) -> DataFrame:
        """Start or resume the search at ``width`` and return :func:`nearest_neighbours` results."""
        if not 0 < k <= min(self._graph.max_k, width - 1):
            raise ValueError(
                "k must be positive, within the graph's max_k, and below the width."
            )
        state = self._entered() if self._beams is None else self._resumed()
        entry_points = concat(
            "reached", random_nodes(col("query"), width, self._graph.size)
        )
        self._beams = self._settled(state.withColumn("reached", entry_points), width)

        # Take k + 1 nodes plus ties, since the query's own node may be among them.
        top_entries = F.filter(
            "beam", lambda entry: entry.distance <= _distance_at(k + 1)
        )
        ids = self._graph.nodes.select("node", explode("ids").alias("vec_id"))
        candidates = self._beams.select("vector", inline(top_entries)).join(ids, "node")
        matches = join_skewed(self._asked, candidates, "vector").filter(
            "vec_id != query_id"
        )
        ranked = top_per_key(matches, ["query_id"], ["distance", "vec_id"], k, "rank")
        return ranked.selectExpr("query_id", "rank", "vec_id", "distance AS score")

    def _entered(self) -> DataFrame:
        distinct_queries = self._asked.groupBy("vector").agg(
            F.min("query_id").alias("query")
        )
        state = distinct_queries.join(
            self._graph.nodes.selectExpr(_VECTOR_AS_DOUBLE, "node"), "vector", "left"
        )
        return state.withColumns(
            {
                "beam": array().cast("array<struct<distance: double, node: long>>"),
                "seen": array().cast("array<long>"),
                "reached": array_compact(array("node")),
            }
        )

    def _resumed(self) -> DataFrame:
        """Re-expand all beam nodes, since previously rejected nodes may fit in the wider beam."""
        reset_columns = {
            "seen": col("beam.node"),
            "followed": array().cast("array<long>"),
        }
        return _follow_links(self._beams.withColumns(reset_columns), self._graph)

    def _settled(self, state: DataFrame, width: int) -> DataFrame:
        finished_beams = []
        max_visits = self._visits_per_task
        while True:
            state = self._keep(_plan_visits(state, self._graph, width))
            finished_beams.append(
                state.filter("size(visits) = 0").select("query", "vector", "beam")
            )
            visit_counts = state.select(explode("visits.block")).groupBy("col").count()
            hot_blocks = visit_counts.orderBy(desc("count")).head(_HOT_BLOCKS)
            if not hot_blocks:
                return reduce(DataFrame.union, finished_beams)
            replica_counts = {
                block: -(-visits // max_visits)
                for block, visits in hot_blocks
                if visits > max_visits
            }
            updated_state = _visit_nodes(
                state.filter("size(visits) > 0"), self._graph, replica_counts, width
            )
            state = _follow_links(updated_state, self._graph)


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = BEAM_WIDTH,
    visits_per_task: int = VISITS_PER_TASK,
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbours of each ``(vec_id, embedding)`` query.

    Each result has the ``query_id``, a 1-based ``rank``, the neighbour's ``vec_id``, and its exact
    Euclidean distance as ``score``. The query's own id is excluded, and ties are broken by smallest
    id. A wider beam improves recall at a higher cost. The search starts from random nodes, plus the
    query's own vector if it is indexed.

    Queries that are invalid for indexing return no results, and duplicates count once. Queries with
    identical vectors share one search. If there are fewer than ``k`` candidates, all are returned,
    so an empty graph returns no rows.
    """
    with workspace(queries.sparkSession) as keep:
        return materialize(
            BeamSearch(graph, queries, keep, visits_per_task).nearest(k, beam_width)
        )
