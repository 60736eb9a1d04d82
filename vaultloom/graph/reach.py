"""Shortest paths from the notes of open tasks."""

import heapq
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from vaultloom.graph.link_graph import BLOCK_VERTICES, LinkGraph
from vaultloom.operators.corpus import explode_task_ids
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import MAX_PUSHED_KEYS, join_skewed
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.schemas import INT, LONG, struct
from vaultloom.sources.scratch import Materializer, materialize, temporary_tables

_ROUTE_SCHEMA = struct(vertex=LONG, hops=INT, start=LONG, block=LONG)


def _relax_block(routes: pa.Table, edges: pa.Table) -> pa.Table:
    """Run Dijkstra within a block from its ``fresh`` routes and return the improved routes."""
    successors = dict(zip(edges["src"].to_pylist(), edges["successors"]))
    best, improved, queue = {}, set(), []
    for route in routes.to_pylist():
        if route["fresh"]:
            heapq.heappush(queue, (route["hops"], route["start"], -1, route["vertex"]))
        else:
            known = route["hops"], route["start"]
            best[route["vertex"]] = min(known, best.get(route["vertex"], known))
    while queue:
        hops, start, source, entry = heapq.heappop(queue)
        for vertex in (
            [entry] if source < 0 else successors[source].values.to_numpy().tolist()
        ):
            if vertex not in best or (hops, start) < best[vertex]:
                best[vertex] = hops, start
                improved.add(vertex)
                if vertex in successors:
                    heapq.heappush(queue, (hops + 1, start, vertex, -1))
    rows = (
        (vertex, *best[vertex], routes["block"][0].as_py())
        for vertex in sorted(improved)
    )
    records = [dict(zip(_ROUTE_SCHEMA.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(_ROUTE_SCHEMA))


def _select_shortest_routes(*tables: DataFrame) -> DataFrame:
    """Return the shortest route to each vertex, breaking ties by the smallest ``start``."""
    best = (
        union_all(*tables)
        .groupBy("block", "vertex")
        .agg(expr("min((hops, start)) AS best"))
    )
    return best.select("vertex", "best.*", "block")


def _build_active_block_filter(
    frontier: DataFrame,
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that filters to the frontier's blocks, or None if the frontier is empty."""
    active_blocks = frontier.select("block").distinct()
    block_ids = [block_id for (block_id,) in active_blocks.head(MAX_PUSHED_KEYS + 1)]
    if len(block_ids) > MAX_PUSHED_KEYS:
        return lambda df: df.join(active_blocks, "block", "left_semi")
    return (lambda df: df.where(col("block").isin(block_ids))) if block_ids else None


def _find_improved_routes(
    frontier: DataFrame, inner: DataFrame, crossing: DataFrame, persist: Materializer
) -> list[DataFrame]:
    """Expand the frontier and return tables of the routes that were shortest when found.

    Each pass appends one table (a run). Runs are compacted on a binary-counter schedule, which
    keeps their number small and rewrites each route only a logarithmic number of times.
    """
    runs, n_passes = [frontier.limit(0)], 0
    while filter_active := _build_active_block_filter(frontier):
        known_routes = filter_active(union_all(*runs)).withColumn("fresh", lit(False))
        routes = known_routes.unionByName(frontier.withColumn("fresh", lit(True)))
        blocks = routes.groupBy("block").cogroup(filter_active(inner).groupBy("block"))
        runs.append(
            improved := persist(blocks.applyInArrow(_relax_block, _ROUTE_SCHEMA))
        )
        candidates = join_skewed(
            improved, filter_active(crossing), ["block", "vertex"]
        ).selectExpr("dst AS vertex", "hops + 1 AS hops", "start", "dst_block AS block")
        frontier = persist(_select_shortest_routes(candidates))
        n_passes += 1
        if (n_merged := (n_passes & -n_passes).bit_length()) > 1:
            runs[-n_merged:] = [
                persist(
                    _select_shortest_routes(*runs[-n_merged:]).sortWithinPartitions(
                        "block"
                    )
                )
            ]
    return runs


def search(
    frontier: DataFrame, edges: DataFrame, block_vertices: int = BLOCK_VERTICES
) -> DataFrame:
    """Return each ``vertex`` reachable from the frontier, with its ``hops`` and nearest ``start``.

    Ties go to the smallest ``start``. Consecutive vertices form blocks. In each pass, blocks in the
    frontier fully relax their internal edges, and vertices with an improved route are joined to the
    cross-block edges. Edges are stored by block, so a pass neither shuffles nor rewrites inactive
    blocks. A long chain of notes that sort together, such as daily notes, takes one pass per block.
    """

    def block_id(vertex_col: str) -> Column:
        return expr(f"{vertex_col} DIV {block_vertices}")

    same_block = block_id("src") == block_id("dst")
    inner = (
        edges.where(same_block)
        .groupBy("src")
        .agg(collect_set("dst").alias("successors"))
    )
    crossing = edges.where(~same_block).selectExpr("src AS vertex", "dst").distinct()
    crossing = crossing.withColumns(
        {"block": block_id("vertex"), "dst_block": block_id("dst")}
    )
    with temporary_tables(edges.sparkSession) as persist:
        runs = _find_improved_routes(
            persist(
                frontier.withColumn("block", block_id("vertex")).select(
                    _ROUTE_SCHEMA.names
                )
            ),
            persist(inner.withColumn("block", block_id("src")).orderBy("src")),
            persist(crossing.orderBy("vertex", "dst")),
            persist,
        )
        return materialize(_select_shortest_routes(*runs).drop("block"))


def hops_from_active_work(
    notes: DataFrame, active: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each note's distance from the nearest open task's note, and that note's path.

    Ties go to the smallest path. Both values are null for unreachable notes.
    """
    graph = LinkGraph.of(notes, "ids", rules=rules, in_path_order=True)
    open_task_notes = join_skewed(
        explode_task_ids(graph.members, "note"),
        active.select("id").distinct(),
        "id",
        "left_semi",
    )
    start_notes = materialize(open_task_notes.select("note", "path").distinct())
    frontier = (
        join_skewed(graph.links, start_notes, "note", "left_semi")
        .groupBy(col("dst").alias("vertex"))
        .agg(lit(1).alias("hops"), F.min("note").alias("start"))
    )
    distances = (
        join_skewed(graph.members, search(frontier, graph.links), "vertex", "left")
        .join(start_notes.selectExpr("note", "true AS is_start"), "note", "left")
        .selectExpr(
            "path",
            "if(is_start, 0, hops) AS hops",
            "if(is_start, note, start) AS start",
        )
    )
    start_paths = start_notes.selectExpr("note AS start", "path AS nearest_start")
    return join_skewed(distances, start_paths, "start", "left").drop("start")
