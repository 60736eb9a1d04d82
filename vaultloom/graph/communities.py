"""Community detection for notes using multilevel modularity optimization.

At each level, every vertex merges with the neighbour that gives the highest modularity gain, and
the resulting groups become the next level's vertices. A refinement phase then moves vertices and
small groups to their best community. Coarsening and refinement alternate until neither improves
the measured modularity. Weights are integers and ties are broken by hash, so the result does not
depend on partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vaultloom.graph.link_graph import BLOCK_VERTICES, LinkGraph, relabel
from vaultloom.graph.local_moves import optimize_block_labels
from vaultloom.operators.keyed import join_skewed, repartition_across_cores
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

_MOVE_RESULT_SCHEMA = "vertex long, degree long, label long, inside long, volume long"


def _to_undirected_edges(graph: LinkGraph) -> DataFrame:
    """Return each edge in both directions, weighted by the number of note pairs it represents."""
    bidirectional_edges = graph.links.selectExpr("""inline(array(
            struct(src, dst, src_size, dst_size, 1 AS out, 0 AS back),
            struct(dst AS src, src AS dst, dst_size AS src_size, src_size AS dst_size,
                   0 AS out, 1 AS back)))""")
    return (
        bidirectional_edges.groupBy("src", "dst", "src_size", "dst_size")
        .agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
        .selectExpr(
            "src",
            "dst",
            "out * dst_size + back * src_size - out * back - if(src = dst, out, 0) AS weight",
        )
    )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.sum("weight").alias("degree"))


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    community_edges = relabel(relabel(edges, "src", labels), "dst", labels)
    return materialize(
        community_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _compute_weight_and_modularity(edges: DataFrame) -> tuple[float, float]:
    """Return the total edge weight and the modularity with each vertex as its own community."""
    total, internal, sum_squares = (
        edges.groupBy("src")
        .agg(
            expr("sum(weight) AS degree"),
            expr("sum(if(src = dst, weight, 0)) AS inside"),
        )
        .selectExpr(
            "sum(degree)", "sum(inside)", "sum(CAST(degree AS decimal(18)) * degree)"
        )
        .first()
    )
    return (
        (float(total), internal / total - int(sum_squares) / total**2)
        if total
        else (0.0, 0.0)
    )


def _merge_neighbours(edges: DataFrame, total: float) -> DataFrame:
    """Label vertices by following best-neighbour pointers up to two hops, if modularity gains."""
    degrees = _compute_degrees(edges)
    joined = join_skewed(
        join_skewed(edges, degrees, "src"), degrees.toDF("dst", "other"), "dst"
    )
    # Merging into a group improves modularity while the group's degree is below ``affordable``.
    candidates = joined.filter("src != dst").selectExpr(
        "src AS vertex",
        f"""struct(
            weight - double(degree) * other / {total}D AS gain,
            xxhash64(least(src, dst), greatest(src, dst)) AS luck,
            dst AS partner,
            other AS partner_degree,
            weight * {total}D / degree AS affordable) AS offer""",
    )
    best = (
        candidates.filter("offer.gain > 0")
        .groupBy("vertex")
        .agg(F.max("offer").alias("best"))
    )
    first_hops = materialize(
        best.select("vertex", "best.partner", "best.partner_degree", "best.affordable")
    )
    second_hops = first_hops.selectExpr(
        "vertex AS partner", "partner AS second", "partner_degree AS more"
    )
    third_hops = first_hops.selectExpr("vertex AS second", "partner AS third")
    # Each pointer chain ends in a mutual pair, which is labelled with its smaller vertex ID.
    return (
        join_skewed(
            join_skewed(first_hops, second_hops, "partner"), third_hops, "second"
        )
        .filter("second = vertex OR partner_degree + more < affordable")
        .selectExpr(
            "vertex", "if(third = partner, least(partner, second), second) AS label"
        )
    )


@dataclass(frozen=True)
class _Blocks:
    """Edges split into intra-block (``inner``) and cross-block (``crossing``) sets for sweeps."""

    number: Column
    inner: DataFrame
    crossing: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, block_vertices: int) -> "_Blocks":
        block_id = expr(f"vertex DIV {block_vertices}")
        non_loop_edges = edges.filter("src != dst").withColumnRenamed("src", "vertex")
        same_block = block_id == expr(f"dst DIV {block_vertices}")
        return cls(
            block_id,
            non_loop_edges.filter(same_block),
            non_loop_edges.filter(~same_block),
        )


def _move_vertices(
    blocks: _Blocks, labels: DataFrame, total: float, sweep: int
) -> DataFrame:
    """Run one sweep of local moves, optimizing each block with all other labels held fixed."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    vertices = materialize(join_skewed(labels, volumes, "label"))
    dst_communities = vertices.selectExpr("vertex AS dst", "label", "volume")
    cross_block_weights = (
        join_skewed(blocks.crossing, dst_communities, "dst")
        .groupBy("vertex", "label", "volume")
        .agg(F.sum("weight").alias("weight"))
    )
    block_rows = vertices.unionByName(
        blocks.inner, allowMissingColumns=True
    ).unionByName(cross_block_weights, allowMissingColumns=True)
    return (
        repartition_across_cores(block_rows.withColumn("block", blocks.number), "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: optimize_block_labels(block, total, sweep),
            _MOVE_RESULT_SCHEMA,
        )
    )


def _refine_communities(
    blocks: _Blocks,
    labels: DataFrame,
    total: float,
    tolerance: float,
    sweeps: Iterator[int],
) -> tuple[DataFrame, float]:
    """Run local-move sweeps until convergence and return the best labels and their modularity.

    Each sweep measures the modularity of its input labels, before any moves.
    """
    best_labels = labels
    best_modularity = -math.inf
    gain = math.inf
    while gain > tolerance:
        sweep_result = materialize(_move_vertices(blocks, labels, total, next(sweeps)))
        agg_exprs = "sum(inside)", "sum(CAST(degree AS decimal(18)) * volume)"
        internal, sum_squares = sweep_result.selectExpr(*agg_exprs).first()
        modularity = internal / total - int(sum_squares) / total**2
        if (gain := modularity - best_modularity) > 0:
            best_labels, best_modularity = labels, modularity
        labels = sweep_result.select("vertex", "degree", "label")
    return best_labels, best_modularity


def _coarsen_communities(
    edges: DataFrame,
    labels: DataFrame,
    total: float,
    modularity: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Merge communities level by level until convergence, given the contracted graph's edges."""
    gain = math.inf
    while gain > tolerance:
        if (merged_labels := materialize(_merge_neighbours(edges, total))).isEmpty():
            break
        edges = _contract_graph(edges, merged_labels)
        if (gain := _compute_weight_and_modularity(edges)[1] - modularity) > 0:
            labels = relabel(labels, "label", merged_labels)
            modularity = modularity + gain
    return materialize(labels), modularity


def find_communities(
    edges: DataFrame, block_vertices: int = BLOCK_VERTICES, tolerance: float = 1e-4
) -> DataFrame:
    """Assign a community ``label`` to each ``vertex`` of a symmetric, weighted edge list.

    The algorithm converges when neither coarsening nor refinement improves modularity (which is at
    most 1) by more than ``tolerance``.
    """
    total, modularity = _compute_weight_and_modularity(edges)
    labels = _compute_degrees(edges).selectExpr(
        "src AS vertex", "degree", "src AS label"
    )
    if not total:
        return labels
    blocks = _Blocks.of(edges, block_vertices)
    sweeps = count()
    labels, modularity = _coarsen_communities(
        edges, labels, total, modularity, tolerance
    )
    while True:
        labels, refined_modularity = _refine_communities(
            blocks, labels, total, tolerance, sweeps
        )
        labels, modularity = _coarsen_communities(
            _contract_graph(edges, labels), labels, total, refined_modularity, tolerance
        )
        if modularity - refined_modularity <= tolerance:
            return labels


def note_communities(notes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each note's ``community``, identified by its smallest path, and community ``size``."""
    graph = LinkGraph.of(notes, rules=rules, in_path_order=True)
    return graph.groups(
        find_communities(materialize(_to_undirected_edges(graph))), "community"
    )
