"""PageRank of notes.

Redistributing the mass of dangling notes (those without outgoing links) scales all scores equally.
It is therefore enough to solve ``mass = 1 + damping * inflow`` and normalize at the end, which
avoids a global aggregation in every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, inline, struct

from vaultloom.graph.link_graph import LinkGraph, choose_iteration_join
from vaultloom.operators.keyed import join_skewed
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 9


def _compute_mass_fractions(graph: LinkGraph, damping: float) -> DataFrame:
    """Compute the fractions of its vertex's mass that each source note ``holds`` and ``sends``.

    A note that links to its own name contributes to other notes with that name but not to itself,
    so it holds less mass than they do. ``sends`` is the fraction sent along each outgoing edge.
    """
    self_loops = count_if(expr("src = dst"))
    out_degree = F.sum("dst_size") - self_loops
    share = 1 / (out_degree + damping * self_loops)
    return graph.links.groupBy("note").agg(
        share.alias("sends"), (out_degree * share).alias("holds")
    )


def _build_transitions(
    graph: LinkGraph, fractions: DataFrame, damping: float
) -> DataFrame:
    """Build weighted transition edges. Zero-weight self-loops keep each vertex in the iteration."""
    edges = array(
        struct("src", "dst", (damping * col("sends")).alias("weight")),
        expr("struct(src, src AS dst, 0D AS weight)"),
        expr("struct(dst AS src, dst, 0D AS weight)"),
    )
    return (
        join_skewed(graph.links, fractions, "note")
        .select(inline(edges))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def _solve_masses(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Iteratively compute the ``mass`` of each ``src`` vertex.

    Masses increase monotonically toward the solution. Once an iteration adds at most ``tolerance``
    to each mass, their relative error is also at most ``tolerance``. Self-loops (links between
    notes with the same name) are solved in closed form in each iteration to speed up convergence.
    """
    masses = transitions.filter("src = dst").selectExpr("src", "1D AS mass")
    inflow = "sum(if(src = dst, 0, weight * mass))"
    loop_weight = "sum(if(src = dst, weight, 0))"
    new_mass = expr(f"(1 + {inflow}) / (1 - {loop_weight}) AS mass")
    previous_mass = expr("max(mass) FILTER (WHERE src = dst) AS before")
    target = col("dst").alias("src")
    join = choose_iteration_join(transitions)
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            masses = (
                join(transitions, masses, "src")
                .groupBy(target)
                .agg(new_mass, previous_mass)
            )
        masses = materialize(masses)
        if masses.filter(expr("mass - before") > tolerance).isEmpty():
            return masses


def note_rank(
    notes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    damping: float = 0.85,
    tolerance: float = 0.009,
) -> DataFrame:
    """Compute each note's PageRank ``score`` to within a relative error of about ``tolerance``."""
    graph = LinkGraph.of(notes, rules=rules)
    fractions = _compute_mass_fractions(graph, damping)
    masses = _solve_masses(
        materialize(_build_transitions(graph, fractions, damping)), tolerance
    )
    note_masses = materialize(
        join_skewed(
            graph.members, masses.withColumnRenamed("src", "vertex"), "vertex", "left"
        )
        .join(fractions, "note", "left")
        .selectExpr("path", "greatest(mass * coalesce(holds, 1), 1) AS mass")
    )
    total_mass = note_masses.agg(F.sum("mass")).scalar()
    return note_masses.select("path", (col("mass") / total_mass).alias("score"))
