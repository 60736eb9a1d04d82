"""Compact representation of the link graph used by the iterative algorithms.

A link points to every other note with the target name. Expanding those edges would be quadratic
for a common name, so all notes that share a linked name are collapsed into one *vertex*, which has
the same incoming edges as each of them. Every other note is its own vertex.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
)

from vaultloom.functions import ColumnLike
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed
from vaultloom.operators.links import linked_names, without_index
from vaultloom.operators.ordering import number_rows
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

# Maximum out-degree that a single task handles before a skew join is used.
EDGES_PER_TASK = 100_000
# Number of consecutive vertices processed together by one task. Also bounds intra-block edges.
BLOCK_VERTICES = 2_048


@dataclass(frozen=True)
class LinkGraph:
    """Notes with numeric IDs and the links between their vertices.

    Attributes:
        members: One row per note, with its ``path``, ``note`` ID, ``vertex`` and any extra columns.
        links: One row per ``note`` and linked name, with the ``src`` and ``dst`` vertices and their
            note counts, ``src_size`` and ``dst_size``. Excludes links from the index and links that
            resolve only to their own note.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls,
        notes: DataFrame,
        *extra_cols: ColumnLike,
        rules: Rules = DEFAULT_RULES,
        in_path_order: bool = False,
    ) -> "LinkGraph":
        """Build the graph from parsed notes, scanning their text only once.

        ``in_path_order`` costs a sort, but makes tie-breaking by ID match tie-breaking by path.
        """
        df = notes.select(
            "path", "fname", array_distinct("links").alias("links"), *extra_cols
        )
        if in_path_order:
            numbered = number_rows(materialize(df), ["path"], "note")
        else:
            numbered = materialize(df.withColumn("note", monotonically_increasing_id()))
        targets = materialize(
            numbered.groupBy("fname")
            .agg(F.min("note").alias("dst"), count("*").alias("dst_size"))
            .join(linked_names(without_index(numbered, rules)), "fname", "left_semi")
        )
        members = (
            join_skewed(numbered, targets, "fname", "left")
            .selectExpr(
                "*",
                "coalesce(dst, note) AS vertex",
                "coalesce(dst_size, 1) AS src_size",
            )
            .drop("dst", "dst_size")
        )
        sources = without_index(members, rules).withColumnRenamed("vertex", "src")
        exploded_links = unnest(sources, "links", "fname", "note", "src", "src_size")
        links = join_skewed(exploded_links, targets, "fname").filter(
            "src != dst OR dst_size > 1"
        )
        return cls(
            members.drop("fname", "links", "src_size"), materialize(links.drop("fname"))
        )

    def groups(self, labels: DataFrame, group_col: str) -> DataFrame:
        """Return each note's ``path`` with its group's smallest path (``group_col``) and ``size``.

        Vertices are grouped by ``label``. An unlabelled vertex forms its own group.
        """
        members = self.members.selectExpr("path", "vertex AS label")
        labelled = materialize(relabel(members, "label", labels))
        agg_exprs = F.min("path").alias(group_col), count("*").alias("size")
        groups = labelled.groupBy("label").agg(*agg_exprs)
        return join_skewed(labelled, groups, "label").select("path", group_col, "size")


def choose_iteration_join(edges: DataFrame) -> Callable[..., DataFrame]:
    """Choose a plain or skew join for iterations that join the edges on ``src``.

    A plain join reuses the previous iteration's partitioning, saving one shuffle per iteration,
    but it cannot split a high-degree vertex across tasks.
    """
    hot_keys = edges.groupBy("src").count().filter(f"count > {EDGES_PER_TASK}")
    return type(edges).join if hot_keys.isEmpty() else join_skewed


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its ``label``, leaving unlabelled ones unchanged."""
    lookup = labels.select(col("vertex").alias(column), col("label").alias("_label"))
    return (
        join_skewed(df, lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )
