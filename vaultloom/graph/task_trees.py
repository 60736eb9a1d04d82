"""Root resolution and rollups for task hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, zeroifnull

from vaultloom.functions.times import parse_time
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import join_skewed
from vaultloom.operators.tasks import root_tasks
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize


def _init_parent_pointers(tasks: DataFrame) -> DataFrame:
    """Build each subtask's initial pointer, setting ``status`` for a root or missing parent."""
    parents = tasks.selectExpr("id AS parent_id", "parent_id IS NULL AS parent_is_root")
    subtasks = tasks.filter("parent_id IS NOT NULL").select("id", "parent_id")
    return join_skewed(subtasks, parents, "parent_id", "left").selectExpr(
        "id",
        "if(parent_is_root IS NULL, id, parent_id) AS root_id",
        "if(parent_is_root IS NULL, 0, 1) AS depth",
        "CASE WHEN parent_is_root IS NULL THEN 'broken' WHEN parent_is_root THEN 'rooted' END"
        " AS status",
    )


def task_tree_roots(tasks: DataFrame) -> DataFrame:
    """Resolve each task's ``root_id``, ``depth`` and ancestor chain ``status``.

    The ``status`` is ``rooted``, ``broken`` if an ancestor is missing, or ``cycle``. Pointer
    jumping makes the number of passes logarithmic in the depth. If a pass resolves no tasks, all
    remaining chains must lead into a cycle.
    """
    pointers = materialize(_init_parent_pointers(tasks))
    resolved = []
    while True:
        resolved.append(pointers.filter("status IS NOT NULL"))
        unresolved = pointers.filter("status IS NULL")
        n_resolved, n_rows = pointers.agg(count("status"), count("*")).first()
        if n_resolved in (0, n_rows):
            break
        ancestors = union_all(unresolved, *resolved).toDF(
            "root_id", "next", "rest", "status"
        )
        pointers = materialize(
            join_skewed(unresolved.drop("status"), ancestors, "root_id").selectExpr(
                "id", "next AS root_id", "depth + rest AS depth", "status"
            )
        )
    roots = root_tasks(tasks).selectExpr(
        "id", "id AS root_id", "0 AS depth", "'rooted' AS status"
    )
    cyclic = unresolved.selectExpr(
        "id", "NULL AS root_id", "NULL AS depth", "'cycle' AS status"
    )
    return union_all(roots, *resolved, cyclic)


def task_subtree_rollup(
    tasks: DataFrame,
    active: DataFrame,
    completions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate subtask counts, max depth, completions and latest creation time per root task."""
    completion_counts = completions.groupBy(col("task_id").alias("id")).agg(
        count_distinct("uid").alias("events")
    )
    creation_times = tasks.select(
        "id", parse_time("created_at", rules.utc_offset_minutes).alias("created")
    )
    return (
        task_tree_roots(tasks)
        .filter("status = 'rooted'")
        .join(creation_times, "id")
        .join(completion_counts, "id", "left")
        .join(active.selectExpr("id", "true AS is_open").distinct(), "id", "left")
        .groupBy(col("root_id").alias("id"))
        .agg(
            expr("count_if(depth > 0) AS subtasks"),
            expr("count_if(depth > 0 AND is_open) AS open_subtasks"),
            F.max("depth").alias("max_depth"),
            zeroifnull(F.sum("events")).alias("completions"),
            F.max("created").alias("last_created"),
        )
    )
