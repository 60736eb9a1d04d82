"""File moves between paths and between the live and archive tiers.

Renaming, archiving and restoring are each described by a narrow table of *moves*, from
``(tier, path)`` to ``(new_tier, new_path)``. These tables are composed, and only the final result
is joined to the files. Each tier is joined separately and only on path, its bucketing column, so
the moves are shuffled but the file contents are not.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from vaultloom.functions import paths
from vaultloom.functions.times import timestamp_ntz_literal
from vaultloom.operators.keyed import flag_first_per_key, join_skewed
from vaultloom.sources.scratch import materialize

LIVE = "live"
ARCHIVE = "archive"


def resolve_path_conflicts(
    requests: DataFrame, target_col: str, order_by: Sequence[str], files: DataFrame
) -> DataFrame:
    """Fill in each null request ``status`` so that no file is overwritten.

    The first request for a path in ``target_col`` gets ``ok``, unless a file already exists at
    that path. All others get ``path_conflict``.
    """
    ranked = flag_first_per_key(
        requests, target_col, order_by, isnull("status"), "first"
    )
    existing_paths = files.select(
        col("path").alias(target_col), lit(True).alias("taken")
    )
    status = when(col("first") & isnull("taken"), "ok").otherwise("path_conflict")
    return (
        join_skewed(ranked, existing_paths, target_col, "left")
        .withColumn("status", coalesce("status", status))
        .select(requests.columns)
    )


def filter_accepted(plan: DataFrame) -> DataFrame:
    """Return the rows of a create or rename plan whose status is ``ok``."""
    return plan.filter("status = 'ok'")


def union_tiers(files: DataFrame, store: DataFrame) -> DataFrame:
    """Union live and archived files, adding a leading ``tier`` column."""
    return files.select(lit(LIVE).alias("tier"), "*").unionByName(
        store.select(lit(ARCHIVE).alias("tier"), "*")
    )


def _build_moves(
    df: DataFrame,
    action: str,
    tier: str,
    new_tier: str | None,
    new_path_col: str = "path",
) -> DataFrame:
    return df.select(
        lit(tier).alias("tier"),
        "path",
        lit(new_tier).cast("string").alias("new_tier"),
        col(new_path_col).alias("new_path"),
        lit(action).alias("action"),
    )


def rename_moves(plan: DataFrame) -> DataFrame:
    """Build the moves for the accepted rows of a rename plan."""
    return _build_moves(filter_accepted(plan), "renamed", LIVE, LIVE, "new_path")


def archive_moves(candidates: DataFrame, store: DataFrame) -> DataFrame:
    """Build moves that archive each distinct candidate, replacing any older copy at its path."""
    candidate_paths = candidates.select(col("file").alias("path")).distinct()
    outdated = store.join(candidate_paths, "path", "left_semi")
    return _build_moves(candidate_paths, "archived", LIVE, ARCHIVE).unionByName(
        _build_moves(outdated, "replaced", ARCHIVE, None)
    )


def restore_moves(plan: DataFrame, files: DataFrame, store: DataFrame) -> DataFrame:
    """Build moves that restore each archived file named in the plan, unless its path is in use."""
    archived = store.select("path", paths.note_name("path").alias("fname"))
    requested = join_skewed(archived, plan.select("fname"), "fname", "left_semi")
    return _build_moves(
        requested.join(files, "path", "left_anti"), "restored", ARCHIVE, LIVE
    )


def compose_moves(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the moves equivalent to applying ``first`` and then ``second``."""
    join_condition = expr("a.new_tier = b.tier AND a.new_path = b.path")
    return (
        first.alias("a")
        .join(second.alias("b"), join_condition, "full")
        .selectExpr(
            "coalesce(a.tier, b.tier) AS tier",
            "coalesce(a.path, b.path) AS path",
            "if(b.action IS NULL, a.new_tier, b.new_tier) AS new_tier",
            "coalesce(b.new_path, a.new_path) AS new_path",
            "coalesce(b.action, a.action) AS action",
        )
    )


def apply_tier_moves(
    files: DataFrame, tier: str, moves: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the moves to one tier's files, adding their new ``tier`` and the ``action`` taken.

    Restored files get ``as_of`` as their ``ctime`` and ``mtime``; all others keep their timestamps.
    """
    is_restored = col("action") == "restored"
    run_timestamp = timestamp_ntz_literal(as_of)
    return (
        files.join(moves.filter(col("tier") == tier), "path", "left")
        .filter("action IS NULL OR new_tier IS NOT NULL")
        .select(
            coalesce("new_tier", lit(tier)).alias("tier"),
            coalesce("new_path", "path").alias("path"),
            coalesce("action", lit("kept")).alias("action"),
            "text",
            when(is_restored, run_timestamp).otherwise(col("ctime")).alias("ctime"),
            when(is_restored, run_timestamp).otherwise(col("mtime")).alias("mtime"),
        )
    )


def apply_moves(
    files: DataFrame, store: DataFrame, moves: DataFrame, as_of: datetime
) -> DataFrame:
    """Apply the moves to both tiers and union the results."""
    return apply_tier_moves(files, LIVE, moves, as_of).union(
        apply_tier_moves(store, ARCHIVE, moves, as_of)
    )


def restored_files(store: DataFrame, moves: DataFrame, as_of: datetime) -> DataFrame:
    """Return the archived files that the moves restore, with their new paths and timestamps."""
    moved = apply_tier_moves(store, ARCHIVE, moves, as_of)
    return moved.filter("action = 'restored'").select(store.columns)


def with_move_action(files: DataFrame, tier: str, moves: DataFrame) -> DataFrame:
    """Add the ``action`` that moved each file to its path in ``tier``, defaulting to ``kept``."""
    incoming = moves.filter(col("new_tier") == tier).selectExpr(
        "new_path AS path", "action"
    )
    return files.join(incoming, "path", "left").fillna({"action": "kept"})


def stored_paths(store: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the paths in the archive after the moves, without reading the live files."""
    unmoved = store.join(moves.filter(col("tier") == ARCHIVE), "path", "left_anti")
    incoming = moves.filter(col("new_tier") == ARCHIVE)
    return unmoved.select("path").unionByName(
        incoming.select(col("new_path").alias("path"))
    )


def move_to_archive(
    files: DataFrame, store: DataFrame, candidates: DataFrame, as_of: datetime
) -> DataFrame:
    """Move the candidates to the archive and return the files of both tiers."""
    return apply_moves(
        files, store, materialize(archive_moves(candidates, store)), as_of
    )


def restore_from_archive(
    files: DataFrame, store: DataFrame, plan: DataFrame, as_of: datetime
) -> DataFrame:
    """Restore the planned notes to the vault and return the files of both tiers."""
    return apply_moves(
        files, store, materialize(restore_moves(plan, files, store)), as_of
    )
