"""The full sync job, plus a standalone job for each of its vault steps."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from vaultloom import schemas
from vaultloom.functions.times import last_touched, timestamp_ntz_literal
from vaultloom.operators import corpus, moves, renaming
from vaultloom.operators.creation import created_files
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import semi_join_batch, join_skewed
from vaultloom.plans import renames
from vaultloom.plans import vault as steps
from vaultloom.plans.all_tasks import ingest_and_settle, stage_all_tasks
from vaultloom.plans.index import Index, with_index
from vaultloom.plans.running import Run, job, job_once_per_run
from vaultloom.plans.tasks import preview_condensed_tasks
from vaultloom.sources.scratch import new_scratch_path, materialize
from vaultloom.sources.state import State


def _run_stages(
    run: Run, vault: steps.Vault, *stages: Callable[[Run, steps.Vault], None]
) -> None:
    run.together(*(partial(stage, run, vault) for stage in stages))


def _first_scan(run: Run) -> steps.Vault:
    vault = steps.open_vault(run, keep=materialize)
    return replace(vault, tombstones=materialize(vault.tombstones))


def _update_vault(run: Run, initial_vault: steps.Vault, tasks: DataFrame) -> None:
    vault = steps.create_notes(run, initial_vault, tasks)
    vault = steps.rename_notes(run, vault, tasks)
    # Materialize so that later steps don't each re-parse the new notes and repeat the rename join.
    vault = replace(vault, notes=materialize(vault.notes))
    final_vault, _ = run.together(
        lambda: steps.run_archive_cycle(run, vault),
        lambda: renames.stage_rename_log(run),
    )
    _run_stages(
        run,
        final_vault,
        steps.stage_tiers,
        steps.stage_log,
        steps.stage_index,
        steps.stage_scan,
    )
    steps.add_index_to_scan(run)


@job_once_per_run
def sync(run: Run) -> None:
    """Ingest tasks, create missing notes, rename stale ones, then archive and restore notes."""
    resolved, vault, _ = run.together(
        lambda: ingest_and_settle(run),
        lambda: _first_scan(run),
        lambda: steps.bootstrap_tiers(run),
    )
    run.together(
        lambda: stage_all_tasks(run, resolved),
        lambda: _update_vault(run, vault, resolved.tasks),
    )


@job
def snapshot_corpus(run: Run) -> None:
    """Scan the vault and add tombstones for task ids that are no longer present."""
    steps.stage_scan(run, steps.open_vault(run, keep=materialize))
    steps.add_index_to_scan(run)


def _parse_changed_notes(run: Run, changed_paths: DataFrame) -> DataFrame:
    """Parse changed notes, pushing their earliest timestamp and path range down to the scan."""
    files = run.read(schemas.NOTE_FILES)
    (min_timestamp,) = (
        files.join(changed_paths, "path", "left_semi")
        .agg(F.min(last_touched()))
        .first()
    )
    cutoff = timestamp_ntz_literal(min_timestamp or datetime.max)
    recent_files = files.filter((col("ctime") >= cutoff) | (col("mtime") >= cutoff))
    return materialize(
        corpus.parse_notes(semi_join_batch(recent_files, changed_paths, "path"))
    )


@job
def rescan_changed_notes(run: Run) -> None:
    """Incrementally update the snapshot, parsing only notes whose path or timestamps changed.

    Also updates the edge table if the state has one.
    """
    snapshot = run.read(schemas.NOTES)
    files = with_index(run, run.read(schemas.NOTE_FILES).drop("text"), Index.note)
    changed_paths = run.state.replace(
        schemas.CHANGED_NOTES, corpus.changed_paths(files, snapshot)
    )

    def filter_changed(df: DataFrame, path_col: str) -> DataFrame:
        return join_skewed(df, changed_paths.toDF(path_col), path_col, "left_semi")

    parsed_notes = _parse_changed_notes(run, changed_paths)
    notes = with_index(
        run, parsed_notes, lambda index: filter_changed(index.note(), "path")
    )
    new_snapshot = corpus.reusable_scan_rows(files, snapshot).unionByName(
        corpus.notes_snapshot(notes)
    )
    deleted = corpus.detect_deleted(
        snapshot, run.state.replace(schemas.NOTES, new_snapshot)
    )
    run.state.replace(
        schemas.TOMBSTONES,
        corpus.merge_tombstones(deleted, run.read(schemas.TOMBSTONES)),
    )
    if run.state.locations(schemas.OUTLINKS.name):
        unchanged_paths = files.join(changed_paths, "path", "left_anti").selectExpr(
            "path AS file"
        )
        reused_edges = join_skewed(
            run.read(schemas.OUTLINKS), unchanged_paths, "file", "left_semi"
        )
        edges = reused_edges.unionByName(corpus.extract_links(parsed_notes))
        run.state.replace(
            schemas.OUTLINKS,
            with_index(run, edges, lambda index: filter_changed(index.edges, "file")),
        )


def _tasks_and_vault(
    run: Run, tasks: DataFrame | None = None
) -> tuple[DataFrame, steps.Vault]:
    """Return the tasks and the vault, with notes parsed once for task ids but not links or tags."""
    empty_columns = dict.fromkeys(["links", "tags"], array().cast(schemas.STRINGS))
    tasks, vault, _ = run.together(
        lambda: preview_condensed_tasks(run) if tasks is None else tasks,
        lambda: steps.open_vault(
            run, keep=lambda notes: materialize(notes.withColumns(empty_columns))
        ),
        lambda: run.state.take_over(schemas.NOTE_FILES),
    )
    return tasks, vault


@job_once_per_run
def create_missing_notes(run: Run) -> None:
    """Create a note for each top-level task title that does not have one."""
    tasks, vault = _tasks_and_vault(run)
    steps.create_notes(run, vault, tasks)
    run.state.append(
        schemas.NOTE_FILES, created_files(run.read(schemas.CREATE_PLAN), run.as_of)
    )


def _stage_renames(run: Run, tasks: DataFrame | None = None) -> None:
    tasks, vault = _tasks_and_vault(run, tasks)
    steps.rename_notes(run, vault, tasks)
    plan = run.read(schemas.RENAME_PLAN)
    old_paths = moves.filter_accepted(plan).select("path")
    stale_files = run.read(schemas.NOTE_FILES).join(old_paths, "path", "left_semi")
    renamed_files = renaming.apply_renames(stale_files, plan)
    run.together(
        lambda: run.state.append(schemas.NOTE_FILES, renamed_files, removed=old_paths),
        lambda: renames.stage_rename_log(run),
    )


@job_once_per_run
def rename_stale_notes(run: Run, tasks: DataFrame | None = None) -> None:
    """Rename notes to match their tasks and log the renames. Only renamed notes are rewritten.

    ``tasks`` holds rows of an all-tasks table and defaults to what a snapshot would produce now.
    """
    _stage_renames(run, tasks)


@job_once_per_run
def repair_links(run: Run) -> None:
    """Rewrite links to their targets' current names, following any number of logged renames."""
    renames.stage_link_repair(run)


@job_once_per_run
def repair_renamed_links(run: Run) -> None:
    """Like :func:`repair_links`, but rename stale notes first if no renames are pending repair."""
    if renames.awaiting_repair(run).isEmpty():
        _stage_renames(run)
        # All links predate these renames, regardless of their file timestamps.
        renames.stage_link_repair(
            run, renames.logged_until(run.state) - renames.INSTANT
        )
    else:
        renames.stage_link_repair(run)


@job_once_per_run
def cycle_archive(run: Run) -> None:
    """Archive inactive orphans, restore linked notes, and rewrite the archive log and index."""
    vault, _ = run.together(
        lambda: steps.run_archive_cycle(run, steps.open_vault(run, keep=materialize)),
        lambda: steps.bootstrap_tiers(run),
    )
    _run_stages(run, vault, steps.stage_tiers, steps.stage_log, steps.stage_index)


@job
def compact_files(run: Run) -> None:
    """Compact both tiers, dropping file versions superseded by moves and edits.

    The bucket count is set to the session's shuffle partition count, so this also rebuckets them.
    """
    tiers = steps.TIERS.values()
    run.together(
        *(partial(run.state.replace, table, run.read(table)) for table in tiers)
    )


def preview_archive_cycle(run: Run, stage: Callable[[Run, steps.Vault], None]) -> State:
    """Publish one output of an archive cycle, such as its log or index, without moving files.

    The output is inconsistent with the current files, so it is written to a new state directory.
    """
    preview_run = replace(
        run, state=State(run.spark, new_scratch_path(run.spark), run.state)
    )
    vault = steps.open_vault(run, keep=materialize)
    return job(stage)(preview_run, steps.run_archive_cycle(preview_run, vault))


def published_files(state: State) -> DataFrame:
    """Return the state's live notes and archived files, labeled by ``tier``."""
    live_notes = corpus.filter_notes(state.read(schemas.NOTE_FILES))
    return moves.union_tiers(live_notes, state.read(schemas.ARCHIVE_STORE))


def files_with_last_action(state: State) -> DataFrame:
    """Like :func:`published_files`, with each file's move ``action`` (``kept`` if not moved)."""
    file_moves = state.read(schemas.MOVES)
    live_files, archived_files = (
        moves.with_move_action(state.read(table), tier, file_moves)
        for tier, table in steps.TIERS.items()
    )
    return moves.union_tiers(corpus.filter_notes(live_files), archived_files)


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``(tier, path)`` pairs ``added`` or ``removed`` between two sets of files."""
    deltas = [
        files.select("tier", "path", lit(sign).alias("change"))
        for files, sign in ((before, -1), (after, 1))
    ]
    net_changes = (
        union_all(*deltas).groupBy("tier", "path").agg(F.sum("change").alias("balance"))
    )
    return net_changes.filter("balance != 0").selectExpr(
        "tier", "path", "if(balance > 0, 'added', 'removed') AS change"
    )


def summary(state: State) -> DataFrame:
    """Summarize the last sync as one ``total`` per ``metric``."""
    metric_sources = {
        "tasks_written": state.read(schemas.ALL_TASKS),
        "notes_restored": state.read(schemas.MOVES).filter("action = 'restored'"),
        "notes_in_archive": state.read(schemas.ARCHIVE_LOG),
    }
    return union_all(
        *(
            df.select(lit(metric).alias("metric"), count("*").alias("total"))
            for metric, df in metric_sources.items()
        )
    )
