"""The vault steps of the sync job.

Note text is parsed once, when the vault is opened. Each later step rescans only the files it added
or removed, and records moves instead of applying them. The text is not read again until the moved
files are written.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vaultloom import schemas
from vaultloom.operators import corpus, creation, links, moves, renaming, retention
from vaultloom.operators.keyed import apply_to_keys, filter_possible_keys
from vaultloom.plans import index
from vaultloom.plans.running import Run
from vaultloom.sources.scratch import materialize
from vaultloom.sources.tables import empty_table

TIERS = {moves.LIVE: schemas.NOTE_FILES, moves.ARCHIVE: schemas.ARCHIVE_STORE}


@dataclass(frozen=True)
class Vault:
    """Immutable vault state passed from one step to the next.

    Attributes:
        created: Files created so far, including text, at their paths before ``moves``.
        store: Archived files, including text, at their paths before ``moves``.
        moves: Moves planned so far.
        paths: Current paths of all live files.
        notes: Current parsed notes.
        tombstones: Task ids removed from the vault so far.
        archived: Archive log rows for the notes archived so far.
        indexed: Link targets of the generated index, if it is not stored among the files.
    """

    created: DataFrame
    store: DataFrame
    moves: DataFrame
    paths: DataFrame
    notes: DataFrame
    tombstones: DataFrame
    archived: DataFrame
    indexed: DataFrame | None

    def with_files(self, new_files: DataFrame) -> "Vault":
        """Return a copy with the new files' paths and parsed notes added."""
        return replace(
            self,
            paths=self.paths.unionByName(new_files.select("path")),
            notes=self.notes.unionByName(corpus.parse_notes(new_files)),
        )

    def without_paths(self, removed_paths: DataFrame) -> "Vault":
        """Return a copy without these paths, tombstoning ids that no remaining note references."""
        remaining_notes = apply_to_keys(
            self.notes,
            "path",
            removed_paths,
            lambda notes: notes.join(removed_paths, "path", "left_anti"),
        )
        removed_notes = filter_possible_keys(self.notes, "path", removed_paths).join(
            removed_paths, "path", "left_semi"
        )
        removed_snapshot = corpus.notes_snapshot(removed_notes)
        return replace(
            self,
            paths=self.paths.join(removed_paths, "path", "left_anti"),
            notes=remaining_notes,
            tombstones=_update_tombstones(
                removed_snapshot, remaining_notes, self.tombstones
            ),
        )


def _update_tombstones(
    old_snapshot: DataFrame, notes: DataFrame, tombstones: DataFrame
) -> DataFrame:
    deleted = corpus.detect_deleted(old_snapshot, corpus.notes_snapshot(notes))
    return corpus.merge_tombstones(deleted, tombstones)


def _build_index_path_df(run: Run) -> DataFrame:
    return run.spark.range(1, numPartitions=1).select(
        lit(run.rules.index_path).alias("path")
    )


def open_vault(run: Run, keep: Callable[[DataFrame], DataFrame] | None = None) -> Vault:
    """Scan the vault's files and compare them with the stored snapshot.

    ``keep`` optionally materializes the parsed notes, which is worthwhile if several steps read them.
    """
    files = run.read(schemas.NOTE_FILES)
    indexed_names = index.indexed_names(run)
    notes = corpus.parse_notes(files)
    notes = keep(notes) if keep else notes
    paths = files.select("path")
    if indexed_names is not None:
        paths = paths.filter(col("path") != run.rules.index_path).union(
            _build_index_path_df(run)
        )
    return Vault(
        created=empty_table(run.spark, schemas.NOTE_FILES),
        store=run.read(schemas.ARCHIVE_STORE),
        moves=empty_table(run.spark, schemas.MOVES),
        paths=paths,
        notes=notes,
        tombstones=_update_tombstones(
            run.read(schemas.NOTES), notes, run.read(schemas.TOMBSTONES)
        ),
        archived=empty_table(run.spark, schemas.ARCHIVE_LOG),
        indexed=indexed_names,
    )


def create_notes(run: Run, vault: Vault, tasks: DataFrame) -> Vault:
    """Stage the create plan and add the planned notes to the vault."""
    archive_log = run.read(schemas.ARCHIVE_LOG)
    unmatched_tasks = creation.tasks_without_notes(
        tasks, vault.notes, archive_log, vault.tombstones
    )
    catalog = corpus.folder_catalog(run.read(schemas.DIRS))
    plan = run.state.replace(
        schemas.CREATE_PLAN,
        creation.create_plan(unmatched_tasks, catalog, vault.paths, run.rules),
    )
    updated_vault = replace(
        vault, created=creation.apply_creates(vault.created, plan, run.as_of)
    )
    return updated_vault.with_files(creation.created_files(plan, run.as_of))


def rename_notes(run: Run, vault: Vault, tasks: DataFrame) -> Vault:
    """Stage and apply the rename plan. Renamed notes keep their ids, so no tombstones are added."""
    plan = run.state.replace(
        schemas.RENAME_PLAN, renaming.rename_plan(tasks, vault.notes, vault.paths)
    )
    return replace(
        vault,
        moves=moves.compose_moves(vault.moves, moves.rename_moves(plan)),
        paths=renaming.apply_renames(vault.paths, plan),
        notes=renaming.rename_mined(vault.notes, plan),
    )


def run_archive_cycle(run: Run, vault: Vault) -> Vault:
    """Archive inactive orphans, restore linked notes, drop the old index, and stage the moves.

    Archive and restore moves are planned from the same initial vault state. They cannot conflict,
    because a restored name has inbound links and an archived one does not.
    """
    store = vault.store

    def find_archive_candidates() -> DataFrame:
        orphans = links.orphan_notes(vault.notes, vault.indexed)
        return materialize(retention.archive_candidates(orphans, run.as_of, run.rules))

    def plan_restores() -> DataFrame:
        relinked = retention.relinked_entries(
            vault.notes, run.read(schemas.ARCHIVE_LOG), run.rules
        )
        return materialize(moves.restore_moves(relinked, vault.paths, store))

    candidates, restore_moves = run.together(find_archive_candidates, plan_restores)
    cycle_moves = moves.archive_moves(candidates, store).unionByName(restore_moves)
    all_moves = run.state.replace(
        schemas.MOVES, moves.compose_moves(vault.moves, cycle_moves)
    )
    removed_paths = candidates.selectExpr("file AS path").union(
        _build_index_path_df(run)
    )
    updated_vault = vault.with_files(
        moves.restored_files(store, restore_moves, run.as_of)
    )
    return replace(
        updated_vault.without_paths(removed_paths), moves=all_moves, archived=candidates
    )


def bootstrap_tiers(run: Run) -> None:
    """Bucket the input files unless the state already has them. This is their only shuffle."""
    run.together(*(partial(run.state.take_over, table) for table in TIERS.values()))


def stage_tiers(run: Run, vault: Vault) -> None:
    """Stage the live files and the archive store. Only created and moved files are written."""
    existing_files = moves.apply_moves(
        *map(run.read, TIERS.values()), vault.moves, run.as_of
    )
    created_files = moves.apply_tier_moves(
        vault.created, moves.LIVE, vault.moves, run.as_of
    )
    added_files = existing_files.filter("action != 'kept'").union(created_files)
    is_index = (col("tier") == moves.LIVE) & (col("path") == run.rules.index_path)
    old_index = _build_index_path_df(run).select(lit(moves.LIVE).alias("tier"), "path")
    removed_paths = vault.moves.select("tier", "path").union(old_index)

    def stage_tier(tier: str, table: schemas.Table) -> None:
        in_tier = col("tier") == tier
        run.state.append(
            table,
            added_files.filter(in_tier & ~is_index),
            removed=removed_paths.filter(in_tier),
        )

    run.together(*(partial(stage_tier, tier, table) for tier, table in TIERS.items()))


def _get_archived_names(vault: Vault) -> DataFrame:
    return retention.archive_members(moves.stored_paths(vault.store, vault.moves))


def stage_log(run: Run, vault: Vault) -> None:
    """Stage the archive log, adding newly archived notes and dropping those no longer archived."""
    merged_log = retention.merge_archive_log(
        vault.archived, run.read(schemas.ARCHIVE_LOG)
    )
    archive_log = retention.reconcile_archive_log(
        merged_log, _get_archived_names(vault)
    )
    run.state.replace(schemas.ARCHIVE_LOG, archive_log)


def stage_index(run: Run, vault: Vault) -> None:
    """Stage the index of archived note names."""
    index.stage_index(run, retention.archive_index(_get_archived_names(vault)))


def stage_scan(run: Run, vault: Vault) -> None:
    """Stage the vault's folders, links, notes and tombstones."""
    state = run.state
    run.together(
        lambda: state.replace(
            schemas.VAULT_FOLDERS, corpus.folder_catalog(run.read(schemas.DIRS))
        ),
        lambda: state.replace(schemas.OUTLINKS, corpus.extract_links(vault.notes)),
        lambda: state.replace(schemas.NOTES, corpus.notes_snapshot(vault.notes)),
        lambda: state.replace(schemas.TOMBSTONES, vault.tombstones),
    )


def add_index_to_scan(run: Run) -> None:
    """Append the generated index, if any, to the staged links and notes tables."""
    if generated_index := index.Index.of(run):
        run.together(
            lambda: run.state.append(schemas.OUTLINKS, generated_index.edges),
            lambda: run.state.append(
                schemas.NOTES, corpus.notes_snapshot(generated_index.note())
            ),
        )
