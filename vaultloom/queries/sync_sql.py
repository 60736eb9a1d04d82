"""SQL for the full sync, with each step reading the output tables of the previous step."""

from vaultloom.queries import archive_sql, notes_sql, reconcile_sql, tasks_sql
from vaultloom.queries.common_sql import (
    INDEX_PATH,
    IS_NOTE,
    RUN_TIME,
    file_name,
    substitute_tables,
)

_STATE_TABLES = (
    "completed_tasks_history",
    "prior_notes",
    "deleted_notes",
    "archived_notes",
    "archive_store",
)


def _build_sync_ctes(run: str, **tables: str) -> str:
    """Build the CTEs for one sync. Output tables are named ``<run>_<table>``."""

    def render_step(
        statement: str, files_cte: str | None = None, **overrides: str
    ) -> str:
        files_override = {"note_files": f"{run}_{files_cte}"} if files_cte else {}
        return substitute_tables(statement, **{**tables, **files_override, **overrides})

    def build_rescan_ctes(scan_num: int, files_cte: str | None) -> dict[str, str]:
        previous = {
            name: f"{run}_{name}{scan_num - 1}"
            for name in ("prior_notes", "deleted_notes")
        }
        return {
            f"prior_notes{scan_num}": render_step(notes_sql.NOTES_SNAPSHOT, files_cte),
            f"deleted_notes{scan_num}": render_step(
                notes_sql.MERGED_TOMBSTONES,
                files_cte,
                **(previous if scan_num > 1 else {}),
            ),
        }

    ctes = {
        "completed_tasks_history": render_step(tasks_sql.INGESTED_HISTORY),
        **build_rescan_ctes(1, None),
        "created": render_step(reconcile_sql.FILES_AFTER_CREATES),
        **build_rescan_ctes(2, "created"),
        "renamed": render_step(reconcile_sql.FILES_AFTER_RENAMES, "created"),
        **build_rescan_ctes(3, "renamed"),
        "tiers": render_step(archive_sql.TIERS_AFTER_CYCLE, "renamed"),
        "archived_notes": render_step(archive_sql.MERGED_ARCHIVE_LOG, "renamed"),
        "archive_store": f"SELECT path, text, ctime, mtime FROM {run}_tiers WHERE tier = 'archive'",
        "note_files": f"""
            SELECT path, text, ctime, mtime FROM {run}_tiers
            WHERE tier = 'live' AND path <> {INDEX_PATH}
            UNION ALL
            SELECT {INDEX_PATH}, string_agg(line, chr(10) ORDER BY position), {RUN_TIME}, {RUN_TIME}
            FROM ({render_step(archive_sql.ARCHIVE_INDEX, "renamed")})""",
        **build_rescan_ctes(4, "note_files"),
        "prior_notes": f"FROM {run}_prior_notes4",
        "deleted_notes": f"FROM {run}_deleted_notes4",
        "result": f"SELECT * EXCLUDE (action) FROM {run}_tiers WHERE {archive_sql.IS_LISTED}",
    }
    return ", ".join(
        f"{run}_{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )


_TODAY_CTES = _build_sync_ctes("today")
_FIRST_SYNC_CTES = _build_sync_ctes(
    "today", **{name: f"no_{name}" for name in _STATE_TABLES}
)
_EMPTY_STATE_CTES = ", ".join(
    f"no_{name} AS (FROM {name} LIMIT 0)" for name in _STATE_TABLES
)
_TOMORROW_CTES = _build_sync_ctes(
    "tomorrow", **{name: f"today_{name}" for name in (*_STATE_TABLES, "note_files")}
)

FULL_SYNC = f"WITH {_TODAY_CTES} FROM today_result"

TREE_AFTER_SYNC = f"""
WITH {_TODAY_CTES},
too_long AS (FROM today_note_files WHERE strlen({file_name("path")}) > 255),
written AS (SELECT path, text FROM today_note_files ANTI JOIN too_long USING (path)),
renames AS (FROM ({substitute_tables(reconcile_sql.RENAME_PLAN, note_files="today_created")})),
files AS MATERIALIZED (
    FROM written
    UNION ALL
    SELECT path, text FROM note_files JOIN renames USING (path) ANTI JOIN written USING (path)
    WHERE {IS_NOTE} AND status = 'ok' AND new_path IN (SELECT path FROM too_long)),
folders AS (
    SELECT DISTINCT unnest([array_to_string(parts[:n], '/') FOR n IN range(2, len(parts))]) AS path
    FROM (SELECT string_split(path, '/') AS parts
          FROM (SELECT path FROM files UNION SELECT path || '/' FROM dirs)))
SELECT path, 'file' AS kind, strlen(coalesce(text, '')) AS size_bytes,
    sha256(coalesce(text, '')) AS sha256, NULL AS folder
FROM files
UNION ALL
SELECT path, 'directory', NULL, NULL, folder
FROM folders LEFT JOIN ({substitute_tables(notes_sql.FOLDER_CATALOG, dirs="folders")}) USING (path)
"""

FIRST_SYNC = f"WITH {_EMPTY_STATE_CTES}, {_FIRST_SYNC_CTES} FROM today_result"

REPEAT_SYNC = f"""
WITH {_TODAY_CTES}, {_TOMORROW_CTES.replace(RUN_TIME, f"({RUN_TIME} + INTERVAL 1 DAY)")}
SELECT tier, path, 'added' AS change FROM tomorrow_result ANTI JOIN today_result USING (tier, path)
UNION ALL
SELECT tier, path, 'removed' FROM today_result ANTI JOIN tomorrow_result USING (tier, path)
"""

SYNC_SUMMARY = f"""
WITH {_TODAY_CTES}
SELECT 'tasks_written' AS metric, count(*) AS total FROM ({tasks_sql.TASK_SNAPSHOT})
UNION ALL SELECT 'notes_restored', count(*) FROM today_tiers WHERE action = 'restored'
UNION ALL SELECT 'notes_in_archive', count(*) FROM today_archived_notes
"""
