"""SQL equivalents of the orphan, archive cycle and archive report queries."""

from vaultloom.queries.common_sql import (
    DISTINCT_LINKS,
    IDLE_DAYS,
    INDEX_PATH,
    IS_NOTE,
    NON_INDEX_LINKS,
    PARSED_NOTES,
    RUN_TIME,
    directory,
    file_name,
    note_name,
)

_ORPHANS = f"""
FROM ({PARSED_NOTES}) WHERE len(links) = 0 AND fname NOT IN (SELECT target FROM ({DISTINCT_LINKS}))
"""

ORPHAN_NOTES = f"""
SELECT path AS file, fname, greatest(ctime, mtime) AS last_touched FROM ({_ORPHANS})
"""

ORPHAN_DETAILS = f"""
SELECT DISTINCT path AS file, fname, ctime, mtime,
    unnest(if(len(ids) = 0, [NULL], ids)) AS todoist_id, {IDLE_DAYS} AS idle_time
FROM ({_ORPHANS})
"""

ORPHANS_BY_IDLE = f"""
SELECT row_number() OVER (ORDER BY idle_time, file, todoist_id) AS position,
    file, fname, todoist_id, idle_time
FROM ({ORPHAN_DETAILS})
"""

ARCHIVE_CANDIDATES = f"""
SELECT *, {RUN_TIME} AS archival_timestamp FROM ({ORPHAN_DETAILS}) WHERE idle_time > 60
"""

ARCHIVE_MEMBERS = f"SELECT DISTINCT {note_name('path')} AS fname FROM archive_store"

RECONCILED_ARCHIVE_LOG = f"FROM archived_notes WHERE fname IN ({ARCHIVE_MEMBERS})"

RESTORE_PLAN = f"""
SELECT fname, {file_name("log.file")} AS file, {directory("log.file")} AS dir_path,
    fname IN ({ARCHIVE_MEMBERS}) AS stored
FROM archived_notes log WHERE fname IN (SELECT target FROM ({NON_INDEX_LINKS}))
"""

TIERS_AFTER_ARCHIVING = f"""
WITH leaving AS (SELECT file AS path FROM ({ARCHIVE_CANDIDATES}))
SELECT 'live' AS tier, path, 'kept' AS action, text, ctime, mtime
FROM note_files ANTI JOIN leaving USING (path)
UNION ALL
SELECT 'archive', path, 'archived', text, ctime, mtime
FROM note_files SEMI JOIN leaving USING (path)
UNION ALL
SELECT 'archive', path, 'kept', text, ctime, mtime FROM archive_store ANTI JOIN leaving USING (path)
"""


def _build_restore_sql(tiers_sql: str) -> str:
    return f"""
    WITH tiers AS ({tiers_sql}),
    restored AS (
        FROM tiers WHERE tier = 'archive'
            AND {note_name("path")} IN (SELECT fname FROM ({RESTORE_PLAN}))
            AND path NOT IN (SELECT path FROM tiers WHERE tier = 'live'))
    FROM tiers ANTI JOIN restored USING (tier, path)
    UNION ALL SELECT 'live', path, 'restored', text, {RUN_TIME}, {RUN_TIME} FROM restored
    """


TIERS_AFTER_RESTORING = _build_restore_sql("""
SELECT 'live' AS tier, path, 'kept' AS action, text, ctime, mtime FROM note_files
UNION ALL SELECT 'archive', path, 'kept', text, ctime, mtime FROM archive_store
""")

TIERS_AFTER_CYCLE = _build_restore_sql(TIERS_AFTER_ARCHIVING)

IS_LISTED = f"tier = 'archive' OR {IS_NOTE} AND path <> {INDEX_PATH}"

ARCHIVE_CYCLE = f"FROM ({TIERS_AFTER_CYCLE}) WHERE {IS_LISTED}"

_NAMES_AFTER_CYCLE = f"""
SELECT DISTINCT {note_name("path")} AS fname FROM ({TIERS_AFTER_CYCLE}) WHERE tier = 'archive'
"""

MERGED_ARCHIVE_LOG = f"""
SELECT * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM ({ARCHIVE_CANDIDATES}) UNION ALL SELECT *, 1 FROM archived_notes)
WHERE fname IN ({_NAMES_AFTER_CYCLE})
QUALIFY 1 = row_number() OVER (
    PARTITION BY fname ORDER BY archival_timestamp DESC, file, todoist_id NULLS LAST, age)
"""

ARCHIVE_INDEX = f"""
SELECT *, position || '. [[' || fname || ']]' AS line
FROM (SELECT row_number() OVER (ORDER BY fname) AS position, fname FROM ({_NAMES_AFTER_CYCLE}))
"""

ARCHIVE_AUDIT = f"""
WITH stored AS (SELECT path, {note_name("path")} AS fname FROM archive_store),
counted AS (
    SELECT fname, (SELECT count(*) FROM stored s WHERE s.fname = n.fname) AS stored_files,
        (SELECT count(*) FROM ({PARSED_NOTES}) m WHERE m.fname = n.fname) AS live_notes
    FROM (SELECT fname FROM stored UNION SELECT fname FROM archived_notes) n)
SELECT *,
    CASE WHEN stored_files = 0 THEN 'lost'
         WHEN fname NOT IN (SELECT fname FROM archived_notes) THEN 'unlogged'
         WHEN stored_files > 1 THEN 'ambiguous'
         WHEN fname IN (SELECT fname FROM stored SEMI JOIN note_files USING (path)) THEN 'blocked'
         ELSE 'ok' END AS status
FROM counted
"""

RETENTION_FORECAST = f"""
SELECT *, CAST(sum(notes) OVER (ORDER BY run_date) AS BIGINT) AS notes_so_far
FROM (SELECT greatest(CAST(greatest(ctime, mtime) - INTERVAL 1 MICROSECOND AS DATE) + 62,
                      DATE '2024-02-01') AS run_date,
          count(*) AS notes, CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS size_bytes
      FROM ({_ORPHANS}) GROUP BY run_date)
"""
