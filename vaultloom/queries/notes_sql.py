"""SQL equivalents of the vault scan and note report queries."""

from vaultloom.queries.common_sql import (
    NOTE_TASK_REFS,
    IDLE_DAYS,
    PARSED_NOTES,
    directory,
    file_name,
    note_name,
    strip_whitespace,
)

_UNPINNED_NAME = f"replace({file_name('path')}, '+', '')"

FOLDER_CATALOG = f"""
SELECT {strip_whitespace(_UNPINNED_NAME)} AS folder, path FROM dirs WHERE NOT contains(path, '.')
"""

LINK_OCCURRENCES = f"""
SELECT path AS file, CAST(generate_subscripts(links, 1) AS INT) AS position,
    unnest(links) AS outlinks
FROM ({PARSED_NOTES})
UNION ALL SELECT path, 0, NULL FROM ({PARSED_NOTES}) WHERE len(links) = 0
"""

NOTE_TAGS = f"SELECT path, tags FROM ({PARSED_NOTES})"

NOTE_TASK_IDS = f"SELECT path, ids FROM ({PARSED_NOTES})"

NOTES_WITH_MARKER = f"""
SELECT path, {file_name("path")} AS title, mtime
FROM ({PARSED_NOTES}) WHERE contains(text, '#todoist')
"""

NOTES_SNAPSHOT = f"""
SELECT DISTINCT {file_name("path")} AS title, path, ctime, mtime,
    unnest(if(len(ids) = 0, [NULL], ids)) AS ids, tags
FROM ({PARSED_NOTES})
"""

DELETED_IDS = f"FROM prior_notes ANTI JOIN ({NOTE_TASK_REFS}) c ON c.id = ids WHERE ids IS NOT NULL"

MERGED_TOMBSTONES = f"""
SELECT * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM ({DELETED_IDS}) UNION ALL SELECT *, 1 FROM deleted_notes)
QUALIFY row_number() OVER (PARTITION BY ids ORDER BY age, path) = 1
"""

CORPUS_SNAPSHOT = f"""
SELECT 'live' AS state, * FROM ({NOTES_SNAPSHOT})
UNION ALL SELECT 'deleted', * FROM ({MERGED_TOMBSTONES})
"""

INCREMENTAL_RESCAN = f"""
SELECT DISTINCT *, true AS reused
FROM prior_notes SEMI JOIN ({PARSED_NOTES}) USING (path, ctime, mtime)
UNION ALL SELECT *, false FROM ({NOTES_SNAPSHOT}) ANTI JOIN prior_notes USING (path, ctime, mtime)
"""

SNAPSHOT_CHANGES = f"""
WITH notes AS ({PARSED_NOTES}),
vanished AS (SELECT DISTINCT path, ids FROM prior_notes ANTI JOIN notes USING (path)),
appeared AS (SELECT path, ids FROM ({NOTES_SNAPSHOT}) ANTI JOIN prior_notes USING (path))
SELECT v.path, if(count(a.path) > 0, 'moved_away', 'removed') AS change, min(a.path) AS other_path
FROM vanished v LEFT JOIN appeared a ON a.ids = nullif(v.ids, '') GROUP BY v.path
UNION ALL
SELECT a.path, if(count(v.path) > 0, 'moved_here', 'added'), min(v.path)
FROM appeared a LEFT JOIN vanished v ON a.ids = nullif(v.ids, '') GROUP BY a.path
UNION ALL
SELECT path, 'edited', NULL FROM notes JOIN prior_notes p USING (path)
GROUP BY path, notes.mtime HAVING notes.mtime <> max(p.mtime)
"""

_TAG_USES = f"FROM (SELECT path, mtime, unnest(tags) AS tag FROM ({PARSED_NOTES})) WHERE tag <> ''"

TAG_USAGE = f"""
SELECT tag, count(DISTINCT path) AS notes, count(*) AS occurrences, max(mtime) AS last_used
FROM ({_TAG_USES}) GROUP BY tag
"""

TAG_PAIRS = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS users
    FROM (SELECT DISTINCT path, tag FROM ({_TAG_USES})))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS notes,
    count(*) * (SELECT count(*) FROM ({PARSED_NOTES})) / (a.users * b.users) AS lift
FROM uses a JOIN uses b ON a.path = b.path AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.users, b.users
"""

FOLDER_ROLLUP = f"""
SELECT d.path, count(*) FILTER ({directory("n.path")} = d.path) AS own_notes,
    count(n.path) AS total_notes, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
    max(mtime) AS last_modified
FROM dirs d LEFT JOIN (SELECT path, strlen(text) AS bytes, mtime FROM ({PARSED_NOTES})) n
    ON starts_with(n.path, d.path || '/')
WHERE NOT contains(d.path, '.') GROUP BY d.path
"""

NOTE_IDLE_DAYS = f"SELECT path, {IDLE_DAYS} AS idle_time FROM ({PARSED_NOTES})"

PATH_PARTS = rf"""
SELECT path, {directory("path")} AS dir_path, {file_name("path")} AS file_name,
    {note_name("path")} AS fname, regexp_extract(path, '\.[^./]*$') AS extension
FROM note_files
"""
