"""SQL for note creation, note renaming and task-to-note reconciliation audits."""

from vaultloom.queries.common_sql import (
    NOTE_TASK_REFS,
    PARSED_NOTES,
    RUN_TIME,
    directory,
    file_name,
    note_name,
    strip_whitespace,
)
from vaultloom.queries.notes_sql import FOLDER_CATALOG, NOTES_SNAPSHOT
from vaultloom.queries.tasks_sql import ROOT_TASKS, TASK_SNAPSHOT

_LABEL = """
[CASE WHEN l IN ('mindfulness', 'discipline') THEN 'journal' WHEN l = 'obsidian' THEN 'fleeter'
      ELSE coalesce(l, 'todoist') END
 FOR l IN if(len(labels) > 0, labels, ['todoist']) IF l IS DISTINCT FROM 'wait'][1]
"""
_FOLDERS = (
    f"SELECT folder AS label, min(path) AS folder FROM ({FOLDER_CATALOG}) GROUP BY 1"
)
_WORDS = "FOR w IN string_split(content, ' ') IF NOT contains(w, '@')"
_CREATE_TITLE = (
    f"coalesce(array_to_string([upper(w[1]) || lower(w[2:]) {_WORDS}], ' '), '')"
)
_RENAME_TITLE = strip_whitespace(
    f"coalesce(array_to_string([w {_WORDS} AND NOT contains(w, '!')], ' '), '')"
)
_BAD_TITLE = r"regexp_matches(replace(title, '?', ''), '^$|[/\\]')"
_NOTE_TEXT = """
concat_ws(chr(10), '---', 'taskid: "' || id || '"', '---',
    if(label = 'todoist', '#todoist', '#todoist #' || label), '[View in Todoist](' || url || ')',
    '# Description / Objective', '# Notes')
"""
_OPEN_ROOTS = f"""
SELECT DISTINCT id, {_LABEL} AS label, content, url FROM active_tasks WHERE parent_id IS NULL
"""
_KNOWN_NOTE_TASK_IDS = "SELECT ids FROM prior_notes UNION SELECT ids FROM deleted_notes"

TITLES_FOR_CREATE = f"SELECT id, {_CREATE_TITLE} AS title FROM task_details"

TITLES_FOR_RENAME = f"SELECT id, {_RENAME_TITLE} AS title FROM task_details"

TASK_FOLDERS = f"""
FROM (SELECT id, {_LABEL} AS label FROM task_details) LEFT JOIN ({_FOLDERS}) USING (label)
"""

ROUTED_LABELS = f"""
SELECT id, label, folder FROM ({_OPEN_ROOTS}) LEFT JOIN ({_FOLDERS}) USING (label)
"""

RENDERED_NOTES = f"""
SELECT id, label, {_CREATE_TITLE} AS title, replace(title, '?', '') || '.md' AS file_name,
    {_NOTE_TEXT} AS text
FROM ({_OPEN_ROOTS}) WHERE label IS NOT NULL
"""

TASKS_WITHOUT_NOTES = f"""
SELECT id, uid, content, created_at, labels, url FROM ({ROOT_TASKS})
ANTI JOIN (SELECT id FROM ({NOTE_TASK_REFS}) UNION {_KNOWN_NOTE_TASK_IDS}
           UNION SELECT todoist_id FROM archived_notes) USING (id)
"""

TASK_NOTE_PAIRS = f"""
SELECT coalesce(id, ids) AS task_id, path,
    CASE WHEN path IS NULL THEN 'task_only' WHEN id IS NULL THEN 'note_only' ELSE 'paired' END
        AS status,
    coalesce(task_rows, 0) AS task_rows
FROM (SELECT id, count(*) AS task_rows FROM ({ROOT_TASKS}) GROUP BY id)
FULL JOIN ({NOTES_SNAPSHOT}) ON id = ids
"""

CREATE_PLAN = f"""
WITH oldest AS (
    SELECT *, {_LABEL} AS label, {_CREATE_TITLE} AS title FROM ({TASKS_WITHOUT_NOTES})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY content ORDER BY created_at NULLS LAST, id, uid NULLS FIRST)),
requests AS (
    SELECT title, id, label, url, folder || '/' || replace(title, '?', '') || '.md' AS path,
        CASE WHEN folder IS NULL THEN 'no_folder' WHEN {_BAD_TITLE} THEN 'bad_title' END AS obstacle
    FROM oldest LEFT JOIN ({_FOLDERS}) USING (label) WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY content) = 1)
SELECT title, id, label, path,
    coalesce(obstacle, if(path IN (SELECT path FROM note_files)
        OR row_number() OVER (PARTITION BY path, obstacle ORDER BY id, title) > 1,
        'path_conflict', 'ok')) AS status,
    {_NOTE_TEXT} AS text
FROM requests
"""

FILES_AFTER_CREATES = f"""
FROM note_files
UNION ALL SELECT path, text, {RUN_TIME}, {RUN_TIME} FROM ({CREATE_PLAN}) WHERE status = 'ok'
"""

TASK_CHILDREN = f"""
WITH tasks AS ({TASK_SNAPSHOT})
SELECT id, uid, content, created_at,
    (SELECT count(*) FROM tasks c WHERE c.parent_id = t.id) AS child_rows,
    (SELECT max(c.created_at) FROM tasks c WHERE c.parent_id = t.id) AS child_created_at
FROM tasks t WHERE parent_id IS NULL
"""

TASK_LAST_MODIFIED = f"""
SELECT id, content, greatest(created_at, child_created_at) AS task_modified FROM ({TASK_CHILDREN})
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY task_modified DESC NULLS LAST, uid NULLS FIRST)
"""

STALE_NOTE_NAMES = f"""
SELECT id, path, {_RENAME_TITLE} AS title, task_modified
FROM ({TASK_LAST_MODIFIED})
JOIN (FROM ({NOTE_TASK_REFS}) QUALIFY path = min(path) OVER (PARTITION BY id)) USING (id)
WHERE lower(title) <> lower(fname) AND mtime <= task_modified
"""

RENAME_PLAN = f"""
WITH requests AS (
    SELECT *, {directory("path")} || '/' || replace(title, '?', '') || '.md' AS new_path,
        CASE WHEN {_BAD_TITLE} THEN 'bad_title' WHEN new_path = path THEN 'no_change' END AS status
    FROM ({STALE_NOTE_NAMES})),
one_per_note AS (
    SELECT * REPLACE (coalesce(status,
        if(id > min(id) OVER (PARTITION BY path, status), 'superseded', NULL)) AS status)
    FROM requests)
SELECT * REPLACE (coalesce(status, if(new_path IN (SELECT path FROM note_files)
    OR id > min(id) OVER (PARTITION BY new_path, status), 'path_conflict', 'ok')) AS status)
FROM one_per_note
"""

_RENAMES = f"SELECT path, new_path FROM ({RENAME_PLAN}) WHERE status = 'ok'"

FILES_AFTER_RENAMES = f"""
SELECT coalesce(new_path, path) AS path, text, ctime, mtime
FROM note_files LEFT JOIN ({_RENAMES}) USING (path)
"""

RELINKED_NOTES = rf"""
WITH notes AS ({PARSED_NOTES}),
new_names AS (
    SELECT fname AS target, {note_name("new_path")} AS new_name
    FROM (FROM notes QUALIFY count(*) OVER (PARTITION BY fname) = 1)
    JOIN ({_RENAMES}) USING (path)),
pieces AS (
    SELECT path, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (SELECT path, regexp_extract_all(text, '\[\[[^\r\n]*?\]\]|[^\[]+|\[') AS pieces
          FROM notes))
SELECT path, count(new_name) AS links_changed,
    string_agg(coalesce('[[' || new_name || piece[length(target) + 3:], piece), '' ORDER BY place)
        AS text
FROM pieces LEFT JOIN new_names
    ON target = if(starts_with(piece, '[['), split_part(piece[3:-3], '|', 1), NULL)
GROUP BY path HAVING links_changed > 0
"""

NOTE_COVERAGE_BY_LABEL = f"""
SELECT label, folder, count(*) AS tasks, count(*) FILTER (rank = 1) AS live,
    count(*) FILTER (rank = 2) AS archived, count(*) FILTER (rank = 3) AS deleted,
    count(*) FILTER (rank = 4) AS missing
FROM (SELECT *, CASE WHEN id IN (SELECT id FROM ({NOTE_TASK_REFS})) THEN 1
                     WHEN id IN (SELECT todoist_id FROM archived_notes) THEN 2
                     WHEN id IN ({_KNOWN_NOTE_TASK_IDS}) THEN 3 ELSE 4 END AS rank
      FROM ({ROUTED_LABELS}))
WHERE label IS NOT NULL GROUP BY label, folder
"""

MISFILED_NOTES = f"""
SELECT *, new_path IN (SELECT path FROM note_files) AS taken
FROM (SELECT path, id, label, folder, folder || '/' || {file_name("path")} AS new_path
      FROM ({ROUTED_LABELS}) JOIN ({NOTE_TASK_REFS}) USING (id) WHERE NOT starts_with(path, folder || '/'))
"""

TASK_ID_AUDIT = f"""
WITH records AS (FROM task_details UNION ALL FROM active_tasks)
SELECT path, id AS task_id,
    CASE WHEN {strip_whitespace("id")} = '' THEN 'blank' WHEN {strip_whitespace("id")} <> id THEN 'padded'
         WHEN id NOT IN (SELECT id FROM records) THEN 'unknown'
         WHEN id IN (SELECT id FROM records WHERE parent_id IS NOT NULL) THEN 'subtask'
         WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'shared' END AS problem,
    count(*) OVER (PARTITION BY id) AS notes
FROM ({NOTE_TASK_REFS}) QUALIFY problem IS NOT NULL
"""

TOMBSTONE_AUDIT = f"""
SELECT ids AS task_id, min(path) AS path, count(*) AS stored_rows,
    CASE WHEN ids IN (SELECT id FROM ({NOTE_TASK_REFS})) THEN 'live_again'
         WHEN ids IN (SELECT todoist_id FROM archived_notes) THEN 'archived'
         WHEN ids IN (SELECT id FROM active_tasks WHERE parent_id IS NULL) THEN 'blocking'
         ELSE 'settled' END AS status
FROM deleted_notes GROUP BY ids
"""
