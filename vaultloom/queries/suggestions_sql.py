"""SQL for the models' training and evaluation data. Predictions are not included."""

from vaultloom.queries.common_sql import (
    NOTE_TASK_REFS,
    COMPLETION_TIMES,
    IS_NOTE,
    PARSED_NOTES,
)
from vaultloom.queries.tasks_sql import NORMALIZED_TASKS

_CUTOFF = "TIMESTAMP '2023-12-01'"

KNOWN_LABELS = f"""
SELECT id,
    [CASE WHEN l IN ('mindfulness', 'discipline') THEN 'journal' WHEN l = 'obsidian' THEN 'fleeter'
          ELSE l END FOR l IN labels IF l <> 'wait'][1] AS known_label,
    coalesce(known_label IS NOT NULL AND created_at < {_CUTOFF}, false) AS trained
FROM ({NORMALIZED_TASKS})
"""

KNOWN_FOLDERS = f"""
SELECT path,
    nullif(nullif(regexp_extract(path, '^/vault/([^/]*)/', 1), ''), 'todoist') AS known_folder,
    known_folder IS NOT NULL AND ctime < {_CUTOFF} AS trained
FROM note_files WHERE {IS_NOTE}
"""

ACTUAL_DURATIONS = f"""
SELECT id, if(done >= created_at, epoch(done - created_at) / 86400, NULL) AS actual_days,
    actual_days IS NOT NULL AND created_at < {_CUTOFF} AS trained
FROM ({NORMALIZED_TASKS})
LEFT JOIN (SELECT task_id AS id, min(completed_at) AS done FROM ({COMPLETION_TIMES}) GROUP BY 1)
    USING (id)
WHERE due_is_recurring IS NOT TRUE AND created_at IS NOT NULL
"""


def _trigrams(text: str) -> str:
    return f"list_distinct([lower({text})[i:i + 2] FOR i IN range(1, length(lower({text})) - 1)])"


ALL_UNTRACKED_MATCHES = f"""
WITH names AS (SELECT path, {_trigrams("fname")} AS grams FROM ({PARSED_NOTES}) WHERE len(ids) = 0),
titles AS (
    SELECT id, {_trigrams("content")} AS grams
    FROM task_details ANTI JOIN ({NOTE_TASK_REFS}) USING (id) WHERE parent_id IS NULL)
SELECT path, id, count(*) / (n.size + t.size - count(*)) AS similarity
FROM (SELECT path, len(grams) AS size, unnest(grams) AS gram FROM names) n
JOIN (SELECT id, len(grams) AS size, unnest(grams) AS gram FROM titles) t USING (gram)
GROUP BY path, id, n.size, t.size HAVING similarity >= 0.7
"""
