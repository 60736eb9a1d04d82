"""SQL equivalents of the API response ingestion and note export queries."""

from vaultloom.queries.common_sql import IS_NOTE, substitute_tables
from vaultloom.queries.tasks_sql import NORMALIZED_TASKS, TASK_SNAPSHOT

_PAGES = """
SELECT response_id, endpoint, fetched_at,
    if(json_type(page) = 'ARRAY', page -> '$[*]', NULL) AS page
FROM (SELECT *, CASE endpoint WHEN 'completed' THEN TRY_CAST(body AS JSON) -> '$.items'
                              WHEN 'tasks' THEN TRY_CAST(body AS JSON) END AS page
      FROM api_responses)
"""
_RECORDS = f"""
SELECT response_id, endpoint, CAST(generate_subscripts(page, 1) AS INT) AS position,
    unnest(page) AS record
FROM ({_PAGES})
"""
_TASK_SHAPE = """{"id": "VARCHAR", "parent_id": "VARCHAR", "content": "VARCHAR",
    "created_at": "VARCHAR", "labels": ["VARCHAR"], "url": "VARCHAR",
    "due": {"date": "VARCHAR", "is_recurring": "BOOLEAN", "string": "VARCHAR",
            "datetime": "VARCHAR"}}"""

FETCHED_COMPLETIONS = f"""
SELECT response_id, position, record ->> 'id' AS uid, record ->> 'task_id' AS task_id,
    record ->> 'completed_at' AS completed_at
FROM ({_RECORDS}) WHERE endpoint = 'completed'
"""

FETCHED_TASKS = f"""
WITH listed AS (
    SELECT response_id, position, unnest(json_transform(record, '{_TASK_SHAPE}'))
    FROM ({_RECORDS}) WHERE endpoint = 'tasks')
FROM ({substitute_tables(NORMALIZED_TASKS, task_details="listed")})
"""

RESPONSE_AUDIT = f"""
SELECT CAST(fetched_at AS DATE) AS day, endpoint, count(*) AS responses,
    count(*) FILTER (page IS NULL) AS bad_pages, count(*) FILTER (len(page) = 0) AS empty_pages,
    count(*) FILTER (endpoint = 'completed' AND len(page) >= 200) AS full_pages,
    CAST(coalesce(sum(len(page)), 0) AS BIGINT) AS records
FROM ({_PAGES}) GROUP BY ALL
"""

_LATEST_FETCHES = f"""
FROM ({FETCHED_TASKS}) JOIN api_responses USING (response_id)
WHERE id IS NOT NULL AND content IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC)
"""

_RESPONSE_FIELDS = f"""
SELECT response_id, endpoint, position, scope, entry.key AS field, entry.value AS value,
    field IN CASE
        WHEN endpoint = 'completed' THEN ['id', 'task_id', 'completed_at']
        WHEN scope = 'due' THEN ['date', 'is_recurring', 'string', 'datetime']
        ELSE ['id', 'parent_id', 'content', 'created_at', 'labels', 'url', 'due'] END AS known
FROM (SELECT *, unnest(map_entries(CAST(members AS MAP(VARCHAR, JSON)))) AS entry
      FROM (SELECT *, 'record' AS scope, record AS members FROM ({_RECORDS})
            UNION ALL
            SELECT *, 'due', record -> 'due' FROM ({_RECORDS}) WHERE endpoint = 'tasks')
      WHERE json_type(members) = 'OBJECT')
"""

FIELD_DRIFT = f"""
SELECT endpoint, scope, field,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double')
         THEN 'number' ELSE coalesce(kind, 'null') END AS json_type,
    count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, known
FROM (SELECT *, lower(json_type(value)) AS kind FROM ({_RESPONSE_FIELDS}))
JOIN api_responses USING (response_id, endpoint)
GROUP BY ALL
"""

PASSTHROUGH_TASK_FIELDS = f"""
WITH extra AS (
    SELECT id, field, value ->> '$' AS value
    FROM ({_LATEST_FETCHES}) JOIN ({_RESPONSE_FIELDS}) USING (response_id, position)
    WHERE scope = 'record' AND NOT known AND json_type(value) <> 'NULL'),
tasks AS (
    SELECT *, EXISTS (FROM completed_tasks_history h WHERE h.uid = t.uid) AS stored_earlier
    FROM ({TASK_SNAPSHOT}) t)
SELECT tasks.id, uid, content, field, value
FROM tasks LEFT JOIN extra ON extra.id = if(stored_earlier, NULL, tasks.id)
"""

UPSERTED_TASK_RECORDS = f"""
WITH winners AS ({_LATEST_FETCHES})
SELECT id, parent_id, content, created_at, labels, url, due_date,
    if(id IN (SELECT id FROM task_details), 'replaced', 'inserted') AS action
FROM winners
UNION ALL
SELECT id, parent_id, content, created_at, labels, url, due_date, 'kept'
FROM ({NORMALIZED_TASKS}) ANTI JOIN winners USING (id)
"""

EXPORT_MANIFEST = f"""
SELECT path, strlen(coalesce(text, '')) AS size_bytes, sha256(coalesce(text, '')) AS sha256
FROM note_files WHERE {IS_NOTE}
"""
