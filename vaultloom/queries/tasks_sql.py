"""SQL for the task ingestion queries."""

from vaultloom.queries.common_sql import (
    FEED_EVENTS,
    RUN_TIME,
    parse_timestamp,
    substitute_tables,
)

STORED_HISTORY = "FROM completed_tasks_history"

FIRST_LOADS = """
FROM completed_tasks_history
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY load_timestamp) = 1
"""

COMPLETION_CURSOR = """
SELECT max(completed_at) AS cursor,
    strftime(max(completed_at) - INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S') AS since
FROM completed_tasks_history
"""

COMPLETIONS_SINCE = f"""
SELECT CAST(row_number() OVER (ORDER BY completed_at, uid) AS INT) AS position, uid, task_id,
    completed_at - INTERVAL 330 MINUTE AS completed_utc,
    (SELECT since FROM ({COMPLETION_CURSOR})) AS since
FROM ({FEED_EVENTS}) ANTI JOIN completed_tasks_history USING (uid)
WHERE completed_at >= coalesce((SELECT cursor FROM ({COMPLETION_CURSOR})), completed_at)
QUALIFY position <= 200
"""

FLAT_DUE_FIELDS = """
SELECT * EXCLUDE (due), due.date AS due_date, due.is_recurring AS due_is_recurring,
    due.string AS due_string, due.datetime AS due_datetime
FROM task_details
"""

NORMALIZED_TASKS = f"""
SELECT * REPLACE ({parse_timestamp("created_at")} AS created_at,
                  {parse_timestamp("due_datetime", 0)} AS due_datetime)
FROM ({FLAT_DUE_FIELDS})
"""

ALIGNED_OPEN_TASKS = f"""
SELECT CAST(NULL AS VARCHAR) AS uid, CAST(NULL AS TIMESTAMP) AS completed_at, *,
    CAST(NULL AS TIMESTAMP) AS load_timestamp
FROM ({substitute_tables(NORMALIZED_TASKS, task_details="active_tasks")})
"""

STAMPED_FEED = f"SELECT *, {RUN_TIME} AS load_timestamp FROM completions"

ENRICHED_COMPLETIONS = f"""
FROM (SELECT uid, {parse_timestamp("completed_at")} AS completed_at, t.*, {RUN_TIME} AS load_timestamp
      FROM completions JOIN ({NORMALIZED_TASKS}) t ON task_id = id)
WHERE completed_at IS NOT NULL
"""

_NEW_COMPLETIONS = (
    f"SELECT DISTINCT * FROM ({ENRICHED_COMPLETIONS}) ANTI JOIN stored USING (uid)"
)

BACKFILLED_HISTORY = (
    f"WITH stored AS ({FIRST_LOADS}) FROM stored UNION ALL {_NEW_COMPLETIONS}"
)

INGESTED_HISTORY = f"""
{BACKFILLED_HISTORY}
WHERE completed_at >= coalesce((SELECT max(completed_at) FROM stored), completed_at)
"""

UNIFIED_TASKS = f"""
FROM ({INGESTED_HISTORY})
UNION ALL SELECT DISTINCT * REPLACE ({RUN_TIME} AS load_timestamp) FROM ({ALIGNED_OPEN_TASKS})
"""

FLAGGED_TASKS = f"""
SELECT *, parent_id IS NULL AND count(*) OVER (PARTITION BY lower(content)) > 1
    AND count(*) OVER (PARTITION BY id, lower(content)) = 1 AS flagged
FROM ({UNIFIED_TASKS})
"""

TITLE_COLLISIONS = f"""
SELECT lower(content) AS title, count(*) FILTER (t.flagged) AS flagged, count(DISTINCT id) AS tasks,
    first(id ORDER BY created_at DESC NULLS LAST, id) FILTER (t.flagged) AS kept_id,
    count(*) - 1 AS dropped_rows
FROM ({FLAGGED_TASKS}) t GROUP BY title HAVING bool_or(t.flagged)
"""

TASK_SNAPSHOT = f"""
SELECT * EXCLUDE (flagged) FROM ({FLAGGED_TASKS})
QUALIFY NOT bool_or(flagged) OVER (PARTITION BY lower(content)) OR 1 = row_number() OVER (
    PARTITION BY lower(content) ORDER BY flagged DESC, created_at DESC NULLS LAST, id)
"""

ROOT_TASKS = f"FROM ({TASK_SNAPSHOT}) WHERE parent_id IS NULL"

STREAMED_TASKS = TASK_SNAPSHOT.replace(INGESTED_HISTORY, BACKFILLED_HISTORY)
