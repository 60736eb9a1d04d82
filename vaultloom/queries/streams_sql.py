"""SQL for the output of the streaming jobs once all input has been processed."""

from vaultloom.queries.common_sql import FEED_EVENTS, NON_INDEX_LINKS, parse_timestamp
from vaultloom.queries.exchange_sql import FETCHED_COMPLETIONS

LANDED_EVENTS = f"""
SELECT uid, task_id, completed_at, fetched_at AS first_fetched_at,
    count(*) OVER (PARTITION BY uid) AS deliveries
FROM (SELECT * REPLACE ({parse_timestamp("completed_at")} AS completed_at) FROM ({FETCHED_COMPLETIONS}))
JOIN api_responses USING (response_id)
WHERE uid IS NOT NULL AND task_id IS NOT NULL AND completed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at, response_id, position) = 1
"""

DAILY_COMPLETIONS = f"""
SELECT CAST(completed_at AS DATE) AS day, coalesce(labels[1], 'todoist') AS label,
    count(*) AS completions
FROM ({FEED_EVENTS}) JOIN task_details ON id = task_id WHERE completed_at IS NOT NULL GROUP BY ALL
"""

TASK_PROGRESS = f"""
SELECT task_id, count(*) AS completions, count(DISTINCT CAST(completed_at AS DATE)) AS active_days,
    min(completed_at) AS first_completed, max(completed_at) AS last_completed
FROM ({FEED_EVENTS}) WHERE completed_at IS NOT NULL GROUP BY task_id
"""

RESTORE_REQUESTS = f"""
SELECT log.fname, path AS source, file AS archived_path, f.mtime AS requested_at
FROM ({NON_INDEX_LINKS}) JOIN note_files f USING (path) JOIN archived_notes log ON log.fname = target
"""
