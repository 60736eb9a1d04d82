"""Reference SQL for the completion feed, history and task tree reports."""

from vaultloom.queries.common_sql import (
    NOTE_TASK_REFS,
    COMPLETION_TIMES,
    DISTINCT_LINKS,
    RUN_TIME,
    parse_timestamp,
)
from vaultloom.queries.tasks_sql import FIRST_LOADS, INGESTED_HISTORY

HISTORY_BY_RECENCY = f"""
SELECT row_number() OVER (ORDER BY completed_at DESC, uid) AS position,
    uid, id, content, completed_at
FROM ({FIRST_LOADS})
"""

FEED_AUDIT = f"""
SELECT CAST(local_time AS DATE) AS day,
    CASE WHEN uid IN (SELECT uid FROM completed_tasks_history) THEN 'stored'
         WHEN local_time IS NULL THEN 'bad_time'
         WHEN local_time < (SELECT max(completed_at) FROM completed_tasks_history) THEN 'missed'
         WHEN task_id NOT IN (SELECT id FROM task_details) THEN 'no_task'
         ELSE 'new' END AS status,
    count(DISTINCT uid) AS events, count(*) AS deliveries
FROM (SELECT uid, task_id, {parse_timestamp("completed_at")} AS local_time FROM completions)
GROUP BY ALL
"""

COMPLETION_STREAKS = f"""
WITH days AS (SELECT DISTINCT task_id, CAST(completed_at AS DATE) AS day FROM ({COMPLETION_TIMES})),
starts AS (
    SELECT *, (day - 1) IS DISTINCT FROM lag(day) OVER (PARTITION BY task_id ORDER BY day) AS opens
    FROM days),
streaks AS (
    SELECT task_id, start, count(*) AS days, bool_or(day = DATE '2024-01-31') AS ongoing
    FROM (SELECT *, max(day) FILTER (opens) OVER (PARTITION BY task_id ORDER BY day) AS start
          FROM starts)
    GROUP BY ALL)
SELECT task_id, CAST(sum(days) AS BIGINT) AS active_days, max(days) AS longest_streak,
    first(start ORDER BY days DESC, start) AS longest_start,
    coalesce(max(days) FILTER (ongoing), 0) AS current_streak
FROM streaks GROUP BY task_id
"""

TASK_TITLE_VERSIONS = f"""
WITH sightings AS (
    SELECT id, 0 AS late, load_timestamp AS valid_from, arg_max(content, uid) AS content
    FROM completed_tasks_history GROUP BY id, load_timestamp
    UNION ALL
    SELECT id, 1, {RUN_TIME}, content
    FROM task_details SEMI JOIN completed_tasks_history USING (id)),
changes AS (
    FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY late, valid_from))
SELECT id, CAST(row_number() OVER w AS INT) AS version, content, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY late, valid_from)
"""

WEEKLY_COMPLETIONS_BY_LABEL = f"""
WITH weekly AS (
    SELECT week, label, count(*) AS completions, count(DISTINCT id) AS tasks,
        count(*) FILTER (due_is_recurring) AS recurring
    FROM (SELECT id, due_is_recurring, CAST(date_trunc('week', completed_at) AS DATE) AS week,
              unnest(if(len(list_distinct(labels)) > 0, list_distinct(labels), ['todoist']))
                  AS label
          FROM ({INGESTED_HISTORY}))
    GROUP BY ALL)
SELECT w.*, w.completions - coalesce(earlier.completions, 0) AS change
FROM weekly w LEFT JOIN weekly earlier ON earlier.label = w.label AND earlier.week = w.week - 7
"""

EXACT_ACTIVE_TASK_COUNTS = f"""
WITH days AS (SELECT DISTINCT task_id, CAST(completed_at AS DATE) AS day FROM ({COMPLETION_TIMES}))
SELECT d.day, count(*) FILTER (w.day = d.day) AS tasks_day, count(DISTINCT task_id) AS tasks_30_days
FROM (SELECT DISTINCT day FROM days) d JOIN days w ON w.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
"""

OVERDUE_TASKS = rf"""
WITH claims AS ({NOTE_TASK_REFS})
SELECT DISTINCT id, content, TRY_CAST(due.date AS DATE) AS due_date,
    DATE '2024-02-01' - due_date AS days_overdue,
    coalesce((SELECT min(path) FROM claims c WHERE c.id = t.id),
             (SELECT min(path) FROM claims c WHERE c.id = t.parent_id)) AS note_path
FROM active_tasks t
WHERE regexp_full_match(due.date, '\d{{4}}-\d\d-\d\d')
    AND due_date BETWEEN DATE '0001-01-01' AND DATE '2024-01-31'
"""

FINISHED_TASK_NOTES = f"""
WITH finished AS (
    SELECT task_id AS id, max(completed_at) AS completed_at FROM ({COMPLETION_TIMES})
    WHERE task_id NOT IN (SELECT id FROM active_tasks) GROUP BY task_id),
done AS (
    SELECT path, fname, mtime, count(*) AS tasks, max(completed_at) AS finished_at
    FROM ({NOTE_TASK_REFS}) LEFT JOIN finished USING (id)
    GROUP BY path, fname, mtime HAVING bool_and(completed_at IS NOT NULL))
SELECT path, tasks, finished_at, mtime > finished_at AS edited_since,
    (SELECT count(*) FROM ({DISTINCT_LINKS}) l
     WHERE l.target = done.fname AND l.path <> done.path) AS linked_from
FROM done
"""

TASK_TREE_ROOTS = """
WITH RECURSIVE below AS (
    SELECT id, id AS root_id, 0 AS depth, if(parent_id IS NULL, 'rooted', 'broken') AS status
    FROM task_details WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM task_details)
    UNION ALL
    SELECT t.id, root_id, depth + 1, status
    FROM below JOIN task_details t ON t.parent_id = below.id)
SELECT id, root_id, depth, coalesce(status, 'cycle') AS status
FROM task_details LEFT JOIN below USING (id)
"""

TASK_SUBTREE_ROLLUP = f"""
SELECT root_id AS id, count(*) - 1 AS subtasks,
    count(*) FILTER (depth > 0 AND t.id IN (SELECT id FROM active_tasks)) AS open_subtasks,
    max(depth) AS max_depth, CAST(coalesce(sum(events), 0) AS BIGINT) AS completions,
    max({parse_timestamp("created_at")}) AS last_created
FROM ({TASK_TREE_ROOTS}) t JOIN task_details USING (id)
LEFT JOIN (SELECT task_id AS id, count(DISTINCT uid) AS events FROM completions GROUP BY task_id)
    USING (id)
WHERE status = 'rooted' GROUP BY root_id
"""

TASK_MOMENTUM = f"""
WITH aged AS (
    SELECT *, CAST(max(completed_at) OVER () AS DATE) - CAST(completed_at AS DATE) AS age
    FROM ({FIRST_LOADS})),
totals AS (
    SELECT id, last(content ORDER BY completed_at, uid) AS content,
        max(completed_at) AS last_completed_at, count(*) FILTER (age < 28) AS completions,
        count(DISTINCT age) FILTER (age < 28) AS active_days,
        count(*) FILTER (age >= 28) AS completions_before
    FROM aged WHERE age < 56 GROUP BY id)
SELECT *,
    CASE WHEN completions_before = 0 THEN 'started' WHEN completions = 0 THEN 'stopped'
         WHEN completions > completions_before THEN 'rising'
         WHEN completions < completions_before THEN 'falling' ELSE 'steady' END AS trend
FROM totals
"""
