"""SQL equivalents of the link graph queries."""

from vaultloom.queries.common_sql import (
    NOTE_TASK_REFS,
    DISTINCT_LINKS,
    NON_INDEX_LINKS,
    PARSED_NOTES,
    file_name,
    strip_whitespace,
)
from vaultloom.queries.notes_sql import NOTE_IDLE_DAYS

OUT_DEGREE = f"""
SELECT path AS file, fname, len(list_distinct(links)) AS outlink_cnt FROM ({PARSED_NOTES})
"""

IN_DEGREE = f"""
SELECT target AS fname, count(*) AS inlink_cnt FROM ({DISTINCT_LINKS}) GROUP BY target
"""

LINK_DEGREES = f"""
SELECT file, fname, outlink_cnt, coalesce(inlink_cnt, 0) AS inlink_cnt
FROM ({OUT_DEGREE}) LEFT JOIN ({IN_DEGREE}) USING (fname)
"""

_BARE_TARGET = strip_whitespace(file_name("split_part(target, '#', 1)"))

BROKEN_LINKS = rf"""
WITH notes AS ({PARSED_NOTES}),
dangling AS (
    SELECT target, count(*) AS sources,
        nullif(lower(regexp_replace({_BARE_TARGET}, '\.md$', '')), '') AS loose
    FROM ({NON_INDEX_LINKS}) WHERE target NOT IN (SELECT fname FROM notes) GROUP BY target)
SELECT target, sources,
    CASE WHEN target IN (SELECT fname FROM archived_notes) THEN 'archived'
         WHEN count(path) > 0 THEN 'repairable' ELSE 'missing' END AS kind,
    min(path) AS suggestion
FROM dangling LEFT JOIN notes ON lower(fname) = loose GROUP BY target, sources
"""

RELATED_NOTES = f"""
WITH cited AS (FROM ({NON_INDEX_LINKS}) WHERE target IN (SELECT fname FROM ({PARSED_NOTES})))
SELECT a.target AS fname,
    CAST(row_number() OVER (PARTITION BY a.target ORDER BY count(*) DESC, b.target) AS INT)
        AS position,
    b.target AS related, count(*) AS shared_sources
FROM cited a JOIN cited b ON a.path = b.path AND a.target <> b.target
GROUP BY a.target, b.target QUALIFY position <= 5
"""

NOTE_EDGES = f"""
SELECT l.path AS src, n.path AS dst
FROM ({NON_INDEX_LINKS}) l JOIN ({PARSED_NOTES}) n ON n.fname = l.target AND n.path <> l.path
"""

NOTE_COMPONENTS = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([src, dst]) AS src, unnest([dst, src]) AS dst FROM ({NOTE_EDGES})),
smallest(path, component) USING KEY (path) AS (
    SELECT path, path FROM ({PARSED_NOTES})
    UNION ALL
    SELECT dst, min(s.component)
    FROM smallest s JOIN edges ON src = s.path JOIN recurring.smallest known ON known.path = dst
    WHERE s.component < known.component GROUP BY dst)
SELECT path, component, count(*) OVER (PARTITION BY component) AS size FROM smallest
"""

STALE_ISLANDS = f"""
SELECT path, component AS island, size, idle_time
FROM ({NOTE_COMPONENTS}) JOIN ({NOTE_IDLE_DAYS}) USING (path)
WHERE size > 1 QUALIFY min(idle_time) OVER (PARTITION BY component) > 60
"""

HOPS_FROM_ACTIVE_WORK = f"""
WITH RECURSIVE edges AS MATERIALIZED ({NOTE_EDGES}),
reached(path, hops, nearest_start) USING KEY (path) AS (
    SELECT DISTINCT path, 0, path FROM ({NOTE_TASK_REFS}) SEMI JOIN active_tasks USING (id)
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_start) FROM reached JOIN edges ON src = path
    WHERE dst NOT IN (SELECT path FROM recurring.reached) GROUP BY dst)
SELECT path, hops, nearest_start FROM ({PARSED_NOTES}) LEFT JOIN reached USING (path)
"""
