"""SQL fragments shared by the other ``_sql`` modules."""

RUN_TIME = "TIMESTAMP '2024-02-01 00:00:00'"
INDEX_PATH = "'/vault/Archived Notes.md'"
IDLE_DAYS = f"date_sub('day', greatest(ctime, mtime), {RUN_TIME})"
IS_NOTE = "ends_with(path, '.md') AND path NOT LIKE '%.%/%'"


def parse_timestamp(text: str, offset_minutes: int = 330) -> str:
    """Build SQL that parses an ISO 8601 string to local time at the given UTC offset."""
    hour_and_minute = r"([01]\d|2[0-3]):[0-5]\d"
    iso_pattern = rf"\d{{4}}-\d\d-\d\dT{hour_and_minute}:[0-5]\d(\.\d+)?(Z|[+-]{hour_and_minute})?"
    return f"""
    CASE WHEN regexp_full_match({text}, '{iso_pattern}') AND {text} NOT LIKE '0000%' THEN
        TRY_CAST({text}[1:19] AS TIMESTAMP) + INTERVAL {offset_minutes} MINUTE
        - CASE WHEN {text}[-6] IN ('+', '-')
               THEN CAST(ltrim({text}[-6:], '+') || ':00' AS INTERVAL) ELSE INTERVAL 0 MINUTE END
    END"""


def strip_whitespace(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def file_name(path: str) -> str:
    """Build SQL that extracts the last segment of a path."""
    return f"string_split({path}, '/')[-1]"


def note_name(path: str) -> str:
    """Build SQL that extracts the file name without its ``.md`` suffix."""
    return rf"regexp_replace({file_name(path)}, '\.md$', '')"


def directory(path: str) -> str:
    """Build SQL that extracts the parent directory of a path."""
    return f"regexp_replace({path}, '/?[^/]*$', '')"


def substitute_tables(statement: str, **tables: str) -> str:
    """Wrap a statement in CTEs that shadow each named table with its replacement."""
    ctes = [
        f"{name} AS (FROM {source})"
        for name, source in tables.items()
        if source != name
    ]
    return f"WITH {', '.join(ctes)} FROM ({statement})" if ctes else statement


_ID_TEXT = (
    "string_split(list_filter(lines, lambda l: starts_with(l, 'taskid'))[1], ':')[-1]"
)

PARSED_NOTES = rf"""
SELECT path, {note_name("path")} AS fname, text, ctime, mtime,
    coalesce(string_split(replace({strip_whitespace(_ID_TEXT)}, '"', ''), ','), []) AS ids,
    flatten([string_split(replace(l, '#', ''), ' ')
             FOR l IN lines IF contains(l, '#') AND NOT contains(l, '# ')]) AS tags,
    [split_part(link, '|', 1)
     FOR link IN regexp_extract_all(coalesce(text, ''), '\[\[([^\r\n]*?)\]\]', 1)] AS links
FROM (SELECT *, string_split_regex(coalesce(text, ''), '\r\n|\r|\n') AS lines FROM note_files)
WHERE {IS_NOTE}
"""

NOTE_TASK_REFS = (
    f"SELECT DISTINCT path, fname, mtime, unnest(ids) AS id FROM ({PARSED_NOTES})"
)

DISTINCT_LINKS = (
    f"SELECT DISTINCT path, fname, unnest(links) AS target FROM ({PARSED_NOTES})"
)

NON_INDEX_LINKS = f"FROM ({DISTINCT_LINKS}) WHERE fname <> 'Archived Notes'"

FEED_EVENTS = f"""
SELECT DISTINCT uid, task_id, {parse_timestamp("completed_at")} AS completed_at FROM completions
"""

COMPLETION_TIMES = f"""
SELECT id AS task_id, completed_at FROM completed_tasks_history
UNION SELECT task_id, completed_at FROM ({FEED_EVENTS}) WHERE completed_at IS NOT NULL
"""
