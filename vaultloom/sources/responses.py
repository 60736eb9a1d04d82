"""Parse the task service's raw JSON responses.

A response holds one *page*: the ``items`` array of an object from the ``completed`` endpoint, or
the top-level array from the ``tasks`` endpoint. A body that is not exactly one complete JSON value
of that shape is malformed and has no page, so a truncated response is never partially ingested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)
from pyspark.sql.types import StructType

from vaultloom.operators.ingest import flatten_tasks
from vaultloom.operators.keyed import keep_first_per_key
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.schemas import (
    FETCHED_COMPLETIONS,
    FETCHED_TASKS,
    STRING,
    TASK_DETAILS,
    struct,
)

COMPLETED = "completed"
TASKS = "tasks"
FETCH_ORDER = ["fetched_at", "response_id", "position"]
COMPLETION_JSON = struct(id=STRING, task_id=STRING, completed_at=STRING)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "the body ends here"


def _parse_page(sentinel_page: str, page_type: str, field: str | None = None) -> Column:
    """Parse the page in ``body`` into an array of JSON strings, or null if it is malformed.

    Spark's parser ignores trailing content after the first value. Wrapping the body in an array,
    followed by a sentinel page, verifies that the body is exactly one complete value.
    """
    wrapped = concat(lit("["), "body", lit(f",{sentinel_page}]"))
    pages = from_json(wrapped, f"array<{page_type}>", _STRICT_JSON_OPTIONS)
    validated = F.filter(
        array(pages[field] if field else pages),
        lambda pair: (size(pair) == 2) & (get(pair, 1) == array(lit(_END_SENTINEL))),
    )
    return get(get(validated, 0), 0)


def with_pages(responses: DataFrame) -> DataFrame:
    """Add ``page``, the response's records as JSON strings, or null for a malformed body."""
    completed = _parse_page(
        f'{{"items":["{_END_SENTINEL}"]}}', "struct<items:array<string>>", "items"
    )
    tasks = _parse_page(f'["{_END_SENTINEL}"]', "array<string>")
    endpoint = col("endpoint")
    return responses.withColumn(
        "page", when(endpoint == COMPLETED, completed).when(endpoint == TASKS, tasks)
    )


def _parse_entries(
    responses: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    """Return one row per record in the endpoint's valid pages and one per malformed body.

    Records are parsed individually, so a type mismatch does not invalidate the whole page. ``json``
    holds the raw text and ``reason`` says why a row should be quarantined.
    """
    pages = with_pages(responses.filter(col("endpoint") == endpoint)).selectExpr(
        "response_id",
        "fetched_at",
        "page IS NULL AS bad",
        "coalesce(page, array(body)) AS entries",
    )
    entries = pages.select("*", posexplode_outer("entries").alias("index", "json"))
    is_valid = ~col("bad")
    return (
        entries.filter("index IS NOT NULL")
        .withColumn(
            "record", when(is_valid, from_json("json", schema, _STRICT_JSON_OPTIONS))
        )
        .select(
            "response_id",
            "fetched_at",
            when(is_valid, col("index") + 1).alias("position"),
            "record.*",
            "json",
            when(~is_valid, "bad_body").alias("reason"),
        )
    )


def parse_completion_entries(responses: DataFrame) -> DataFrame:
    """Parse completion pages into events and malformed bodies, renaming ``id`` to ``uid``."""
    return _parse_entries(responses, COMPLETED, COMPLETION_JSON).withColumnRenamed(
        "id", "uid"
    )


def parse_task_entries(responses: DataFrame) -> DataFrame:
    """Parse task listings into task records and malformed bodies."""
    return _parse_entries(responses, TASKS, TASK_DETAILS.schema)


def mark_incomplete(entries: DataFrame, *required_columns: str) -> DataFrame:
    """Mark records with a null in any required column as ``incomplete``."""
    is_incomplete = expr(
        " OR ".join(f"{column} IS NULL" for column in required_columns)
    )
    return entries.withColumn(
        "reason", coalesce("reason", when(is_incomplete, "incomplete"))
    )


def filter_valid(entries: DataFrame) -> DataFrame:
    """Return the records that have no rejection reason."""
    return entries.filter("reason IS NULL").drop("json", "reason")


def get_rejected_records(entries: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their source position, raw text and rejection reason."""
    return entries.filter("reason IS NOT NULL").select(
        "response_id", "position", "json", "reason"
    )


def get_malformed_bodies(responses: DataFrame) -> DataFrame:
    """Return quarantine rows for the malformed response bodies of both endpoints."""
    pages = with_pages(responses.filter(col("endpoint").isin(COMPLETED, TASKS)))
    return pages.filter("page IS NULL").selectExpr(
        "response_id", "int(NULL) AS position", "body AS json", "'bad_body' AS reason"
    )


def scan_completions(responses: DataFrame) -> DataFrame:
    """Return one row per raw event in the valid completion pages, without deduplicating."""
    return filter_valid(parse_completion_entries(responses)).select(
        FETCHED_COMPLETIONS.schema.names
    )


def scan_tasks(responses: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one flattened, typed row per task in the valid listings, without deduplicating."""
    return flatten_tasks(filter_valid(parse_task_entries(responses)), rules).select(
        FETCHED_TASKS.schema.names
    )


def upsert_task_records(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched records into the stored ones; a task's latest fetch replaces its whole record.

    Stored records keep their fetch metadata, so a late-arriving response cannot overwrite a newer
    one. ``action`` says whether a record was ``inserted``, ``replaced`` or ``kept``.
    """
    record = F.struct(*FETCH_ORDER, *TASK_DETAILS.schema.names)
    latest = keep_first_per_key(
        fetched, ["id"], [desc(column) for column in FETCH_ORDER]
    )
    old_fetch, new_fetch = (
        F.struct(*(f"{side}.{column}" for column in FETCH_ORDER))
        for side in ("old", "new")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnotnull("new") & (new_fetch >= old_fetch), "replaced")
        .otherwise("kept")
    )
    return (
        stored.select("id", record.alias("old"))
        .join(latest.select("id", record.alias("new")), "id", "full")
        .withColumn("action", action)
        .selectExpr("if(action = 'kept', old, new) AS record", "action")
        .select("record.*", "action")
    )
