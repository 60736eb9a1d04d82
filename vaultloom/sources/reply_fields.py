"""Parse all fields of the task service's raw responses, known or unknown, as VARIANT.

The typed scans keep only their declared fields. This module assumes no schema: a record is a map
from names to values of any JSON type. Names are case-sensitive (``Priority`` is not ``priority``),
and a field's type may vary between records. Numbers are exact up to 38 digits, and doubles beyond.

Run actions on this module's DataFrames inside :func:`last_name_wins`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    parse_json,
    posexplode_outer,
    schema_of_variant,
    stack,
    substring_index,
    try_element_at,
    variant_get,
    when,
)

from vaultloom.operators.keyed import keep_first_per_key
from vaultloom.schemas import TASK_DETAILS
from vaultloom.sources.responses import (
    COMPLETED,
    COMPLETION_JSON,
    FETCH_ORDER,
    TASKS,
    with_pages,
)

RECORD = "record"
DUE = "due"

# The fields that the typed scans keep, by endpoint and scope.
KNOWN_FIELDS = {
    (COMPLETED, RECORD): COMPLETION_JSON.names,
    (TASKS, RECORD): TASK_DETAILS.schema.names,
    (TASKS, DUE): ["date", "is_recurring", "string", "datetime"],
}

# The JSON type of each non-numeric VARIANT type.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_VARIANT_MAP_TYPE = "map<string, variant>"


@contextmanager
def last_name_wins(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow duplicate JSON keys, keeping the last value. By default Spark fails."""
    previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def parse_records(responses: DataFrame) -> DataFrame:
    """Parse each JSON object in the valid pages into ``record`` and ``due`` field maps."""
    body = parse_json("body")
    is_task = col("endpoint") == TASKS
    page = when(is_task, body).otherwise(variant_get(body, "$.items", "variant"))
    elements = with_pages(responses).select(
        "response_id",
        "endpoint",
        "fetched_at",
        posexplode_outer(when(isnotnull("page"), page).cast("array<variant>")),
    )
    return (
        elements.withColumn("position", col("pos") + 1)
        .withColumn(RECORD, col("col").try_cast(_VARIANT_MAP_TYPE))
        .filter(isnotnull(RECORD))
        .withColumn(
            DUE,
            when(is_task, try_element_at(RECORD, lit(DUE)).try_cast(_VARIANT_MAP_TYPE)),
        )
        .drop("pos", "col")
    )


def _json_type(column: str) -> Column:
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    variant_type = substring_index(schema_of_variant(column), "<", 1)
    return coalesce(try_element_at(type_map, variant_type), lit("number"))


def explode_fields(responses: DataFrame) -> DataFrame:
    """Return a row per record and ``field``, with its scope, value, JSON type and known flag."""
    scopes = stack(lit(2), lit(RECORD), RECORD, lit(DUE), DUE).alias("scope", "members")
    is_known = lit(False)
    for (endpoint, scope), field_names in KNOWN_FIELDS.items():
        in_scope = (col("endpoint") == endpoint) & (col("scope") == scope)
        is_known |= in_scope & col("field").isin(field_names)
    metadata_columns = ["response_id", "endpoint", "fetched_at", "position"]
    return (
        parse_records(responses)
        .select(*metadata_columns, scopes)
        .select(*metadata_columns, "scope", explode("members").alias("field", "value"))
        .withColumns({"json_type": _json_type("value"), "known": is_known})
    )


def summarize_field_drift(fields: DataFrame) -> DataFrame:
    """Summarize :func:`explode_fields` output by field and type: count, first and last seen."""
    return fields.groupBy("endpoint", "scope", "field", "json_type", "known").agg(
        count("*").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def filter_unknown_fields(fields: DataFrame) -> DataFrame:
    """Filter :func:`explode_fields` output to the non-null values that the typed scans drop."""
    return fields.filter("NOT known AND NOT is_variant_null(value)")


def _unknown_fields_map(scope: str) -> Column:
    known = KNOWN_FIELDS[TASKS, scope]
    return map_filter(
        scope, lambda name, value: ~name.isin(known) & ~is_variant_null(value)
    )


def get_latest_task_fields(
    stored: DataFrame, fetched: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each task's latest unknown, non-null ``reply_fields`` and ``reply_due_fields``.

    ``fetched`` holds the valid task entries of the responses, and ``stored`` is a previous result.
    A newer record replaces all of a task's fields; a late-arriving older record is ignored.
    """
    newest_first = [desc(column) for column in FETCH_ORDER]
    unknown_fields = parse_records(responses.filter(col("endpoint") == TASKS)).select(
        "response_id",
        "position",
        _unknown_fields_map(RECORD).alias("reply_fields"),
        _unknown_fields_map(DUE).alias("reply_due_fields"),
    )
    latest = keep_first_per_key(
        fetched.select("id", *FETCH_ORDER), ["id"], newest_first
    )
    updates = latest.join(unknown_fields, ["response_id", "position"], "left")
    return keep_first_per_key(stored.unionByName(updates), ["id"], newest_first)


def explode_field_values(tasks: DataFrame, *columns: str) -> DataFrame:
    """Outer-explode ``reply_fields`` into ``field`` and ``value``, cast to an unquoted string."""
    exploded = tasks.select(
        *columns, explode_outer("reply_fields").alias("field", "value")
    )
    return exploded.withColumn("value", col("value").cast("string"))
