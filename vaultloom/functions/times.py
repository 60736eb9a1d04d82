"""Date and ``TIMESTAMP_NTZ`` expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    extract,
    greatest,
    lit,
    regexp_extract,
    substring,
    translate,
)

from vaultloom.functions import ColumnLike

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit`` would interpret it in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def add_minutes(timestamp: Column, minutes: int) -> Column:
    """Add a number of minutes to a ``TIMESTAMP_NTZ`` column."""
    return timestamp + expr(f"INTERVAL {minutes} MINUTE")


def parse_time(text: str, utc_offset_minutes: int = 0) -> Column:
    """Parse an ISO 8601 column to local time at the given UTC offset, truncated to seconds.

    Values without a time zone are treated as UTC. Malformed values return null.
    """
    source_offset_sql = f"""CASE
        WHEN NOT endswith({text}, 'Z') AND substr({text}, -6, 1) IN ('+', '-')
        THEN try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)
        ELSE INTERVAL 0 MINUTE END"""
    return expr(
        rf"""CASE WHEN {text} RLIKE r'\A{_DATE_PATTERN}T{_TIME_PATTERN}(?:{_ZONE_PATTERN})?\z'
        THEN try_cast(substr({text}, 1, 19) AS TIMESTAMP_NTZ)
            + (INTERVAL {utc_offset_minutes} MINUTE - {source_offset_sql}) END"""
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, returning null for anything else."""
    return regexp_extract(text, rf"\A{_DATE_PATTERN}\z", 0).try_cast("date")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` column as ``YYYY-MM-DDThh:mm:ss``."""
    return translate(substring(timestamp.cast("string"), 1, 19), " ", "T")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``, both ``TIMESTAMP_NTZ`` columns."""
    return (end - start).cast("decimal(18, 6)").cast("double") / SECONDS_PER_DAY


def last_touched() -> Column:
    """Return the later of ``ctime`` and ``mtime``, since a copied file has a newer ``ctime``."""
    return greatest("ctime", "mtime")


def idle_days(as_of: datetime) -> Column:
    """Return the 24-hour days since a file was created or last modified, truncated toward zero."""
    return extract(lit("DAY"), timestamp_ntz_literal(as_of) - last_touched()).cast(
        "long"
    )


def in_period(column: str, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open interval ``[start, end)``."""
    return (col(column) >= timestamp_ntz_literal(start)) & (
        col(column) < timestamp_ntz_literal(end)
    )
