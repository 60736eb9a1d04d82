"""Archive integrity audit and retention forecast."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    floor,
    greatest,
    isnull,
    lit,
    when,
)

from vaultloom.functions import paths
from vaultloom.functions.times import days_between, last_touched, timestamp_ntz_literal
from vaultloom.operators.corpus import filter_notes
from vaultloom.rules import DEFAULT_RULES, Rules


def archive_audit(
    files: DataFrame, archive_log: DataFrame, archive_store: DataFrame
) -> DataFrame:
    """Check whether each note name in the archive log or store can be restored.

    A name is ``lost`` without a stored file, ``unlogged`` without a log row, ``ambiguous`` with
    several stored files, ``blocked`` if a live file exists at its path, and otherwise ``ok``.
    """
    name_col = paths.note_name("path").alias("fname")
    stored_counts = (
        archive_store.select("path")
        .join(files.select("path", lit(True).alias("taken")), "path", "left")
        .groupBy(name_col)
        .agg(count("*").alias("stored_files"), bool_or("taken").alias("blocked"))
    )
    live_counts = (
        filter_notes(files).groupBy(name_col).agg(count("*").alias("live_notes"))
    )
    status = (
        when(col("stored_files") == 0, "lost")
        .when(isnull("file"), "unlogged")
        .when(col("stored_files") > 1, "ambiguous")
        .when(col("blocked"), "blocked")
        .otherwise("ok")
    )
    return (
        stored_counts.join(archive_log.select("fname", "file"), "fname", "full")
        .join(live_counts, "fname", "left")
        .fillna(0)
        .select("fname", "stored_files", "live_notes", status.alias("status"))
    )


def retention_forecast(
    orphans: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forecast what daily runs starting at ``as_of`` would archive, assuming no vault changes.

    ``orphans`` must have a ``size_bytes`` column. The running total's unpartitioned window
    processes only one row per date.
    """
    idle_days = floor(days_between(last_touched(), timestamp_ntz_literal(as_of)))
    days_left = greatest(rules.max_idle_days + 1 - idle_days, lit(0)).cast("int")
    run_totals = orphans.groupBy(
        date_add(lit(as_of.date()), days_left).alias("run_date")
    ).agg(count("*").alias("notes"), F.sum("size_bytes").alias("size_bytes"))
    return run_totals.withColumn(
        "notes_so_far", F.sum("notes").over(Window.orderBy("run_date"))
    )
