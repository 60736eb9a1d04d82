"""Streaming jobs for incoming vault files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col
from pyspark.sql.streaming import StreamingQuery

from vaultloom import schemas
from vaultloom.functions.times import last_touched
from vaultloom.operators import links
from vaultloom.operators.corpus import parse_notes
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import semi_join_batch, join_skewed
from vaultloom.plans.running import Run
from vaultloom.sources.scratch import temporary_tables
from vaultloom.sources.state import State
from vaultloom.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    read_input_stream,
    publish_batches,
    build_stream_writer,
)
from vaultloom.streaming.upserts import KeyedTable

ORPHANS = KeyedTable(schemas.ORPHANS, ("file",))


def _stage_orphans(run: Run, notes: DataFrame) -> None:
    state = run.state
    with temporary_tables(run.spark) as materialize:
        names_df = materialize(
            unnest(notes, array_append("links", col("fname")), "fname").distinct()
        )
        already_linked_df = materialize(
            semi_join_batch(state.read(schemas.LINKED_NAMES), names_df, "fname")
        )
        newly_linked_df = materialize(
            links.linked_names(notes).join(already_linked_df, "fname", "left_anti")
        )
        new_orphans_df = links.orphan_notes(notes, already_linked_df).select(
            col("path").alias("file"), "fname", last_touched().alias("last_touched")
        )
        resolved_orphans_df = ORPHANS.lookup_by(state, newly_linked_df, "fname")
        run.together(
            lambda: ORPHANS.upsert(
                state, new_orphans_df, withdrawn=resolved_orphans_df
            ),
            lambda: state.append(schemas.LINKED_NAMES, newly_linked_df),
        )


def stream_orphans(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain the orphan notes table, deleting an entry as soon as a note links to its name.

    All link targets are persisted because a note may arrive after a link to it. Each path is
    expected to arrive only once.
    """
    notes = parse_notes(read_input_stream(run, schemas.NOTE_FILES, pace)).drop(
        "ids", "tags"
    )
    return publish_batches(run, notes, "stream_orphans", _stage_orphans, pace)


def _requests_folder(state: State) -> str:
    return f"{state.root}/{schemas.RESTORE_REQUESTS.name}"


def stream_restore_requests(run: Run, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Append a restore request for each distinct link from an incoming note to an archived note.

    The join is stateless, and Spark's file sink commits each batch exactly once.
    """
    notes = links.without_index(
        parse_notes(read_input_stream(run, schemas.NOTE_FILES, pace)), run.rules
    )
    links_df = links.distinct_links(notes, "mtime").withColumnRenamed("target", "fname")
    archive_log_df = run.read(schemas.ARCHIVE_LOG).select("fname", "file")
    requests_df = join_skewed(links_df, archive_log_df, "fname").selectExpr(
        "fname", "path AS source", "file AS archived_path", "mtime AS requested_at"
    )
    writer = build_stream_writer(
        run, requests_df, "stream_restore_requests", pace
    ).format("parquet")
    return writer.start(_requests_folder(run.state))


def read_restore_requests(state: State) -> DataFrame:
    """Read all restore requests written so far."""
    return state.spark.read.schema(schemas.RESTORE_REQUESTS.schema).parquet(
        _requests_folder(state)
    )
