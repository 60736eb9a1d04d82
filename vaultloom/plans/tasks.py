"""Task jobs: completion history ingestion, all-tasks previews, and raw API response parsing."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from vaultloom import schemas
from vaultloom.functions.times import in_period
from vaultloom.operators import ingest, tasks
from vaultloom.operators.frames import align_schema
from vaultloom.operators.keyed import (
    semi_join_batch,
    apply_to_keys,
    filter_possible_keys,
)
from vaultloom.plans.running import Run, job
from vaultloom.sources import reply_fields, responses
from vaultloom.sources.scratch import materialize
from vaultloom.sources.state import State
from vaultloom.sources.tables import empty_table

# State flag: the all-tasks table and its counts were built from the full stored history.
TASKS_FOLLOW_HISTORY_KEY = "all_tasks_follow_history"

_HISTORY_IS_COMPACT_KEY = "history_is_compact"
_CURSOR_KEY = "history_cursor"
_TASK_FIELDS_KEY = "extra_task_fields"
_HOT_TASKS_KEY = "hot_tasks"
_MAX_HOT_TASKS = 100


def with_task_fields(state: State, table: schemas.Table) -> schemas.Table:
    """Extend a task table's schema with undeclared fields seen in records and API responses."""
    fields = state.marks.get(_TASK_FIELDS_KEY)
    return table.widened(StructType.fromJson(fields)) if fields else table


def _register_task_fields(run: Run) -> None:
    """Record the input's undeclared task fields so that jobs propagate them."""
    known_schema = with_task_fields(run.state, schemas.HISTORY).schema
    sources = [schemas.TASK_DETAILS, schemas.ACTIVE_TASKS]
    if not run.state.locations(schemas.HISTORY.name):
        sources.append(schemas.HISTORY)
    source_schemas = run.together(
        *(partial(run.inputs.stored_fields, table) for table in sources)
    )
    if run.state.locations(schemas.TASK_FIELDS.name):
        source_schemas.insert(0, schemas.RESPONSE_FIELDS)
    run.state.marks[_TASK_FIELDS_KEY] = ingest.extra_fields(
        known_schema, *source_schemas
    ).jsonValue()


def task_records(run: Run, table: schemas.Table) -> DataFrame:
    """Read an input task table with its undeclared fields, including those from API responses."""
    wide_table = with_task_fields(run.state, table)
    if not run.state.locations(schemas.TASK_FIELDS.name):
        return run.read(wide_table)
    columns = schemas.RESPONSE_FIELDS.names
    api_fields = run.read(schemas.TASK_FIELDS).select("id", *columns)
    return align_schema(
        run.read(wide_table).drop(*columns).join(api_fields, "id", "left"),
        wide_table.schema,
    )


def _stage_history(
    state: State, stage: Callable[[schemas.Table, DataFrame], DataFrame], df: DataFrame
) -> tuple[DataFrame, str | None]:
    """Stage history rows. Return the history and the max ``completed_at`` observed on write."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.max("completed_at").cast("string").alias("newest")
    )
    return (
        stage(with_task_fields(state, schemas.HISTORY), observed_df),
        observation.get["newest"],
    )


def compacted_history(run: Run, by_month: bool = False) -> DataFrame:
    """Return the deduplicated history, staging a compacted copy first if needed.

    Once it is compacted, jobs only append new events and never rewrite it.
    """
    state = run.state
    _register_task_fields(run)
    if not state.marks.get(_HISTORY_IS_COMPACT_KEY) or _CURSOR_KEY not in state.marks:
        history = state.read(with_task_fields(state, schemas.HISTORY))
        deduped = apply_to_keys(
            history, "uid", ingest.find_duplicate_uids(history), ingest.first_loads
        )
        _, cursor = _stage_history(
            state, partial(state.replace, by_month=by_month), deduped
        )
        state.marks |= {
            _HISTORY_IS_COMPACT_KEY: True,
            _CURSOR_KEY: cursor,
            TASKS_FOLLOW_HISTORY_KEY: False,
        }
    return state.read(schemas.HISTORY)


def history_cursor(run: Run) -> datetime | None:
    """Return the latest stored completion time, scanning only if there is no valid saved cursor."""
    marks = run.state.marks
    if marks.get(_HISTORY_IS_COMPACT_KEY) and _CURSOR_KEY in marks:
        return marks[_CURSOR_KEY] and datetime.fromisoformat(marks[_CURSOR_KEY])
    return ingest.completion_cursor(read_history(run.state), run.rules).first().cursor


def read_history(state: State) -> DataFrame:
    """Read the stored history with duplicate events removed. Nothing is staged."""
    history = state.read(schemas.HISTORY)
    return (
        history
        if state.marks.get(_HISTORY_IS_COMPACT_KEY)
        else ingest.first_loads(history)
    )


def read_history_between(state: State, start: datetime, end: datetime) -> DataFrame:
    """Return the events from :func:`read_history` in the interval ``[start, end)``."""
    if state.marks.get(_HISTORY_IS_COMPACT_KEY):
        return state.read_period(schemas.HISTORY, start, end)
    return read_history(state).filter(in_period("completed_at", start, end))


def _events_since_cursor(run: Run) -> DataFrame:
    return ingest.events_since(
        run.read(schemas.COMPLETIONS), history_cursor(run), run.rules
    )


def _new_events(run: Run, history: DataFrame) -> DataFrame:
    return ingest.deduplicate_new_events(_events_since_cursor(run), history)


def get_condensed_rows(
    run: Run, history: DataFrame, events: DataFrame | None
) -> DataFrame:
    """Build condensed task rows from active tasks, stored completions and any new events."""
    active_tasks = run.read(schemas.ACTIVE_TASKS)
    details = run.read(schemas.TASK_DETAILS)
    events = empty_table(run.spark, schemas.COMPLETIONS) if events is None else events
    details = filter_possible_keys(details, "id", events.select("task_id"))
    return tasks.condensed_tasks(active_tasks, history, events, details, run.rules)


def build_history_rows(run: Run, events: DataFrame, hot: list[str]) -> DataFrame:
    """Build history rows for the new events that have a matching task record."""
    details = task_records(run, schemas.TASK_DETAILS)
    details = filter_possible_keys(details, "id", events.select("task_id"))
    return ingest.enrich_completions(events, details, run.as_of, run.rules, hot)


def stage_history_rows(run: Run, new_rows: DataFrame) -> DataFrame:
    """Stage an append to the compacted history, advance its cursor, and return the history."""
    marks = run.state.marks
    history, max_completed_at = _stage_history(run.state, run.state.append, new_rows)
    cursor = max(filter(None, [marks[_CURSOR_KEY], max_completed_at]), default=None)
    marks |= {_CURSOR_KEY: cursor, TASKS_FOLLOW_HISTORY_KEY: False}
    return history


def stage_events(run: Run, events: DataFrame, hot: list[str]) -> DataFrame:
    """Stage the new events that have a matching task record and return the updated history."""
    return stage_history_rows(run, build_history_rows(run, events, hot))


def stage_quarantine(
    run: Run, rejected: DataFrame, events: DataFrame, hot: list[str]
) -> None:
    """Quarantine rejected events and release any of ``events`` that now have a task record."""
    quarantined = run.read(schemas.REJECTED_COMPLETIONS).join(
        events, "uid", "left_semi"
    )
    flagged = ingest.mark_known_tasks(quarantined, run.read(schemas.TASK_DETAILS), hot)
    run.state.append(
        schemas.REJECTED_COMPLETIONS, rejected, removed=flagged.filter("has_record")
    )


def _read_unchecked_deliveries(run: Run) -> DataFrame:
    """Read the feed files that no earlier ingest has validated, and stage them as checked."""
    checked_files = run.read(schemas.CHECKED_FEED_FILES)
    input_files = run.inputs.list_files(schemas.COMPLETIONS)
    listing = run.state.replace(schemas.CHECKED_FEED_FILES, input_files)
    new_paths = (
        listing.join(checked_files, checked_files.columns, "left_anti")
        .toArrow()["path"]
        .to_pylist()
    )
    return run.inputs.read_files(schemas.COMPLETIONS, new_paths)


def _validate_new_deliveries(
    run: Run, history: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return newly rejected events from new feed files, and the hot task ids seen so far."""
    deliveries = _read_unchecked_deliveries(run)
    hot = dict.fromkeys(
        [*ingest.hot_tasks(deliveries), *run.state.marks.get(_HOT_TASKS_KEY, [])]
    )
    hot = run.state.marks[_HOT_TASKS_KEY] = list(hot)[:_MAX_HOT_TASKS]
    details = run.read(schemas.TASK_DETAILS)
    reject_candidates = ingest.find_reject_candidates(deliveries, details)
    rejected = materialize(ingest.rejected_completions(reject_candidates, details, hot))
    processed_uids = history.select("uid").union(
        run.read(schemas.REJECTED_COMPLETIONS).select("uid")
    )
    return (
        ingest.deduplicate_new_events(
            rejected, semi_join_batch(processed_uids, rejected, "uid")
        ),
        hot,
    )


def _get_new_events(run: Run, history: DataFrame) -> DataFrame:
    """Return events at or after the cursor whose uid is not yet stored, materializing them once."""
    recent = materialize(_events_since_cursor(run).dropDuplicates(["uid"]))
    return recent.join(
        materialize(semi_join_batch(history.select("uid"), recent, "uid")),
        "uid",
        "left_anti",
    )


def prepare_ingest(run: Run) -> tuple[DataFrame, DataFrame, list[str]]:
    """Stage a compacted history and return the new events, rejected events and hot task ids."""
    history = run.read(schemas.HISTORY)
    events, (rejected, hot), _ = run.together(
        lambda: _get_new_events(run, history),
        lambda: _validate_new_deliveries(run, history),
        lambda: compacted_history(run),
    )
    return events, rejected, hot


def preview_history(run: Run) -> DataFrame:
    """Return the history that an ingest would produce. Nothing is staged."""
    history = read_history(run.state)
    events = _new_events(run, history)
    details = run.read(schemas.TASK_DETAILS)
    return history.unionByName(
        ingest.enrich_completions(events, details, run.as_of, run.rules, run.hot_tasks)
    )


def preview_task_rows(run: Run) -> DataFrame:
    """Return completed and active task rows with title collisions unresolved. Nothing is staged."""
    active_tasks = run.read(schemas.ACTIVE_TASKS)
    return tasks.unify_tasks(active_tasks, preview_history(run), run.as_of, run.rules)


def preview_tasks(run: Run, *columns: str) -> DataFrame:
    """Return the all-tasks table that :func:`snapshot_tasks` would produce. Nothing is staged.

    Resolving title collisions reads the rows twice, so they are materialized, pruned to the
    columns that step needs plus ``columns``.
    """
    task_rows = preview_task_rows(run)
    required_columns = {"uid", "id", "parent_id", "content", "created_at", *columns}
    projected = materialize(
        task_rows.select(
            [name for name in task_rows.columns if name in required_columns]
        )
    )
    title_winners, hot_titles = run.together(
        lambda: tasks.title_winners(projected), lambda: tasks.hot_titles(projected)
    )
    return tasks.resolve_title_collisions(projected, title_winners, hot_titles)


def preview_condensed_rows(run: Run) -> DataFrame:
    """Return a condensed version of :func:`preview_task_rows` for task-level processing."""
    history = read_history(run.state)
    return get_condensed_rows(run, history, _new_events(run, history))


def preview_condensed_tasks(run: Run) -> DataFrame:
    """Return a condensed version of :func:`preview_tasks`."""
    return tasks.resolve_title_collisions(materialize(preview_condensed_rows(run)))


@job
def ingest_completions(run: Run) -> None:
    """Append new completions to the history and quarantine invalid ones."""
    events, rejected, hot = prepare_ingest(run)
    run.together(
        lambda: stage_events(run, events, hot),
        lambda: stage_quarantine(run, rejected, events, hot),
    )


@job
def import_history(run: Run) -> None:
    """Overwrite the stored history with the unmodified input history."""
    run.state.forget(schemas.HISTORY.name)
    _register_task_fields(run)
    history_table = with_task_fields(run.state, schemas.HISTORY)
    run.state.replace(history_table, run.inputs.read(history_table))
    run.state.marks[_HISTORY_IS_COMPACT_KEY] = False


@job
def compact_history(run: Run) -> None:
    """Deduplicate the history and rewrite it as a single directory partitioned by month.

    Later appends are not partitioned. Each covers a short time range, so its file statistics
    allow data skipping.
    """
    run.state.marks[_HISTORY_IS_COMPACT_KEY] = False
    compacted_history(run, by_month=True)


def _stage_entries(
    run: Run, entries: DataFrame, table: schemas.Table, quarantine: schemas.Table
) -> None:
    """Stage the valid and rejected entries of raw API pages, parsing each page only once."""
    is_valid = isnull("reason")
    classified = entries.select(
        *table.schema.names,
        when(~is_valid, col("json")).alias("json"),
        "reason",
        when(is_valid, "usable").otherwise("rejected").alias("kind"),
    )
    run.state.replace_split(
        {"usable": table, "rejected": quarantine}, classified, "kind"
    )


@job
def scan_completion_pages(run: Run) -> None:
    """Parse the raw completion pages into an events table."""
    entries = responses.parse_completion_entries(run.read(schemas.API_RESPONSES))
    _stage_entries(
        run, entries, schemas.FETCHED_COMPLETIONS, schemas.REJECTED_COMPLETION_PAGES
    )


@job
def scan_task_pages(run: Run) -> None:
    """Parse the raw task pages into a flattened task table."""
    entries = ingest.flatten_tasks(
        responses.parse_task_entries(run.read(schemas.API_RESPONSES)), run.rules
    )
    _stage_entries(run, entries, schemas.FETCHED_TASKS, schemas.REJECTED_TASK_PAGES)


def _parse_task_entries(run: Run) -> DataFrame:
    entries = responses.parse_task_entries(run.read(schemas.API_RESPONSES))
    return responses.mark_incomplete(entries, "id", "content")


@job
def upsert_task_records(run: Run) -> None:
    """Upsert the entries of the raw task pages into the stored task records."""
    entries = _parse_task_entries(run)
    existing = run.read(schemas.TASK_RECORDS)
    merged = responses.upsert_task_records(existing, responses.filter_valid(entries))
    run.together(
        lambda: run.state.replace(schemas.TASK_RECORDS, merged),
        lambda: run.state.replace(
            schemas.REJECTED_TASK_PAGES, responses.get_rejected_records(entries)
        ),
    )


def stage_response_fields(run: Run) -> None:
    """Stage the unknown fields of each task's latest raw record. All later jobs propagate them."""
    entries = _parse_task_entries(run)
    existing = run.read(schemas.TASK_FIELDS)
    with reply_fields.last_name_wins(run.spark):
        latest_fields = reply_fields.get_latest_task_fields(
            existing, responses.filter_valid(entries), run.read(schemas.API_RESPONSES)
        )
        run.together(
            lambda: run.state.replace(schemas.TASK_FIELDS, latest_fields),
            lambda: run.state.replace(
                schemas.REJECTED_TASK_PAGES, responses.get_rejected_records(entries)
            ),
        )


@job
def track_response_fields(run: Run) -> None:
    """Track schema drift: count response fields and types, and save values the page scans drop."""
    api_responses = run.read(schemas.API_RESPONSES)
    stage = run.state.replace
    with reply_fields.last_name_wins(run.spark):
        fields = reply_fields.explode_fields(api_responses)
        run.together(
            lambda: stage(
                schemas.FIELD_DRIFT, reply_fields.summarize_field_drift(fields)
            ),
            lambda: stage(
                schemas.UNKNOWN_VALUES, reply_fields.filter_unknown_fields(fields)
            ),
            lambda: stage(
                schemas.REJECTED_BODIES, responses.get_malformed_bodies(api_responses)
            ),
        )
