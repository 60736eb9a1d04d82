"""End-to-end sync tests on a small vault: published tables, crash recovery and a next-day run."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    LONG_AGO,
    NOW,
    RECENT,
    assert_rows,
    collect_by_key,
    read_document_text,
    event,
    create_df,
    make_archive_log_row,
    note,
    make_scan_row,
    make_task_row,
    task,
    collect_tuples,
    write_tables,
)
from vaultloom import schemas
from vaultloom.operators import corpus
from vaultloom.plans import sync
from vaultloom.plans.running import Run
from vaultloom.plans.tasks import ingest_completions
from vaultloom.sources.state import State

STATE_TABLES = (
    schemas.HISTORY,
    schemas.ALL_TASKS,
    schemas.VAULT_FOLDERS,
    schemas.OUTLINKS,
    schemas.NOTES,
    schemas.TOMBSTONES,
    schemas.ARCHIVE_LOG,
    schemas.NOTE_FILES,
    schemas.ARCHIVE_STORE,
    schemas.REJECTED_COMPLETIONS,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    records = [
        task("1", "write report"),
        task("2", "New title"),
        task("3", "deleted on purpose"),
        task("4", "archived"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("vault"),
        task_details=records,
        active_tasks=records[1:],
        completions=[
            event("new", "1"),
            event("unknown", "9"),
            event("undated", "1", "n/a"),
        ],
        completed_tasks_history=[
            make_task_row("old", "4", "archived"),
            make_task_row("old", "4", "stored again", load_timestamp=RECENT),
        ],
        dirs=[dict(path="/vault"), dict(path="/vault/todoist")],
        note_files=[
            note("Home", "[[Old title]] [[Wanted]]"),
            note("Old title", "taskid: 2", LONG_AGO),
            note("Due tomorrow", "", NOW - timedelta(days=60)),
            note("other/Cold", "", NOW - timedelta(days=60)),
            note("Archived Notes", "1. [[Wanted]]"),
            dict(note("picture", None), path="/vault/picture.png"),
        ],
        prior_notes=[make_scan_row("Deleted", "3")],
        archive_store=[
            note("Wanted", "[[Home]]", LONG_AGO),
            note("Cold", "taskid: 4", LONG_AGO),
        ],
        archived_notes=[
            make_archive_log_row("Wanted"),
            make_archive_log_row("Cold", "4"),
            make_archive_log_row("Lost"),
        ],
    )


@pytest.fixture(scope="module")
def published(spark, data):
    return sync.sync(Run.open(spark, data, NOW)).reopened()


def test_notes_are_created_renamed_archived_and_restored(published):
    assert collect_by_key(
        published.read(schemas.NOTE_FILES).select("path", "mtime")
    ) == {
        "/vault/Home.md": RECENT,
        "/vault/picture.png": RECENT,
        "/vault/Due tomorrow.md": NOW - timedelta(days=60),
        "/vault/other/Cold.md": NOW - timedelta(days=60),
        "/vault/todoist/Write Report.md": NOW,
        "/vault/Wanted.md": NOW,
    }
    assert collect_by_key(
        published.read(schemas.ARCHIVE_STORE).select("path", "text")
    ) == {
        "/vault/Cold.md": "taskid: 4",
        "/vault/New title.md": "taskid: 2",
    }


def test_sync_updates_history_quarantine_archive_log_and_tombstones(published):
    def collect_columns(table, *columns):
        return collect_by_key(published.read(table).select(*columns))

    assert collect_columns(schemas.HISTORY, "uid", "content") == {
        "old": "archived",
        "new": "write report",
    }
    assert collect_columns(schemas.REJECTED_COMPLETIONS, "uid", "reason") == {
        "unknown": "no_task",
        "undated": "bad_time",
    }
    assert collect_columns(schemas.ARCHIVE_LOG, "fname", "todoist_id") == {
        "Cold": "4",
        "New title": "2",
    }
    assert collect_columns(schemas.TOMBSTONES, "ids", "title") == {
        "2": "New title.md",
        "3": "Deleted.md",
    }


def test_incremental_scan_matches_full_scan_of_published_vault(spark, published):
    index_text = read_document_text(published, schemas.INDEX_NOTE)
    assert Path(*published.locations(schemas.INDEX_NOTE)).name == "Archived Notes.md"
    assert index_text == "1. [[Cold]]\n2. [[New title]]"

    index_df = create_df(
        spark, schemas.NOTE_FILES, [note("Archived Notes", index_text, NOW)]
    )
    notes_df = corpus.parse_notes(
        published.read(schemas.NOTE_FILES).unionByName(index_df)
    )
    assert_rows(
        published.read(schemas.NOTES), collect_tuples(corpus.notes_snapshot(notes_df))
    )
    assert_rows(
        published.read(schemas.OUTLINKS), collect_tuples(corpus.extract_links(notes_df))
    )


def test_sync_restarted_after_crash_produces_same_state(
    spark, data, published, tmp_path, monkeypatch
):
    def run_sync():
        return sync.sync(Run.open(spark, data, NOW, str(tmp_path)))

    def simulate_crash(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(State, "replace_document", simulate_crash)
        run_sync()
    assert State(spark, str(tmp_path)).version == 0

    run_sync()
    restarted_state = run_sync()
    assert restarted_state.version == 1
    for table in STATE_TABLES:
        assert_rows(restarted_state.read(table), collect_tuples(published.read(table)))


def test_next_day_sync_resumes_from_published_state(spark, data, published):
    next_state = sync.sync(
        Run.open(spark, data, NOW + timedelta(days=1), published.root)
    )
    # other/Cold also reaches 61 idle days but is not archived: the new index links to its name.
    assert_rows(
        sync.changes_between(
            sync.published_files(published), sync.published_files(next_state)
        ),
        [
            ("live", "/vault/Due tomorrow.md", "removed"),
            ("archive", "/vault/Due tomorrow.md", "added"),
        ],
    )
    for table in (schemas.HISTORY, schemas.REJECTED_COMPLETIONS):
        assert_rows(next_state.read(table), collect_tuples(published.read(table)))


def test_invalid_events_are_quarantined_once_and_retained(spark, tmp_path):
    def ingest_and_get_rejected(folder, **tables):
        data_dir = write_tables(tmp_path / folder, **tables)
        state = ingest_completions(
            Run.open(spark, data_dir, NOW, str(tmp_path / "state"))
        )
        return collect_by_key(
            state.read(schemas.REJECTED_COMPLETIONS).select("uid", "reason")
        )

    events = [
        event("a", "1"),
        event("b", "1", "n/a"),
        *[event("c", "gone")] * 2,
        event("d", "gone"),
    ]
    rejected = ingest_and_get_rejected(
        "first",
        completions=events,
        task_details=[task("1", "x")],
        completed_tasks_history=[make_task_row("d", "gone")],
    )
    assert rejected == {"b": "bad_time", "c": "no_task"}
    assert (
        ingest_and_get_rejected("later", task_details=[task("gone", "back again")])
        == rejected
    )


def test_empty_sync_writes_every_table_with_expected_schema(spark, tmp_path):
    state = sync.sync(Run.open(spark, write_tables(tmp_path), NOW, carry_over=False))
    for table in STATE_TABLES:
        assert spark.read.parquet(*state.locations(table.name)).schema == table.schema
    assert read_document_text(state, schemas.INDEX_NOTE) == ""
    assert_rows(state.read(schemas.OUTLINKS), [("/vault/Archived Notes.md", 0, None)])
    assert set(collect_by_key(sync.summary(state)).values()) == {0}
