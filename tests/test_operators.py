"""Test the sync operators against hand-computed expected results."""

from datetime import datetime, timedelta

from tests.support import (
    LONG_AGO,
    NOW,
    RECENT,
    assert_rows,
    collect_by_key,
    event,
    create_df,
    make_archive_log_row,
    create_mined_notes_df,
    note,
    make_scan_row,
    make_task_row,
)
from vaultloom import schemas
from vaultloom.operators import corpus, creation, ingest, links, moves, retention, tasks
from vaultloom.rules import Rules

SECOND = timedelta(seconds=1)


def create_tasks_df(spark, *rows):
    return create_df(spark, schemas.ALL_TASKS, rows)


def test_next_page_returns_oldest_unseen_events_at_or_after_cursor(spark):
    history_df = create_tasks_df(
        spark, make_task_row("seen", "1", completed_at=datetime(2024, 3, 2, 1, 30))
    )
    feed = [
        event("seen", "1", "2024-03-01T20:00:00Z"),
        event("late", "1", "2024-03-01T19:59:59.999Z"),
        *[event("same second", "1", "2024-02-29T20:01:00.5-23:59")] * 2,
        event("next", "2", "2024-03-01T21:00:00Z"),
        event("beyond the page", "2", "2024-03-01T22:00:00Z"),
    ]
    page_df = ingest.next_page(
        create_df(spark, schemas.COMPLETIONS, feed), history_df, Rules(page_limit=2)
    )
    since = "2024-03-01T20:00:00"
    assert collect_by_key(page_df) == {
        1: ("same second", "1", datetime(2024, 3, 1, 20), since),
        2: ("next", "2", datetime(2024, 3, 1, 21), since),
    }


def test_distinguishes_title_collisions_from_recurring_tasks(spark):
    tasks_df = create_tasks_df(
        spark,
        *(
            make_task_row("a", "1", "Plan"),
            make_task_row("b", "2", "plan", created_at=RECENT),
        ),
        *(make_task_row("c", "3", "Gym"), make_task_row("d", "3", "Gym")),
        *(
            make_task_row("e", "4", "Read", created_at=NOW),
            make_task_row("f", "4", "Read"),
            make_task_row("g", "5", "read"),
        ),
        *(
            make_task_row("h", "6", "Call"),
            make_task_row("i", "7", "call", parent_id="6"),
        ),
        *(
            make_task_row("j", "8", "Step", parent_id="1"),
            make_task_row("k", "9", "Step", parent_id="1"),
        ),
        *(
            make_task_row("l", "10", "Tie", created_at=None),
            make_task_row("m", "11", "Tie"),
            make_task_row("n", "12", "Tie"),
        ),
    )
    assert_rows(tasks.resolve_title_collisions(tasks_df).select("uid"), zip("bcdghjkm"))


def test_detects_deletion_only_when_task_id_is_removed(spark):
    previous_scan = [
        make_scan_row("Moved", "1"),
        make_scan_row("Both", "2"),
        make_scan_row("Both", "3"),
        make_scan_row("No id", None),
    ]
    current_df = create_mined_notes_df(
        spark, [note("work/Moved", "taskid: 1"), note("Both", "taskid: 2")]
    )
    deleted_df = corpus.detect_deleted(
        create_df(spark, schemas.NOTES, previous_scan),
        corpus.notes_snapshot(current_df),
    )
    assert_rows(deleted_df.select("ids"), [("3",)])


def test_tasks_with_live_archived_or_deleted_notes_are_not_reported_missing(spark):
    missing_df = creation.tasks_without_notes(
        create_tasks_df(spark, *(make_task_row(None, task_id) for task_id in "12345")),
        create_mined_notes_df(spark, [note("Live", "taskid: 1, 4"), note("No id")]),
        create_df(
            spark,
            schemas.ARCHIVE_LOG,
            [make_archive_log_row("Cold", "2"), make_archive_log_row("No id")],
        ),
        create_df(spark, schemas.TOMBSTONES, [make_scan_row("Gone", "3")]),
    )
    assert_rows(missing_df.select("id"), zip("45"))


def test_create_plan_assigns_status_to_each_title(spark):
    missing_df = create_tasks_df(
        spark,
        make_task_row(
            None, "1", "why?", labels=["work"], url="https://tasks.example.com/1"
        ),
        make_task_row(None, "2", "why", labels=["work"]),
        make_task_row(None, "3", "taken"),
        make_task_row(None, "4", "../out"),
        make_task_row(None, "5", "@home ?"),
        make_task_row(None, "6", "homeless", labels=["unfiled", "work"]),
        make_task_row(None, "7", "waiting", labels=["wait"]),
    )
    dirs = [
        dict(path=path) for path in ("/vault/todoist", "/vault/work", "/vault/+ work")
    ]
    catalog_df = corpus.folder_catalog(create_df(spark, schemas.DIRS, dirs))
    plan_df = creation.create_plan(
        missing_df,
        catalog_df,
        create_df(spark, schemas.NOTE_FILES, [note("todoist/Taken")]),
    )
    plan_by_id = collect_by_key(plan_df.select("id", "status", "path", "text"))
    assert {task_id: row[0] for task_id, row in plan_by_id.items()} == {
        "1": "ok",
        "2": "path_conflict",
        "3": "path_conflict",
        "4": "bad_title",
        "5": "bad_title",
        "6": "no_folder",
    }
    assert plan_by_id["1"][1:] == (
        "/vault/+ work/Why.md",
        '---\ntaskid: "1"\n---\n#todoist #work\n[View in Todoist](https://tasks.example.com/1)\n'
        "# Description / Objective\n# Notes",
    )


def test_archives_only_stale_orphan_notes(spark):
    cutoff = NOW - timedelta(days=61)
    notes_df = create_mined_notes_df(
        spark,
        [
            note("Due", "taskid: 1,2,1", cutoff),
            note("Unreadable", None, cutoff),
            note("A second short", "", cutoff + SECOND),
            note("Self", "[[Self]]", LONG_AGO),
            note("Dangling", "[[]]", LONG_AGO),
            note("Indexed", "", LONG_AGO),
            note("Archived Notes", "1. [[Indexed]]"),
            note(".trash/Ignored", "[[Due]]"),
        ],
    )
    candidates_df = retention.archive_candidates(links.orphan_notes(notes_df), NOW)
    assert_rows(
        candidates_df.select("fname", "todoist_id"),
        [("Due", "1"), ("Due", "2"), ("Unreadable", None)],
    )


def test_restore_plan_ignores_links_from_archive_index(spark):
    notes_df = create_mined_notes_df(
        spark,
        [
            note("a/Archived Notes", "[[A]]"),
            note("X", "[[B]]"),
            note("Y", "[[B]] [[C]]"),
        ],
    )
    log_df = create_df(
        spark,
        schemas.ARCHIVE_LOG,
        [
            make_archive_log_row("A"),
            make_archive_log_row("work/B"),
            make_archive_log_row("C"),
        ],
    )
    plan_df = retention.restore_plan(
        notes_df, log_df, create_df(spark, schemas.ARCHIVE_STORE, [note("old/B")])
    )
    assert_rows(
        plan_df, [("B", "B.md", "/vault/work", True), ("C", "C.md", "/vault", False)]
    )


def test_renamed_note_is_archived_under_new_path(spark):
    files_df = create_df(spark, schemas.NOTE_FILES, [note("Old", "fresh")])
    store_df = create_df(spark, schemas.ARCHIVE_STORE, [note("New", "outdated")])
    rename = dict(path="/vault/Old.md", new_path="/vault/New.md", status="ok")
    composed_moves = moves.compose_moves(
        moves.rename_moves(create_df(spark, schemas.RENAME_PLAN, [rename])),
        moves.archive_moves(
            create_df(spark, schemas.ARCHIVE_LOG, [make_archive_log_row("New")]),
            store_df,
        ),
    )
    moved_df = moves.apply_moves(files_df, store_df, composed_moves, NOW)
    assert_rows(
        moved_df, [("archive", "/vault/New.md", "archived", "fresh", RECENT, RECENT)]
    )
