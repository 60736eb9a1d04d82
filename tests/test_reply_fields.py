"""Test unknown fields in raw API responses. Bodies are synthetic, some deliberately malformed."""

import json

from tests.support import (
    LONG_AGO,
    NOW,
    RECENT,
    assert_rows,
    event,
    make_task_row,
    task,
    collect_tuples,
    write_tables,
)
from vaultloom import schemas
from vaultloom.plans.tasks import with_task_fields
from vaultloom.queries import exchange, tasks
from vaultloom.sources.state import State

EDGE_CASE_FIELDS = {
    "priority": 4,
    "Priority": "high",
    "Content": "not the title",
    "uid": True,
    "a.b `c`": {"deep": [1, "two", {"K": None, "k": 2.5}]},
    "": "",
    "é😀": '"null"',
    "serial": 123456789012345678901234567890,
}


def make_response(response_id, body, fetched_at=RECENT, endpoint="tasks"):
    text = body if isinstance(body, str) else json.dumps(body)
    return dict(
        response_id=response_id, endpoint=endpoint, fetched_at=fetched_at, body=text
    )


def test_unknown_fields_propagate_to_history_and_all_tasks_and_persist_across_runs(
    spark, tmp_path
):
    state_dir = str(tmp_path / "state")
    record = task("1", "Gym")
    tables = dict(
        task_details=[record],
        active_tasks=[record, task("2", "Read"), task("3", "Never fetched")],
        completed_tasks_history=[make_task_row("earlier", "1", "Gym")],
    )

    def read_stored_fields(table, column="reply_fields"):
        state = State(spark, state_dir)
        df = state.read(with_task_fields(state, table))
        json_rows = collect_tuples(
            df.selectExpr("coalesce(uid, id)", f"to_json({column})")
        )
        return {key: text and json.loads(text) for key, text in json_rows}

    due = {"date": "2024-02-02", "lang": "de", "timezone": None}
    latest_records = [
        task("1", "ignored", **EDGE_CASE_FIELDS, gone=None, due=due),
        task("2", "x", priority=[]),
    ]
    responses = [
        make_response(1, [*latest_records, task("2", None, priority="incomplete")]),
        make_response(2, [task("1", "ignored", outdated=1)], LONG_AGO),
        make_response(3, json.dumps([task("1", "ignored", cut="off")])[:-1], NOW),
    ]
    first_run_dir = write_tables(
        tmp_path / "a",
        **tables,
        api_responses=responses,
        completions=[event("first", "1")],
    )
    to_json = json.JSONEncoder(separators=(",", ":")).encode
    serialized_fields = {
        name: v if isinstance(v, str) else to_json(v)
        for name, v in EDGE_CASE_FIELDS.items()
    }
    assert_rows(
        tasks.carry_task_fields(spark, first_run_dir, state_dir=state_dir),
        [
            *(
                ("1", uid, "Gym", *field)
                for uid in ("first", None)
                for field in serialized_fields.items()
            ),
            ("1", "earlier", "Gym", None, None),
            ("2", None, "Read", "priority", "[]"),
            ("3", None, "Never fetched", None, None),
        ],
    )
    assert read_stored_fields(schemas.HISTORY, "reply_due_fields")["first"] == {
        "lang": "de"
    }
    quarantine_df = State(spark, state_dir).read(schemas.REJECTED_TASK_PAGES)
    assert_rows(
        quarantine_df.select("response_id", "reason"),
        [(1, "incomplete"), (3, "bad_body")],
    )

    responses = [
        make_response(4, [task("1", "x", priority="4")], NOW),
        make_response(5, [task("2", "x")], LONG_AGO),
    ]
    second_run_dir = write_tables(
        tmp_path / "b",
        **tables,
        api_responses=responses,
        completions=[event("second", "1")],
    )
    tasks.carry_task_fields(spark, second_run_dir, state_dir=state_dir)
    expected_completed = {
        "earlier": None,
        "first": EDGE_CASE_FIELDS,
        "second": {"priority": "4"},
    }
    assert read_stored_fields(schemas.HISTORY) == expected_completed
    expected_active = {"1": {"priority": "4"}, "2": {"priority": []}, "3": None}
    assert read_stored_fields(schemas.ALL_TASKS) == expected_completed | expected_active

    tasks.compact_history(spark, second_run_dir, state_dir=state_dir)
    assert read_stored_fields(schemas.HISTORY) == expected_completed


def test_schema_drift_tracking_counts_types_and_stores_unknown_values(spark, tmp_path):
    tasks_body = r"""[{"id": "1", "Id": 7, "due": {"date": null, "timezone": "UTC"}, "n": 1,
        "n": {"k": 1, "k": [0.12345678901234567890123]}}, null, 7, "{\"id\": 1}", [{"id": 1}],
        {"id": 2, "due": "soon", "n": null}, {}]"""
    responses = [
        make_response(1, tasks_body),
        make_response(2, [{"id": "3", "n": 1e300}], NOW),
        make_response(
            3,
            {"items": [{"id": "4", "due": {"date": False}}], "more": 1},
            NOW,
            "completed",
        ),
        make_response(4, tasks_body[:-1]),
        make_response(5, [{"id": "5"}], NOW, "completed"),
        make_response(6, [{"id": "6"}], NOW, "projects"),
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    state_dir = str(tmp_path / "state")
    assert_rows(
        exchange.track_response_fields(spark, data_dir, state_dir=state_dir),
        [
            ("tasks", "record", "id", "string", 2, RECENT, NOW, True),
            ("tasks", "record", "id", "number", 1, RECENT, RECENT, True),
            ("tasks", "record", "Id", "number", 1, RECENT, RECENT, False),
            ("tasks", "record", "due", "object", 1, RECENT, RECENT, True),
            ("tasks", "record", "due", "string", 1, RECENT, RECENT, True),
            ("tasks", "record", "n", "object", 1, RECENT, RECENT, False),
            ("tasks", "record", "n", "null", 1, RECENT, RECENT, False),
            ("tasks", "record", "n", "number", 1, NOW, NOW, False),
            ("tasks", "due", "date", "null", 1, RECENT, RECENT, True),
            ("tasks", "due", "timezone", "string", 1, RECENT, RECENT, False),
            ("completed", "record", "id", "string", 1, NOW, NOW, True),
            ("completed", "record", "due", "object", 1, NOW, NOW, False),
        ],
    )
    state = State(spark, state_dir)
    assert_rows(
        state.read(schemas.UNKNOWN_VALUES).selectExpr(
            "* EXCEPT (value)", "to_json(value)"
        ),
        [
            (1, 1, "record", "Id", "7"),
            (1, 1, "record", "n", '{"k":[0.12345678901234567890123]}'),
            (1, 1, "due", "timezone", '"UTC"'),
            (2, 1, "record", "n", "1.0E300"),
            (3, 1, "record", "due", '{"date":false}'),
        ],
    )
    assert_rows(state.read(schemas.REJECTED_BODIES).select("response_id"), [(4,), (5,)])
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
