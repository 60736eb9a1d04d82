"""Test parsing of raw API responses. Bodies are synthetic, some deliberately malformed."""

import json

from tests.support import (
    LONG_AGO,
    NOW,
    assert_rows,
    collect_by_key,
    create_df,
    task,
    write_tables,
)
from vaultloom.queries import exchange
from vaultloom.schemas import API_RESPONSES, REJECTED_TASK_PAGES
from vaultloom.sources import responses
from vaultloom.sources.state import State


def make_responses(endpoint, bodies, fetched_at=NOW):
    return [
        dict(
            response_id=response_id, endpoint=endpoint, fetched_at=fetched_at, body=body
        )
        for response_id, body in enumerate(bodies)
    ]


def test_malformed_body_yields_no_events_and_is_quarantined_in_full(spark):
    valid = '{"items": [{"id": "1"}]}'
    malformed = [
        None,
        "",
        valid[:-1],
        valid + " x",
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]",
    ]
    malformed += [
        "{'items': [{}]}",
        '{"items": {"id": "1"}}',
        '{"items": [{}], "more": NaN}',
        "<html>",
    ]
    responses_df = create_df(
        spark, API_RESPONSES, make_responses("completed", malformed)
    )
    assert responses.scan_completions(responses_df).isEmpty()
    assert_rows(
        responses.get_rejected_records(
            responses.parse_completion_entries(responses_df)
        ),
        [
            (response_id, None, body, "bad_body")
            for response_id, body in enumerate(malformed)
        ],
    )


def test_malformed_record_keeps_position_and_does_not_invalidate_page(spark):
    body = '\n{"x": 1, "items": [null, 7, {"task_id": "\\u00e9", "extra": [1]},\n{"id": "4"}]}\n'
    responses_df = create_df(
        spark, API_RESPONSES, make_responses("completed", [body, '{"items": []}'])
    )
    assert collect_by_key(
        responses.scan_completions(responses_df).select("position", "uid", "task_id")
    ) == {
        1: (None, None),
        2: (None, None),
        3: (None, "é"),
        4: ("4", None),
    }


def test_late_arriving_response_does_not_overwrite_newer_record(spark, tmp_path):
    def run_upsert(folder, fetched_at, *records):
        data_dir = write_tables(
            tmp_path / folder,
            task_details=[task("1", "stored"), task("2", "stored")],
            api_responses=make_responses("tasks", [json.dumps(records)], fetched_at),
        )
        merged_df = exchange.upsert_task_records(
            spark, data_dir, state_dir=str(tmp_path / "state")
        )
        return collect_by_key(merged_df.select("id", "content", "action"))

    assert run_upsert(
        "new", NOW, task("1", "first"), task("1", "newest"), task("2", None)
    ) == {
        "1": ("newest", "replaced"),
        "2": ("stored", "kept"),
    }
    quarantine_df = State(spark, str(tmp_path / "state")).read(REJECTED_TASK_PAGES)
    assert_rows(quarantine_df.select("position", "reason"), [(3, "incomplete")])
    assert run_upsert("late", LONG_AGO, task("1", "outdated"), task("3", "late")) == {
        "1": ("newest", "kept"),
        "2": ("stored", "kept"),
        "3": ("late", "inserted"),
    }
