"""Tests for the command-line interface."""

import json

import pytest

from tests.support import RECENT, assert_rows, note, task, write_tables
from vaultloom import cli
from vaultloom.operators.sealing import decrypt_columns


def test_as_of_and_rules_options_are_passed_to_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", note_files=[note("Idle", touched=RECENT)]
    )
    rules_path = tmp_path / "rules.json"
    output_dir = str(tmp_path / "result")
    rules_path.write_text(json.dumps({"max_idle_days": 7, "utc_offset_minutes": 60}))
    options = [
        "--as-of",
        "2024-02-07T23:00:00Z",
        "--rules",
        str(rules_path),
        "--output",
        output_dir,
    ]
    cli.main(["archive_candidates", data_dir, *options])
    assert_rows(
        spark.read.parquet(output_dir).select("fname", "idle_time"), [("Idle", 8)]
    )


def test_password_is_read_from_environment(spark, tmp_path, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("VAULTLOOM_PASSWORD", "from-the-environment")
    data_dir = write_tables(tmp_path, task_details=[task("1", "plain")])
    output_dir = str(tmp_path / "result")
    cli.main(["encrypt_columns", data_dir, "--output", output_dir])
    decrypted_df = decrypt_columns(
        spark.read.parquet(output_dir), ["content"], "from-the-environment"
    )
    assert_rows(decrypted_df.select("content"), [("plain",)])
