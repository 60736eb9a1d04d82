"""Test exporting notes as Markdown files and re-importing them."""

import hashlib

import pytest

from tests.support import LONG_AGO, assert_rows, note, collect_tuples, write_tables
from vaultloom.queries import archive, exchange, notes
from vaultloom.schemas import DIRS, NOTE_FILES, REJECTED_EXPORTS
from vaultloom.sources.state import State

EDGE_CASE_NOTES = [
    note("_draft", ""),
    note(".hidden", "﻿a\r\nb\r", LONG_AGO),
    note("k=v/[a] {b} 100%20", "x\n"),
    note("+ é /deep/er/予定 🌱", "é" * 100_000),
]


def test_export_quarantines_invalid_filenames_and_writes_valid_notes(spark, tmp_path):
    invalid_notes = [note("long" * 100), note("nul\0")]
    data_dir = write_tables(
        tmp_path / "data", note_files=[note("Fine"), *invalid_notes]
    )
    state_dir = str(tmp_path / "state")
    manifest_df = exchange.export_markdown(
        spark, data_dir, str(tmp_path / "root"), state_dir=state_dir
    )
    assert_rows(manifest_df.select("path"), [("/vault/Fine.md",)])
    rejected_df = State(spark, state_dir).read(REJECTED_EXPORTS).select("path")
    assert_rows(rejected_df, [(file["path"],) for file in invalid_notes])
    assert [file.name for file in (tmp_path / "root/vault").iterdir()] == ["Fine.md"]


def test_export_of_published_files_includes_generated_index(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", note_files=[note("Idle", "", LONG_AGO), note("Busy", "x")]
    )
    state_dir = str(tmp_path / "state")
    archive.archive_cycle(spark, data_dir, state_dir=state_dir)
    exchange.export_markdown(
        spark, data_dir, str(tmp_path / "root"), state_dir=state_dir
    )
    on_disk = {
        file.name: file.read_text() for file in (tmp_path / "root/vault").iterdir()
    }
    assert on_disk == {"Busy.md": "x", "Archived Notes.md": "1. [[Idle]]"}


def test_export_import_round_trip_preserves_empty_folders(spark, tmp_path):
    folders = [
        dict(path=path)
        for path in ("/vault", "/vault/+ inbox", "/vault/a", "/vault/a/b")
    ]
    data_dir = write_tables(
        tmp_path / "data", dirs=[*folders, dict(path="/vault/../../out")]
    )
    root = str(tmp_path / "root")
    state_dir = str(tmp_path / "state")
    exchange.export_markdown(spark, data_dir, root)
    exchange.scan_notes(spark, root, state_dir=state_dir)
    imported_df = notes.folder_catalog(spark, root, state_dir=state_dir)
    assert_rows(imported_df, collect_tuples(notes.folder_catalog(spark, data_dir)))
    assert imported_df.count() == 4 and not (tmp_path / "out").exists()
