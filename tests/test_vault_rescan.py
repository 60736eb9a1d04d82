"""Tests for rescanning the vault between sync steps."""

import random

from tests.support import NOW, note, settings, shuffled_bytes, write_tables
from vaultloom.plans.running import Run
from vaultloom.plans.vault import open_vault
from vaultloom.sources.scratch import materialize


def test_removing_notes_does_not_shuffle_remaining_notes(spark, tmp_path):
    rng = random.Random(0)
    links = (
        " ".join(f"[[{rng.randbytes(50).hex()}]]" for _ in range(20))
        for _ in range(300)
    )
    files = [note(str(n), f"taskid: {n}\n{text}") for n, text in enumerate(links)]
    vault = open_vault(
        Run.open(spark, write_tables(tmp_path, note_files=files), NOW), materialize
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_size:
            updated_vault = vault.without_paths(
                spark.createDataFrame([("/vault/7.md",)], "path string")
            )
            remaining_notes = updated_vault.notes.collect()
    assert sorted(int(row.fname) for row in remaining_notes) == [
        n for n in range(300) if n != 7
    ]
    assert [row.ids for row in updated_vault.tombstones.collect()] == ["7"]
    assert shuffle_size[0] < 100_000
