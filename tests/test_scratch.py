"""Test that a scratch scope deletes only its own intermediate tables on exit."""

import pytest

from tests.support import note, settings, task
from vaultloom.schemas import ARCHIVE_STORE, NOTE_FILES
from vaultloom.sources.scratch import materialize, scratch_scope


@pytest.fixture
def shared(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "shared")}):
            yield tmp_path / "shared"


def count_tables(folder) -> int:
    return len(list(folder.rglob("_SUCCESS")))


def test_each_scope_removes_only_its_own_tables_even_after_an_error(spark, shared):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        outer_df = materialize(spark.range(2))
        with pytest.raises(KeyError), scratch_scope(spark):
            materialize(spark.range(3))
            assert count_tables(shared) == 3
            raise KeyError
        assert materialize(outer_df).count() == 2 and count_tables(shared) == 3
    assert unscoped_df.count() == 1 and count_tables(shared) == 1
