"""Tests for batch size limits, worker memory usage and workspace table cleanup."""

import mmap
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from vaultloom.llm.running import (
    BATCH_BYTES,
    limit_batch_size,
    frugal_workers,
    map_batches,
    rebatch_by_group,
    work_and_release,
    workspace,
)


@pytest.fixture
def rows():
    keys = np.sort(np.random.default_rng(0).integers(40, size=300))
    return pa.table({"key": keys, "text": ["x" * (n % 50) for n in range(300)]})


def test_limit_batch_size_preserves_all_rows(rows):
    batches = list(limit_batch_size(rows.to_batches(70), 500))
    assert pa.Table.from_batches(batches) == rows
    assert all(0 < len(batch) and batch[:-1].nbytes <= 500 for batch in batches)


@pytest.mark.parametrize("arriving", [1, 7, 300])
def test_no_group_is_split_between_batches(rows, arriving):
    batches = list(rebatch_by_group(rows.to_batches(arriving), "key", 500))
    assert pa.Table.from_batches(batches) == rows
    assert sum(len(batch["key"].unique()) for batch in batches) == len(
        rows["key"].unique()
    )


def test_workspace_deletes_tables_and_restores_config_on_exit(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    with workspace(spark) as materialize:
        materialized_df = materialize(spark.range(10).repartition(2))
        table_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert materialized_df.count() == 10 and table_dir.exists()
    assert not table_dir.exists() and spark.conf.get(config_key) == original_value


@pytest.mark.skipif(
    not Path("/proc/self/statm").exists(), reason="needs Linux's process figures"
)
def test_task_releases_freed_memory_from_fragmented_heap():
    def get_resident_pages():
        return int(Path("/proc/self/statm").read_text().split()[1])

    def fragment_heap(batches):
        live_blocks.extend([b"x" * size for size in [50_000] * 2_000][::20])
        page_counts.append(get_resident_pages())
        yield from batches

    live_blocks, page_counts = [], []
    assert list(work_and_release(fragment_heap, ["a batch"])) == ["a batch"]
    assert (page_counts[0] - get_resident_pages()) * mmap.PAGESIZE > 50_000_000


def test_worker_batch_size_limit_preserves_rows_and_is_reset_on_exit(spark):
    def collect_batch_row_counts():
        def count_rows(batches):
            return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

        texts_df = spark.range(100, numPartitions=1).selectExpr(
            f"repeat('x', {BATCH_BYTES // 10})"
        )
        return [
            n_rows
            for (n_rows,) in map_batches(
                texts_df, count_rows, "rows long", 1 << 30
            ).collect()
        ]

    with frugal_workers(spark):
        row_counts = collect_batch_row_counts()
    assert sum(row_counts) == 100 and max(row_counts) <= 11
    assert collect_batch_row_counts() == [100]
