"""Tests for jump consistent hashing: the published algorithm, contiguous slots and minimal data movement."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, settings, shuffled_bytes, collect_tuples
from vaultloom.llm import queries, sharding


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def reference_shard(key, n_shards: int) -> int:
    return reference_jump_hash(
        42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42), n_shards
    )


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [
        0,
        1,
        2**64 - 1,
        *np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64),
    ]
    actual = sharding.jump_hash(np.array(keys, np.uint64), shards)
    assert actual.tolist() == [reference_jump_hash(int(key), shards) for key in keys]


def test_resharding_is_balanced_and_moves_rows_only_to_new_shards(spark):
    docs_df = spark.range(60_000).selectExpr("id AS doc_id", "'' AS text")
    sharded_df = sharding.assign_shards(docs_df, 24)
    shard_sizes = [
        size for _, size in collect_tuples(sharded_df.groupBy("shard").count())
    ]
    assert shard_sizes == pytest.approx([2500] * 24, rel=0.1)
    moved_counts = Counter(
        row.grown_shard for row in sharding.rows_to_move(sharded_df, 30).collect()
    )
    assert moved_counts == pytest.approx(dict.fromkeys(range(24, 30), 2000), rel=0.1)


def test_write_shards_preserves_edge_case_rows_and_sorts_by_slot(spark, tmp_path):
    rows = [*((n, generate_text(n)) for n in range(-50, 50)), *edge_case_rows()]
    docs_df = create_documents_df(
        spark, rows, "shard", "slot", "ticket", "block", "count", "first_slot"
    )
    written_df = sharding.write_shards(docs_df, str(tmp_path / "shards"), 5)
    assert_rows(
        written_df.select("doc_id", "text", "shard", "ticket", "count", "`with.dot`"),
        [(*row, reference_shard(row[0], 5), "extra", "extra", "extra") for row in rows],
    )
    assert_contiguous_slots(collect_tuples(written_df.select("shard", "slot")))
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_slots_depend_on_the_seed_but_not_on_blocks_or_partitions(spark, monkeypatch):
    def collect_assignments(docs_df, seed=0):
        sharded_df = sharding.assign_shards(docs_df, 3, seed=seed)
        return sorted(collect_tuples(sharded_df.select("doc_id", "shard", "slot")))

    docs_df = create_documents_df(spark, [(n, "text") for n in range(500)])
    expected = collect_assignments(docs_df)
    reseeded = collect_assignments(docs_df, seed=1)
    assert reseeded != expected and [row[:2] for row in reseeded] == [
        row[:2] for row in expected
    ]
    monkeypatch.setattr(sharding, "_ROWS_PER_BLOCK", 2)
    assert collect_assignments(docs_df.repartition(7)) == expected


def test_slot_assignment_spreads_skewed_key_across_tasks(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS site", "string(id) AS text"
    )
    shuffle_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_config):
        sharded_df = sharding.assign_shards(docs_df, 2, key="site")
        assignments = collect_tuples(
            sharded_df.select("shard", "slot", spark_partition_id())
        )
    assert_contiguous_slots(row[:2] for row in assignments)
    assert max(Counter(row[2] for row in assignments).values()) < 3_000


def test_appending_shards_twice_matches_full_reshard_rows_and_order(spark, tmp_path):
    def collect_in_slot_order(sharded_df):
        return collect_tuples(
            sharded_df.orderBy("shard", "slot").select(
                "shard", "doc_id", "text", "ticket"
            )
        )

    docs_df = create_documents_df(
        spark,
        [*((n, generate_text(n)) for n in range(200)), *edge_case_rows()],
        "ticket",
    )
    sharded_df = sharding.write_shards(docs_df, str(tmp_path / "first"), 3)
    for n_shards in (4, 7):
        sharded_df = sharding.append_shards(
            sharded_df, str(tmp_path / f"to {n_shards}"), n_shards
        )
    assert collect_in_slot_order(sharded_df) == collect_in_slot_order(
        sharding.assign_shards(docs_df, 7)
    )
    assert_contiguous_slots(
        collect_tuples(sharded_df.filter("shard >= 4").select("shard", "slot"))
    )
    with pytest.raises(ValueError, match="appended"):
        sharding.append_shards(sharded_df, str(tmp_path / "fewer"), 6)


def test_appending_shard_shuffles_only_moved_documents(spark, tmp_path):
    rng = np.random.default_rng(0)
    docs_df = create_documents_df(
        spark, [(n, rng.bytes(500).hex()) for n in range(2_000)]
    )
    with shuffled_bytes(spark) as initial_shuffle_bytes:
        written_df = sharding.write_shards(docs_df, str(tmp_path / "first"), 9)
    with shuffled_bytes(spark) as append_shuffle_bytes:
        assert (
            len(
                collect_tuples(
                    sharding.append_shards(written_df, str(tmp_path / "more"), 10)
                )
            )
            == 2_000
        )
    assert 0 < append_shuffle_bytes[0] < 0.15 * initial_shuffle_bytes[0]


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    written_df = sharding.write_shards(
        create_documents_df(spark, []), str(tmp_path / "none"), 4
    )
    assert written_df.collect() == []
    assert (
        sharding.append_shards(written_df, str(tmp_path / "still none"), 5).collect()
        == []
    )
    with pytest.raises(ValueError, match="shards"):
        sharding.assign_shards(create_documents_df(spark, []), 0)


def test_document_shards_lists_every_sample_document(spark, small_data):
    manifest_df = queries.document_shards(spark, small_data)
    contents = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sample_rows(small_data)
    }
    assert_rows(
        manifest_df.drop("slot"),
        [
            (
                n,
                len(text) + 8,
                zlib.crc32(text),
                "key",
                reference_shard(n, 24),
                reference_shard(n, 25),
            )
            for n, text in contents.items()
        ],
    )
    assert_contiguous_slots(collect_tuples(manifest_df.select("shard", "slot")))
