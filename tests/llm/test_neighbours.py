"""Test nearest-neighbour graph construction and search against brute-force distances."""

from unittest.mock import create_autospec

import numpy as np
import pytest

from tests.llm.corpora import read_sample_rows
from tests.support import shuffled_bytes
from vaultloom.llm import neighbour_graph, neighbour_recall, neighbour_search, queries
from vaultloom.llm.neighbour_graph import NNDescentConfig, build_graph
from vaultloom.llm.neighbour_recall import (
    measure_recall,
    search_to_recall,
    compute_ground_truth,
)
from vaultloom.llm.neighbour_search import BeamSearch, nearest_neighbours
from vaultloom.sources.scratch import materialize


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.selectExpr("*", "1 AS node", "2 AS vector", "3 AS score")


def exact_neighbours(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [
        (n, distances[n]) for n in np.argsort(distances, kind="stable") if n != query_id
    ][:k]


def recall(result, vectors, query_ids):
    for row in result:
        exact_distance = np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id])
        assert row.score == pytest.approx(exact_distance, rel=1e-12)
    ranked = sorted(result, key=lambda row: (row.query_id, row.score, row.vec_id))
    assert [row[:2] for row in ranked] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    ground_truth = {
        (q, vec_id) for q in query_ids for vec_id, _ in exact_neighbours(vectors, q)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in result}) / len(
        ground_truth
    )


def test_recall_on_clustered_data_with_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 5, (6, 12))
    vectors = np.float32(
        centres[rng.integers(6, size=1500)] + rng.normal(size=(1500, 12))
    )
    vectors = np.where(np.arange(1500)[:, None] % 3, vectors, vectors[0]).astype(float)
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    graph = build_graph(df, descent=NNDescentConfig(degree=12, block_values=6_000))

    nodes = graph.nodes.orderBy("node").collect()
    assert [node.node for node in nodes] == list(range(1001))
    distinct = np.array([node.vector for node in nodes])
    true_edges = (
        (node, n) for node in nodes for n, _ in exact_neighbours(distinct, node.node, 5)
    )
    assert np.mean([n in node.links for node, n in true_edges]) > 0.95

    query_df = df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(graph, query_df, beam_width=24, visits_per_task=30)
    assert recall(result.collect(), vectors, range(0, 1500, 20)) > 0.97


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (0, [1.0, 1.0]),
        (3, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (5, [1.0, 1.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = create_embeddings_df(
        spark, [*valid, *enumerate(invalid, 10), (None, [2.0, 1.0]), (3, [9.0, 9.0])]
    )
    query_df = df.filter("vec_id = 0 OR vec_id >= 10").union(
        create_embeddings_df(spark, [(99, [4.0, 4.0])])
    )
    result = nearest_neighbours(build_graph(df), query_df)
    assert result.dtypes[1] == ("rank", "int")
    assert sorted(map(tuple, result.collect())) == [
        *[(0, 1, 5, 0), (0, 2, 2, 1), (0, 3, 3, 1)],
        *[(99, 1, 0, 18**0.5), (99, 2, 5, 18**0.5), (99, 3, 2, 5), (99, 4, 3, 5)],
    ]


def test_queries_match_vectors_of_same_dimension(spark):
    vectors = [[1.0], [3.0], [7.0], [1.0, 1.0], [4.0, 5.0], [1.0, 1.0, 1.0]]
    df = create_embeddings_df(spark, enumerate(vectors))
    result = neighbour_recall.index_and_search(df, df.filter("vec_id IN (0, 3)")).drop(
        "recall"
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 2),
        (0, 2, 2, 6),
        (3, 1, 4, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    df = create_embeddings_df(spark, rows)
    graph = build_graph(df)
    assert nearest_neighbours(graph, df).collect() == []
    assert search_to_recall(graph, df).collect() == []
    assert compute_ground_truth(graph, df.limit(0), 10, 5).collect() == []


def test_beam_width_increases_when_recall_is_below_target(spark, monkeypatch):
    vectors = np.float32(np.random.default_rng(1).normal(size=(400, 32))).astype(float)
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    graph = build_graph(df, descent=NNDescentConfig(degree=4, max_passes=1))
    for name in ("nearest", "_entered"):
        method = getattr(BeamSearch, name)
        monkeypatch.setattr(
            BeamSearch, name, create_autospec(method, side_effect=method)
        )

    query_df = df.filter("vec_id % 10 = 0")
    result = search_to_recall(graph, query_df, min_recall=0.97, beam_width=32).collect()
    assert [call.args[-1] for call in BeamSearch.nearest.call_args_list][:2] == [32, 64]
    assert BeamSearch._entered.call_count == 1
    assert result[0].recall == recall(result, vectors, range(0, 400, 10)) >= 0.97


def test_later_passes_shuffle_less_and_small_visited_set_preserves_results(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(3_000, 4))
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    descend = neighbour_graph._descend
    bytes_per_pass = []

    def descend_spy(*args):
        with shuffled_bytes(spark) as shuffled:
            graph = materialize(descend(*args))
        bytes_per_pass.extend(shuffled)
        return graph

    monkeypatch.setattr(neighbour_graph, "_descend", descend_spy)
    graph = build_graph(
        df, descent=NNDescentConfig(degree=16, min_change=0, block_values=16_000)
    )
    assert bytes_per_pass[-1] < bytes_per_pass[0] / 2

    query_df = df.filter("vec_id % 100 = 0")
    expected = sorted(nearest_neighbours(graph, query_df, beam_width=16).collect())
    monkeypatch.setattr(neighbour_search, "_SEEN_PER_PLACE", 1)
    assert (
        sorted(nearest_neighbours(graph, query_df, beam_width=16).collect()) == expected
    )


def test_ground_truth_limits_sample_size_and_counts_duplicates_and_ties(spark):
    one_hot_vectors = np.eye(20)[[0, 0, 0, 0, *range(1, 20)]]
    df = create_embeddings_df(spark, enumerate(one_hot_vectors.tolist()))
    graph = build_graph(df, descent=NNDescentConfig(max_passes=0))
    assert compute_ground_truth(graph, df, 3, 5).count() == 5
    ground_truth = compute_ground_truth(graph, df.filter("vec_id IN (1, 9)"), 3, 5)
    assert sorted(map(tuple, ground_truth.collect())) == [(1, 3, 0), (9, 3, 2**0.5)]
    hits = [(1, 0.0), (1, 2**0.5), *[(9, 2**0.5)] * 3]
    assert (
        measure_recall(spark.createDataFrame(hits, ["query_id", "score"]), ground_truth)
        == 4 / 6
    )


def test_recall_on_sample_data(spark, small_data):
    rows = sorted(
        read_sample_rows(small_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = queries.similar_vectors(spark, small_data).collect()
    assert recall(result, vectors, range(0, len(rows), 100)) >= 0.98
