"""Test language model scoring: exact baseline counts, normalization and held-out improvement."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from vaultloom.llm import language_model, queries
from vaultloom.llm.language_model import TrainingConfig, score_documents
from vaultloom.llm.log_bilinear import END_TOKEN, LogBilinear, Trainer
from vaultloom.llm.sparse_sums import SparseVectors
from vaultloom.sources.scratch import materialize

UNITS = TrainingConfig().units


def assert_baseline_is_exact(result, rows, is_held_out):
    docs = [(doc_id, [*split_lowercase_words(text), None]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, seq in docs if not is_held_out(doc_id) for token in seq
    )
    normalizer = counts.total() + len(counts) + 1
    expected = [
        (doc_id, is_held_out(doc_id), len(seq), sum(token in counts for token in seq))
        + (
            counts.total(),
            sum(math.log10((counts[token] + 1) / normalizer) for token in seq),
        )
        for doc_id, seq in docs
    ]
    actual, expected = (
        sorted(side, key=lambda r: (str(r[0]), r[5])) for side in (result, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in result)


@pytest.fixture
def random_model():
    model = LogBilinear.initial(np.full(UNITS, 1 / UNITS), context=2, width=4, seed=0)
    return replace(
        model, parameters=np.random.default_rng(0).normal(0, 0.5, len(model.parameters))
    )


@pytest.mark.parametrize("shift", [0, 1_000, -1_000])
def test_unit_probabilities_sum_to_one(random_model, shift):
    random_model.parts(random_model.parameters)[-1][:] += shift
    ngrams = np.array([(7, 200, unit) for unit in range(UNITS)], np.uint8)
    assert np.exp(random_model.log_probabilities(ngrams)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_context_does_not_cross_sequence_boundaries(random_model):
    ngrams = random_model.grams(np.uint8([5, 6, 7, 8]), np.array([0, 3, 4]))
    assert ngrams.tolist() == [[0, 0, 5], [0, 5, 6], [5, 6, 7], [0, 0, 8]]


def test_gradient_matches_finite_differences_of_nce_objective(random_model):
    rng = np.random.default_rng(1)
    ngrams = rng.integers(0, 9, (40, 3))
    noise = rng.integers(0, 9, (3, 40))

    def objective(parameters):
        inputs, context_weights, outputs, bias = random_model.parts(parameters)
        total = 0
        for (first, second, target), negatives in zip(ngrams, noise.T):
            predicted = (
                inputs[first] @ context_weights[0] + inputs[second] @ context_weights[1]
            )
            weight = np.exp(outputs @ predicted + bias)
            p_data = weight / (weight + 3 / UNITS)
            total += np.log(p_data[target]) + np.log(1 - p_data[negatives]).sum()
        return total / len(ngrams)

    theta = random_model.parameters
    gradient = random_model.gradient(ngrams, noise)
    for step in rng.normal(0, 1e-5, (5, len(theta))):
        finite_diff = (objective(theta + step) - objective(theta - step)) / 2
        assert gradient @ step == pytest.approx(finite_diff, rel=1e-4)


def test_training_improves_next_unit_log_likelihood():
    model = LogBilinear.initial(np.full(UNITS, 1 / UNITS), context=2, width=16, seed=0)
    units = np.arange(50_000).astype(np.uint8)
    ngrams = model.grams(units, np.array([0, len(units)]))
    trainer = Trainer(model, 0.02, [0])
    trainer.learn(ngrams, 64)
    assert (
        trainer.model.log_probabilities(ngrams).mean()
        > 3 + model.log_probabilities(ngrams).mean()
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 150])
def test_edge_case_counts_are_exact_regardless_of_broadcast_limit(
    spark, max_broadcast_words
):
    rows = [*((n, generate_text(n).title()) for n in range(30)), *edge_case_rows()]
    config = TrainingConfig(max_broadcast_words=max_broadcast_words)
    docs = create_documents_df(spark, rows, "held_out", "units", "score")
    result = score_documents(docs, col("doc_id") % 3 == 0, config).collect()
    assert_baseline_is_exact(
        result, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
    )


def test_scores_do_not_depend_on_partitioning(spark):
    docs = create_documents_df(
        spark, [(n, generate_text(n, lang=["aa", "bb"][n % 2])) for n in range(60)]
    )
    coalesced_scores, repartitioned_scores = (
        [
            row.score
            for row in score_documents(df, lit(False)).orderBy("doc_id").collect()
        ]
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    assert coalesced_scores == pytest.approx(repartitioned_scores, rel=1e-5)


def test_distinguishes_context_words_with_same_suffix(spark):
    filler_text = " ".join(f"filler{n}" for n in range(100))
    texts = [filler_text] * 400 + ["baking bread", "sailing boats"] * 300
    eval_texts = {
        -1: "baking bread",
        -2: "sailing bread",
        -3: "sailing boats",
        -4: "baking boats",
    }
    docs = create_documents_df(spark, [*enumerate(texts), *eval_texts.items()])
    scored = score_documents(docs, col("doc_id") < 0).filter("held_out")
    scores = dict(scored.select("doc_id", "score").collect())
    assert scores[-1] > scores[-2] + 0.3 and scores[-3] > scores[-4] + 0.3


def test_small_shards_send_sparse_updates_and_use_every_token(spark, monkeypatch):
    metrics, original_total = {}, SparseVectors.total

    def total_spy(vectors, blocks):
        blocks = materialize(blocks)
        metrics["bytes"] = blocks.selectExpr(
            "sum(length(rows) + length(values))"
        ).first()[0]
        metrics["dense"], metrics["total"] = 211 * 4 * vectors.size, original_total(
            vectors, blocks
        )
        return metrics["total"]

    monkeypatch.setattr(SparseVectors, "total", total_spy)
    docs = create_documents_df(
        spark, [(n, generate_text(n, words=19)) for n in range(1_050)]
    )
    score_documents(docs, lit(False), TrainingConfig(rates=(0.02,), shard_tokens=100))
    assert metrics["total"][-1] == 21_000
    assert metrics["bytes"] < 4 * 68 * 21_000 < metrics["dense"] / 30


def test_scores_match_word_level_reference(spark, monkeypatch):
    captured, train = [], language_model._train

    def train_spy(encoded, lexicon, training):
        captured.extend([lexicon, train(encoded, lexicon, training)])
        return captured[-1]

    monkeypatch.setattr(language_model, "_train", train_spy)
    texts = [generate_text(n % 25, words=20) for n in range(40)] + [
        "unseen words, kaki",
        "",
    ]
    config = TrainingConfig(units=16, own_words=6)
    scored = score_documents(
        create_documents_df(spark, enumerate(texts)), col("doc_id") >= 40, config
    )
    lexicon, model = captured
    inputs, context_weights, outputs, bias = model.parts(np.float64(model.parameters))
    counts = Counter(word for text in texts[:40] for word in [*text.split(), ""])

    def encode_word(word):
        batch = pa.record_batch({"doc_id": [0], "held_out": [False], "text": [word]})
        (encoded,) = language_model._encode(lexicon, [batch])
        return divmod(int.from_bytes(encoded["units"][0].as_py()[:4], "little"), 16)

    # Each word class also includes one out-of-vocabulary word with a count of 0.
    normalizers = np.array([0] * 7 + [1] * 9)
    for word, count in counts.items():
        normalizers[encode_word(word)[1]] += count + 1

    def reference_score(text):
        history, total = [(0, END_TOKEN)] * 4, 0
        for word in [*text.split(), ""]:
            context = (inputs[unit] + inputs[16 + slot] for slot, unit in history[-4:])
            weights = np.exp(
                outputs @ sum(map(np.matmul, context, context_weights)) + bias
            )
            history.append(encode_word(word))
            unit = history[-1][1]
            total += math.log10(
                weights[unit] / weights.sum() * (counts[word] + 1) / normalizers[unit]
            )
        return total

    actual = [row.score for row in scored.orderBy("doc_id").collect()]
    assert actual == pytest.approx(list(map(reference_score, texts)), rel=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "two words")]), lit(True)
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0) and row.perplexity == pytest.approx(
        UNITS, rel=1e-4
    )
    assert score_documents(create_documents_df(spark, []), lit(False)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(medium_data)]
    result = queries.model_scores(spark, medium_data).collect()
    assert_baseline_is_exact(
        result, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.9
