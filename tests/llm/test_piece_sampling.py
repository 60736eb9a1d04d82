"""Tests for subword sampling: exact distribution, determinism and lossless decoding."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from vaultloom.llm import piece_sampling, queries, ragged
from vaultloom.llm.piece_sampling import PieceModel, decode_pieces, sample_pieces

MODEL_FILE = queries.tokenizer_file(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_FILE)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("alpha", [0, 0.2])
def test_segmentations_are_sampled_in_proportion_to_weight(
    spark, model, processor, alpha
):
    docs_df = spark.range(40_000).selectExpr("id AS doc_id", "'the  ré' AS text")
    observed = Counter(
        map(tuple, sample_pieces(docs_df, model, alpha).toArrow()["ids"].to_pylist())
    )
    paths = list(enumerate_segmentations(processor, "▁the▁▁ré"))
    weights = np.exp([alpha * model.log_probs[list(path)].sum() for path in paths])
    expected = 40_000 * weights / weights.sum()
    assert set(observed) <= set(paths)
    assert (
        abs([observed[path] for path in paths] - expected) < 5 * np.sqrt(expected) + 2
    ).all()


def test_large_alpha_selects_most_likely_segmentation(spark, model, processor):
    paths = map(list, enumerate_segmentations(processor, "▁retokenize"))
    best_path = max(paths, key=lambda path: model.log_probs[path].sum())
    assert (
        sample_pieces(create_documents_df(spark, [(1, "retokenize")]), model, 500)
        .first()
        .ids
        == best_path
    )


def test_sampling_depends_only_on_key_and_seed(spark, model):
    rows = [(n, generate_text(n % 4)) for n in range(40)]

    def sample_ids_by_doc(docs_df, seed):
        sampled_df = sample_pieces(docs_df, model, seed=seed)
        return {row.doc_id: tuple(row.ids) for row in sampled_df.collect()}

    baseline = sample_ids_by_doc(create_documents_df(spark, rows).coalesce(1), 0)
    assert baseline == sample_ids_by_doc(
        create_documents_df(spark, rows[::-1] + rows[:5]).repartition(7), 0
    )
    assert (
        len(
            {
                *baseline.values(),
                *sample_ids_by_doc(create_documents_df(spark, rows), 1).values(),
            }
        )
        == 80
    )


@pytest.mark.parametrize("part", ["one\nword\na\nline\n", "漢字と仮名の長い文章。"])
def test_text_without_spaces_splits_into_short_lattices_with_identical_samples(
    model, monkeypatch, part
):
    max_lengths = []
    original_lockstep = ragged.Lockstep

    def lockstep_spy(bounds):
        max_lengths.append(max(np.diff(bounds)))
        return original_lockstep(bounds)

    monkeypatch.setattr(ragged, "Lockstep", lockstep_spy)
    batch = pa.record_batch({"text": [part * 300], "seed": [7]})
    unsplit_model = replace(model, joined=np.ones_like(model.joined))
    split, unsplit = (
        list(piece_sampling._sample_batches(m, 0.2, False, [batch]))
        for m in (model, unsplit_model)
    )
    assert split == unsplit
    assert max_lengths[0] < 50 < 3_000 < max_lengths[1]


def test_encode_decode_round_trip_is_lossless(spark, model, processor):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("  ▁ab\r\n\0é梦🦕\ufeffﬁ<s>", k=n % 20)) for n in range(500)
    ]
    rows = [*edge_case_rows(), *enumerate(random_texts)]
    encoded_df = sample_pieces(
        create_documents_df(spark, rows, "ids", "seed", "decoded"), model, verify=True
    )
    result = decode_pieces(encoded_df, model).collect()
    assert [(row.doc_id, row.decoded) for row in result] == rows
    assert [row.ids for row in result[:2]] == [None, []] and all(
        row.lossless for row in result
    )
    assert all(processor.decode(row.ids) == row.text for row in result if row.text)
    assert (
        decode_pieces(
            sample_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_invalid_ids_decode_to_replacement_character(spark, model, processor):
    ids = [
        processor.bos_id(),
        *processor.encode("ok"),
        -1,
        None,
        10**6,
        int(model.byte_ids[0xFF]),
    ]
    encoded_df = spark.createDataFrame([(ids,)], "ids array<long>")
    assert decode_pieces(encoded_df, model).first().decoded == "ok" + "\ufffd" * 4


def test_sample_data_is_encoded_losslessly(spark, small_data):
    lossless_df = queries.sampled_pieces(spark, small_data).filter(
        "lossless AND n_pieces = size(ids)"
    )
    assert lossless_df.count() == queries.read_documents(spark, small_data).count()
