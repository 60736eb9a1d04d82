"""Test language identification: Viterbi decoding, spans, scripts and held-out accuracy."""

import itertools
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from vaultloom.llm import queries, ragged
from vaultloom.llm.language import (
    viterbi_decode,
    drop_unidentified,
    identify_languages,
    train_languages,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa", "aa", "bb", "cc"] * 10
    rows = [(n, generate_text(n, lang=lang), lang) for n, lang in enumerate(langs)]
    edge_cases = [
        (None, generate_text(0), "aa"),
        (98, None, "dd"),
        (99, generate_text(0), None),
        (97, "", "aa"),
    ]
    return train_languages(spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA))


def run_language_id(spark, model, *texts):
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_finds_optimal_path():
    rng = np.random.default_rng(1)
    bounds = ragged.bounds_from_lengths(rng.integers(0, 7, 60))
    scores = rng.integers(-6, 1, (bounds[-1], 3)).astype(np.float32)
    labels = viterbi_decode(scores, bounds, 2.0)
    for start, end in itertools.pairwise(bounds):
        paths = np.array(
            [labels[start:end], *itertools.product(range(3), repeat=end - start)], int
        )
        totals = scores[np.arange(start, end), paths].sum(1) - 2 * (
            np.diff(paths) != 0
        ).sum(1)
        assert totals[0] == totals.max()


def plain_grams(word):
    padded = f" {word} "
    return [
        padded[i : i + size]
        for size in range(1, 5)
        for i in range(len(padded) - size + 1)
    ]


def reference_prediction(words, counts, switch_penalty):
    """Compute the language and score using unhashed n-gram counts and exhaustive path search."""
    lang_stats = [(freqs, freqs.total() + 0.1 * 2**17) for freqs in counts.values()]
    log_probs = np.array(
        [
            [
                sum(np.log((freqs[g] + 0.1) / total) for g in ngrams)
                for freqs, total in lang_stats
            ]
            for ngrams in map(plain_grams, words)
        ]
    )
    scores = np.maximum((log_probs - log_probs.max(axis=1, keepdims=True)) / 4, -6)
    paths = np.array(list(itertools.product(range(len(counts)), repeat=len(words))))
    switches = (np.diff(paths) != 0).sum(1)
    labels = paths[
        (scores[range(len(words)), paths].sum(1) - switch_penalty * switches).argmax()
    ]
    letter_counts = np.bincount(labels, list(map(len, words)))
    best = letter_counts.argmax()
    odds = np.exp(scores[labels == best].sum(0))
    return (
        list(counts)[best],
        odds[best] / odds.sum() * letter_counts[best] / letter_counts.sum(),
    )


def test_predictions_and_scores_match_reference(spark):
    train_texts = {"aa": generate_text(1, 6), "bb": generate_text(2, 6, "bb")}
    tokenized = {lang: re.findall("[a-z]+", text) for lang, text in train_texts.items()}
    counts = {
        lang: Counter(sum(map(plain_grams, words), []))
        for lang, words in tokenized.items()
    }
    rows = [(n, text, lang) for n, (lang, text) in enumerate(train_texts.items())]
    fitted = train_languages(spark.createDataFrame(rows, LABELLED_SCHEMA))

    rng = np.random.default_rng(2)
    prefixes = [
        word[:size]
        for words in tokenized.values()
        for word in words
        for size in (1, 2, 9)
    ]
    texts = [" ".join(rng.choice(prefixes, rng.integers(1, 8))) for _ in range(200)]
    for row in identify_languages(
        create_documents_df(spark, enumerate(texts)), fitted, 2.5
    ).collect():
        lang, score = reference_prediction(row.text.split(), counts, 2.5)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, rel=1e-4))


def test_multilingual_text_has_one_span_per_language(spark, model):
    parts = [
        generate_text("x", 40),
        generate_text("y", 12, "bb"),
        generate_text("z", 15, "cc"),
    ]
    text = "İ😀 " + " ".join(parts)
    (row,) = run_language_id(spark, model, text)
    assert [span.lang for span in row.spans] == ["aa", "bb", "cc"]
    assert [text[span.start : span.end + 1] for span in row.spans[1:]] == parts[1:]
    assert row.lang_pred == "aa" and 0.5 < row.score < 0.7


def test_single_foreign_word_switches_language_only_if_script_differs(spark, model):
    texts = (
        f"{generate_text(1, 20)} {word} {generate_text(2, 20)}"
        for word in ("strondberg", "далори")
    )
    same_script, other_script = run_language_id(spark, model, *texts)
    assert [span.lang for span in same_script.spans] == ["aa"]
    assert [span.lang for span in other_script.spans] == ["aa", "cc", "aa"]


def test_unknown_script_falls_back_to_most_frequent_language(spark, model):
    (row,) = run_language_id(spark, model, "αβγ δεζ")
    assert (row.lang_pred, row.score) == ("aa", 0)


def test_edge_cases_are_undetermined_only_without_letters(spark, model):
    rows = [*edge_case_rows(), (1, "\u0301\u0301")]
    result = identify_languages(
        create_documents_df(spark, rows, "score", "SPANS"), model
    ).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        n_letters = sum(map(str.isalpha, row.text or ""))
        assert (
            row.n_letters == n_letters
            and 0 <= row.score <= 1
            and row.computed == "extra"
        )
        assert row.lang_pred in (model.languages if n_letters else ["und"])


def test_filter_keeps_monolingual_and_bilingual_documents_unchanged(spark, model):
    texts = [
        generate_text(1),
        f"{generate_text(2, 36)} {generate_text(3, 26, 'bb')}",
        None,
        "123",
        "αβγ δεζ",
    ]
    docs = create_documents_df(spark, enumerate(texts), "score", "lang_pred")
    assert drop_unidentified(docs, model).collect() == docs.collect()[:2]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_languages(
        spark.createDataFrame([(1, "text", None)], LABELLED_SCHEMA)
    )
    assert [
        (row.lang_pred, row.score)
        for row in run_language_id(spark, empty_model, "kata")
    ] == [("und", 0)]
    assert (
        drop_unidentified(
            create_documents_df(spark, [(1, "kata"), (2, "1")]), empty_model
        ).count()
        == 1
    )
    assert run_language_id(spark, model) == []


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_data)}
    result = queries.languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
