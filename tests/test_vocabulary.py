"""Tests for looking up the inverse document frequency (IDF) of words in notes."""

import math
import random
from collections import Counter

import pytest

from tests.support import assert_rows, settings, shuffled_bytes
from vaultloom.learning import vocabulary
from vaultloom.sources.scratch import materialize


def get_word_occurrences(spark, documents):
    notes_df = spark.createDataFrame(
        list(enumerate(documents)), "note long, words array<string>"
    )
    frequencies_df = materialize(vocabulary.word_frequencies(notes_df, len(documents)))
    return vocabulary.word_occurrences(notes_df, frequencies_df, "note")


@pytest.mark.parametrize("common_words", [0, 4, 1_000])
def test_each_occurrence_is_returned_once_for_any_common_word_limit(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(vocabulary, "_COMMON_WORDS", common_words)
    documents = [
        ["long" * 20, f"third{n % 3}", f"twin{n // 2}", f"own{n}"] for n in range(30)
    ]
    doc_frequencies = Counter(word for words in documents for word in words)
    expected = [
        (n, word, math.ceil(100 * math.log(31 / doc_frequencies[word])))
        for n, words in enumerate(documents)
        for word in words
    ]
    assert_rows(
        get_word_occurrences(spark, documents).select("note", "word", "rarity"),
        expected,
    )


def test_common_word_occurrences_are_not_shuffled(spark):
    rng = random.Random(0)
    words = [f"word{n}" for n in range(200)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_size:
            occurrences = get_word_occurrences(
                spark, [rng.sample(words, 50) for _ in range(1_000)]
            ).toArrow()
    assert shuffle_size[0] < len(occurrences) == 50_000
