"""Tests for spelling variants against brute force. Words are synthetic and intentionally misspelled."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, collect_by_key
from vaultloom.llm import spelling
from vaultloom.llm.frequency_trie import (
    NOTHING,
    LetterGroups,
    SearchFrontier,
    WordBatch,
    Trie,
    descend,
)


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    """Group variants by generating and looking up every single-character edit of each word."""
    alphabet = set("".join(counts))
    length_counts = Counter(map(len, counts))
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        has_no_candidates = (
            sum(length_counts[len(word) + delta] for delta in (-1, 0, 1)) == 1
        )
        edits = (
            word[:pos] + letter + word[pos + n_deleted :]
            for pos in range(0 if has_no_candidates else len(word) + 1)
            for letter in ("", *alphabet)
            for n_deleted in (0, 1)
        )
        neighbors[word] = {edit for edit in edits if edit in counts} - {word}
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def run_group_variants(spark, rows, **options):
    return spelling.group_variants(
        spark.createDataFrame(rows, "word string, n long"), **options
    )


def random_word_counts(seed, size):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aabbcdeé😀", k=rng.randint(1, 6))) for _ in range(size)
    )
    return {word: 2 ** rng.randint(0, 9) for word in words}


@pytest.mark.parametrize(
    "words_per_node, letter_groups", [(10_000, 12), (200, 6), (20, 2)]
)
def test_groups_match_reference_regardless_of_trie_partitioning(
    spark, monkeypatch, words_per_node, letter_groups
):
    monkeypatch.setattr(spelling, "_WORDS_PER_NODE", words_per_node)
    counts = random_word_counts(letter_groups, 3_000)
    assert_rows(
        run_group_variants(spark, counts.items(), letter_groups=letter_groups),
        reference_groups(counts),
    )


def test_search_allows_at_most_one_letter_count_decrement_then_one_increment():
    groups = LetterGroups.balanced(dict.fromkeys("abc", 1), 3)

    def find_reachable_leaves(word):
        root_frontier = SearchFrontier(np.arange(1), np.zeros(1, np.uint64), NOTHING)
        leaf_frontiers = descend(
            WordBatch(pa.array([word]), groups), root_frontier, range(3)
        )
        return {int(nodes[0]): edit_state for _, nodes, edit_state in leaf_frontiers}

    def find_exact_leaf(word):
        return next(
            leaf
            for leaf, edit_state in find_reachable_leaves(word).items()
            if edit_state == NOTHING
        )

    assert set(find_reachable_leaves("aab")) == set(
        map(find_exact_leaf, ["aba", "ab", "aa", "abb", "abc", "aac"])
    )


def test_anagram_leaf_avoids_all_pairs_comparison(monkeypatch):
    words = [*map("".join, permutations("abcdefgh")), "abcdefg"]
    word_batch = WordBatch(pa.array(words), LetterGroups.balanced(Counter(words[0]), 4))
    comparison_counts = []
    original_compare = word_batch.one_edit_apart

    def count_and_compare(query_ids, candidate_ids):
        comparison_counts.append(len(query_ids))
        return original_compare(query_ids, candidate_ids)

    monkeypatch.setattr(word_batch, "one_edit_apart", count_and_compare)
    word_ids = np.arange(len(words))
    root_nodes = np.zeros(len(words), np.uint64)
    matches = Trie(word_batch, word_ids, root_nodes, range(4)).search(
        SearchFrontier(word_ids, root_nodes, NOTHING)
    )
    assert {words[word_id] for query_ids, _ in matches for word_id in query_ids} == {
        "abcdefg"[:pos] + "h" + "abcdefg"[pos:] for pos in range(8)
    }
    assert sum(comparison_counts) < 50 * len(words)


def test_handles_ties_frequency_ratios_and_long_chains(spark):
    chain = [("z" * length, 2**length) for length in range(1, 41)]
    rows = [
        ("colour", 10),
        ("Color", 10),
        ("color", 5),
        ("colors", 6),
        ("oclor", 99),
        *chain,
    ]
    result = collect_by_key(run_group_variants(spark, rows))
    assert result["color"] == ("Color", "Color", 5, 3, 10)
    assert result["colors"] == (None, "colors", 6, 1, None)
    assert result["oclor"] == (None, "oclor", 99, 0, None)
    assert {result[word][1] for word, _ in chain} == {"z" * 40}


def test_handles_invalid_counts_and_very_long_words(spark):
    long_word = "ab" * 100_000
    rows = [
        (None, 5),
        ("", 5),
        ("a", None),
        ("b", 0),
        (long_word, 1),
        (long_word, 1),
        (long_word[1:], 4),
    ]
    assert_rows(
        run_group_variants(spark, rows),
        [
            (long_word, long_word[1:], long_word[1:], 2, 1, 4),
            (long_word[1:], None, long_word[1:], 4, 1, None),
        ],
    )
    with pytest.raises(ValueError, match="min_ratio"):
        run_group_variants(spark, rows, min_ratio=1)


def test_counts_all_words_in_edge_case_documents(spark):
    rows = [
        *((n, generate_text(n).title()) for n in range(40)),
        *edge_case_rows(),
        *[(7, "ÉCOLE, école")] * 3,
    ]
    lowercased = " ".join(text or "" for _, text in rows).encode().lower().decode()
    counts = Counter(
        word for word in re.findall("[a-z\xc0-\xff]+", lowercased) if len(word) >= 5
    )
    result_df = spelling.spelling_variants(
        create_documents_df(spark, rows, "word", "n", "count", "root")
    )
    assert_rows(
        result_df, reference_groups({word: n for word, n in counts.items() if n >= 3})
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too few")]])
def test_returns_no_rows_without_eligible_words(spark, rows):
    assert spelling.spelling_variants(create_documents_df(spark, rows)).collect() == []
