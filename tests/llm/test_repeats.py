"""Tests for the run-length index and substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from vaultloom.llm import queries, ragged
from vaultloom.llm.repeats import find_repeats, remove_repeats
from vaultloom.llm.run_index import TERMINATOR, RunIndex


def reference_substring_dedup(rows, window):
    """Yield each row's ID, byte length, removed spans and remainder by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, window, **options):
    result_df = find_repeats(
        create_documents_df(spark, rows, "ranges", "removed", "data"), window, **options
    )
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.remainder)
        for row in result_df.collect()
    ) == Counter(reference_substring_dedup(rows, window))


@pytest.mark.parametrize("seed", range(20))
def test_index_bwt_and_matching_statistics_match_brute_force(seed):
    rng = random.Random(seed)
    base = bytes(rng.choices(b"\0\0a\xff", k=40))
    passages = [
        base[rng.randrange(20) : rng.randrange(15, 41)] + b"a" * n for n in range(5)
    ]
    copies = rng.choices([1, 1, 3], k=5)
    index = RunIndex.build(*ragged.from_binary(pa.array(passages)), np.array(copies))

    suffixes = [
        (passage[pos:], n, pos)
        for n, passage in enumerate(passages)
        for pos in range(len(passage) + 1)
    ]
    sorted_suffixes = sorted(
        suffix for suffix in suffixes for _ in range(copies[suffix[1]])
    )
    expected_bwt = [
        passages[n][pos - 1] if pos else TERMINATOR for _, n, pos in sorted_suffixes
    ]
    assert np.repeat(index.symbols, index.lengths).tolist() == expected_bwt
    assert index.matching_statistics().tolist() == [
        sorted(len(commonprefix([suffix, other])) for other, _, _ in sorted_suffixes)[
            -2
        ]
        for suffix, _, _ in suffixes
        if suffix
    ]


def test_boundary_lengths_overlaps_and_edge_cases_match_reference(spark):
    exact = generate_text(1)[:200]
    short = generate_text(2)[:199]
    split = generate_text(3)[:300]
    texts = [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]"]
    texts += [split[:150], split[150:], split]
    periodic = [
        "z" * 200,
        "y" * 201,
        "abc" * 67 + "a",
        "def" * 68,
        f"{generate_text(4)} | {generate_text(4)}",
    ]
    assert_matches_reference(
        spark, [*enumerate(texts + periodic), *edge_case_rows()], 200
    )


@pytest.mark.parametrize("window, max_passages", [(2, 100), (12, 3), (30, 1)])
def test_splitting_skewed_anchors_does_not_change_result(spark, window, max_passages):
    rng = random.Random(window)
    fragments = ["a", "b", "é", "abab", "a common line of some length\n"]
    rows = [
        (n, "".join(rng.choices(fragments, [9, 9, 4, 2, 1], k=n))) for n in range(120)
    ]
    assert_matches_reference(spark, rows, window, max_passages=max_passages)


def test_remove_repeats_preserves_character_boundaries_and_schema(spark):
    passage = generate_text("shared")
    # The characters around the passage differ, but share their first or last UTF-8 byte.
    rows = [(1, f"one é{passage}é."), (2, f"two ©{passage}è!"), (3, f"{passage} ")]
    rows += [(4, None), (5, ""), (6, generate_text(6))]
    docs_df = create_documents_df(spark, rows, "remainder").selectExpr(
        "*", "-1L AS n_chars"
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [
        (row.text, row.n_chars, row.remainder)
        for row in deduped_df.orderBy("doc_id").collect()
    ] == [
        (text, n_chars, "extra")
        for text, n_chars in [
            ("one .", 5),
            ("two !", 5),
            (None, -1),
            ("", -1),
            (generate_text(6), -1),
        ]
    ]


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(create_documents_df(spark, [])).collect() == []


def test_sample_data_deduplication_matches_reference(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(small_data)]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, small_data).collect())
    ) == sorted(
        (
            doc_id,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for doc_id, size, spans, remainder in reference_substring_dedup(rows, 200)
    )
