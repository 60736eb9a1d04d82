"""Tests for per-section token counts, checked against offsets from a second tokenizer library."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from vaultloom.llm import queries
from vaultloom.llm.token_counts import count_tokens, join_fields, prose_sections

RANKS_FILE = queries.tokenizer_file(queries.COUNTING_TOKENIZER)
SECTIONED_SCHEMA = (
    "text string, parts array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(str(RANKS_FILE.with_suffix(".json")))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ["most", "first", "last"])
def test_tokens_are_assigned_to_sections_by_rule(spark, offsets, rule):
    rng, rows = random.Random(0), []
    for _ in range(300):
        text = "".join(
            rng.choices([" information", " the", "é", "😀", "\n", "  ", "7"], k=12)
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=9))
        rows.append(
            (
                text,
                [
                    ("s", *span)
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    counts_df = count_tokens(
        spark.createDataFrame(rows, SECTIONED_SCHEMA), col("parts"), RANKS_FILE, rule
    )
    for row in counts_df.collect():
        token_counts, crossing_counts = Counter(), Counter()
        for start, end in offsets(row.text):
            overlaps = [
                min(end, section.end) - max(start, section.start)
                for section in row.parts
            ]
            overlapping_indices = [
                i for i, overlap in enumerate(overlaps) if overlap > 0
            ]
            if not overlapping_indices:
                token_counts["outside"] += 1
                continue
            max_overlap_index = max(overlapping_indices, key=overlaps.__getitem__)
            section_index = {
                "first": overlapping_indices[0],
                "last": overlapping_indices[-1],
                "most": max_overlap_index,
            }[rule]
            token_counts[section_index] += 1
            crossing_counts[section_index] += overlaps[section_index] < end - start
        assert (row.n_tokens, row.n_outside) == (
            token_counts.total(),
            token_counts["outside"],
        )
        assert row.section_tokens == [
            (*section, token_counts[i], crossing_counts[i])
            for i, section in enumerate(row.parts)
        ]


def test_malformed_sections_are_clipped_or_dropped(spark):
    sections = [
        ("late", 5, 99),
        ("early", -3, 7),
        None,
        ("open", None, 4),
        (None, 9, 2),
    ]
    rows = [("one two three", sections), ("one", None), (None, [("any", 0, 5)])]
    result = count_tokens(
        spark.createDataFrame(rows, SECTIONED_SCHEMA), col("parts"), RANKS_FILE
    ).collect()
    assert [(row.n_tokens, row.n_outside, row.section_tokens) for row in result] == [
        (3, 0, [("late", 7, 13, 1, 0), ("early", 0, 7, 2, 0), (None, 13, 13, 0, 0)]),
        (1, 1, []),
        (0, 0, [("any", 0, 0, 0, 0)]),
    ]


def test_field_tokens_are_counted_in_concatenated_text(spark):
    text, sections = join_fields("title", "note", "body", separator="")
    fields_df = spark.sql("SELECT 'in' AS title, NULL AS note, 'formation age' AS body")
    (row,) = count_tokens(
        fields_df.withColumn("text", text), sections, RANKS_FILE
    ).collect()
    expected = [("title", 0, 2, 0, 0), ("note", 2, 2, 0, 0), ("body", 2, 15, 2, 1)]
    assert row.section_tokens == expected


def test_prose_sections_cover_all_tokens_in_edge_case_rows(spark, offsets):
    rows = [
        (1, "One. Two\nthree\nfour"),
        (2, "\n" * 1_100_000 + "a"),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows, "sections", "n_tokens")
    result = count_tokens(docs_df, prose_sections(), RANKS_FILE).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    assert [section.end for section in result[0].section_tokens] == [5, 15, 19]
    for row in result:
        section_total = sum(section.n_tokens for section in row.section_tokens)
        assert row.n_tokens == section_total == len(offsets(row.text))
    assert (
        count_tokens(
            create_documents_df(spark, []), prose_sections(), RANKS_FILE
        ).collect()
        == []
    )


def test_prose_sections_match_reference_on_emoji_and_trailing_newlines(spark):
    def reference_section_ends(text):
        first_break = re.search(r"[.!?] |\n", text)
        lead_end = first_break.end() if first_break else len(text)
        trimmed = text.rstrip("\r\n") if text.endswith("\n") else text
        return [lead_end, max(lead_end, trimmed.rfind("\n") + 1), len(text)]

    rng = random.Random(0)
    texts = ["😀" * 6 + " Hi. Second sentence\nlast\n\n"]
    texts += ["".join(rng.choices("😀é. \n\ra", k=n % 16)) for n in range(1_000)]
    actual = (
        create_documents_df(spark, enumerate(texts))
        .select(prose_sections()["end"])
        .collect()
    )
    assert [ends for (ends,) in actual] == list(map(reference_section_ends, texts))
    assert actual[0][0] == [11, 27, 33]


def test_sample_data_section_counts_sum_to_document_totals(spark, small_data, offsets):
    totals_df = (
        queries.section_tokens(spark, small_data).groupBy("doc_id").sum("n_tokens")
    )
    expected = {
        row["doc_id"]: len(offsets(row["text"])) for row in read_sample_rows(small_data)
    }
    assert dict(totals_df.collect()) == expected
