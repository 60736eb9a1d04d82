"""Tests for quality filtering: metrics against a pure-Python reference, and each line rule."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    WORD_PATTERN,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from vaultloom.llm import queries
from vaultloom.llm.quality import QualityRules, clean_lines

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_line_failures(line, previous_lines):
    """Return whether a line fails the default punctuation, navigation and boilerplate rules."""
    words = WORD_PATTERN.findall(line)
    rules = QualityRules()
    if not words:
        return False, False, False
    terminators = tuple(".!?…。！？।؟")
    is_terminated = words[-1].rstrip("\"'”’»)]").endswith((*terminators, ":", ";"))
    is_long_prose = len(words) >= 10 and any(
        word.endswith(terminators) for word in words
    )
    n_symbols = sum(char in "!#$%&*+<=>?@\\^_`{|}~" for char in line)
    n_items = len(re.split(r"\s[|>»›·•/]\s", line))
    is_menu = n_items > 2 and len(words) - (n_items - 1) <= 4 * n_items
    normalized = line.strip(
        "".join(char for char in line if not char.isalnum())
    ).lower()
    has_boilerplate = any(
        re.search(pattern, line.lower()) for pattern in rules.boilerplate
    )
    return (
        not (is_terminated or is_long_prose)
        or 100 * n_symbols > 15 * len("".join(words)),
        is_menu
        or any(re.fullmatch(pattern, normalized) for pattern in rules.navigation),
        line in previous_lines or (has_boilerplate and len(words) <= 40),
    )


def plain_verdict(text):
    lines = text.split("\n")
    failures = [
        reference_line_failures(line, lines[:i]) for i, line in enumerate(lines)
    ]
    cleaned = "\n".join(
        line for line, failed in zip(lines, failures) if not any(failed)
    )
    _, word_chars, *_, base_failed = reference_metrics(text)
    is_kept = not base_failed and 100 * reference_metrics(cleaned)[1] >= 60 * word_chars
    return cleaned, is_kept, *map(sum, zip(*failures))


def run_clean_lines(spark, texts, **rules):
    return clean_lines(
        create_documents_df(spark, enumerate(texts)), QualityRules(**rules)
    ).collect()


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "é😀",
        "#",
        "|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\xa0",
        "longer-than-eight",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(400)),
        *edge_case_rows(),
    ]
    cleaned_df = clean_lines(create_documents_df(spark, rows, "kept", "n_words"))
    assert cleaned_df.select("doc_id", *METRIC_COLUMNS).collect() == [
        (doc_id, *reference_metrics(text or "")) for doc_id, text in rows
    ]
    assert cleaned_df.filter("kept AND base_failed").isEmpty()
    assert run_clean_lines(spark, []) == []


def test_removes_failing_lines_and_preserves_prose(spark):
    good_lines = [
        generate_text(1, 80),
        "",
        "They said: “Stop.”",
        generate_text(2, 45) + " See our privacy policy",
        "是的。",
    ]
    # Synthetic web page noise: two lines per rule, plus one duplicate line.
    bad_lines = [
        "a dangling title",
        "win!!! $$$ now!!!",
        "Home | Shop | Help.",
        "« Back to top.",
    ]
    bad_lines += ["All Rights Reserved.", "This site uses cookies.", good_lines[2]]
    (row,) = run_clean_lines(
        spark, ["\n".join(good_lines[:3] + bad_lines + good_lines[3:])]
    )
    assert row.cleaned == "\n".join(good_lines) and row.kept
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (2, 2, 3)
    assert row.lost_chars == len("".join(WORD_PATTERN.findall(" ".join(bad_lines))))


def test_line_filtering_matches_reference(spark):
    rng = random.Random(1)
    # Synthetic prose, navigation and boilerplate.
    fragments = [
        *"|»/#;)。",
        "Home",
        "Sign in",
        "a.",
        "$$$",
        "Terms of Use",
        "© 2020",
        "é\r",
    ]

    def generate_line():
        words = [
            generate_text(rng.random(), rng.randint(1, 45)),
            *rng.choices(fragments, k=8),
        ]
        return " ".join(words[rng.randrange(2) : rng.choice([1, 2, 3, 9])])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(12)))
        for _ in range(1500)
    ]
    actual = [
        (
            r.cleaned,
            r.kept,
            r.n_punctuation_lines,
            r.n_navigation_lines,
            r.n_boilerplate_lines,
        )
        for r in run_clean_lines(spark, texts)
    ]
    assert actual == list(map(plain_verdict, texts))
    assert all(any(column) and not all(column) for column in zip(*actual))


def test_document_is_rejected_only_above_loss_threshold(spark):
    at_limit, over_limit = run_clean_lines(
        spark, ["fives.\nfour", "fives.\nfours"], min_words=1
    )
    assert at_limit.kept and not over_limit.kept and not over_limit.base_failed


def test_sample_data_metrics_match_reference_and_most_prose_is_kept(spark, medium_data):
    result = queries.quality_verdicts(spark, medium_data).collect()
    assert {
        row.doc_id: tuple(row[name] for name in METRIC_COLUMNS) for row in result
    } == {
        row["doc_id"]: reference_metrics(row["text"])
        for row in read_sample_rows(medium_data)
    }
    assert 0.85 < np.mean([row.kept for row in result if not row.base_failed]) < 1
