"""Line-level quality filtering.

Each line is checked against punctuation, navigation and boilerplate rules. Failing lines are
removed, and documents that lose too much text as a result are rejected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaultloom.llm import ragged
from vaultloom.llm.running import append_batch_columns, sanitized_text
from vaultloom.llm.words import Words

_SYMBOLS = b"#*$%&|<>"
# ASCII symbols that are rare in prose. Excludes periods, commas, quotes, hyphens and brackets.
_MARKUP = b"!#$%&*+<=>?@\\^_`{|}~"
_SENTENCE_END = r"[.!?…。！？।؟]"
_TERMINATED_LINE = rf"(?:{_SENTENCE_END}|[:;])[\"'”’»)\]]*\s*$"
_MENU_SEPARATOR = r"\s[|>»›·•/]\s"
_REPEAT_WIDTH = 3

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, "
    "lost_chars long, cleaned string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrases for the quality rules. Phrases are case-insensitive RE2 patterns.

    Attributes:
        min_words: Minimum word count for a document to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        max_lost_percent: Documents that lose a higher percentage of word characters are rejected.
        max_markup_percent: Lines with a higher percentage of symbols such as ``#`` and ``!`` fail
            the punctuation rule.
        min_open_words: Lines without terminal punctuation fail the punctuation rule unless they
            have at least this many words and contain a sentence boundary.
        min_separators: Minimum number of separators such as ``|`` for a line to be a navigation menu.
        max_item_words: Maximum average words per item for a line to be a navigation menu.
        max_notice_words: Longer lines count as prose even if they contain a boilerplate phrase.
        navigation: Phrases that flag a line as navigation when they match the entire line.
        boilerplate: Phrases that flag a line as boilerplate. Duplicate lines within a document
            also count as boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_markup_percent: int = 15
    min_open_words: int = 10
    min_separators: int = 2
    max_item_words: int = 4
    max_notice_words: int = 40
    navigation: tuple[str, ...] = (
        "back to top",
        "contact us",
        "home",
        "(log|sign) ?(in|out|up)",
        "menu",
        "(next|previous)( page)?",
        "(read|learn|show) more",
        "share( this)?",
        "skip to (main )?content",
    )
    boilerplate: tuple[str, ...] = (
        "all rights reserved",
        r"(©|copyright( \(c\))?) ?[0-9]{4}",
        "(cookie|privacy) policy",
        "enable javascript",
        "(licensed|released|distributed) under",
        "lorem ipsum",
        "spdx-license-identifier",
        "subscribe to our newsletter",
        "terms of (service|use)",
        "uses? cookies",
    )


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, bounds = ragged.from_binary(lines)
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.diff(np.searchsorted(np.flatnonzero(is_target[data]), bounds))


def _matches_pattern(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )


def _flag_duplicate_lines(lines: pa.Array, bounds: np.ndarray) -> np.ndarray:
    line_codes = lines.dictionary_encode().indices.to_numpy()
    dedup_keys = ragged.owners(bounds) * len(lines) + line_codes
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    words = Words(texts)
    ngrams, bounds = words.windows(_REPEAT_WIDTH)
    ngrams += ragged.owners(bounds).view(np.uint64)
    order = np.argsort(ngrams)
    counts = np.diff(ragged.run_bounds(ngrams[order]))
    ngram_starts = ragged.ranges(words.bounds[:-1], np.diff(bounds))
    repeated_starts = ngram_starts[order[np.repeat(counts > 1, counts)]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WIDTH):
        covered[repeated_starts + offset] = True
    return ragged.sums(covered, words.bounds)


def _clean_batch(rules: QualityRules, batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(batch["text"].cast("string"), "\n")
    lines = doc_lines.flatten()
    bounds = ragged.bounds_from_lengths(doc_lines.value_lengths().to_numpy())
    words = Words(lines)
    n_words = np.diff(words.bounds)
    continuation_bytes = pc.subtract(
        pc.binary_length(lines), pc.utf8_length(lines)
    ).to_numpy()
    word_chars = (
        ragged.sums(words.ends - words.starts, words.bounds) - continuation_bytes
    )
    is_duplicate = (n_words > 0) & _flag_duplicate_lines(lines, bounds)

    is_long_prose = (n_words >= rules.min_open_words) & _matches_pattern(
        lines, rf"{_SENTENCE_END}\s"
    )
    fails_punctuation = (
        (n_words > 0) & ~_matches_pattern(lines, _TERMINATED_LINE) & ~is_long_prose
    )
    fails_punctuation |= (
        100 * _count_bytes(lines, _MARKUP) > rules.max_markup_percent * word_chars
    )

    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    has_short_items = n_words - n_separators <= rules.max_item_words * (
        n_separators + 1
    )
    is_navigation = (n_separators >= rules.min_separators) & has_short_items
    if rules.navigation:
        is_navigation |= _matches_pattern(
            lines, rf"^[^\pL\pN]*(?:{'|'.join(rules.navigation)})[^\pL\pN]*$"
        )

    is_boilerplate = is_duplicate.copy()
    if rules.boilerplate:
        has_phrase = _matches_pattern(lines, "|".join(rules.boilerplate))
        is_boilerplate |= has_phrase & (n_words <= rules.max_notice_words)

    failed = fails_punctuation | is_navigation | is_boilerplate
    valid_lines = ragged.to_lists(
        lines.filter(~failed), ragged.bounds_from_lengths(~failed)[bounds]
    )
    sum_per_doc = partial(ragged.sums, bounds=bounds)
    return pa.record_batch(
        {
            "n_words": sum_per_doc(n_words),
            "word_chars": sum_per_doc(word_chars),
            "n_symbols": sum_per_doc(_count_bytes(lines, _SYMBOLS)),
            "n_dup_lines": sum_per_doc(is_duplicate),
            "n_repeat_words": _count_repeated_words(batch["text"]),
            "n_punctuation_lines": sum_per_doc(fails_punctuation),
            "n_navigation_lines": sum_per_doc(is_navigation),
            "n_boilerplate_lines": sum_per_doc(is_boilerplate),
            "lost_chars": sum_per_doc(word_chars * failed),
            "cleaned": pc.binary_join(valid_lines, "\n"),
        }
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``cleaned`` text with failing lines removed, quality metrics and a ``kept`` flag.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` are computed on the full input
    text. ``n_words`` and ``n_repeat_words`` determine ``base_failed``. ``n_punctuation_lines``,
    ``n_navigation_lines`` and ``n_boilerplate_lines`` count the lines that fail each rule, and
    ``lost_chars`` counts the word characters removed with them. Blank lines are preserved. Values
    exactly at a threshold pass.

    Null text is treated as empty: all counts are 0 and it is rejected for having too few words.
    Duplicate rows get identical results. Each text is read in full and needs about 20x its size in
    task memory. Empty input returns no rows. Existing columns with the same names as the output
    columns are overwritten.

    The rules treat each line as a paragraph, so hard-wrapped prose loses many lines and should be
    unwrapped first. The default phrases are English.
    """
    with_metrics = append_batch_columns(
        docs,
        [sanitized_text()],
        partial(map, partial(_clean_batch, rules)),
        _RESULT_SCHEMA,
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    within_loss_limit = 100 * col("lost_chars") <= rules.max_lost_percent * col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
