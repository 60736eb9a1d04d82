"""Token counts per section or field of a document.

Tokens merge across section boundaries, so encoding sections separately would count tokens that a
model never sees. Instead, each text is encoded once, token character spans are joined to the
sections they overlap, and an allocation rule assigns each token to exactly one of those sections.
"""

import base64
from functools import cached_property, partial
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    greatest,
    length,
    lit,
    regexp_extract,
    rtrim,
    struct,
    substring_index,
    transform,
    when,
)

from vaultloom.llm import ragged
from vaultloom.llm.running import Batches, append_batch_columns, sanitized_text

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

AllocationRule = Literal["most", "first", "last"]

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    "n_tokens long, n_outside long, section_tokens "
    "array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"
)


class _OffsetEncoder:
    """Byte-level BPE encoder. Tokens cover the text contiguously, so lengths determine offsets."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._pattern = pattern
        self._with = partial(
            tiktoken.Encoding, "ranks", mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = self._with(pat_str=pattern)
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int32)
        self._lengths[list(ranks.values())] = list(map(len, ranks))

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with(pat_str=r"[\s\S]+")

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The built-in splitter overflows its stack on runs of about 1M characters of one class.
            pieces = map(
                self._unsplit.encode_ordinary, regex.findall(self._pattern, text)
            )
            return np.array([token for piece in pieces for token in piece], np.uint32)

    def spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends, plus each text's bounds in tokens and in characters.

        Starts and ends are character offsets within the batch. A token that contains only part of
        a character spans the whole character.
        """
        token_ids = [self._encode(text) for text in texts.to_pylist()]
        byte_bounds = ragged.bounds_from_lengths(
            self._lengths[np.concatenate(token_ids)]
        )
        data, offsets = ragged.from_binary(texts)
        byte_to_char = ragged.bounds_from_lengths(data & 0xC0 != 0x80)
        token_bounds = ragged.bounds_from_lengths(list(map(len, token_ids)))
        return (
            byte_to_char[byte_bounds[:-1] + 1] - 1,
            byte_to_char[byte_bounds[1:]],
            token_bounds,
            byte_to_char[offsets],
        )


def assign_tokens_to_sections(
    starts: np.ndarray,
    ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: AllocationRule,
) -> np.ndarray:
    """Return the section index for each token span, or -1 if it overlaps no section.

    Sections must be sorted, disjoint and non-empty.
    """
    first = np.searchsorted(section_ends, starts, "right")
    stop = np.searchsorted(section_starts, ends)
    assignments = np.where(first < stop, stop - 1 if rule == "last" else first, -1)
    if rule == "most":
        ambiguous = np.flatnonzero(stop - first > 1)
        n_candidates = (stop - first)[ambiguous]
        token = np.repeat(ambiguous, n_candidates)
        section = ragged.ranges(first[ambiguous], n_candidates)
        overlap = np.minimum(ends[token], section_ends[section]) - np.maximum(
            starts[token], section_starts[section]
        )
        assignments[ambiguous] = section[
            np.lexsort((-overlap, token))[ragged.bounds_from_lengths(n_candidates)[:-1]]
        ]
    return assignments


def _count_batch_tokens(
    ranks: dict[bytes, int], pattern: str, rule: AllocationRule, batches: Batches
) -> Batches:
    encoder = _OffsetEncoder(ranks, pattern)
    for batch in batches:
        starts, ends, token_bounds, char_bounds = encoder.spans(batch["text"])
        sections = batch["sections"].flatten()
        bounds = ragged.bounds_from_lengths(
            batch["sections"].value_lengths().fill_null(0).to_numpy()
        )
        text_indices = ragged.owners(bounds)
        text_starts, text_ends = (
            char_bounds[text_indices],
            char_bounds[text_indices + 1],
        )
        section_starts, section_ends = (
            text_starts
            + np.clip(sections.field(field).to_numpy(), 0, text_ends - text_starts)
            for field in ("start", "end")
        )

        order = np.argsort(section_starts, kind="stable")
        max_ends = np.maximum.accumulate(
            np.append(0, np.maximum(section_starts, section_ends)[order])
        )
        section_starts[order], section_ends[order] = (
            np.maximum(section_starts[order], max_ends[:-1]),
            max_ends[1:],
        )
        order = order[section_starts[order] < section_ends[order]]

        assignments = assign_tokens_to_sections(
            starts, ends, section_starts[order], section_ends[order], rule
        )
        is_assigned = assignments >= 0
        section = order[assignments[is_assigned]]
        is_crossing = (starts[is_assigned] < section_starts[section]) | (
            ends[is_assigned] > section_ends[section]
        )
        section_counts = {
            "name": sections.field("name"),
            "start": section_starts - text_starts,
            "end": section_ends - text_starts,
            "n_tokens": np.bincount(section, minlength=len(sections)),
            "n_crossing": np.bincount(section[is_crossing], minlength=len(sections)),
        }
        yield pa.record_batch(
            {
                "n_tokens": np.diff(token_bounds),
                "n_outside": ragged.sums(~is_assigned, token_bounds),
                "section_tokens": ragged.to_lists(section_counts, bounds),
            }
        )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_file: str | Path,
    rule: AllocationRule = "most",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``n_tokens`` and ``section_tokens`` for each text, using a ``tiktoken`` rank file.

    ``sections`` is an array of (name, start, exclusive end) structs, with offsets in code points.
    They are returned in input order with their ``n_tokens``, of which ``n_crossing`` cross a
    section boundary. A token that overlaps several sections is assigned to the ``first``, the
    ``last``, or the one with ``most`` of its characters (the earlier one on a tie). ``n_outside``
    counts tokens that overlap no section, so the counts always sum to the text's total.

    Null texts are treated as empty. Sections are clipped to the text. If two overlap, the overlap
    goes to the one that starts first, with ties broken by input order. A null array means no
    sections, and sections with a null start or end are dropped. Duplicate rows get equal results.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(
            f"The rule must be one of {get_args(AllocationRule)}, not {rule!r}."
        )
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    count_fn = partial(_count_batch_tokens, ranks, pattern, rule)
    valid_sections = F.filter(
        sections.cast(_SECTIONS_TYPE), lambda s: s.start.isNotNull() & s.end.isNotNull()
    )
    return append_batch_columns(
        docs,
        [sanitized_text(), valid_sections.alias("sections")],
        count_fn,
        _RESULT_SCHEMA,
    )


def _section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def prose_sections() -> Column:
    """Split prose into sections: the ``lead`` sentence, the ``body``, and the ``closing`` line.

    Trailing newlines belong to the closing line. The lead takes precedence if the two overlap.
    """

    def find_boundaries(text: Column) -> Column:
        lead = regexp_extract(text, r"(?s).*?(?:[.!?] |\n|\z)", 0)
        trimmed = when(text.endswith("\n"), rtrim(text, lit("\r\n"))).otherwise(text)
        last_line_start = length(trimmed) - length(substring_index(trimmed, "\n", -1))
        return array(length(lead), last_line_start, length(text))

    def build_sections(boundaries: Column) -> Column:
        closing_start = greatest(boundaries[0], boundaries[1])
        return array(
            _section("lead", lit(0), boundaries[0]),
            _section("body", boundaries[0], closing_start),
            _section("closing", closing_start, boundaries[2]),
        )

    # Use a single-element array so each value is evaluated once, however often it is referenced.
    return transform(
        transform(array(sanitized_text()), find_boundaries), build_sections
    )[0]


def join_fields(*fields: str, separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated columns and one section per column. Nulls are treated as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values):
        sections.append(_section(field, start, start + length(value)))
        start += length(value) + len(separator)
    return concat_ws(separator, *values), array(*sections)
