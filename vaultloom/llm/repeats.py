"""Exact substring deduplication: remove long strings that occur more than once in a corpus.

The corpus is too large to index on one machine, so the index is sharded by content. Each
minimum-length window has an *anchor* (minimizer), the smallest hash of its fixed-length substrings.
Consecutive windows with the same anchor form a *passage*. Identical windows share an anchor, so
they go to the same shard, where a run-length index detects them. Passages whose anchor occurs only
once cannot contain a repeat and are filtered out before their bytes are shuffled. Identical
passages are deduplicated and shuffled once, with an occurrence count.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, lit, size, struct

from vaultloom.llm import ragged
from vaultloom.llm.run_index import RunIndex
from vaultloom.llm.running import (
    Materializer,
    append_batch_columns,
    map_batches,
    map_groups,
    row_key,
    unique_column_name,
    sanitized_text,
    apply_preserving_columns,
    workspace,
)
from vaultloom.operators.keyed import join_skewed
from vaultloom.sources.scratch import materialize

# Hash and index the data in chunks that fit in the CPU cache.
_HASHED_WINDOWS = 1 << 15
_INDEX_BYTES = 1 << 17
_PASSAGE_WINDOWS = 256

_KEY_SCHEMA = "id long, hash long"
_PASSAGE_KEY = ["anchor", "fingerprint"]


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, the new anchors, and recurrence offsets.

    An anchor recurs when it slides out of the window and another occurrence of the same hash
    replaces it. Only then can two windows in the same passage be identical.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for offset in range(0, len(data) - window + 1, _HASHED_WINDOWS):
        chunk = data[offset : offset + _HASHED_WINDOWS + window].astype(np.uint64) + 1
        hashes = _rolling_reduce(
            chunk, anchor_bytes, lambda a, b: ragged.mix64(a + b * 257)
        )
        anchors = _rolling_reduce(hashes, window - anchor_bytes + 1, np.minimum)
        unchanged = anchors[1:] == anchors[:-1]
        changes = np.flatnonzero(np.append(offset == 0, ~unchanged))
        recurrences = np.flatnonzero(
            unchanged & (hashes[: len(unchanged)] == anchors[:-1])
        )
        results.append((offset + changes, anchors[changes], offset + recurrences))
    return tuple(map(np.concatenate, zip(*results)))


def _slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    view = memoryview(data)
    return (view[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _split_passages(
    window: int, anchor_bytes: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the passage locations in each text. Every window belongs to exactly one passage."""
    data, offsets = ragged.from_binary(batch["data"])
    changes, anchors, recurrences = _anchor_changes(data, window, anchor_bytes)
    window_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.unique(np.concatenate([changes, offsets, window_limits]))
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    has_recurrence = np.diff(np.searchsorted(recurrences, boundaries)) > 0

    passage_counts = -(-np.diff(boundaries) // _PASSAGE_WINDOWS) * (
        boundaries[:-1] < window_limits[text_idx]
    )
    run_idx = np.repeat(np.arange(len(passage_counts)), passage_counts)
    starts = boundaries[run_idx] + _PASSAGE_WINDOWS * ragged.ranges(
        np.zeros_like(passage_counts), passage_counts
    )
    ends = np.minimum(starts + _PASSAGE_WINDOWS, boundaries[run_idx + 1]) + window - 1
    digests = map(xxhash.xxh3_64_intdigest, _slices(data, starts, ends))
    copies = batch["copies"].to_numpy()[text_idx[run_idx]]
    return pa.record_batch(
        {
            "id": batch["id"].take(text_idx[run_idx]),
            "hash": batch["hash"].take(text_idx[run_idx]),
            "start": (starts - offsets[text_idx[run_idx]]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                np.int64
            ),
            "fingerprint": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
            "copies": copies,
            "anchor_uses": copies + has_recurrence[run_idx],
        }
    )


def _extract_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract the bytes of the requested passages from each text."""
    data, offsets = ragged.from_binary(batch["data"])
    requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    starts = (
        np.repeat(offsets[:-1], batch["wanted"].value_lengths())
        + requested["start"].to_numpy()
    )
    passages = pa.array(
        _slices(data, starts, starts + requested["length"].to_numpy()), pa.binary()
    )
    return requested.select([*_PASSAGE_KEY, "copies"]).append_column("data", passages)


def _find_match_ranges(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Index a shard's passages and return the ranges of matches at least ``window`` bytes long."""
    data, bounds = ragged.from_binary(batch["data"])
    match_lengths = RunIndex.build(
        data, bounds, batch["copies"].to_numpy()
    ).matching_statistics()
    starts, stops = (
        np.flatnonzero(np.diff(match_lengths >= window, prepend=False)).reshape(-1, 2).T
    )
    passage_idx = np.searchsorted(bounds, starts, "right") - 1
    return pa.record_batch(
        {
            "id": batch["anchor"].take(passage_idx),
            "hash": batch["fingerprint"].take(passage_idx),
            "low": starts - bounds[passage_idx],
            "high": stops + window - 1 - bounds[passage_idx],
        }
    )


def _repeated_ranges(
    texts: DataFrame,
    window: int,
    anchor_lengths: list[int],
    max_passages: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Find ranges ``[low, high)`` covering repeated windows in texts ``(id, hash, copies, data)``.

    Hot anchors with too many distinct passages, such as those in a very common line, are not
    indexed. Their passages are treated as texts and split recursively using longer anchors. At the
    last level, anchors span a whole window and have one passage each.
    """
    locations = map_batches(
        texts,
        partial(map, partial(_split_passages, window, anchor_lengths[0])),
        f"{_KEY_SCHEMA}, start int, length int, anchor long, fingerprint long, copies long, "
        "anchor_uses long",
    )
    repeated_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum("anchor_uses").alias("uses"))
        .filter("uses > 1")
    )
    repeated_anchors = checkpoint(repeated_anchors.select("anchor"))
    locations = checkpoint(
        locations.drop("anchor_uses").join(repeated_anchors, "anchor", "left_semi")
    )

    text_key = struct("id", "hash").alias("text")
    requested = (
        locations.groupBy(*_PASSAGE_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(text_key, "start", "length")).alias("at"),
        )
        .groupBy("at.text")
        .agg(
            collect_list(
                struct(*_PASSAGE_KEY, "copies", "at.start", "at.length")
            ).alias("wanted")
        )
    )
    source_texts = (
        texts.select(text_key, "data").join(requested, "text").dropDuplicates(["text"])
    )
    schema = "anchor long, fingerprint long, copies long, data binary"
    passages = checkpoint(
        map_batches(
            source_texts.drop("text"),
            partial(map, _extract_passages),
            schema,
            _INDEX_BYTES,
        )
    )

    hot_anchors = checkpoint(
        passages.groupBy("anchor").count().filter(col("count") > max_passages)
    )
    match_ranges = map_groups(
        (
            passages.join(hot_anchors, "anchor", "left_anti")
            if anchor_lengths[1:]
            else passages
        ),
        ["anchor"],
        partial(map, partial(_find_match_ranges, window)),
        f"{_KEY_SCHEMA}, low long, high long",
        _INDEX_BYTES,
    )
    if anchor_lengths[1:] and not hot_anchors.isEmpty():
        hot_passages = passages.join(hot_anchors, "anchor", "left_semi").toDF(
            *texts.columns
        )
        match_ranges = match_ranges.union(
            _repeated_ranges(
                hot_passages, window, anchor_lengths[1:], max_passages, checkpoint
            )
        )
    return join_skewed(
        locations, match_ranges.toDF(*_PASSAGE_KEY, "low", "high"), _PASSAGE_KEY
    ).selectExpr("id", "hash", "start + low AS low", "start + high AS high")


def _remove_ranges(whole_characters: bool, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = ragged.from_binary(batch["data"])
    ranges = batch["ranges"].flatten()
    text_starts = np.repeat(offsets[:-1], batch["ranges"].value_lengths().fill_null(0))
    coverage = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage, text_starts + ranges.field("low").to_numpy(), 1)
    np.add.at(coverage, text_starts + ranges.field("high").to_numpy(), -1)
    removed = np.cumsum(coverage, out=coverage)[:-1] > 0
    if whole_characters:
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        while len(
            mid_char_splits := continuations[
                removed[continuations] != removed[continuations - 1]
            ]
        ):
            removed[mid_char_splits] = removed[mid_char_splits - 1] = True

    boundaries = np.union1d(ragged.run_bounds(removed), offsets)
    span_idx = np.flatnonzero(removed[boundaries[:-1]])
    starts = boundaries[span_idx]
    ends = boundaries[span_idx + 1]
    span_bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_bounds))
    remainder_bounds = offsets - ragged.bounds_from_lengths(ends - starts)[span_bounds]
    return pa.record_batch(
        {
            "n_bytes": np.diff(offsets),
            "removed": ragged.to_lists(
                {"start": starts - text_starts, "end": ends - text_starts}, span_bounds
            ),
            "remainder": ragged.to_binary(data[~removed], remainder_bounds),
        }
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    max_passages: int = 2048,
) -> DataFrame:
    """Add each text's size (``n_bytes``), ``removed`` byte spans and ``remainder`` bytes.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs elsewhere in
    the corpus, in the same text or another. All occurrences are removed, including overlapping
    ones, and matches never cross text boundaries. Spans are maximal, sorted and end-exclusive. With
    ``whole_characters``, they are widened so that the remainder is valid UTF-8. ``max_passages``
    limits the passages indexed per anchor and does not affect the result.

    Null text is treated as empty. Duplicate rows count as repeats of each other. Each text is
    loaded in full and needs several dozen times its size in task memory. Empty input returns no
    rows. Existing columns with the same names as the added ones are overwritten.
    """
    if min_bytes < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    data = sanitized_text().cast("binary").alias("data")
    key_col = unique_column_name(docs, "key")
    ranges_col = unique_column_name(docs, "ranges")
    keyed_docs = docs.withColumn(key_col, row_key())
    texts = keyed_docs.select(f"{key_col}.*", lit(1).cast("long").alias("copies"), data)
    anchor_lengths = sorted(
        {(2 * min_bytes + 4) // 5, min_bytes - min_bytes // 12, min_bytes}
    )
    with workspace(docs.sparkSession) as checkpoint:
        ranges_by_doc = materialize(
            _repeated_ranges(texts, min_bytes, anchor_lengths, max_passages, checkpoint)
            .groupBy(struct("id", "hash").alias(key_col))
            .agg(collect_set(struct("low", "high")).alias(ranges_col))
        )
    return append_batch_columns(
        keyed_docs.join(ranges_by_doc, key_col, "left"),
        [data, col(ranges_col).alias("ranges")],
        partial(map, partial(_remove_ranges, whole_characters)),
        "n_bytes long, removed array<struct<start: long, end: long>>, remainder binary",
    ).drop(key_col, ranges_col)


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving the input columns.

    Documents left with only whitespace after removal are dropped. Documents without repeats are
    returned unchanged, even if their text is null or blank.
    """

    def strip_repeats(texts: DataFrame) -> DataFrame:
        annotated = find_repeats(texts, whole_characters=True, **options)
        deduplicated = annotated.withColumn("text", col("remainder").cast("string"))
        return deduplicated.filter((size("removed") == 0) | col("text").rlike(r"\S"))

    return apply_preserving_columns(docs, strip_repeats)
