"""Pack documents into training sequences using Sum-of-Squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts the
partially filled windows at each fill level and places each document to minimize the sum of squared
counts. This keeps a range of gap sizes available, so later documents are likely to fit one.

Each partition is tokenized and packed as a single stream, with no shuffle.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from vaultloom.llm.running import BATCH_BYTES, Batches, map_batches, sanitized_text
from vaultloom.llm.word_encoder import WordEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)
_WINDOWS_PER_BATCH = 512
_STREAM_BITS = 32


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Track the open windows of one stream. ``add`` and ``close`` yield the windows they close."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_windows = 0
        self.levels = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where a piece minimizes the sum of squares (highest on ties)."""
        # For a level with n windows, adding one raises the sum by 2n + 1 and removing one lowers
        # it by 2n - 1. Empty and full windows are not counted.
        target_counts = self.levels[size:]
        source_counts = self.levels[1 : self.capacity - size + 1]
        delta = 2.0 * target_counts + 1
        delta[-1] = 0
        delta[1:] += np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        return len(delta) - 1 - int(delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[Window]:
        """Add a document, first splitting off full windows if it exceeds the capacity."""
        while len(piece.ids) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.levels[level] += 1
            self.open_windows += 1

    def close(self, fill_gaps: bool) -> Iterator[Window]:
        """Flush all open windows. With ``fill_gaps``, split the emptiest to fill the fullest."""
        levels = np.repeat(np.arange(self.capacity + 1), self.levels).tolist()
        donor_pieces: Window = []
        while levels or donor_pieces:
            level = levels.pop() if levels else 0
            window = self._take(level) if level else []
            while fill_gaps and level < self.capacity and (donor_pieces or levels):
                donor_pieces = donor_pieces or self._take(levels.pop(0))
                filler, remainder = donor_pieces.pop().cut(self.capacity - level)
                window.append(filler)
                level += len(filler.ids)
                if len(remainder.ids):
                    donor_pieces.append(remainder)
            yield window

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_open: int, fill_gaps: bool
) -> Iterator[Window]:
    """Pack a document stream into windows, flushing them all whenever ``max_open`` are open."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        yield from packer.add(document)
        if packer.open_windows >= max_open:
            yield from packer.close(fill_gaps)
    yield from packer.close(fill_gaps)


def _encode(encoder: WordEncoder, end_id: int, batches: Batches) -> Iterator[Piece]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids, bounds[1:-1])
        ):
            yield Piece(
                doc_id,
                len(token_ids) + 1,
                0,
                np.concatenate([token_ids, end_token], dtype="<u4"),
            )


def _window_to_rows(sequence_id: int, window: Window) -> Iterator[dict]:
    offset = 0
    for piece in window:
        yield {
            "doc_id": piece.doc_id,
            "start": piece.start,
            "length": len(piece.ids),
            "ids": piece.ids.tobytes(),
            "doc_tokens": piece.doc_tokens,
            "sequence_id": sequence_id,
            "offset": offset,
        }
        offset += len(piece.ids)


def _pack_batches(
    definition: str, end_id: int, settings: dict, batches: Batches
) -> Batches:
    for stream_id, stream_batches in itertools.groupby(
        batches, lambda batch: batch["stream"][0].as_py()
    ):
        windows = pack_stream(
            _encode(WordEncoder(definition), end_id, stream_batches), **settings
        )
        indexed_windows = enumerate(windows, stream_id << _STREAM_BITS)
        for chunk in itertools.batched(indexed_windows, _WINDOWS_PER_BATCH):
            pieces = pa.RecordBatch.from_pylist(
                [row for pair in chunk for row in _window_to_rows(*pair)]
            )
            yield pieces.set_column(0, "doc_id", pieces["doc_id"].cast(pa.int64()))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    capacity: int = 2048,
    max_open: int = 4096,
    fill_gaps: bool = True,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each text is encoded with the given ``tokenizers`` file and terminated with ``end_id``. A row
    holds the piece's ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``ids`` as little-endian uint32 values, a ``sequence_id`` and its ``offset`` in that
    sequence. Every token belongs to exactly one piece. Sequence ids are unique but not consecutive,
    and which documents share a sequence depends on input partitioning and order.

    A document is split only if it exceeds ``capacity`` or, with ``fill_gaps``, to fill the windows
    still open when a partition ends or ``max_open`` is reached. With ``fill_gaps``, at most one
    window per flush needs padding.

    Null text is treated as empty and produces only ``end_id``. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token.")
    definition = Path(tokenizer_file).read_text("utf-8")
    settings = {"capacity": capacity, "max_open": max_open, "fill_gaps": fill_gaps}
    stream_id = spark_partition_id().alias("stream")
    texts = docs.select(col("doc_id").cast("long"), sanitized_text(), stream_id)
    pack_fn = partial(_pack_batches, definition, end_id, settings)
    return map_batches(texts, pack_fn, _PIECES_SCHEMA, 2 * BATCH_BYTES)
