"""Split batches of texts into words and characters. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaultloom.llm.ragged import (
    bounds_from_lengths,
    sliding_uint64,
    from_binary,
    mix64,
    ranges,
)

CODE_POINTS = 0x110000

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word offsets for a batch of non-null texts.

    Attributes:
        data: The UTF-8 bytes of the texts, each followed by a space.
        starts, ends: The byte offsets of each word in ``data``.
        bounds: The word indices that delimit each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, offsets = from_binary(
            pc.binary_join_element_wise(texts.cast("string"), "", " ")
        )
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts, self.ends = boundaries.reshape(-1, 2).T.copy()
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        active = np.arange(len(lengths))
        offsets = self.starts
        remaining = lengths
        while len(active):
            hashes[active] = mix64(
                hashes[active]
                ^ (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )
            unfinished = np.flatnonzero(remaining > 8)
            active = active[unfinished]
            offsets = offsets[unfinished] + 8
            remaining = remaining[unfinished] - 8
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all sliding windows of ``width`` words, in order, and per-text bounds.

        A text with at least one but fewer than ``width`` words yields one window of all its words.
        """
        hashes = self.hashes()
        word_counts = np.diff(self.bounds)
        window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = ranges(self.bounds[:-1], window_counts)
        text_lengths = np.repeat(word_counts, window_counts)
        combined = hashes[starts]
        for offset in range(1, width):
            combined = mix64(combined) + hashes.take(starts + offset, mode="clip") * (
                text_lengths > offset
            )
        return mix64(combined), bounds_from_lengths(window_counts)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and per-text bounds. ``texts`` must not contain nulls."""
    data, _ = from_binary(texts)
    points = np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, bounds_from_lengths(pc.utf8_length(texts).to_numpy())


def character_table(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Build a lookup table of a predicate, such as ``np.strings.isalpha``, over all code points."""
    return predicate(np.arange(CODE_POINTS, dtype=np.uint32).view("U1"))
