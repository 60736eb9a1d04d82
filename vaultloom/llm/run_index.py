"""Run-length Burrows-Wheeler transform (BWT) index of passages, sampled at run boundaries.

Two suffixes that are adjacent in sorted order and preceded by the same byte remain adjacent when
that byte is prepended, and their common prefix grows by one. Every longest match is therefore a
suffix of a match found at a run boundary, so only the suffix array samples at those boundaries are
needed (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in
BWT-Runs Bounded Space", 2020).
"""

from dataclasses import dataclass

import numpy as np

from vaultloom.llm import ragged

TERMINATOR = -1

_FIRST_BYTES = 7
_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n_bytes) for n_bytes in range(8)], np.uint64
)


def _suffix_array(data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    ``remaining`` is the number of bytes from each position to the next terminator. Terminators sort
    before all bytes, with ties broken by position.
    """
    prefix_lengths = np.minimum(remaining, _FIRST_BYTES)
    keys = (
        ragged.sliding_uint64(data)[:-1].byteswap() & _HIGH_BYTE_MASKS[prefix_lengths]
    ) >> 1
    keys |= prefix_lengths.astype(np.uint64) | 1 << 63
    keys[remaining == 0] = np.flatnonzero(remaining == 0)

    suffixes = np.arange(len(data))
    tied = np.arange(len(data))
    rank = np.empty(len(data), np.int64)
    depth = _FIRST_BYTES
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        group_bounds = ragged.run_bounds(keys[order])
        group_sizes = np.diff(group_bounds)
        rank[reordered] = new_ranks = np.repeat(tied[group_bounds[:-1]], group_sizes)
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied = tied[still_tied]
        reordered = reordered[still_tied]
        keys = (
            new_ranks[still_tied] << 32
            | rank[reordered + np.minimum(remaining[reordered], depth)]
        )
        depth *= 2
    return suffixes


def _common_prefix_lengths(
    data: np.ndarray,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    max_lengths: np.ndarray,
):
    """Return the longest common prefix (LCP) length per position pair, up to ``max_lengths``."""
    words = ragged.sliding_uint64(data)
    lcp = np.empty(len(starts_a), np.int64)
    active, offset = np.arange(len(starts_a)), 0
    while len(active):
        diff_bits = words[starts_a[active] + offset] ^ words[starts_b[active] + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcp[active] = equal_bytes + np.int64(offset)
        offset += 8
        active = active[equal_bytes == 8]
        active = active[max_lengths[active] > offset]
    return np.minimum(lcp, max_lengths)


@dataclass(frozen=True)
class RunIndex:
    """Run-length BWT index over distinct passages and their occurrence counts.

    Attributes:
        data: The distinct passages, each followed by a placeholder byte for its terminator.
        bounds: Passage offsets in ``data``.
        copies: Occurrence count of each passage. Suffixes of duplicates are adjacent and preceded
            by the same byte, so duplicates only increase run lengths.
        symbols, lengths: The run-length encoded BWT. Each passage's terminators form one run.
        heads, tails: Offsets in ``data`` of the first and last suffix of each run.
    """

    data: np.ndarray
    bounds: np.ndarray
    copies: np.ndarray
    symbols: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def build(
        cls, passages: np.ndarray, bounds: np.ndarray, copies: np.ndarray
    ) -> "RunIndex":
        """Build an index from concatenated passage bytes and their bounds."""
        data = np.insert(passages, bounds[1:], 0)
        bounds = bounds + np.arange(len(bounds))
        suffixes = _suffix_array(data, cls._left(bounds))
        prev_symbols = np.roll(data, 1).astype(np.int32)
        prev_symbols[bounds[:-1]] = TERMINATOR - np.arange(len(copies))
        bwt = prev_symbols[suffixes]
        runs = ragged.run_bounds(bwt)
        return cls(
            data,
            bounds,
            copies,
            symbols=np.maximum(bwt[runs[:-1]], TERMINATOR),
            lengths=ragged.sums(np.repeat(copies, np.diff(bounds))[suffixes], runs),
            heads=suffixes[runs[:-1]],
            tails=suffixes[runs[1:] - 1],
        )

    @staticmethod
    def _left(bounds: np.ndarray) -> np.ndarray:
        return np.repeat(bounds[1:] - 1, np.diff(bounds)) - np.arange(bounds[-1])

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each passage byte.

        Match lengths are computed at run boundaries and propagated along the text using a running
        maximum of their end offsets. A passage with multiple copies matches in full.
        """
        remaining = self._left(self.bounds)
        prev_tails = self.tails[:-1]
        next_heads = self.heads[1:]
        lcp = _common_prefix_lengths(
            self.data,
            prev_tails,
            next_heads,
            np.minimum(remaining[prev_tails], remaining[next_heads]),
        )
        match_lengths = np.zeros(len(self.data), np.int64)
        match_lengths[prev_tails] = lcp
        match_lengths[next_heads] = np.maximum(match_lengths[next_heads], lcp)
        duplicate_starts = self.bounds[:-1][self.copies > 1]
        match_lengths[duplicate_starts] = remaining[duplicate_starts]
        positions = np.arange(len(match_lengths))
        return (np.maximum.accumulate(positions + match_lengths) - positions)[
            remaining > 0
        ]
