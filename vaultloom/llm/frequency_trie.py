"""A frequency-vector trie for finding word pairs at edit distance 1.

Letters are partitioned into groups, and a word's *frequency vector* holds its letter count for each
group. Level ``i`` of the trie branches on count ``i``. A single edit decrements at most one count
and increments at most one. A search therefore follows the query word's counts, allowing one
decrement (a *deficit*) and one increment (a *surplus*) along the path, and verifies the candidates
in the leaves it reaches.

A surplus for one word is a deficit for the other. A search therefore only allows a surplus after a
deficit; the symmetric cases are covered by the other word's search.

A node is identified by a hash of the counts on its path. The upper levels thus need not be stored,
and each node below them is the root of an independent subtrie that fits in a single task.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from vaultloom.llm import ragged
from vaultloom.llm.words import code_points

# Search states (edit budget used so far) and their allowed (count delta, next state) transitions.
NOTHING, DEFICIT, BOTH = range(3)
_BRANCHES = {
    NOTHING: ((0, NOTHING), (-1, DEFICIT)),
    DEFICIT: ((0, DEFICIT), (1, BOTH)),
    BOTH: ((0, BOTH),),
}

_LETTERS_PER_COMPARISON = 1 << 20


@dataclass(frozen=True)
class LetterGroups:
    """The number of groups and a code point to group lookup table, up to the highest one in use."""

    size: int
    of_letter: np.ndarray

    @classmethod
    def balanced(cls, letter_counts: Mapping[str, int], size: int) -> "LetterGroups":
        """Balance group frequencies by greedily assigning each letter to the least-loaded group."""
        letter_to_group = np.zeros(
            max(map(ord, letter_counts), default=0) + 1, np.int16
        )
        loads = np.zeros(size)
        for letter in sorted(
            letter_counts, key=lambda letter: (-letter_counts[letter], letter)
        ):
            group_id = letter_to_group[ord(letter)] = loads.argmin()
            loads[group_id] += letter_counts[letter]
        return cls(size, letter_to_group)


class WordBatch:
    """A batch of non-empty words. ``counts[level]`` holds each word's count for that letter group."""

    def __init__(self, words: pa.Array, groups: LetterGroups):
        self.points, bounds = code_points(words)
        self.starts = bounds[:-1]
        self.lengths = np.diff(bounds)
        cells = groups.of_letter[self.points].astype(np.int64) * len(
            words
        ) + ragged.owners(bounds)
        self.counts = np.split(
            np.bincount(cells, minlength=groups.size * len(words)), groups.size
        )

    def halves(self, num_deletions: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, each half its length after ``num_deletions``.

        An edit affects only one half of the resulting word and leaves the other unchanged.
        """
        prefix_len = (self.lengths - num_deletions) // 2
        suffix_len = self.lengths - num_deletions - prefix_len
        return self._hashes(self.starts, prefix_len), ~self._hashes(
            self.starts + prefix_len + num_deletions, suffix_len
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        positions = ragged.ranges(np.zeros_like(starts), lengths)
        packed_chars = (
            positions << 21 | self.points[positions + np.repeat(starts, lengths)]
        )
        return ragged.sums(
            ragged.mix64(packed_chars.view(np.uint64)),
            ragged.bounds_from_lengths(lengths),
            np.uint64,
        )

    def one_edit_apart(self, words: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether exactly one deletion or substitution turns each word into its candidate."""
        lengths = self.lengths[candidates]
        length_diff = self.lengths[words] - lengths
        offsets = ragged.bounds_from_lengths(lengths)[:-1]
        positions = ragged.ranges(np.zeros_like(lengths), lengths)

        def gather_letters(starts: np.ndarray) -> np.ndarray:
            return self.points.take(positions + np.repeat(starts, lengths), mode="clip")

        expected = gather_letters(self.starts[candidates])
        starts = self.starts[words]
        left_mismatches = np.where(
            gather_letters(starts) != expected, positions, len(self.points)
        )
        right_mismatches = np.where(
            gather_letters(starts + length_diff) != expected, positions, -1
        )
        first = np.minimum.reduceat(left_mismatches, offsets)
        last = np.maximum.reduceat(right_mismatches, offsets)
        return (length_diff == 0) & (first == last) | (length_diff == 1) & (
            first > last
        )


class SearchFrontier(NamedTuple):
    """The word indices and current nodes of searches that share the same ``spent`` state."""

    words: np.ndarray
    nodes: np.ndarray
    spent: int


def _hash_child_nodes(nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return ragged.mix64(nodes + counts.view(np.uint64) + 1)


def descend(
    word_batch: WordBatch,
    frontier: SearchFrontier,
    levels: range,
    node_exists: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> Iterator[SearchFrontier]:
    """Traverse ``levels`` depth-first and yield the frontiers that complete the last level.

    If ``node_exists`` is not given, all possible nodes are visited.
    """
    stack = [(levels.start, frontier)]
    while stack:
        level, (words, nodes, state) = stack.pop()
        if level == levels.stop:
            yield SearchFrontier(words, nodes, state)
            continue
        counts = word_batch.counts[level][words]
        for delta, next_state in _BRANCHES[state]:
            children = _hash_child_nodes(nodes, counts + delta)
            is_valid = counts + delta >= 0
            if node_exists:
                is_valid &= node_exists(level, children)
            if is_valid.any():
                stack.append(
                    (
                        level + 1,
                        SearchFrontier(words[is_valid], children[is_valid], next_state),
                    )
                )


class Trie:
    """The lower ``levels`` of the trie, indexing a subset of a word batch under the given nodes.

    Anagrams share a leaf, so leaves can be large. Each leaf therefore buckets its words by prefix
    and suffix hash, and a search only verifies candidates that share a half with the query word.
    """

    def __init__(
        self, word_batch: WordBatch, words: np.ndarray, nodes: np.ndarray, levels: range
    ):
        self._spellings = word_batch
        self._levels = levels
        self._nodes = {}
        for level in levels:
            nodes = _hash_child_nodes(nodes, word_batch.counts[level][words])
            self._nodes[level] = pd.Index(nodes).unique()
        self._halves = [word_batch.halves(num_deletions) for num_deletions in (0, 1)]
        bucket_keys = np.concatenate(
            [nodes + half_hashes[words] for half_hashes in self._halves[0]]
        )
        order = np.argsort(bucket_keys)
        self._words = np.tile(words, 2)[order]
        self._bounds = ragged.run_bounds(bucket_keys[order])
        self._shelves = pd.Index(bucket_keys[order[self._bounds[:-1]]])

    def search(
        self, frontier: SearchFrontier
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search from ``frontier`` and yield query words with indexed words at edit distance 1."""
        for words, leaves, state in descend(
            self._spellings, frontier, self._levels, self._exists
        ):
            for half_hashes in self._halves[state == DEFICIT]:
                buckets = self._shelves.get_indexer(leaves + half_hashes[words])
                yield from self._verify(words[buckets >= 0], buckets[buckets >= 0])

    def _exists(self, level: int, nodes: np.ndarray) -> np.ndarray:
        return self._nodes[level].get_indexer(nodes) >= 0

    def _verify(
        self, words: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = self._bounds[buckets]
        sizes = self._bounds[buckets + 1] - self._bounds[buckets]
        cumulative_cost = np.cumsum(sizes * self._spellings.lengths[words])
        for start, end in pairwise(
            ragged.run_bounds(cumulative_cost // _LETTERS_PER_COMPARISON)
        ):
            queries = np.repeat(words[start:end], sizes[start:end])
            candidates = self._words[ragged.ranges(starts[start:end], sizes[start:end])]
            is_match = self._spellings.one_edit_apart(queries, candidates)
            yield queries[is_match], candidates[is_match]
