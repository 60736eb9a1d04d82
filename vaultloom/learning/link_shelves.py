"""Inverted index search for the candidates in a tile that beat a query's score threshold.

Words are ordered rarest first. A note's *suffix norm* (``tails``) at a word is the norm of its unit
vector from that word on. The cosine similarity of two notes is at most the product of their suffix
norms at their first shared word.

Candidates are bucketed into *tiers* by inbound link count. Each (word, tier) has a *posting list*
(the ``shelf_*`` arrays), sorted by descending suffix norm. A query scans a posting list only while
the similarity bound, combined with the tier's best scope features, can reach its threshold. Short
posting lists are scanned first to raise the threshold early.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from vaultloom.learning.link_tiles import (
    TileComparison,
    Tile,
    find_run_starts,
    expand_ranges,
    encode_scope_features,
    steps,
)

# Per-tile document frequency cutoffs for bucketing words. Score thresholds refresh between buckets.
_GROUP_SIZE_THRESHOLDS = (16, 256)
# Doubling the link count raises the link feature by about this many tenths.
_TIER_WIDTH = 7
_ROUNDING_TOLERANCE = 1e-6


def _compute_suffix_bounds(tile: Tile) -> np.ndarray:
    """Return each note's suffix norm at each of its words, rounded up."""
    note_ids = tile.owners()
    weights = tile.weights[tile.words]
    most_common_first = np.lexsort((tile.words, weights, note_ids))
    prefix_sums = np.append(0, weights[most_common_first].cumsum(dtype=np.int64))
    suffix_norms = np.empty(len(note_ids))
    suffix_norms[most_common_first] = (
        np.sqrt(prefix_sums[1:] - prefix_sums[tile.starts[note_ids]])
        / tile.lengths[note_ids]
    )
    return (suffix_norms + _ROUNDING_TOLERANCE).astype(np.float32)


class QueryTile(Tile):
    """A tile of queries, each with its ``path`` and its threshold ``score`` and ``rank``."""

    def __init__(self, notes: pa.Table):
        super().__init__(notes)
        self.paths, self.tails = notes["path"].combine_chunks(), _compute_suffix_bounds(
            self
        )
        self.bar_scores = notes["score"].to_numpy()
        self.bar_ranks = notes["rank"].to_numpy()


class CandidateIndex(Tile):
    """An inverted index over a tile of candidates. Ties are broken by ``rank``.

    ``score_lookup`` maps each possible set of scope features to its ``scores`` at every overlap.
    """

    def __init__(self, notes: pa.Table, score_lookup: pa.Table):
        super().__init__(notes)
        self.ranks = notes["rank"].to_numpy()
        self.standings, order = np.unique(
            encode_scope_features(score_lookup), return_index=True
        )
        scores = (
            score_lookup["scores"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(score_lookup), -1)
        )
        self.scores = scores[order]

        lookup_tiers = (
            np.rint(10 * score_lookup["vault_links"].to_numpy()) // _TIER_WIDTH
        )
        levels, tiers = np.unique(self.vault_links // _TIER_WIDTH, return_inverse=True)
        self.tier_scores = [
            scores[lookup_tiers == level].max(axis=0) for level in levels
        ]

        note_ids = self.owners()
        suffix_norms = _compute_suffix_bounds(self)
        posting_keys = self.words.astype(np.int64) * len(levels) + tiers[note_ids]
        order = np.lexsort((-suffix_norms, posting_keys))
        self.shelved = note_ids[order].astype(np.int32)
        self.tails = suffix_norms[order]
        starts = find_run_starts(posting_keys[order])
        list_words, list_tiers = np.divmod(posting_keys[order[starts]], len(levels))
        self.shelf_starts = np.append(starts, len(order)).astype(np.int32)
        self.shelf_tiers = list_tiers.astype(np.int8)
        self.first_shelves = np.append(find_run_starts(list_words), len(starts)).astype(
            np.int32
        )


class _TopKBuffer:
    """The running top-k candidates for each query.

    Empty slots hold the initial threshold, so the last slot is always the one to beat.
    """

    def __init__(self, queries: QueryTile, listed: int):
        self.scores = queries.bar_scores[:, None].repeat(listed, axis=1)
        self.ranks = queries.bar_ranks[:, None].repeat(listed, axis=1)

    def admits(
        self, query_ids: np.ndarray, score: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidates that would enter their query's top k."""
        threshold = self.scores[query_ids, -1]
        return (score > threshold) | (score == threshold) & (
            rank < self.ranks[query_ids, -1]
        )

    def add(self, query_ids: np.ndarray, score: np.ndarray, rank: np.ndarray) -> None:
        """Merge candidates into the top k, ignoring duplicates."""
        admitted = self.admits(query_ids, score, rank)
        k = self.scores.shape[1]
        updated_ids = np.unique(query_ids[admitted])
        query_ids = np.append(query_ids[admitted], updated_ids.repeat(k))
        score = np.append(score[admitted], self.scores[updated_ids])
        rank = np.append(rank[admitted], self.ranks[updated_ids])
        order = np.lexsort((rank, -score, query_ids))
        order = order[
            np.union1d(find_run_starts(query_ids[order]), find_run_starts(rank[order]))
        ]
        slots = np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order])
        order, slots = order[slots < k], slots[slots < k]
        self.scores[query_ids[order], slots] = score[order]
        self.ranks[query_ids[order], slots] = rank[order]


def _visits(comparison: TileComparison, best: _TopKBuffer) -> Iterator[tuple]:
    """Yield posting ranges to scan as (query IDs, suffix norms, min overlaps, starts, sizes)."""
    queries = comparison.askers
    candidates = comparison.offers
    note_ids = comparison.askers.owners()
    list_sizes = np.diff(candidates.shelf_starts)
    lists_per_word = np.diff(candidates.first_shelves)
    # Sorted across all posting lists, because suffix norms decrease from 1 to 0 within each list.
    search_keys = 2.0 * np.arange(len(list_sizes)).repeat(list_sizes) - candidates.tails
    freq_buckets = np.digitize(
        np.diff(candidates.shelf_starts[candidates.first_shelves]),
        _GROUP_SIZE_THRESHOLDS,
    )
    freq_buckets = np.append(freq_buckets, -1)[comparison.words]
    for bucket in range(len(_GROUP_SIZE_THRESHOLDS) + 1):
        min_hundredths = np.stack(
            [
                scores.searchsorted(best.scores[:, -1])
                for scores in candidates.tier_scores
            ]
        )
        # An overlap that rounds to zero cannot improve a candidate's score.
        tier_min_overlaps = (np.maximum(min_hundredths, 1) - 0.5) / 100
        occurrences = np.flatnonzero(freq_buckets == bucket)
        for batch in steps(lists_per_word[comparison.words[occurrences]]):
            words = comparison.words[occurrences[batch]]
            list_ids = expand_ranges(
                candidates.first_shelves[words], lists_per_word[words]
            )
            positions = occurrences[batch].repeat(lists_per_word[words])
            query_ids = note_ids[positions]
            suffix_norms = queries.tails[positions]
            starts = candidates.shelf_starts[list_ids]
            min_overlaps = tier_min_overlaps[
                candidates.shelf_tiers[list_ids], query_ids
            ]
            viable = np.flatnonzero(
                suffix_norms * candidates.tails[starts] >= min_overlaps
            )
            ends = search_keys.searchsorted(
                2.0 * list_ids[viable] - min_overlaps[viable] / suffix_norms[viable],
                "right",
            )
            yield query_ids[viable], suffix_norms[viable], min_overlaps[viable], starts[
                viable
            ], ends - starts[viable]


def _generate_candidate_pairs(
    comparison: TileComparison, best: _TopKBuffer
) -> Iterator[tuple]:
    """Yield sorted batches of pairs that may beat the threshold, with overlap upper bounds."""
    queries = comparison.askers
    candidates = comparison.offers
    for *query_columns, starts, sizes in _visits(comparison, best):
        for batch in steps(sizes):
            query_ids, suffix_norms, min_overlaps = (
                column[batch].repeat(sizes[batch]) for column in query_columns
            )
            postings = expand_ranges(starts[batch], sizes[batch])
            candidate_ids = candidates.shelved[postings]
            # A word has the same weight in both notes, so the smaller suffix bounds the dot product.
            norm_ratios = queries.lengths[query_ids] / candidates.lengths[candidate_ids]
            max_overlaps = np.minimum(
                suffix_norms**2 * norm_ratios,
                candidates.tails[postings] ** 2 / norm_ratios,
            )
            viable = np.flatnonzero(max_overlaps >= min_overlaps)
            min_distances = 100 - np.rint(100 * max_overlaps[viable]).astype(int)
            packed_keys = np.sort(
                (query_ids[viable] * len(candidates) + candidate_ids[viable]) * 128
                + min_distances
            )
            pair_keys, min_distances = np.divmod(
                packed_keys[find_run_starts(packed_keys // 128)], 128
            )
            yield *np.divmod(pair_keys, len(candidates)), 100 - min_distances


def search_tiles(
    listed: int, asking: bytes, offered: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``rank`` and ``score`` for each query's top candidates above its threshold."""
    queries = QueryTile.unpacked(asking)
    top_k = _TopKBuffer(queries, listed)
    for candidates in map(CandidateIndex.unpacked, offered):
        comparison = TileComparison(queries, candidates)
        for query_ids, candidate_ids, max_overlaps in _generate_candidate_pairs(
            comparison, top_k
        ):
            lookup_rows = candidates.standings.searchsorted(
                comparison.standings(query_ids, candidate_ids)
            )
            viable = top_k.admits(
                query_ids,
                candidates.scores[lookup_rows, max_overlaps],
                candidates.ranks[candidate_ids],
            )
            query_ids = query_ids[viable]
            candidate_ids = candidate_ids[viable]
            scores = candidates.scores[
                lookup_rows[viable], comparison.overlaps(query_ids, candidate_ids)
            ]
            top_k.add(query_ids, scores, candidates.ranks[candidate_ids])
    is_filled = top_k.ranks != queries.bar_ranks[:, None]
    paths = queries.paths.take(is_filled.nonzero()[0])
    yield pa.record_batch(
        {
            "path": paths,
            "rank": top_k.ranks[is_filled],
            "score": top_k.scores[is_filled],
        }
    )
