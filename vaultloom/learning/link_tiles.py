"""Array-backed tiles of notes and vectorized pair features between two tiles.

Features are fixed-point integers here. Word overlap is stored in hundredths. Scope features are
stored in tenths and packed into a single integer, with one base-512 digit per feature.
"""

import pickle
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa

from vaultloom.learning.link_pairs import SCOPES, SCOPE_FEATURES

_BATCH_SIZE = 1 << 17
_FEATURE_RADICES = (512,) * len(SCOPE_FEATURES)
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def steps(sizes: np.ndarray) -> Iterator[slice]:
    """Slice items into batches of bounded total size. A batch's last item may overrun the limit."""
    boundaries = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // _BATCH_SIZE)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return (starts - sizes.cumsum() + sizes).repeat(sizes) + np.arange(sizes.sum())


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def encode_scope_features(scope_features: pa.Table) -> np.ndarray:
    """Encode each row's scope features as a single integer."""
    tenths = [
        np.rint(10 * scope_features[name].to_numpy()).astype(int)
        for name in SCOPE_FEATURES
    ]
    return np.ravel_multi_index(tenths, _FEATURE_RADICES)


def _segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment of integers. The result is exact even if the cumulative sum overflows."""
    prefix_sums = np.insert(values.cumsum(), 0, 0)
    return prefix_sums[ends := sizes.cumsum()] - prefix_sums[ends - sizes]


def _find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    positions = sorted_keys.searchsorted(values)
    return np.where(sorted_keys.take(positions, mode="clip") == values, positions, -1)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into its values and their parent row indices."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_parent_indices().to_numpy()


class Tile:
    """A block of notes as arrays: ``terms``, ``weight``, ``scopes`` and, for candidates, ``links``."""

    def __init__(self, notes: pa.Table):
        terms, rows = _flatten_lists(notes["terms"])
        self.vocabulary, words = np.unique(terms, return_inverse=True)
        self.words = words.astype(np.int32)
        self.weights = ((self.vocabulary & 4095) ** 2).astype(np.int32)
        self.sizes = np.bincount(rows, minlength=len(notes))
        self.starts = self.sizes.cumsum() - self.sizes
        self.lengths = np.sqrt(notes["weight"].fill_null(1).to_numpy())
        self.scopes = _flatten_lists(notes["scopes"])[0].reshape(-1, len(SCOPES))
        if "links" in notes.column_names:
            scopes, rows = _flatten_lists(notes["linked_from"])
            self.linked_from, scope_ids = np.unique(scopes, return_inverse=True)
            self.link_keys, order = np.unique(
                scope_ids * len(self) + rows, return_index=True
            )
            self.link_levels = np.append(_flatten_lists(notes["links"])[0][order], 0)
            self.vault_links = self.links(
                np.arange(len(self)), self.places(self.scopes[:, 0])
            )

    def __len__(self) -> int:
        return len(self.sizes)

    def packed(self) -> bytes:
        """Serialize the tile's arrays without its class, which executors may be unable to import."""
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, payload: bytes) -> Self:
        """Deserialize a tile from the output of :meth:`packed`."""
        tile = cls.__new__(cls)
        vars(tile).update(pickle.loads(payload))
        return tile

    def owners(self) -> np.ndarray:
        """Return the note index of each entry in ``words``."""
        return np.arange(len(self)).repeat(self.sizes)

    def places(self, scopes: np.ndarray) -> np.ndarray:
        """Map scope keys to the IDs used by :meth:`links`, or -1 if missing."""
        return _find_sorted(self.linked_from, scopes)

    def links(self, notes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
        """Look up the inbound link feature for each (note, scope) pair."""
        return self.link_levels[
            _find_sorted(self.link_keys, scope_ids * len(self) + notes)
        ]


class TileComparison:
    """Computes pair features between a query tile and a candidate tile.

    ``words`` maps the query words to indices in the candidate vocabulary, or -1 if missing. The most
    common candidate words are compared together as bitsets, and the rest individually.
    """

    def __init__(self, queries: Tile, candidates: Tile):
        self.askers, self.offers = queries, candidates
        self.words = _find_sorted(candidates.vocabulary, queries.vocabulary)[
            queries.words
        ]
        self._places = candidates.places(queries.scopes).T
        common_words = (-np.bincount(candidates.words)).argsort()[: len(_BIT_MASKS)]
        bits = np.zeros(len(candidates.vocabulary) + 1, np.uint64)
        bits[common_words] = _BIT_MASKS[: len(common_words)]
        self._asker_bits = _segment_sums(bits[self.words], queries.sizes)
        self._offer_bits = _segment_sums(
            bits := bits[candidates.words], candidates.sizes
        )
        weights = np.pad(
            candidates.weights[common_words], (0, len(_BIT_MASKS) - len(common_words))
        ).reshape(8, 8)
        self._byte_weights = weights @ (np.arange(256) >> np.arange(8)[:, None] & 1)
        self._rare_words = candidates.words[bits == 0]
        self._rare_sizes = candidates.sizes - np.bitwise_count(self._offer_bits)
        self._rare_starts = self._rare_sizes.cumsum() - self._rare_sizes
        self._marks = np.zeros(len(candidates.vocabulary) + 1, np.uint64)

    def standings(self, query_ids: np.ndarray, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the encoded scope features of each (query, candidate) pair."""
        query_scopes = self.askers.scopes.T
        candidate_scopes = self.offers.scopes.T
        digits = [
            10 * (query_scopes[n][query_ids] == candidate_scopes[n][candidate_ids])
            for n in (1, 2)
        ]
        digits.append(self.offers.vault_links[candidate_ids])
        for scope_ids in self._places[1:]:
            # Only candidates linked from the parent scope can have links from this one.
            linked = np.flatnonzero(digits[-1])
            links = np.zeros_like(candidate_ids)
            links[linked] = self.offers.links(
                candidate_ids[linked], scope_ids[query_ids[linked]]
            )
            digits.append(links)
        return np.ravel_multi_index(digits, _FEATURE_RADICES)

    def overlaps(self, query_ids: np.ndarray, candidate_ids: np.ndarray) -> np.ndarray:
        """Return each pair's cosine similarity in hundredths. Pairs must be sorted by query."""
        shared_bytes = (
            (self._asker_bits[query_ids] & self._offer_bits[candidate_ids])
            .astype("<u8")
            .view(np.uint8)
        )
        dot_products = sum(
            weights.take(shared_bytes[n::8])
            for n, weights in enumerate(self._byte_weights)
        )
        rare_word_pairs = np.flatnonzero(self._rare_sizes[candidate_ids])
        for batch in np.split(
            rare_word_pairs,
            find_run_starts(query_ids[rare_word_pairs])[:: len(_BIT_MASKS)],
        )[1:]:
            dot_products[batch] += self._rare_products(
                query_ids[batch], candidate_ids[batch]
            )
        norm_products = (
            self.askers.lengths[query_ids] * self.offers.lengths[candidate_ids]
        )
        return np.rint(100 * dot_products / norm_products).astype(int)

    def _rare_products(
        self, query_ids: np.ndarray, candidate_ids: np.ndarray
    ) -> np.ndarray:
        """Compute dot products over rare words for up to 64 distinct queries, using one bit each."""
        queries = self.askers
        word_masks = self._marks
        unique_ids = query_ids[find_run_starts(query_ids)]
        query_words = self.words[
            expand_ranges(queries.starts[unique_ids], queries.sizes[unique_ids])
        ]
        np.bitwise_or.at(
            word_masks,
            query_words,
            _BIT_MASKS[: len(unique_ids)].repeat(queries.sizes[unique_ids]),
        )
        query_bits = _BIT_MASKS[unique_ids.searchsorted(query_ids)]
        dot_products = []
        for batch in steps(self._rare_sizes[candidate_ids]):
            sizes = self._rare_sizes[candidate_ids[batch]]
            words = self._rare_words.take(
                expand_ranges(self._rare_starts[candidate_ids[batch]], sizes)
            )
            is_shared = (word_masks.take(words) & query_bits[batch].repeat(sizes)) != 0
            dot_products.append(
                _segment_sums(self.offers.weights.take(words) * is_shared, sizes)
            )
        word_masks[query_words] = 0
        return np.concatenate(dot_products)


class GroupedTile(Tile):
    """A tile of deduplicated notes with their blocking keys (``groups``) and counts (``copies``)."""

    def __init__(self, notes: pa.Table):
        super().__init__(notes)
        self.copies = notes["copies"].to_numpy()
        groups, members = _flatten_lists(notes["groups"])
        order = groups.argsort(kind="stable")
        self.groups = groups[order]
        self.members = members[order]


def _pairs_with_shared_group(
    queries: GroupedTile, candidates: GroupedTile
) -> Iterator[tuple]:
    """Yield batches of distinct (query, candidate) pairs that share a blocking key."""
    order = queries.members.argsort()
    query_ids = queries.members[order]
    groups = queries.groups[order]
    starts = candidates.groups.searchsorted(groups)
    sizes = candidates.groups.searchsorted(groups, "right") - starts
    for batch in steps(np.bincount(query_ids, sizes)):
        batch_rows = slice(*query_ids.searchsorted([batch.start, batch.stop]))
        candidate_ids = candidates.members[
            expand_ranges(starts[batch_rows], sizes[batch_rows])
        ]
        pair_keys = np.sort(
            query_ids[batch_rows].repeat(sizes[batch_rows]) * len(candidates)
            + candidate_ids
        )
        yield np.divmod(pair_keys[find_run_starts(pair_keys)], len(candidates))


def count_features(asking: bytes, offered: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts, by feature vector, of the pairs that share a blocking key."""
    queries = GroupedTile.unpacked(asking)
    for candidates in map(GroupedTile.unpacked, offered):
        comparison = TileComparison(queries, candidates)
        for query_ids, candidate_ids in _pairs_with_shared_group(queries, candidates):
            feature_codes = comparison.standings(
                query_ids, candidate_ids
            ) * 128 + comparison.overlaps(query_ids, candidate_ids)
            feature_codes, inverse = np.unique(feature_codes, return_inverse=True)
            counts = np.zeros_like(feature_codes)
            np.add.at(
                counts,
                inverse,
                queries.copies[query_ids] * candidates.copies[candidate_ids],
            )
            scope_features = zip(
                SCOPE_FEATURES, np.unravel_index(feature_codes // 128, _FEATURE_RADICES)
            )
            yield pa.record_batch(
                {"count": counts, "word_overlap": feature_codes % 128 / 100}
                | {name: tenths / 10 for name, tenths in scope_features}
            )
