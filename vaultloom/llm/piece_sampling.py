"""Sample SentencePiece segmentations and decode them losslessly.

The pieces that occur in a text form a lattice. Forward filtering sums the weight of all paths to
each position, and backward sampling then draws one path exactly in proportion to its weight (Kudo,
"Subword Regularization", 2018). The lattice splits into independent *words* at any character
boundary that no piece spans, such as before a space, around a newline or between most ideographs.
Forward filtering runs once per distinct word in a batch, and sampling runs once per occurrence.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from vaultloom.llm import ragged
from vaultloom.llm.running import Batches, append_batch_columns

_WORD_BOUNDARY_MARKER = "▁"
# The lattices for a batch use about 100x the memory of its text.
_LATTICE_BYTES = 1 << 20
# Flattens the head of the fallback Zipf distribution used when a model has no probabilities.
_ZIPF_SHIFT = 10


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary over UTF-8 bytes, with word boundary markers stored as spaces.

    Attributes:
        surfaces: Surface form of each id as bytes; empty for control ids.
        log_probs: Log probability of each id.
        byte_ids: Fallback id of each byte.
        trie_edges: Incoming edge of each non-root trie node, encoded as ``256 * parent + byte``.
        trie_pieces: Id of the piece ending at each trie node, or -1.
        joined: Whether two adjacent bytes can share a piece, indexed by ``256 * first + second``.
    """

    surfaces: list[bytes]
    log_probs: np.ndarray
    byte_ids: np.ndarray
    trie_edges: np.ndarray
    trie_pieces: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, model_file: str | Path) -> "PieceModel":
        """Load a model, which must have byte fallback and no pieces that cross word boundaries.

        Unigram model scores are log probabilities. BPE models have only integer merge ranks, so
        their pieces are assigned Zipf probabilities in id order.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        surfaces = []
        byte_ids = np.full(256, -1, np.int32)
        edges = {}
        trie_pieces = [-1]
        for piece_id in range(len(model)):
            piece, surface = model.id_to_piece(piece_id), b""
            if model.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                byte_ids[surface[0]] = piece_id
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                if _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER):
                    raise ValueError(f"The piece {piece!r} reaches across words.")
                surface = piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
                node = 0
                for byte in surface:
                    node = edges.setdefault(256 * node + byte, len(edges) + 1)
                trie_pieces += [-1] * (len(edges) + 1 - len(trie_pieces))
                trie_pieces[node] = piece_id
            surfaces.append(surface)
        if byte_ids.min() < 0:
            raise ValueError("Lossless encoding needs a model with byte fallback.")

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if (scores == scores.round()).all():
            pieces = np.unique(trie_pieces)[1:]
            zipf = 1 / (np.arange(len(pieces)) + _ZIPF_SHIFT)
            scores[pieces] = np.log(zipf / zipf.sum())
        # Never split inside a multi-byte UTF-8 character.
        joined = np.arange(1 << 16) & 0xC0 == 0x80
        joined[
            [
                256 * first + second
                for piece in surfaces
                for first, second in pairwise(piece)
            ]
        ] = True
        return cls(
            surfaces,
            scores,
            byte_ids,
            np.array(list(edges)),
            np.int32(trie_pieces),
            joined,
        )


def _find_piece_occurrences(
    model: PieceModel, trie: pd.Index, data: np.ndarray, bounds: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return the piece matches in the words as ``(length, starts, ids)`` tuples, longest first."""
    is_char_start = data & 0xC0 != 0x80
    char_counts = ragged.bounds_from_lengths(is_char_start)
    is_mid_word = np.ones(len(data) + 1, bool)
    is_mid_word[bounds] = False
    has_piece = np.zeros(char_counts[-1] + 1, bool)

    matches = []
    starts = np.flatnonzero(is_char_start)
    nodes = np.zeros_like(starts)
    while len(starts):
        length = len(matches) + 1
        nodes = trie.get_indexer(256 * nodes + data[starts + length - 1]) + 1
        pieces = model.trie_pieces[nodes]
        match_idx = np.flatnonzero(pieces >= 0)
        matches.append((length, starts[match_idx], pieces[match_idx]))
        if length <= 4:
            char_idx = char_counts[starts[match_idx] + 1]
            has_piece[char_idx[char_counts[starts[match_idx] + length] == char_idx]] = (
                True
            )
        active = np.flatnonzero((nodes > 0) & is_mid_word[starts + length])
        starts, nodes = starts[active], nodes[active]
    fallback_starts = np.flatnonzero(~has_piece[char_counts[1:]])
    return [
        *reversed(matches),
        (1, fallback_starts, model.byte_ids[data[fallback_starts]]),
    ]


class _Lattice:
    """Forward-filtered lattices for distinct words, with edges grouped by their last byte."""

    def __init__(
        self, words: pa.Array, model: PieceModel, trie: pd.Index, alpha: float
    ):
        data, self.bounds = ragged.from_binary(words)
        matches = _find_piece_occurrences(model, trie, data, self.bounds)
        last_bytes = [starts + length - 1 for length, starts, _ in matches]
        edge_counts = np.bincount(np.concatenate(last_bytes), minlength=len(data))

        # Nodes are the byte positions where a piece ends, numbered in forward-pass order.
        # An extra final node is the shared start node for all words.
        nodes = np.flatnonzero(edge_counts)
        lockstep = ragged.Lockstep(np.searchsorted(nodes, self.bounds))
        nodes = nodes[lockstep.order]
        node_at = np.zeros(len(data), np.int32)
        node_at[nodes] = np.arange(len(nodes))
        node_before = np.roll(node_at, 1)
        node_before[self.bounds[:-1]] = len(nodes)

        in_degree = edge_counts[nodes]
        edge_bounds = ragged.bounds_from_lengths(in_degree)
        self.first_edge = edge_bounds[node_at]
        self.lengths, self.pieces, sources = np.empty((3, edge_bounds[-1]), np.int32)
        next_slot = self.first_edge.copy()
        for (length, starts, pieces), last in zip(matches, last_bytes):
            slots = next_slot[last]
            next_slot[last] = slots + 1
            self.lengths[slots], self.pieces[slots], sources[slots] = (
                length,
                pieces,
                node_before[starts],
            )

        # The forward pass converts each edge's weight to the probability that a path to its
        # target node ends with that edge.
        self.chances = alpha * model.log_probs[self.pieces]
        forward = np.zeros(len(nodes) + 1)
        for start, end in lockstep.steps:
            edge_slice = slice(edge_bounds[start], edge_bounds[end])
            group_starts = edge_bounds[start:end] - edge_bounds[start]
            weights = self.chances[edge_slice] + forward[sources[edge_slice]]
            max_weights = np.maximum.reduceat(weights, group_starts)
            weights = np.exp(weights - max_weights.repeat(in_degree[start:end]))
            totals = np.add.reduceat(weights, group_starts)
            forward[start:end] = max_weights + np.log(totals)
            self.chances[edge_slice] = weights / totals.repeat(in_degree[start:end])
        # The last edge in each group absorbs any rounding error.
        self.chances[edge_bounds[1:] - 1] = np.inf

    def draw(self, last_bytes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one edge ending at each byte position, using uniform values in [0, 1)."""
        edges = self.first_edge[last_bytes]
        pending = np.arange(len(edges))
        residual = uniforms - self.chances[edges]
        while len(active := np.flatnonzero(residual >= 0)):
            pending = pending[active]
            edges[pending] = next_edges = edges[pending] + 1
            residual = residual[active] - self.chances[next_edges]
        return edges


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes id lists to bytes and strips the leading boundary marker."""
    surfaces = pa.array([*model.surfaces, "\N{REPLACEMENT CHARACTER}".encode()])
    unknown_id = len(surfaces) - 1

    def decode(id_lists: pa.Array) -> pa.Array:
        ids, bounds = ragged.from_lists(id_lists)
        safe_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        data, offsets = ragged.from_binary(surfaces.take(safe_ids))
        decoded = pc.replace_substring_regex(
            ragged.to_binary(data, offsets[bounds]), "^ ", ""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode


def _sample_batches(
    model: PieceModel, alpha: float, verify: bool, batches: Batches
) -> Batches:
    trie = pd.Index(model.trie_edges)
    decode = _make_decoder(model)
    for batch in batches:
        texts = batch["text"].cast("string").fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = ragged.from_binary(prefixed)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = ~model.joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = ragged.to_binary(data, word_bounds).dictionary_encode()
        lattice = _Lattice(words.dictionary, model, trie, alpha)

        # Each random value depends only on the row's seed and the position within its text.
        row_seeds = batch["seed"].to_numpy() - offsets[:-1]
        word_seeds = np.repeat(
            row_seeds, np.diff(np.searchsorted(word_bounds, offsets))
        )
        starts = word_bounds[:-1]
        remaining = np.diff(word_bounds)
        lattice_starts = lattice.bounds[words.indices.to_numpy()]
        piece_at = np.full(len(data), -1, np.int32)
        while len(remaining):
            uniforms = (
                ragged.mix64((word_seeds + starts + remaining).view(np.uint64)) >> 11
            ) * 2.0**-53
            edges = lattice.draw(lattice_starts + remaining - 1, uniforms)
            remaining -= lattice.lengths[edges]
            piece_at[starts + remaining] = lattice.pieces[edges]
            active = np.flatnonzero(remaining)
            word_seeds = word_seeds[active]
            starts = starts[active]
            remaining = remaining[active]
            lattice_starts = lattice_starts[active]

        piece_starts = np.flatnonzero(piece_at >= 0)
        bounds = np.searchsorted(piece_starts, offsets).astype(np.int32)
        ids = pa.ListArray.from_arrays(
            bounds, piece_at[piece_starts], mask=batch["text"].is_null()
        )
        result = {"ids": ids}
        if verify:
            result["lossless"] = pc.equal(
                decode(ids).fill_null(b""), texts.cast("binary")
            )
        yield pa.record_batch(result)


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    alpha: float = 0.2,
    seed: int = 0,
    key: str = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Add ``ids``, a segmentation sampled in proportion to ``probability ** alpha``.

    An ``alpha`` of 0 samples uniformly, and a large value selects the most likely segmentation.
    Sampling depends only on the text, the ``key`` column and ``seed``, so it is deterministic
    across runs, partitionings and duplicate rows. Null keys are treated like any other key.

    Text is not normalized. One word boundary marker is prepended, and characters without a piece,
    including literal markers, use byte fallback. Null text returns null and empty text returns an
    empty array. With ``verify``, the ids are decoded in the same pass and ``lossless`` reports
    whether the text round-trips. Each text needs about 100x its size in task memory, and long runs
    with no split point, such as one repeated letter, are slow. Empty input returns no rows.
    """
    inputs = [
        make_valid_utf8("text").alias("text"),
        xxhash64(key, lit(seed)).alias("seed"),
    ]
    schema = "ids array<int>, lossless boolean" if verify else "ids array<int>"
    return append_batch_columns(
        docs,
        inputs,
        partial(_sample_batches, model, alpha, verify),
        schema,
        _LATTICE_BYTES,
    )


def _decode_batches(model: PieceModel, batches: Batches) -> Batches:
    decode = _make_decoder(model)
    return (pa.record_batch({"decoded": decode(batch["ids"])}) for batch in batches)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column and add the resulting text as ``decoded``.

    A null array decodes to null, and control ids produce no text. Null or out-of-vocabulary ids
    and invalid UTF-8 bytes decode to the Unicode replacement character.
    """
    decoded = append_batch_columns(
        encoded, [col("ids")], partial(_decode_batches, model), "decoded binary"
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))
