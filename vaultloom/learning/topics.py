"""Topic clustering of notes using spherical k-means over IDF-weighted words.

Words that occur in more than one note are feature-hashed into fixed-length vectors, so centroid
size is independent of vocabulary size. Initial notes are selected by a hash of their paths and all
sums are over integers, so the result does not depend on partitioning.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from vaultloom.learning.vocabulary import (
    extract_content_words,
    word_frequencies,
    word_occurrences,
)
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed, repartition_if_small, top_per_key
from vaultloom.sources.scratch import Materializer, materialize, temporary_tables

NUM_TOPICS = 16

_HASH_SLOTS = 1 << 15
_UNIT_LENGTH = 10_000
_INITIAL_CENTROIDS_PER_TOPIC = 64
_NOTES_PER_BATCH = 512
_KEYWORDS_PER_TOPIC = 6
_IDF_LEVELS = 1 << 12
_KEY_COLUMNS = ["tier", "path"]


class _SparseVectors:
    """A batch of sparse note vectors, scaled to the same L2 norm."""

    def __init__(self, terms: pa.Array):
        self.slots, idfs = (field.to_numpy() for field in terms.flatten().flatten())
        self.sizes = terms.value_lengths().to_numpy()
        self._starts = self.sizes.cumsum() - self.sizes
        norms = np.sqrt(np.add.reduceat(idfs**2, self._starts))
        self.weights = np.ceil(_UNIT_LENGTH * idfs / norms.repeat(self.sizes))

    def likeness(self, centres: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each column of ``centres``."""
        return np.add.reduceat(
            centres[self.slots] * self.weights[:, None], self._starts
        )

    def add_to(self, sums: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Add each vector, in place, to the column of ``sums`` given by its cluster label."""
        np.add.at(sums, (self.slots, labels.repeat(self.sizes)), self.weights)
        return sums


def _normalize_centroids(sums: np.ndarray) -> np.ndarray:
    return np.ceil(_UNIT_LENGTH * sums / np.maximum(np.linalg.norm(sums, axis=0), 1))


def _init_centroids(sample: _SparseVectors, num_topics: int) -> np.ndarray:
    """Over-cluster the sample, then merge the closest clusters down to ``num_topics``."""
    num_seeds = min(4 * num_topics, len(sample.sizes))
    seed_labels = np.minimum(np.arange(len(sample.sizes)), num_seeds)
    sums = sample.add_to(np.zeros((_HASH_SLOTS, num_seeds + 1)), seed_labels)[
        :, :num_seeds
    ]
    for _ in range(3):
        labels = sample.likeness(_normalize_centroids(sums)).argmax(axis=1)
        sums = sample.add_to(np.zeros_like(sums), labels)
    dot_products = sums.T @ sums
    membership = np.eye(num_seeds)
    while membership.shape[1] > num_topics:
        cluster_products = membership.T @ dot_products @ membership
        squared_norms = cluster_products.diagonal()
        loss = np.add.outer(squared_norms**0.5, squared_norms**0.5)
        loss -= np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * cluster_products
        )
        np.fill_diagonal(loss, np.inf)
        target, source = divmod(loss.argmin(), len(loss))
        membership[:, target] += membership[:, source]
        membership = np.delete(membership, source, axis=1)
    return _normalize_centroids(sums @ membership)


def _assign_to_centroids(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _NOTES_PER_BATCH):
            notes = batch.slice(start, _NOTES_PER_BATCH)
            vectors = _SparseVectors(notes["terms"])
            yield notes, vectors, vectors.likeness(centres).argmax(axis=1)


def _sum_topic_vectors(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centres)
    for _, vectors, labels in _assign_to_centroids(centres, batches):
        vectors.add_to(sums, labels)
    cells = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": cells, "weight": sums.ravel()[cells].astype(np.int64)}
    )


def _label_topics(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for notes, _, labels in _assign_to_centroids(centres, batches):
        yield notes.drop_columns("terms").append_column(
            "topic", pa.array(labels + 1, pa.int32())
        )


def _fit_centroids(vectors: DataFrame, centres: np.ndarray, passes: int) -> np.ndarray:
    for _ in range(passes):
        partial_sums = vectors.mapInArrow(
            partial(_sum_topic_vectors, centres), "cell long, weight long"
        )
        cells, weights = partial_sums.groupBy("cell").sum("weight").toArrow().columns
        sums = np.bincount(cells.to_numpy(), weights.to_numpy(), centres.size)
        previous_centres = centres
        centres = _normalize_centroids(sums.reshape(centres.shape))
        if np.array_equal(previous_centres, centres):
            break
    return centres


def _sum_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack each note's ``uses`` into (slot, IDF) pairs and sum them per slot into ``terms``."""
    for batch in batches:
        slots, idfs = np.divmod(batch["uses"].flatten().to_numpy(), _IDF_LEVELS)
        row_indices = batch["uses"].value_parent_indices().to_numpy()
        cells, cell_indices = np.unique(
            row_indices * _HASH_SLOTS + slots, return_inverse=True
        )
        fields = (cells % _HASH_SLOTS).astype(np.int32), np.bincount(
            cell_indices, idfs
        ).astype(np.int64)
        terms = pa.ListArray.from_arrays(
            cells.searchsorted(np.arange(len(batch) + 1) * _HASH_SLOTS).astype(
                np.int32
            ),
            pa.StructArray.from_arrays(fields, ["slot", "rarity"]),
        )
        yield batch.drop_columns("uses").append_column("terms", terms)


def _build_vectors(notes: DataFrame, frequencies: DataFrame) -> DataFrame:
    packed_term = expr(f"int(pmod(hash(word), {_HASH_SLOTS}) * {_IDF_LEVELS} + rarity)")
    # collect_list triggers a sort. Paths share a common prefix, so a leading hash sorts much faster.
    by_note = word_occurrences(notes, frequencies, *_KEY_COLUMNS).groupBy(
        F.hash("path"), *_KEY_COLUMNS
    )
    note_terms = by_note.agg(collect_list(packed_term).alias("uses")).select(
        *_KEY_COLUMNS, "uses"
    )
    return note_terms.mapInArrow(
        _sum_slots,
        "tier string, path string, terms array<struct<slot: int, rarity: long>>",
    )


def _top_keywords(labelled_notes: DataFrame, frequencies: DataFrame) -> DataFrame:
    counts = (
        unnest(labelled_notes, "words", "word", "topic")
        .groupBy("topic", "word")
        .count()
    )
    weights = counts.join(frequencies, "word").selectExpr(
        "topic", "word", "count * rarity AS weight"
    )
    return (
        top_per_key(weights, ["topic"], [desc("weight"), "word"], _KEYWORDS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("position", "word")))["word"].alias(
                "keywords"
            )
        )
    )


def _compute_topics(
    notes: DataFrame,
    num_topics: int,
    seed: int,
    passes: int,
    materialize_temp: Materializer,
) -> DataFrame:
    # Keep frequent words, since they may define a large topic; their low IDF down-weights them.
    vocabulary = materialize_temp(
        word_frequencies(notes, notes.count()).filter("rows > 1")
    )
    vectors = materialize_temp(_build_vectors(notes, vocabulary))
    seed_vectors = vectors.orderBy(xxhash64(*_KEY_COLUMNS, lit(seed))).limit(
        _INITIAL_CENTROIDS_PER_TOPIC * num_topics
    )
    sample = seed_vectors.toArrow()["terms"].combine_chunks()
    centres = np.zeros((_HASH_SLOTS, 1))
    if len(sample):
        centres = _fit_centroids(
            vectors.select("terms"),
            _init_centroids(_SparseVectors(sample), num_topics),
            passes,
        )

    assignments = vectors.mapInArrow(
        partial(_label_topics, centres), "tier string, path string, topic int"
    )
    assignments = materialize_temp(assignments)
    keywords = materialize_temp(
        _top_keywords(notes.join(assignments, _KEY_COLUMNS), vocabulary)
    )
    notes_with_topics = notes.select(_KEY_COLUMNS).join(
        assignments, _KEY_COLUMNS, "left"
    )
    return join_skewed(notes_with_topics, keywords, "topic", "left").selectExpr(
        *_KEY_COLUMNS,
        "coalesce(topic, 0) AS topic",
        "coalesce(keywords, array()) AS keywords",
    )


def note_topics(
    files: DataFrame, num_topics: int = NUM_TOPICS, seed: int = 0, passes: int = 10
) -> DataFrame:
    """Return each file's main ``topic``, numbered from 1, with that topic's ``keywords``.

    ``files`` has the columns ``tier``, ``path`` and ``text``. K-means runs for at most ``passes``
    iterations over all files. A file that shares no word with any other file gets topic 0, which
    has no keywords.
    """
    with temporary_tables(files.sparkSession) as materialize_temp:
        notes = materialize_temp(
            repartition_if_small(files).select(
                *_KEY_COLUMNS, extract_content_words().alias("words")
            )
        )
        return materialize(
            _compute_topics(notes, num_topics, seed, passes, materialize_temp)
        )
