"""Iceberg query for terms with high document frequency, using level-wise byte prefix pruning.

A term's document frequency never exceeds that of any of its prefixes. Each level therefore counts
distinct documents per candidate prefix, prunes prefixes below the threshold, and doubles the length
of the rest, until only complete terms remain. The long tail of rare terms is pruned by prefix.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Texts are scanned
once to produce *partial counts* per batch and term. To make distinct counts additive, a document is
counted for a prefix only at its first term, in byte order, with that prefix.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, length, size, substring

from vaultloom.llm import ragged
from vaultloom.llm.running import BATCH_BYTES, Materializer, map_batches
from vaultloom.operators.frames import union_all

TERM_BATCH_BYTES = 7 * BATCH_BYTES

_INITIAL_PREFIX_WIDTH = 4
_PARTIAL_COUNT_SCHEMA = "lang string, term binary, documents array<int>"
_KEYS_PER_BLOOM_WORD = 4
_MAX_BLOOM_WORDS = 1 << 19


def prefix_width(level: int) -> int:
    """Return the prefix length in bytes at ``level``. A shorter prefix is a complete term."""
    return _INITIAL_PREFIX_WIDTH << level


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts into a vocabulary, plus the document index and term ID of each occurrence."""
    lowercased = pc.ascii_lower(texts.cast("string"))
    data, offsets = ragged.from_binary(pc.binary_join_element_wise(lowercased, "", " "))
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = np.flatnonzero(np.diff(is_term_byte, prepend=False)).reshape(-1, 2).T
    encoded = ragged.to_binary(
        data[is_term_byte], ragged.bounds_from_lengths(ends - starts)
    ).dictionary_encode()
    doc_indices = ragged.owners(np.searchsorted(starts, offsets))
    return encoded.dictionary, doc_indices, encoded.indices.to_numpy()


def _document_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like :func:`split_terms`, with terms in byte order and the pairs sorted and deduplicated."""
    vocabulary, doc_indices, term_ids = split_terms(texts)
    order = pc.sort_indices(vocabulary).to_numpy()
    pairs = np.sort(doc_indices << 32 | np.argsort(order)[term_ids])
    pairs = pairs[ragged.run_bounds(pairs)[:-1]]
    return vocabulary.take(order), pairs >> 32, pairs & 0xFFFFFFFF


def _first_with_prefix(
    prefixes: pa.Array, documents: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Return the index of the first sorted (document, term) pair for each document and prefix."""
    prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
    return ragged.run_bounds(documents << 32 | prefix_ids[terms])[:-1]


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, doc_indices, term_ids = _document_terms(batch["text"])
    langs = batch["lang"].dictionary_encode()
    packed_keys, key_indices = np.unique(
        langs.indices.to_numpy().astype(np.int64)[doc_indices] << 32 | term_ids,
        return_inverse=True,
    )

    # A term is counted at every level through the first whose prefix width exceeds its length.
    num_levels = (
        1
        + np.frexp(pc.binary_length(vocabulary).to_numpy() // _INITIAL_PREFIX_WIDTH)[1]
    )
    bounds = ragged.bounds_from_lengths(num_levels[packed_keys & 0xFFFFFFFF])
    doc_counts = np.zeros(bounds[-1], np.int32)
    for level in range(num_levels.max(initial=0)):
        is_active = num_levels[term_ids] > level
        doc_indices = doc_indices[is_active]
        term_ids = term_ids[is_active]
        key_indices = key_indices[is_active]
        prefixes = pc.binary_slice(vocabulary, 0, prefix_width(level))
        first_indices = _first_with_prefix(prefixes, doc_indices, term_ids)
        doc_counts += np.bincount(
            bounds[key_indices[first_indices]] + level, minlength=len(doc_counts)
        )

    return pa.record_batch(
        {
            "lang": langs.dictionary.take(packed_keys >> 32),
            "term": vocabulary.take(packed_keys & 0xFFFFFFFF),
            "documents": ragged.to_lists(doc_counts, bounds),
        }
    )


def compute_partial_term_counts(docs: DataFrame) -> DataFrame:
    """Compute per-batch counts from non-null ``lang`` and ``text`` columns, without a shuffle.

    Each output row has a ``lang`` and a binary ``term``. ``documents`` holds the row's contribution
    to the document count of its prefix at each level.
    """
    return map_batches(
        docs, partial(map, _count_batch_terms), _PARTIAL_COUNT_SCHEMA, TERM_BATCH_BYTES
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximately semi-join ``rows`` on all columns of ``keys``, without shuffling ``rows``.

    The Bloom filter is a broadcast table of 64-bit words, at most 4 MB. It has no false negatives,
    and its false positive rate is about 1%, rising once it holds over two million keys.
    """
    hash_expr = f"xxhash64({', '.join(keys.columns)})"
    num_words = min(1 + keys.count() // _KEYS_PER_BLOOM_WORD, _MAX_BLOOM_WORDS)
    word_index = expr(f"pmod(shiftright(digest, 18), {num_words})")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(digest, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_filter = (
        keys.selectExpr(f"{hash_expr} AS digest")
        .groupBy(word_index.alias("word"))
        .agg(expr(f"bit_or({bitmask}) AS bits"))
    )
    might_contain = (word_index == col("word")) & expr(f"(({bitmask}) & ~bits) = 0")
    hashed_rows = rows.selectExpr("*", f"{hash_expr} AS digest")
    return hashed_rows.join(broadcast(bloom_filter), might_contain, "left_semi").drop(
        "digest"
    )


def _prefix(level: int) -> Column:
    return substring("term", 1, prefix_width(level))


def frequent_prefixes(tallies: DataFrame, level: int, min_documents: int) -> DataFrame:
    """Return each ``lang`` and ``prefix`` at ``level`` in at least ``min_documents`` documents."""
    return (
        tallies.groupBy("lang", _prefix(level).alias("prefix"))
        .agg(F.sum(get("documents", level)).alias("documents"))
        .filter(col("documents") >= min_documents)
    )


def frequent_terms(
    tallies: DataFrame, min_documents: int, keep: Materializer
) -> DataFrame:
    """Return each ``lang`` and ``term`` whose ``documents`` count is at least ``min_documents``.

    The number of levels is logarithmic in the length of the longest such term. Bloom filter false
    positives are still below the threshold at the next level, so the result is exact.
    """
    candidates, complete_terms = tallies, []
    for level in count():
        prefixes = keep(frequent_prefixes(candidates, level, min_documents))
        is_term = length("prefix") < prefix_width(level)
        complete_terms.append(prefixes.filter(is_term))
        prefixes_to_extend = prefixes.filter(~is_term).select("lang", "prefix")
        if prefixes_to_extend.isEmpty():
            return union_all(*complete_terms).withColumnRenamed("prefix", "term")
        longer_terms = tallies.filter(size("documents") > level + 1).withColumn(
            "prefix", _prefix(level)
        )
        candidates = apply_bloom_filter(longer_terms, prefixes_to_extend).drop("prefix")
