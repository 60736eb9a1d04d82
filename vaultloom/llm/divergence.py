"""Per-language audit of how term distributions diverge between the sources of a corpus.

For each source and each language overall, every vocabulary term has a smoothed relative frequency,
its *share*, in parts per billion so that all arithmetic is on integers. The representation is
sparse: only terms that occur in a source are stored as rows. All its other terms have the same
default share, its *floor*.

Pairwise L1 distances between sources are summed in *tiles*, each covering one block of terms and
two bands of sources. Tile size is independent of the number of terms and sources in a language.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    row_number,
)

from vaultloom.llm import iceberg
from vaultloom.llm.running import Materializer, map_batches, sanitized_text, workspace
from vaultloom.operators.keyed import join_skewed, top_per_key
from vaultloom.sources.scratch import materialize

_SHARE_SCALE = 1_000_000_000
_TERMS_PER_BLOCK = 2_048
_SOURCES_PER_BAND = 128
_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "block", "low_band", "high_band"]


def _smoothed_share(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Compute a smoothed share of at least 1, falling back to exact decimals on long overflow."""
    smoothed = f"bigint({count_expr}) + {smoothing}"
    scaled = (
        f"try_multiply({smoothed}, {_SHARE_SCALE})",
        f"CAST({smoothed} AS DECIMAL(20)) * {_SHARE_SCALE}",
    )
    return 1 + coalesce(
        *(expr(f"{product} div greatest({total_expr}, 1)") for product in scaled)
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    vocabulary, doc_indices, term_ids = iceberg.split_terms(batch["text"])
    encoded_keys = [
        batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
    ]
    _, first_rows, group_ids = np.unique(
        encoded_keys, axis=1, return_index=True, return_inverse=True
    )
    packed_keys, counts = np.unique(
        first_rows[group_ids][doc_indices] << 32 | term_ids, return_counts=True
    )
    term_counts = (
        batch.select(_GROUP_KEYS)
        .take(packed_keys >> 32)
        .append_column("n", pa.array(counts))
    )
    return term_counts.append_column("term", vocabulary.take(packed_keys & 0xFFFFFFFF))


def _count_vocabulary_terms(
    docs: DataFrame, kept: DataFrame, keep: Materializer
) -> DataFrame:
    """Count the occurrences ``n`` of each vocabulary term in each source that contains it."""
    partial_counts = map_batches(
        docs,
        partial(map, _count_batch_terms),
        "lang string, source string, n long, term binary",
        iceberg.TERM_BATCH_BYTES,
    )
    counts = (
        iceberg.apply_bloom_filter(partial_counts, kept)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(expr("sum(n) AS n"))
    )
    return keep(join_skewed(counts, kept, kept.columns))


def _compute_group_stats(
    docs: DataFrame, kept: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return the smoothed total (``mass``) per language and source, with language-level sizes."""
    zero_counts = docs.select(*_GROUP_KEYS, lit(0).alias("n"))
    totals = (
        zero_counts.union(counts.select(*_GROUP_KEYS, "n"))
        .groupBy(_GROUP_KEYS)
        .agg(expr("sum(n) AS n"))
    )
    lang_stats = (
        totals.groupBy("lang")
        .agg(expr("sum(n) AS lang_n"), expr("count(*) AS sources"))
        .join(kept.groupBy("lang").agg(expr("count(*) AS terms")), "lang", "left")
        .fillna({"terms": 0})
    )
    return join_skewed(totals, lang_stats, "lang").selectExpr(
        *_GROUP_KEYS,
        "terms",
        f"n + {smoothing} * terms AS mass",
        f"lang_n + {smoothing} * terms AS lang_mass",
        f"1 + terms div {_TERMS_PER_BLOCK} AS blocks",
        f"1 + sources div {_SOURCES_PER_BAND} AS bands",
    )


def _overrepresented_terms(
    shares: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    lang_counts = counts.groupBy("lang", "term").agg(expr("sum(n) AS lang_n"))
    excess = col("share") - _smoothed_share("lang_n", "lang_mass", smoothing)
    return (
        join_skewed(shares, lang_counts, ["lang", "term"])
        .select(
            *_GROUP_KEYS,
            col("term").cast("string").alias("item"),
            excess.alias("value"),
        )
        .filter("value > 0")
    )


def _replicate_to_tiles(rows: DataFrame, *columns: str) -> DataFrame:
    """Replicate each row once for every band that its source's band is compared with."""
    return rows.selectExpr(
        "*",
        "pmod(xxhash64(source), bands) AS band",
        "explode(sequence(0, bands - 1)) AS partner",
    ).selectExpr(
        "lang",
        "block",
        "least(band, partner) AS low_band",
        "greatest(band, partner) AS high_band",
        *columns,
    )


def _compute_partial_distances(
    sources: pa.Table, shares: pa.Table
) -> Iterator[pa.Table]:
    """Yield a tile's contribution to each pairwise distance, relative to a per-term baseline.

    The baseline is the absolute difference between the two sources' floors. The first block also
    adds it once for every term in the language.
    """
    tile = sources.slice(0, 1).to_pylist()[0]
    source_names = sources["source"].combine_chunks()
    floors = sources["floor"].to_numpy()
    bands = sources["band"].to_numpy()
    terms = shares["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(floors[:, None], len(terms.dictionary), axis=1)
    rows = pc.index_in(shares["source"], source_names).to_numpy()
    matrix[rows, terms.indices.to_numpy()] = shares["share"].to_numpy()
    baseline_weight = (tile["block"] == 0) * tile["terms"] - len(terms.dictionary)

    for left_index in np.flatnonzero(bands == tile["low_band"]):
        right_indices = np.flatnonzero(bands == tile["high_band"])
        if tile["low_band"] == tile["high_band"]:
            right_indices = right_indices[right_indices > left_index]
        distances = np.abs(matrix[right_indices] - matrix[left_index]).sum(axis=1)
        yield pa.table(
            {
                "lang": sources["lang"].take(right_indices),
                "one": pa.repeat(source_names[left_index], len(right_indices)),
                "other": source_names.take(right_indices),
                "value": distances
                + baseline_weight * np.abs(floors[right_indices] - floors[left_index]),
            }
        )


def _compute_distances(
    shares: DataFrame, group_stats: DataFrame, smoothing: int
) -> DataFrame:
    def compute_tile_distances(sources: pa.Table, tile_shares: pa.Table) -> pa.Table:
        key_columns = {
            "lang": sources["lang"],
            "one": sources["source"],
            "other": sources["source"],
        }
        empty = pa.table(key_columns | {"value": sources["floor"]})[:0]
        return pa.concat_tables(
            [empty, *_compute_partial_distances(sources, tile_shares)]
        ).combine_chunks()

    sources_by_block = group_stats.withColumn(
        "floor", _smoothed_share("0", "mass", smoothing)
    ).selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    shares_by_block = shares.selectExpr("*", "pmod(xxhash64(term), blocks) AS block")
    return (
        _replicate_to_tiles(sources_by_block, "source", "band", "floor", "terms")
        .groupBy(_TILE_KEYS)
        .cogroup(
            _replicate_to_tiles(shares_by_block, "source", "term", "share").groupBy(
                _TILE_KEYS
            )
        )
        .applyInArrow(
            compute_tile_distances, "lang string, one string, other string, value long"
        )
        .selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(expr("sum(value) AS value"))
    )


def audit_sources(
    docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compare term distributions between the sources of each language.

    ``docs`` has the columns ``lang``, ``source`` and ``text``. A language's vocabulary is the V
    terms found in at least ``min_documents`` of its documents. Given N total occurrences of those
    terms, a term that occurs n times has the share
    ``1 + floor(10^9 * (n + smoothing) / (N + smoothing * V))``. The output columns are ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - In part ``pair``, there is one item for each other source in the language, and the value is
      the L1 distance between the two sources' shares over the whole vocabulary.
    - In part ``term``, the item is a term that occurs in the source with a larger share than in the
      language overall, and the value is the difference. At most ``top_terms`` are kept per source.

    Ranks start at 1 per source and part, ordered by descending value, with ties broken by item in
    UTF-8 order. A null language, source or text is treated as an empty string. Sources with no terms
    are still compared, and all distances are 0 in a language with an empty vocabulary. Duplicate
    rows count as separate documents. A task needs memory of about thirty times the size of a text.
    Empty input returns no rows, and other columns are ignored.
    """
    key_columns = (coalesce(col(name).cast("string"), lit("")) for name in _GROUP_KEYS)
    docs = docs.select(*map(make_valid_utf8, key_columns), sanitized_text()).toDF(
        *_GROUP_KEYS, "text"
    )
    with workspace(docs.sparkSession) as materialize_temp:
        partial_counts = materialize_temp(iceberg.compute_partial_term_counts(docs))
        vocabulary = iceberg.frequent_terms(
            partial_counts, min_documents, materialize_temp
        ).select("lang", "term")
        counts = _count_vocabulary_terms(docs, vocabulary, materialize_temp)
        group_stats = materialize_temp(
            _compute_group_stats(docs, vocabulary, counts, smoothing)
        )
        shares = join_skewed(counts, group_stats, _GROUP_KEYS).withColumn(
            "share", _smoothed_share("n", "mass", smoothing)
        )

        order = [desc("value"), "item"]
        rank = row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order))
        pairs = _compute_distances(shares, group_stats, smoothing).withColumn(
            "rank", rank
        )
        terms = top_per_key(
            _overrepresented_terms(shares, counts, smoothing),
            _GROUP_KEYS,
            order,
            top_terms,
            "rank",
        )
        report = pairs.withColumn("part", lit("pair")).unionByName(
            terms.withColumn("part", lit("term"))
        )
        return materialize(report.select(*_GROUP_KEYS, "part", "item", "value", "rank"))
