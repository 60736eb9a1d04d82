"""Features and tiling for (query, candidate) note pairs.

A *query* is a note that needs link suggestions, and a *candidate* is a possible link target. Their
struct columns are named ``asker`` and ``offer``, respectively.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_keys, pmod

# Levels of the vault hierarchy that contain a note, from broadest to narrowest.
SCOPES = ("vault", "folder", "directory")

# Features based on location and inbound links, independent of note text.
SCOPE_FEATURES = {
    "same_folder": "int(asker.scopes[1] = offer.scopes[1])",
    "same_directory": "int(asker.scopes[2] = offer.scopes[2])",
    **{
        f"{scope}_links": f"coalesce(rint(10 * log1p(offer.links[asker.scopes[{n}]])) / 10, 0)"
        for n, scope in enumerate(SCOPES)
    },
}
FEATURES = ["word_overlap", *SCOPE_FEATURES]

# A term is a word's hash with its rarity in the lowest 12 bits.
TERM_WEIGHT = "(term & 4095) * (term & 4095)"

# Approximate limits on notes and terms per tile, to bound task memory.
_TILE_NOTES = 1 << 16
_TERMS_PER_TILE = 1 << 20
_TILE_SCHEMA = "tile int, notes binary"


def compute_scope_features(pairs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the scope features of each (``asker``, ``offer``) pair."""
    return pairs.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in SCOPE_FEATURES.items())
    )


def features(pairs: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`compute_scope_features`, plus ``word_overlap``, the word cosine similarity."""
    # array_intersect builds a hash set from its second argument, so pass the shorter array there.
    shared_terms = """if(size(asker.terms) < size(offer.terms),
        array_intersect(offer.terms, asker.terms), array_intersect(asker.terms, offer.terms))"""
    dot_product = (
        f"aggregate({shared_terms}, 0L, (total, term) -> total + {TERM_WEIGHT})"
    )
    cosine = f"{dot_product} / (sqrt(asker.weight) * sqrt(offer.weight))"
    return compute_scope_features(
        pairs, *columns, f"coalesce(rint(100 * {cosine}) / 100, 0) AS word_overlap"
    )


def tile_count(notes: DataFrame) -> int:
    """Return the number of tiles needed for the materialized ``notes``."""
    num_notes, num_terms = notes.selectExpr(
        "count(*)", "coalesce(sum(size(terms)), 0)"
    ).first()
    return max(
        1, math.ceil(num_notes / _TILE_NOTES), math.ceil(num_terms / _TERMS_PER_TILE)
    )


def assign_tile(path: str, num_tiles: int) -> Column:
    """Return a ``tile`` column that hash-partitions notes by path."""
    return pmod(F.hash(path), lit(num_tiles)).alias("tile")


def _group_by_tile(rows: DataFrame, num_tiles: int) -> GroupedData:
    return rows.repartitionById(num_tiles, "tile").groupBy("tile")


def _serialize_tile(
    tile_factory: Callable, notes: pa.Table, *more: pa.Table
) -> pa.Table:
    return pa.table(
        {"tile": notes["tile"][:1], "notes": [tile_factory(notes, *more).packed()]}
    )


def build_query_tiles(
    askers: DataFrame, tile_factory: Callable, *columns: str
) -> DataFrame:
    """Serialize materialized queries into one row per tile, targeting at least one tile per core."""
    num_tiles = max(
        tile_count(askers), askers.sparkSession.sparkContext.defaultParallelism
    )
    tiled = askers.select(
        assign_tile("path", num_tiles), "scopes", "terms", "weight", *columns
    )
    return _group_by_tile(tiled, num_tiles).applyInArrow(
        lambda table: _serialize_tile(tile_factory, table), _TILE_SCHEMA
    )


def build_candidate_tiles(
    offers: DataFrame,
    num_tiles: int,
    tile_factory: Callable,
    *columns: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Serialize candidates into one row per tile.

    If given, ``beside`` is cogrouped by ``tile`` and passed to ``tile_factory`` as a second table.
    """
    tiled = offers.select(
        assign_tile("path", num_tiles),
        *("scopes", "terms", "weight", *columns),
        map_keys("links").alias("linked_from"),
        F.expr("transform(map_values(links), n -> int(rint(10 * log1p(n)))) AS links"),
    )
    grouped = _group_by_tile(tiled, num_tiles)
    if beside is None:
        return grouped.applyInArrow(
            lambda table: _serialize_tile(tile_factory, table), _TILE_SCHEMA
        )
    return grouped.cogroup(_group_by_tile(beside, num_tiles)).applyInArrow(
        lambda table, side_table: _serialize_tile(tile_factory, table, side_table),
        _TILE_SCHEMA,
    )


def meetings(
    askers: DataFrame, offers: DataFrame, meet: Callable, schema: str
) -> DataFrame:
    """Cross join materialized tiles and apply ``meet`` to each query tile and its candidate tiles.

    Each task reads a subset of both sides directly from storage, so neither tiles nor note pairs
    are shuffled, regardless of how many notes share a word.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, tile_rows in groupby(rows, lambda row: row[0].as_py()):
            first = next(tile_rows)
            candidate_buffers = (
                row[2].as_buffer() for row in chain([first], tile_rows)
            )
            yield from meet(first[1].as_buffer(), candidate_buffers)

    candidate_tiles = offers.selectExpr("notes AS offers").hint("shuffle_replicate_nl")
    return askers.crossJoin(candidate_tiles).mapInArrow(process_partition, schema)
