"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Documents with identical shingle sets share one vertex. An LSH forest generates candidate pairs,
which are verified against the full sets, and the connected components form the groups. In crowded
regions the forest generates only a few candidates per set, so an exact search with a prefix filter
then finds any remaining edges between groups. Neither step enumerates all pairs within a group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from vaultloom.graph.components import connected_components, merge_edges
from vaultloom.graph.link_graph import relabel
from vaultloom.llm import prefix_filter, ragged
from vaultloom.llm.lsh_forest import LSHForestConfig
from vaultloom.llm.running import (
    Materializer,
    map_batches,
    row_key,
    unique_column_name,
    sanitized_text,
    workspace,
)
from vaultloom.llm.words import Words
from vaultloom.operators.keyed import join_skewed
from vaultloom.sources.scratch import materialize

# Target number of shingles per block in the exact search. Each set counts as at least
# _MIN_SHINGLES, which also bounds the number of sets in a block.
BLOCK_SHINGLES = 1 << 18
_MIN_SHINGLES = 256
_COLUMNS_PER_CHUNK = 2048


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    hashes, bounds = Words(pc.ascii_lower(texts)).windows(width)
    sorted_hashes = map(np.sort, np.split(hashes.view(np.int64), bounds[1:-1]))
    return [
        doc_hashes[ragged.run_bounds(doc_hashes)[:-1]] for doc_hashes in sorted_hashes
    ]


def _compute_signatures(
    width: int, forest: LSHForestConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = _shingle_sets(batch["text"], width)
    regions, paths = forest.signatures(sets)
    bounds = forest.trees * np.arange(len(sets) + 1)
    return pa.record_batch(
        {
            "key": batch["key"],
            "size": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "regions": ragged.to_lists(regions.ravel(), bounds),
            "paths": ragged.to_lists(paths.ravel(), bounds),
        }
    )


def _compute_shingles(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    sets = _shingle_sets(batch["text"], width)
    shingles = ragged.to_lists(
        np.concatenate(sets), ragged.bounds_from_lengths(list(map(len, sets)))
    )
    return batch.select(["vertex", "crowded"]).append_column("shingles", shingles)


def _confirm(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    for endpoint in ("src", "dst"):
        endpoint_sets = sets.selectExpr(
            f"vertex AS {endpoint}", f"shingles AS {endpoint}_set"
        )
        pairs = join_skewed(pairs, endpoint_sets, endpoint)
    # Equivalent to 100 * intersection >= min_percent * union, but computes the intersection once.
    intersection_size = size(array_intersect("src_set", "dst_set")).cast("long")
    total_size = size("src_set").cast("long") + size("dst_set")
    return pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("src", "dst")


def _components(links: DataFrame, keep: Materializer) -> DataFrame:
    return connected_components(keep(links), keep=keep)


def _assign_families(
    sets: DataFrame, prefix_entries: DataFrame, keep: Materializer
) -> DataFrame:
    """Return the sets connected by shared prefix shingles, with their component as ``family``."""
    min_vertices = prefix_entries.groupBy("shingle").agg(F.min("vertex").alias("dst"))
    edges = join_skewed(prefix_entries, min_vertices, "shingle").selectExpr(
        "vertex AS src", "dst"
    )
    families = _components(edges.distinct(), keep).withColumnRenamed("label", "family")
    return sets.join(families, "vertex")


def _tiles(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each family into blocks and replicate its sets to block pairs ``(low, high)``.

    A family's largest group gets dedicated blocks, which are not paired with each other.
    """
    load = F.sum(greatest(size("shingles"), lit(_MIN_SHINGLES))).alias("load")
    block_layout = (
        sets.groupBy("family", "label")
        .agg(load)
        .groupBy("family")
        .agg(
            F.max(struct("load", "label")).label.alias("largest"),
            ceil(F.max("load") / block_shingles).alias("main"),
            ceil((F.sum("load") - F.max("load")) / block_shingles).alias("rest"),
        )
        .filter("rest > 0")
    )
    return (
        join_skewed(sets, block_layout, "family")
        .selectExpr(
            "family",
            "label",
            "shingles",
            "if(label = largest, rest + pmod(hash(vertex), main), pmod(hash(vertex), rest)) AS own",
            "explode(sequence(0, if(label = largest, rest, rest + main) - 1)) AS other",
        )
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
    )


def _compare_tile(min_percent: int, tile: pa.Table) -> pa.Table:
    """Intersect a tile's sets by matrix multiplication and return a spanning forest of matches."""
    shingles, bounds = ragged.from_lists(tile["shingles"])
    labels = tile["label"].to_numpy()
    sizes = np.diff(bounds)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = ragged.owners(bounds)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    overlap = np.zeros((len(tile), len(tile)))
    for chunk_id in np.unique(columns // _COLUMNS_PER_CHUNK):
        in_chunk = columns // _COLUMNS_PER_CHUNK == chunk_id
        incidence = np.zeros((len(tile), _COLUMNS_PER_CHUNK), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] % _COLUMNS_PER_CHUNK] = 1
        overlap += incidence @ incidence.T
    overlap *= 100 + min_percent
    overlap -= min_percent * sizes
    src_idx, dst_idx = np.nonzero(
        (overlap >= min_percent * sizes[:, None]) & (labels < labels[:, None])
    )
    spanning_forest = merge_edges(
        pa.table({"src": labels[src_idx], "dst": labels[dst_idx]}), seed=0
    )
    return pa.table(spanning_forest.columns, names=["src", "dst"])


def _iter_label_updates(
    crowded: DataFrame, min_percent: int, block_shingles: int, keep: Materializer
) -> Iterator[DataFrame]:
    """Yield label mappings that, applied in order, merge all groups connected by an edge.

    Each set that passes the prefix filter is first compared with its best candidate. This merges
    the many sets that match only a few hub sets. Sets that still pass the filter afterwards are
    compared in tiles.
    """
    sets = keep(prefix_filter.filter_candidate_sets(crowded, min_percent, keep))
    if sets.isEmpty():
        return
    prefix_entries = keep(
        prefix_filter.with_best_candidates(
            keep(prefix_filter.build_prefix_entries(sets, min_percent, keep))
        )
    )
    if prefix_entries.isEmpty():
        return
    candidate_pairs = (
        prefix_entries.groupBy("vertex")
        .agg(expr("max_by(rival, (room, rival))"))
        .toDF("src", "dst")
    )
    links = _confirm(candidate_pairs, sets, min_percent)
    label_updates = keep(
        _components(relabel(relabel(links, "src", sets), "dst", sets), keep)
    )
    yield label_updates

    prefix_entries = keep(
        prefix_filter.with_best_candidates(
            relabel(prefix_entries, "label", label_updates)
        )
    )
    if prefix_entries.isEmpty():
        return
    tiles = _tiles(
        keep(
            relabel(
                _assign_families(sets, prefix_entries, keep), "label", label_updates
            )
        ),
        block_shingles,
    )
    cross_group_edges = tiles.groupBy("family", "low", "high").applyInArrow(
        lambda tile: _compare_tile(min_percent, tile), "src long, dst long"
    )
    yield _components(cross_group_edges, keep)


def _group(
    docs: DataFrame,
    width: int,
    min_percent: int,
    forest: LSHForestConfig,
    block_shingles: int,
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and its group's minimum key as ``first``."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent."
        )
    texts = docs.select(row_key().alias("key"), sanitized_text())
    with workspace(docs.sparkSession) as keep:
        signatures = map_batches(
            texts,
            partial(map, partial(_compute_signatures, width, forest)),
            "key struct<id: long, hash: long>, size long, digest binary, regions array<long>, "
            "paths array<long>",
        )
        signatures = keep(
            signatures.withColumn("vertex", monotonically_increasing_id())
        )
        by_digest = signatures.filter("size > 0").groupBy("digest")
        representatives = keep(by_digest.agg(F.min("vertex").alias("vertex")))
        members = keep(
            forest.members(
                keep(signatures.join(representatives, "vertex", "left_semi"))
            )
        )
        candidate_pairs = keep(forest.candidates(members, min_percent))

        paired_vertices = candidate_pairs.selectExpr(
            "explode(array(src, dst)) AS vertex", "false AS crowded"
        )
        required_vertices = paired_vertices.union(
            members.filter("crowded").select("vertex", "crowded")
        )
        required_vertices = required_vertices.groupBy("vertex").agg(
            F.max("crowded").alias("crowded")
        )
        candidate_texts = texts.join(
            signatures.select("vertex", "key").join(required_vertices, "vertex"), "key"
        )
        sets = map_batches(
            candidate_texts.dropDuplicates(["key"]).drop("key"),
            partial(map, partial(_compute_shingles, width)),
            "vertex long, crowded boolean, shingles array<long>",
        )
        sets = keep(sets)
        components = keep(
            _components(_confirm(candidate_pairs, sets, min_percent), keep)
        )
        labels = relabel(
            representatives.withColumnRenamed("vertex", "label"), "label", components
        )

        crowded = sets.filter("crowded").selectExpr(
            "vertex", "vertex AS label", "shingles"
        )
        crowded = keep(relabel(crowded, "label", components))
        for label_updates in _iter_label_updates(
            crowded, min_percent, block_shingles, keep
        ):
            labels = relabel(labels, "label", label_updates)

        labelled_rows = keep(
            join_skewed(
                signatures.select("key", "size", "digest"), labels, "digest", "left"
            )
        )
        min_keys = labelled_rows.groupBy("label").agg(F.min("key").alias("first"))
        grouped = join_skewed(labelled_rows, min_keys, "label").select(
            "key", "size", "first"
        )
        return materialize(
            grouped.union(
                labelled_rows.filter("label IS NULL").select("key", "size", "key")
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    A text's shingle set contains its distinct sequences of ``width`` consecutive words, after ASCII
    lowercasing. A shorter text forms a single shingle. Two texts are linked if their Jaccard
    similarity is at least ``min_percent`` percent. ``component_id`` is the smallest id in the
    connected component, and rows with that id are marked as kept.

    Null texts and texts without words match nothing. Duplicate rows share a component and get
    identical results. Null ids sort first. Each text is loaded in full and needs roughly twenty
    times its size in task memory. Empty input returns no rows, and other columns are ignored.
    """
    return _group(docs, width, min_percent, forest, block_shingles).selectExpr(
        "key.id AS doc_id",
        "size AS n_shingles",
        "first.id AS component_id",
        "key.id <=> first.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep only the row with the smallest id in each group, preserving the input columns.

    Groups are defined as in :func:`near_duplicate_groups`. Rows with the same id and text are
    deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    groups = _group(docs, width, min_percent, forest, BLOCK_SHINGLES)
    representative_keys = groups.filter("key = first").select(col("key").alias(key_col))
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct(docs["*"]).cast("string"))
    )
    numbered = docs.withColumn(key_col, row_key()).withColumn(
        row_number_col, row_number().over(dedup_window)
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(representative_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
