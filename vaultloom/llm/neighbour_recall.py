"""Graph search that increases the beam width until it reaches a target recall.

With a fixed beam width, recall drops as the table grows. To estimate it, a bounded sample of
queries (the *probes*) is compared with every indexed vector in a single scan. This ground truth is
used only for evaluation: all results come from the graph search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size, xxhash64

from vaultloom.llm import ragged
from vaultloom.llm.neighbour_graph import (
    NeighbourGraph,
    build_graph,
    distances,
    vectors_to_matrix,
    select_valid_vectors,
)
from vaultloom.llm.neighbour_search import BEAM_WIDTH, BeamSearch
from vaultloom.llm.running import map_batches, workspace
from vaultloom.operators.frames import union_all
from vaultloom.operators.keyed import top_per_key
from vaultloom.sources.scratch import materialize

_PROBES_PER_CHUNK = 32
_DISTANCE_TOLERANCE = 1e-12


def _scan(
    ids: np.ndarray, probes: np.ndarray, count: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each probe's ``count`` nearest nodes in the batch, with exact distances."""
    vectors = vectors_to_matrix(batch["vector"], len(batch))
    count = min(count, len(batch))
    centroid = vectors.mean(axis=0, dtype=np.float64)
    centred, nearest = vectors - centroid, []
    sq_norms = np.einsum("ij,ij->i", centred, centred)
    for start in range(0, len(probes), _PROBES_PER_CHUNK):
        partial_sq_dists = (
            sq_norms
            - 2 * (probes[start : start + _PROBES_PER_CHUNK] - centroid) @ centred.T
        )
        nearest.append(np.argpartition(partial_sq_dists, count - 1)[:, :count].ravel())
    probe_idx = np.repeat(np.arange(len(probes)), count)
    node_idx = np.concatenate(nearest)
    return pa.record_batch(
        {
            "query_id": ids[probe_idx],
            "ids": batch["ids"].take(node_idx),
            "distance": distances(probes, probe_idx, vectors, node_idx),
        }
    )


def compute_ground_truth(
    graph: NeighbourGraph, queries: DataFrame, k: int, max_probes: int
) -> DataFrame:
    """Compute brute-force ground truth for up to ``max_probes`` queries, sampled by id hash.

    For each ``query_id``, ``n_true`` is the number of true neighbours (at most ``k``) and ``reach``
    is the distance to the farthest one. Queries without candidates are omitted.
    """
    valid_queries = select_valid_vectors(queries).filter(
        size("vector") == graph.dimensions
    )
    sampled_queries = (
        valid_queries.orderBy(xxhash64("vec_id"), "vec_id").limit(max_probes).toArrow()
    )
    probes = ragged.from_lists(sampled_queries["vector"])[0].reshape(
        -1, graph.dimensions
    )
    scored_nodes = map_batches(
        graph.nodes.select("vector", "ids").filter(lit(len(probes) > 0)),
        partial(
            map, partial(_scan, sampled_queries["vec_id"].to_numpy(), probes, k + 1)
        ),
        "query_id long, ids array<long>, distance double",
    )
    candidates = scored_nodes.select(
        "query_id", explode("ids").alias("vec_id"), "distance"
    )
    return (
        top_per_key(
            candidates.filter("vec_id != query_id"), ["query_id"], ["distance"], k
        )
        .groupBy("query_id")
        .agg(F.count("*").alias("n_true"), F.max("distance").alias("reach"))
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of the probes' true neighbours retrieved, or 1 if they have none.

    A result at the same distance as a true neighbour counts as a hit.
    """
    hits = results.join(ground_truth, "query_id").filter(
        f"score <= reach * {1 + _DISTANCE_TOLERANCE}D"
    )
    (expected_count,) = ground_truth.agg(F.sum("n_true")).first()
    return hits.count() / expected_count if expected_count else 1.0


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.93,
    max_probes: int = 256,
    beam_width: int = BEAM_WIDTH,
) -> DataFrame:
    """Return :func:`nearest_neighbours` results with the measured ``recall`` as an extra column.

    The width starts at ``beam_width`` and doubles until probe recall reaches ``min_recall`` or the
    beam can hold the whole graph. Each increase resumes the previous search. With the default
    number of probes, recall over all queries is within about 0.02 of probe recall. Invalid rows,
    duplicates, ties and empty inputs are handled as in :func:`nearest_neighbours`.
    """
    with workspace(queries.sparkSession) as keep:
        ground_truth = keep(compute_ground_truth(graph, queries, k, max_probes))
        search = BeamSearch(graph, queries, keep)
        while True:
            results = keep(search.nearest(k, beam_width))
            recall = measure_recall(results, ground_truth)
            if recall >= min_recall or beam_width >= graph.size:
                return materialize(results.withColumn("recall", lit(recall)))
            beam_width *= 2


def index_and_search(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Index the embeddings and run :func:`search_to_recall` for all valid queries.

    Distance is undefined between vectors of different lengths, so each query dimensionality gets
    a separate graph and search. The result is empty if there are no valid queries or candidates.
    """
    query_dims = (
        select_valid_vectors(queries).select(size("vector")).distinct().collect()
    )
    dim_filters = (size("embedding") == dim for (dim,) in query_dims or [(0,)])
    return union_all(
        *(
            search_to_recall(
                build_graph(embeddings.filter(dim_filter), k),
                queries.filter(dim_filter),
                k,
            )
            for dim_filter in dim_filters
        )
    )
