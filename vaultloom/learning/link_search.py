"""Exact top-k candidate search for each query note, without scoring all pairs.

The score must be non-decreasing in every feature. Among candidates that share no word with a query,
only the few with the best scope features in each of its scopes can then reach the top k. Scoring
these *seed* candidates sets a *threshold* (the ``bar`` column) that all others must beat.

Queries and candidates for which word overlap could change the result are partitioned into tiles,
and each pair of tiles is searched with an inverted index (see :mod:`link_shelves`). A task emits
only the top few candidates per query.

Runtime therefore grows with the number of candidates that score close to the top k, but disk usage
does not. In the worst case, word overlap dominates the score but no candidate is very similar to
the query, so every candidate that shares a word is competitive.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from vaultloom.functions import paths
from vaultloom.learning.link_pairs import (
    SCOPE_FEATURES,
    build_query_tiles,
    features,
    meetings,
    build_candidate_tiles,
    compute_scope_features,
    tile_count,
    assign_tile,
)
from vaultloom.learning.link_shelves import QueryTile, CandidateIndex, search_tiles
from vaultloom.operators.keyed import (
    join_skewed,
    keep_first_per_key,
    repartition_across_cores,
    top_per_key,
)
from vaultloom.operators.ordering import number_rows
from vaultloom.sources.scratch import Materializer

_ROUNDING_TOLERANCE = 1e-9


def _top_k_by_score(scored: DataFrame, key: str, count: int) -> DataFrame:
    return top_per_key(scored, [key], [desc("score"), "target"], count)


def _scope_features_by_target(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute features for each ``target`` in each query ``scope`` that contains or links to it.

    Narrower scopes do not contribute to the features at a given scope.
    """
    query_scopes = queries.selectExpr(
        "scopes", "posexplode(scopes) AS (level, scope)"
    ).selectExpr(
        "scope",
        "struct(transform(scopes, (key, n) -> if(n <= level, key, 0)) AS scopes) AS asker",
    )
    candidate_scopes = candidates.selectExpr(
        "path",
        "explode(array_union(scopes, coalesce(map_keys(links), array()))) AS scope",
    )
    candidate_structs = candidates.selectExpr("path", "struct(scopes, links) AS offer")
    pairs = join_skewed(
        join_skewed(candidate_scopes, query_scopes.distinct(), "scope"),
        candidate_structs,
        "path",
    )
    return compute_scope_features(pairs, "scope", "path AS target")


@dataclass(frozen=True)
class _TopKSearch:
    """Top-k search over deduplicated queries.

    ``askers`` holds one query per ``kind``, and ``names`` maps each to the note names it represents.
    """

    askers: DataFrame
    names: DataFrame
    offers: DataFrame
    score: Column
    count: int
    keep: Materializer

    @property
    def listed(self) -> int:
        """Number of targets retained per query, including one extra in case of a self-match."""
        return self.count + 1

    def best(self) -> DataFrame:
        """Return the top-scoring targets for each query ``path``."""
        scope_features = self.keep(_scope_features_by_target(self.askers, self.offers))
        top_per_scope = self.keep(
            _top_k_by_score(
                self._bounded(scope_features, "0"), "scope", self.listed + 1
            )
        )
        seeds = top_per_scope.filter(f"position <= {self.listed}").select(
            "scope", "target"
        )
        query_scopes = self.askers.selectExpr("path", "explode(scopes) AS scope")
        top_k = self._merged(self._scored(join_skewed(query_scopes, seeds, "scope")))

        upper_bounds = self._bounded(
            top_per_scope.filter(f"position > {self.listed}"), "1"
        )
        search_scopes = join_skewed(
            query_scopes.join(self._bars(top_k), "path"), upper_bounds, "scope"
        )
        search_scopes = search_scopes.filter(
            f"score + {_ROUNDING_TOLERANCE} >= bar.score"
        ).select("path", "scope", "bar")
        if (search_scopes := self.keep(search_scopes)).isEmpty():
            return top_k
        if (
            viable_targets := self.keep(
                self._rivals(scope_features, search_scopes, seeds)
            )
        ).isEmpty():
            return top_k
        thresholds = self.keep(search_scopes.select("path", "bar.*").distinct())
        return self._merged(
            self._by_words(thresholds, viable_targets, scope_features), top_k
        )

    def _rivals(
        self, scope_features: DataFrame, search_scopes: DataFrame, seeds: DataFrame
    ) -> DataFrame:
        """Return each ``target`` that could beat a threshold in a scope where it is not a seed."""
        min_thresholds = search_scopes.groupBy("scope").agg(
            expr("max_by(bar, (-bar.score, bar.target)) AS bar")
        )
        above_threshold = self._bounded(
            join_skewed(scope_features, min_thresholds, "scope"), "1"
        ).filter("score >= bar.score AND (score > bar.score OR target < bar.target)")
        non_seeds = above_threshold.join(seeds, seeds.columns, "left_anti")
        return non_seeds.select("target").distinct()

    def _by_words(
        self,
        thresholds: DataFrame,
        viable_targets: DataFrame,
        scope_features: DataFrame,
    ) -> DataFrame:
        """Search by shared words for the top viable targets that beat each query's threshold."""
        targets_to_rank = self.keep(
            viable_targets.union(thresholds.select("target")).distinct()
        )
        ranks = self.keep(number_rows(targets_to_rank, ["target"], "rank"))
        queries = self.keep(
            self.askers.join(join_skewed(thresholds, ranks, "target"), "path")
        )
        ranked = ranks.join(viable_targets, "target").withColumnRenamed(
            "target", "path"
        )
        candidates = self.keep(self.offers.drop("fname", "kind").join(ranked, "path"))
        num_tiles = tile_count(candidates)
        viable_features = scope_features.join(viable_targets, "target", "left_semi")
        score_lookup = self._ladders(
            viable_features.select(
                assign_tile("target", num_tiles), *SCOPE_FEATURES
            ).distinct()
        )
        matches = meetings(
            self.keep(build_query_tiles(queries, QueryTile, "path", "score", "rank")),
            self.keep(
                build_candidate_tiles(
                    candidates, num_tiles, CandidateIndex, "rank", beside=score_lookup
                )
            ),
            partial(search_tiles, self.listed),
            "path string, rank long, score double",
        )
        top_k = top_per_key(matches, ["path"], [desc("score"), "rank"], self.listed)
        return join_skewed(top_k, ranks, "rank").select("path", "target", "score")

    def _ladders(self, scope_features: DataFrame) -> DataFrame:
        """Add a ``scores`` lookup array to each row, indexed by word overlap in hundredths."""
        overlap_grid = scope_features.withColumn(
            "step", expr("explode(sequence(0, 100))")
        )
        scores = expr("sort_array(collect_list((step, score))).score AS scores")
        return (
            self._bounded(overlap_grid, "step / 100")
            .groupBy(scope_features.columns)
            .agg(scores)
        )

    def _bounded(self, scope_features: DataFrame, max_overlap: str) -> DataFrame:
        """Add the upper bound on ``score`` for a word overlap of at most ``max_overlap``."""
        rounded = expr(f"rint(100 * ({max_overlap}) + {_ROUNDING_TOLERANCE}) / 100")
        return scope_features.withColumn("word_overlap", rounded).withColumn(
            "score", self.score
        )

    def _bars(self, top_k: DataFrame) -> DataFrame:
        """Return each query's threshold: its k-th result, or the next if there is a self-match."""
        named = top_k.withColumn("fname", paths.note_name("target"))
        self_matches = named.join(self.names, ["path", "fname"]).filter(
            f"position <= {self.count}"
        )
        return (
            top_k.join(
                self_matches.selectExpr("path", "1 AS spare").distinct(), "path", "left"
            )
            .filter(f"position = {self.count} + coalesce(spare, 0)")
            .selectExpr("path", "struct(score, target) AS bar")
        )

    def _scored(self, pairs: DataFrame) -> DataFrame:
        queries = self.askers.selectExpr(
            "path", "struct(scopes, terms, weight) AS asker"
        )
        candidates = self.offers.selectExpr(
            "path AS target", "struct(scopes, terms, weight, links) AS offer"
        )
        distinct_pairs = repartition_across_cores(
            pairs.select("path", "target"), "path", "target"
        ).distinct()
        enriched_pairs = join_skewed(
            join_skewed(distinct_pairs, queries, "path"), candidates, "target"
        )
        return features(enriched_pairs, "path", "target").select(
            "path", "target", self.score.alias("score")
        )

    def _merged(self, scored: DataFrame, top_k: DataFrame | None = None) -> DataFrame:
        if top_k is not None:
            scored = scored.union(top_k.select(scored.columns)).distinct()
        return self.keep(_top_k_by_score(scored, "path", self.listed))


def best_offers(
    queries: DataFrame,
    candidates: DataFrame,
    score: Column,
    count: int,
    keep: Materializer,
) -> DataFrame:
    """Return the ``target``, ``score`` and ``position`` of the top candidates per query ``path``.

    Ties are broken by path, and self-matches (candidates with the query's name) are excluded.
    Queries with the same ``kind`` fingerprint share one search.
    """
    unique_queries = keep(keep_first_per_key(queries, ["kind"], ["path"]))
    members = queries.selectExpr("kind", "fname", "path AS member")
    members = keep(
        join_skewed(members, unique_queries.select("kind", "path"), "kind").drop("kind")
    )
    # Candidates with the same fingerprint tie, and at most one candidate is a self-match.
    pruned_candidates = keep(
        top_per_key(candidates, ["kind"], ["path"], count + 1).drop("position")
    )
    top_k = _TopKSearch(
        unique_queries, members.drop("member"), pruned_candidates, score, count, keep
    ).best()
    non_self_matches = join_skewed(members, top_k, "path").filter(
        paths.note_name("target") != col("fname")
    )
    return _top_k_by_score(
        non_self_matches.selectExpr("member AS path", "target", "score"), "path", count
    )
