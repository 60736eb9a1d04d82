"""Test the top-k link search against brute-force scoring of all pairs."""

import random
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_rows,
    create_df,
    note,
    settings,
    shuffled_bytes,
    collect_tuples,
)
from vaultloom.learning import link_pairs, link_search, link_shelves, link_suggestions
from vaultloom.learning.link_pairs import FEATURES, SCOPE_FEATURES, features
from vaultloom.operators.corpus import parse_notes
from vaultloom.queries import suggestions
from vaultloom.schemas import NOTE_FILES


@pytest.fixture
def by_all_pairs(monkeypatch):
    """Return a list that is populated with the brute-force top-k rows when a search runs."""
    expected = []

    def search_and_record_expected(
        queries_df, candidates_df, score, count, materialize_fn
    ):
        pairs_df = queries_df.selectExpr("struct(*) AS asker").join(
            candidates_df.selectExpr("struct(*) AS offer"),
            expr("asker.fname != offer.fname"),
        )
        features_df = features(pairs_df, "asker.path", "offer.path AS target")
        ranks = Counter()
        for path, _, target in sorted(
            features_df.select("path", -score, "target").collect()
        ):
            ranks[path] += 1
            if ranks[path] <= count:
                expected.append((path, ranks[path], target))
        return link_search.best_offers(
            queries_df, candidates_df, score, count, materialize_fn
        )

    monkeypatch.setattr(link_suggestions, "best_offers", search_and_record_expected)
    return expected


def patch_score_weights(monkeypatch, weights):
    score = sum(col(feature) * weight for feature, weight in zip(FEATURES, weights))
    monkeypatch.setattr(link_suggestions, "_learn_score", lambda examples_df: score)


def generate_vault_with_ties():
    """Generate notes with few words so duplicate texts, duplicate names and ties are common."""
    rng, files = random.Random(3), {}
    for _ in range(400):
        words = [f"word{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(6))]
        links = [f"[[{rng.randrange(60)}]]" for _ in range(rng.choice([0, 0, 1, 3]))]
        name = f"{rng.choice(['', 'a/', 'a/x/', 'a/y/', 'b/', 'c/z/'])}{rng.randrange(330)}"
        files[name] = note(name, " ".join(words + links) or None)
    return list(files.values())


@pytest.mark.parametrize("weights", [(9, 0.5, 1, 1, 0.3, 0.7), (0, 0, 1, 0, 1, 0)])
def test_search_matches_brute_force(spark, monkeypatch, by_all_pairs, weights):
    patch_score_weights(monkeypatch, weights)
    suggestions_df = link_suggestions.suggest_links_for_orphans(
        create_df(spark, NOTE_FILES, generate_vault_with_ties())
    )
    assert len(by_all_pairs) > 300
    assert_rows(
        suggestions_df.select("path", "position", "suggested_path"), by_all_pairs
    )


def test_search_matches_brute_force_on_sample_data(spark, medium_data, by_all_pairs):
    suggestions_df = suggestions.suggest_wiki_links(spark, medium_data)
    assert len(by_all_pairs) > 300
    assert_rows(
        suggestions_df.select("path", "position", "suggested_path"), by_all_pairs
    )


def test_pair_count_scales_linearly_with_frequent_words(spark, monkeypatch):
    patch_score_weights(monkeypatch, (9, 1, 1, 1, 1, 1))
    pair_counts = []
    generate_pairs = link_search.meetings

    def record_pair_count(*args):
        pairs_df = generate_pairs(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(link_search, "meetings", record_pair_count)
    for size in (1_000, 4_000):
        texts = (
            f"a{n // 8} b{n // 8} c{n // 2} wide{n % 3} broad{n % 7}"
            for n in range(size)
        )
        files = [note(str(n), text) for n, text in enumerate(texts)]
        suggestions_df = link_suggestions.suggest_links_for_orphans(
            create_df(spark, NOTE_FILES, files)
        )
        top_ranked_df = suggestions_df.filter("position = 1").select(
            "path", "suggested_name"
        )
        assert_rows(
            top_ranked_df, [(f"/vault/{n}.md", str(n ^ 1)) for n in range(size)]
        )
    assert pair_counts[1] <= 5 * pair_counts[0]


def test_backtest_beats_popularity_baseline(spark, medium_data):
    notes_df = parse_notes(spark.read.parquet(f"{medium_data}/wiki_files.parquet"))
    links = {
        path: set(names)
        for path, names in collect_tuples(notes_df.select("path", "links"))
    }
    rows = suggestions.backtest_wiki_links(spark, medium_data).collect()
    assert all(
        row.was_linked == (row.suggested_name in links[row.path]) for row in rows
    )
    assert set(Counter(row.path for row in rows).values()) == {3}

    most_linked = Counter(
        name for names in links.values() for name in names
    ).most_common(3)
    baseline = fmean(
        most_linked[row.position - 1][0] in links[row.path] for row in rows
    )
    assert fmean(row.was_linked for row in rows) > 1.5 * baseline


def test_backtest_returns_no_rows_for_empty_vault(spark):
    assert link_suggestions.backtest_link_suggestions(
        create_df(spark, NOTE_FILES, [])
    ).isEmpty()


def test_search_matches_brute_force_across_many_tiles(spark, monkeypatch, by_all_pairs):
    patch_score_weights(monkeypatch, (18, 0, 1, 0.4, 0.3, 0.6))
    monkeypatch.setattr(link_pairs, "_TILE_NOTES", 30)
    suggestions_df = link_suggestions.suggest_links_for_orphans(
        create_df(spark, NOTE_FILES, generate_vault_with_ties())
    )
    assert_rows(
        suggestions_df.select("path", "position", "suggested_path"), by_all_pairs
    )


def test_avoids_pairwise_shuffle_when_all_notes_are_similar(spark, monkeypatch):
    patch_score_weights(monkeypatch, (9, 1, 1, 1, 1, 1))
    rng = random.Random(0)
    words = [f"word{n}" for n in range(300)]
    files = [note(str(n), " ".join(rng.sample(words, 20))) for n in range(2_000)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_size:
            suggestions_df = link_suggestions.suggest_links_for_orphans(
                create_df(spark, NOTE_FILES, files)
            )
    assert suggestions_df.count() == 3 * len(files)
    assert shuffle_size[0] < 8_000 * len(files)


def test_skips_posting_lists_of_frequent_words(monkeypatch):
    read_counts = []
    original_visits = link_shelves._visits

    def record_reads(*args):
        for visit in original_visits(*args):
            read_counts[-1] += visit[-1].sum()
            yield visit

    def make_row(n):
        idf_weights = {3 * (n // 2): 700, 3 * (n // 8) + 1: 550, 3 * (n % 3) + 2: 110}
        return {
            "path": str(n),
            "terms": [term_id << 12 | idf for term_id, idf in idf_weights.items()],
            "weight": sum(idf**2 for idf in idf_weights.values()),
            **{
                "scopes": [1, 2, 3],
                "linked_from": [1],
                "links": [0],
                "score": 0.0,
                "rank": n,
            },
        }

    monkeypatch.setattr(link_shelves, "_visits", record_reads)
    scope_features = dict.fromkeys(SCOPE_FEATURES, 0) | {
        "same_folder": 1,
        "same_directory": 1,
    }
    score_lookup = pa.Table.from_pylist(
        [scope_features | {"scores": [step / 100 for step in range(101)]}]
    )
    for size in (1_000, 4_000):
        read_counts.append(0)
        notes = pa.Table.from_pylist([make_row(n) for n in range(size)])
        query_tile = link_shelves.QueryTile(
            notes.drop("rank").append_column("rank", [[size] * size])
        )
        candidate_index = link_shelves.CandidateIndex(notes, score_lookup)
        (result,) = link_shelves.search_tiles(
            4, query_tile.packed(), [candidate_index.packed()]
        )
        assert result["rank"].to_pylist()[1::4] == [n ^ 1 for n in range(size)]
    assert 0 < read_counts[1] <= 5 * read_counts[0]
