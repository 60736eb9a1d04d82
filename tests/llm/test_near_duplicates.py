"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import (
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
)
from vaultloom.llm import lsh_forest, near_duplicates, queries, queries_sql
from vaultloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force_groups(rows, width, min_percent):
    shingle_sets = []
    for _, text in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(rows))]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= min_percent * (len(a) + len(b) - overlap):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    member_ids = ([rows[member][0] for member in group] for group in groups)
    min_ids = [
        min(ids, key=lambda doc_id: (doc_id is not None, doc_id)) for ids in member_ids
    ]
    return Counter(
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def assert_matches_brute_force(spark, rows, width, min_percent, **options):
    docs = create_documents_df(spark, rows, "vertex", "size", "kept")
    actual = near_duplicate_groups(docs, width, min_percent, **options).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(rows, width, min_percent)


def test_handles_edge_cases_transitive_chains_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(300)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 6)]
    # Jaccard similarity is 17/20 for the first pair (at the threshold) and 16/19 for the second.
    boundary = [
        " ".join(f"{w}{n}" for n in range(size))
        for w, size in zip("ppqq", (22, 19, 21, 18))
    ]
    short = ["Two words", "two\n WORDS", "two words more", "É", "é"]
    assert_matches_brute_force(
        spark, [*enumerate(chain[::-1] + boundary + short), *edge_case_rows()], 3, 85
    )


def test_no_matches_are_missed_in_dense_regions(spark):
    original = generate_text("original", 200)
    passage = generate_text("passage", 150)
    variants = [mutate_text(original, 2 + n % 3, n) for n in range(150)]
    with_passage = [f"{passage} {generate_text(n, 15 + n % 25)}" for n in range(120)]
    rows = list(enumerate(variants + with_passage + [generate_text("copy")] * 130))
    assert_matches_brute_force(spark, rows, 5, 80, block_shingles=6_000)


def generate_templated_rows(count, num_unique_words):
    template = " ".join(f"template{n}" for n in range(272))
    pages = (
        " ".join(f"page{n}word{k}" for k in range(num_unique_words(n)))
        for n in range(count)
    )
    return list(enumerate(f"{template} {page}" for page in pages))


@pytest.fixture
def compared(monkeypatch):
    """Count rows carrying full shingle sets: ``pairs`` to verify and replicas in ``tiles``."""
    row_counts = Counter()
    confirm = near_duplicates._confirm
    tiles = near_duplicates._tiles

    def record_count(name, df):
        row_counts[name] += df.count()
        return df

    monkeypatch.setattr(
        near_duplicates, "_tiles", lambda *args: record_count("tiles", tiles(*args))
    )
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda pairs, *args: confirm(record_count("pairs", pairs), *args),
    )
    return row_counts


def test_comparisons_scale_linearly_for_templated_pages(spark, compared):
    comparison_counts = []
    for count in (2_000, 8_000):
        compared.clear()
        result = near_duplicate_groups(
            create_documents_df(spark, generate_templated_rows(count, lambda n: 30)),
            3,
            85,
        )
        assert result.filter("kept").count() == count and not compared["tiles"]
        comparison_counts.append(compared.total())
    assert comparison_counts[1] <= 5 * comparison_counts[0]


def test_pages_matching_only_one_short_page_skip_tiling(spark, compared):
    # Two pages match if they have at most 47 non-template words combined.
    rows = generate_templated_rows(400, lambda n: 23 if n == 7 else 24 + n % 2)
    assert_matches_brute_force(spark, rows, 3, 85)
    assert not compared["tiles"]


def test_large_region_is_split_at_subtree_boundaries(spark):
    identical = [0] * 300
    siblings = [(1 + n // 2) << 48 | n % 2 for n in range(300)]
    deep_siblings = [(1 + n // 2) << 8 | n % 2 for n in range(300)]
    rows = [
        (vertex, 1, path, 900)
        for vertex, path in enumerate(identical + siblings + deep_siblings)
    ]
    members = spark.createDataFrame(
        rows, "vertex long, region long, path long, population long"
    )
    slices = dict(
        lsh_forest.assign_slices(members, 40).select("vertex", "slice").collect()
    )
    assert len(slices) == 900 and max(Counter(slices.values()).values()) < 80
    assert all(slices[vertex] == slices[vertex ^ 1] for vertex in range(300, 900))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [(3, text), (2, mutate_text(text, 1, 0)), (4, text), *edge_case_rows()]
    docs = create_documents_df(spark, rows, "first", "_place")
    expected = {row for row in docs.collect() if row.doc_id not in (3, 4)}
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        near_duplicate_groups(create_documents_df(spark, []), min_percent=0)


def test_sample_data_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    actual = queries.near_duplicates(spark, medium_data).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
