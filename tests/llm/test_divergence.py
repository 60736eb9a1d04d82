"""Test the source audit against brute force and SQL, along with its underlying prefix counts."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import assert_rows, settings, collect_tuples
from vaultloom.llm import divergence, iceberg, queries, queries_sql
from vaultloom.llm.running import workspace

TERM_PATTERN = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def extract_terms(text) -> list[bytes]:
    return TERM_PATTERN.findall((text or "").encode().lower())


def reference_audit(rows, min_documents, top_terms):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        doc_freqs[lang or ""].update(set(extract_terms(text)))
        term_counts[lang or ""][source or ""].update(extract_terms(text))

    def compute_shares(counts, vocab):
        total = sum(counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        overall = compute_shares(sum(sources.values(), Counter()), vocab)
        shares = {
            source: compute_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, p in shares.items():
            distances = {
                name: sum(abs(p[t] - q[t]) for t in vocab) for name, q in shares.items()
            }
            pairs = [
                (-dist, name.encode())
                for name, dist in distances.items()
                if name != source
            ]
            used = filter(sources[source].get, vocab)
            terms = [
                (overall[term] - p[term], term)
                for term in used
                if p[term] > overall[term]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                for rank, (value, item) in enumerate(items, 1):
                    yield lang, source, part, item.decode(), -value, rank


def table(spark, rows):
    df = spark.createDataFrame(rows, "lang string, source string, text string")
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("term", "n", "a.b"))
    )


def edge_case_source_rows():
    sources = ["web", "Web", "böoks", "😀", "￿", "", None, "news", "wiki"]
    rows = [
        (lang, sources[n % 9], generate_text(n, lang=lang or "aa").title())
        for n in range(90)
        for lang in ("aa", "cc", None)[: 1 + n % 4]
    ]
    rows += [
        ("aa", f"odd{n % 3}", text) for n in range(3) for _, text in edge_case_rows()
    ]
    return [
        *rows,
        ("aa", "silent", None),
        ("rare", "one", "Once"),
        ("rare", "two", "12"),
    ]


@pytest.mark.parametrize("terms_per_block, sources_per_band", [(2_048, 128), (700, 2)])
def test_edge_cases_match_brute_force_regardless_of_tile_size(
    spark, monkeypatch, terms_per_block, sources_per_band
):
    monkeypatch.setattr(divergence, "_TERMS_PER_BLOCK", terms_per_block)
    monkeypatch.setattr(divergence, "_SOURCES_PER_BAND", sources_per_band)
    rows = [*edge_case_source_rows(), *[("alone", "only", "one source")] * 3]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = divergence.audit_sources(
            table(spark, rows), min_documents=3, top_terms=7
        )
    assert_rows(result, reference_audit(rows, 3, 7))


def test_each_level_counts_distinct_documents_and_prunes_infrequent_prefixes(
    spark, monkeypatch
):
    texts = [
        *(generate_text(n, lang="bb") for n in range(80)),
        "only onlyone onlytwo onlythree onlyfour",
    ]
    level_terms = []
    count_level = iceberg.frequent_prefixes

    def count_level_spy(candidates, level, threshold):
        level_terms.append(
            {term for (term,) in collect_tuples(candidates.select("term"))}
        )
        width = iceberg.prefix_width(level)
        min_len = level and iceberg.prefix_width(level - 1)
        per_text = (
            {t[:width] for t in extract_terms(text) if len(t) >= min_len}
            for text in texts
        )
        expected = Counter(prefix for prefixes in per_text for prefix in prefixes)
        prefix_counts = count_level(candidates, level, threshold)
        assert_rows(
            prefix_counts,
            [("bb", prefix, n) for prefix, n in expected.items() if n >= 3],
        )
        return prefix_counts

    monkeypatch.setattr(iceberg, "frequent_prefixes", count_level_spy)
    docs = table(spark, [("bb", "web", text) for text in texts]).select(
        "lang", "source", "text"
    )
    with workspace(spark) as checkpoint:
        iceberg.frequent_terms(
            checkpoint(iceberg.compute_partial_term_counts(docs)), 3, checkpoint
        )
    assert len(level_terms) >= 3 and b"onlyone" in level_terms[0] - level_terms[1]


def test_smoothed_share_is_exact_when_long_would_overflow(spark):
    n, total = 7 * 10**13 + 1, 9 * 10**13 + 7
    share = (
        spark.range(1)
        .select(divergence._smoothed_share(str(n), str(total), 5))
        .first()[0]
    )
    assert share == 1 + 10**9 * (n + 5) // total


def test_empty_input_returns_no_rows(spark):
    assert divergence.audit_sources(table(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'")
        expected = conn.sql(queries_sql.SOURCE_DIVERGENCE).to_arrow_table()
    result = queries.source_divergence(spark, medium_data)
    assert result.columns == expected.column_names
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_rows(result, collect_tuples(expected))
