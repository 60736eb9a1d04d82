"""Tests for the document-to-sequence pipeline, using a corpus with one case per stage."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from vaultloom.llm import queries
from vaultloom.llm.running import BATCH_BYTES, frugal_workers

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = generate_text("original", 300)
    passage = generate_text("passage")
    texts = {
        1: original,
        2: original,
        3: original + " katana.",
        4: f"{generate_text(4)} ({passage})",
        5: f"{generate_text(5)} [{passage}]",
        # Synthetic email address.
        6: f"{generate_text(6)} kim@example.com",
        7: "12 34 56",
        8: None,
        9: generate_text(9, lang="bb"),
    }
    rows = [
        (n, text, {8: None, 9: "bb"}.get(n, "aa"), None, None)
        for n, text in texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    token_ids_by_doc = {}
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4")
        )
    edited_texts = {
        4: f"{generate_text(4)} ()",
        5: f"{generate_text(5)} []",
        6: f"{generate_text(6)} <EMAIL>",
    }
    expected_texts = {1: original, 9: texts[9], **edited_texts}
    tokenizer = Tokenizer.from_file(
        str(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    )
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected_texts.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_each_stage_handles_edge_cases_and_empty_input(spark, name, stage, rows):
    docs_df = create_documents_df(
        spark, rows, "score", "spans", "new_text", "removed", "stream"
    ).selectExpr(
        "*", "if(doc_id % 2 = 1, 'aa', NULL) AS lang", "CAST(NULL AS long) AS n_chars"
    )
    result_df = stage(spark, docs_df, "")
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert (1007 in {row.doc_id for row in result_df.collect()}) == bool(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_duplicate_rows_as_documented(spark, name, stage):
    duplicate_row, unique_row = (
        (n, generate_text(n), "aa", "web", len(generate_text(n))) for n in (1, 2)
    )
    result_df = stage(
        spark,
        spark.createDataFrame([duplicate_row] * 3 + [unique_row], DOCUMENT_SCHEMA),
        "",
    )
    if name == "packing":
        packed_totals = (
            result_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
        )
        assert {
            doc_id: total / doc_tokens for doc_id, doc_tokens, total in packed_totals
        } == {1: 3, 2: 1}
    else:
        expected_copies = {"near_dedup": 1, "substring_dedup": 0}.get(name, 3)
        assert sorted(result_df.collect()) == [duplicate_row] * expected_copies + [
            unique_row
        ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_processes_long_text_without_truncation(spark, name, stage):
    # Synthetic email address.
    text = f"{generate_text('very long', 150_000)} kim@example.com"
    result_df = stage(
        spark,
        spark.createDataFrame([(1, text, "aa", "web", len(text))], DOCUMENT_SCHEMA),
        "",
    )
    if name == "packing":
        tokenizer = Tokenizer.from_file(
            str(queries.tokenizer_file(queries.PACKING_TOKENIZER))
        )
        ids = b"".join(segment.ids for segment in result_df.orderBy("start").collect())
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text).ids, 1]
    else:
        expected_text = (
            text.replace("kim@example.com", "<EMAIL>")
            if name == "personal_data"
            else text
        )
        assert result_df.select("text", "n_chars").collect() == [
            (expected_text, len(expected_text))
        ]


def test_worker_batch_size_limit_applies_only_inside_context(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
            "repeat(string(id), 2000) AS text"
        )
        return max(
            row.size
            for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
        )

    with frugal_workers(spark):
        assert get_max_batch_bytes() < 1.1 * BATCH_BYTES
    assert get_max_batch_bytes() > 5 * BATCH_BYTES
