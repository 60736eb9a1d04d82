"""Table-level queries for each operator, taking a Spark session and a data directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, etc.) and
``embeddings.parquet`` (``vec_id``, ``embedding``). Tokenizer files are resolved against
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. They are read on
the driver, so executors do not need a copy.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from vaultloom.llm.divergence import audit_sources
from vaultloom.llm.language import identify_languages, train_languages
from vaultloom.llm.language_model import score_documents
from vaultloom.llm.near_duplicates import near_duplicate_groups
from vaultloom.llm.neighbour_recall import index_and_search
from vaultloom.llm.packing import pack_documents
from vaultloom.llm.personal_data import find_personal_data
from vaultloom.llm.piece_sampling import PieceModel, sample_pieces
from vaultloom.llm.quality import clean_lines
from vaultloom.llm.repeats import find_repeats
from vaultloom.llm.sharding import with_target_shard, write_shards
from vaultloom.llm.token_counts import count_tokens, prose_sections
from vaultloom.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the third of ``num_folds`` folds. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and labelled spans, training on three of four folds."""
    docs = read_documents(spark, data_dir)
    model = train_languages(docs.filter(~_is_held_out(4)))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score", "spans")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    chunks = pack_documents(
        read_documents(spark, data_dir), tokenizer_path, PACKING_END_ID
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity over three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), width=3, min_percent=85
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on six of seven folds."""
    return score_documents(read_documents(spark, data_dir), _is_held_out(7))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return per-document counts and a digest of the remainder."""
    return find_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts by kind, a digest of the base spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(F.filter("spans", lambda s: s.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def section_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the first sentence, body and last line of each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counts = count_tokens(
        docs, prose_sections(), tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    )
    sections = counts.selectExpr(
        "doc_id", "n_tokens AS doc_tokens", "inline(section_tokens)"
    )
    return sections.withColumnRenamed("name", "section")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each ``vec_id`` divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return index_and_search(embeddings, embeddings.filter("vec_id % 100 = 0"))


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a subword segmentation of each document and report whether it decodes losslessly."""
    model = PieceModel.load(tokenizer_file(PIECE_TOKENIZER, tokenizer_dir))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_pieces = array_size("ids").cast("long").alias("n_pieces")
    return sample_pieces(docs, model, verify=True).select(
        "doc_id", n_pieces, "ids", "lossless"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and failed line count per rule."""
    return clean_lines(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    num_shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Write document shards to ``output_dir`` or a new scratch path, and return a row manifest.

    ``size`` is the UTF-8 length of the text plus eight bytes for the id. ``law`` is the sharding
    strategy, and ``grown_shard`` is the row's target shard if one more shard is added.
    """
    sharded = write_shards(
        read_documents(spark, data_dir),
        output_dir or new_scratch_path(spark),
        num_shards,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
    )
    return with_target_shard(manifest, num_shards + 1)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise source divergence per language, and each source's overrepresented terms."""
    return audit_sources(read_documents(spark, data_dir))
