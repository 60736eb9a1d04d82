"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
Null and empty texts contain no letters, so the first stage drops them, but all stages accept them.
Extra columns pass through unchanged regardless of name, and empty input yields empty output. Every
stage loads each text in full, so a task needs memory for several dozen times the text's size.
"""

from pyspark.sql import DataFrame, SparkSession

from vaultloom.llm.language import drop_unidentified, train_languages
from vaultloom.llm.near_duplicates import drop_near_duplicates
from vaultloom.llm.packing import pack_documents
from vaultloom.llm.personal_data import mask_personal_data
from vaultloom.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    read_documents,
    tokenizer_file,
)
from vaultloom.llm.repeats import remove_repeats
from vaultloom.llm.running import frugal_workers, workspace
from vaultloom.sources.scratch import materialize


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop unidentified documents.

    Duplicate rows are kept or dropped together. Ties resolve to the more frequent language.
    """
    with frugal_workers(spark):
        return drop_unidentified(docs, train_languages(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles).

    The smallest id is kept, and duplicate rows collapse to one. Texts with no words aren't grouped.
    """
    with frugal_workers(spark):
        return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents with no other content.

    Every occurrence is removed, so all copies of a duplicate row of that length are dropped.
    """
    with frugal_workers(spark):
        return remove_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) with placeholders such as ``<EMAIL>``.

    All rows are kept, including duplicates. Overlapping matches share the first one's placeholder.
    """
    with frugal_workers(spark):
        return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their pieces packed into 2,048-token sequences.

    Duplicate rows are each packed, and a null or empty text yields only the end token. The result
    is materialized in the shared directory so it outlives the earlier stages' intermediate tables.
    """
    with frugal_workers(spark):
        return materialize(
            pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID)
        )


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with frugal_workers(spark), workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
