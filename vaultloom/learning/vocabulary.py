"""Vocabulary extraction and inverse document frequency (IDF) weighting for notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    concat_ws,
    log,
    octet_length,
)

from vaultloom.functions import markdown, paths
from vaultloom.functions.text import words
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import join_skewed

# Limits on the broadcast table: the maximum number of words and the maximum bytes per word.
_COMMON_WORDS = 1 << 17
_COMMON_WORD_BYTES = 64


def extract_content_words() -> Column:
    """Extract distinct words from a file's name and text, skipping links, which name other notes."""
    content = concat_ws(" ", paths.note_name("path"), markdown.strip_links("text"))
    return array_distinct(words(content))


def word_frequencies(notes: DataFrame, num_notes: int) -> DataFrame:
    """Compute the document frequency (``rows``) and IDF (``rarity``) of each ``word``.

    Each note's ``words`` must be distinct. The IDF is scaled to an integer so that sums do not
    depend on summation order.
    """
    counts = (
        unnest(notes, "words", "word").groupBy("word").agg(F.count("*").alias("rows"))
    )
    return counts.withColumn("rarity", ceil(100 * log((num_notes + 1) / col("rows"))))


def _is_common(frequencies: DataFrame) -> Column:
    # Safe to collect: n word occurrences yield fewer than sqrt(2 n) distinct frequencies.
    num_words, cutoff = 0, 1
    for doc_frequency, count in sorted(
        frequencies.groupBy("rows").count().collect(), reverse=True
    ):
        if (num_words := num_words + count) > _COMMON_WORDS:
            cutoff = doc_frequency
            break
    return (col("rows") > cutoff) & (octet_length("word") <= _COMMON_WORD_BYTES)


def word_occurrences(notes: DataFrame, frequencies: DataFrame, *keep: str) -> DataFrame:
    """Explode each note's ``words`` and inner-join them with the materialized ``frequencies``.

    The most frequent words account for most occurrences. They use a broadcast join, so only
    occurrences of the remaining words are shuffled.
    """
    occurrences = unnest(notes, "words", "word", *keep)
    is_common = _is_common(frequencies)
    common_words = broadcast(frequencies.filter(is_common))
    rare_occurrences = occurrences.join(common_words, "word", "left_anti")
    rare_matches = join_skewed(rare_occurrences, frequencies.filter(~is_common), "word")
    return occurrences.join(common_words, "word").unionByName(rare_matches)
