"""Document scoring with a neural language model trained on the corpus itself.

A softmax over millions of words would be far too slow, so the model is class-factored. Each word
maps to an output class, or *unit*: the most frequent words get dedicated units, and the rest are
grouped by two-byte suffix. A log-bilinear model predicts the unit from the preceding words, and the
word's probability within its unit comes from add-one smoothed counts over the whole training
corpus. Each context word is represented by its unit embedding plus a hashed word slot embedding.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
)

from vaultloom.llm import ragged
from vaultloom.llm.log_bilinear import END_TOKEN, LogBilinear, Trainer
from vaultloom.llm.running import (
    BATCH_BYTES,
    Batches,
    append_batch_columns,
    map_batches,
    sanitized_text,
    workspace,
)
from vaultloom.llm.sparse_sums import BLOCKS_SCHEMA, SparseVectors
from vaultloom.llm.words import Words
from vaultloom.operators.keyed import join_skewed
from vaultloom.sources.scratch import materialize

_NUM_SUFFIXES = 1 << 16
_WORD_SLOTS = 1 << 14
# Target minimum number of optimizer steps per training shard.
_SHARD_STEPS = 400
_TOKEN_DTYPE = np.dtype(np.uint32)
_UNIT_BATCH_BYTES = _TOKEN_DTYPE.itemsize * BATCH_BYTES // 2


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        context: Number of preceding words in the context window.
        width: Embedding dimension.
        units: Number of output units: a power of two, up to 65,536. Scoring time scales linearly
            with it.
        own_words: Number of most frequent words that get a dedicated unit.
        shard_tokens: Approximate number of training tokens per task in each phase.
        rates: Learning rate for each phase. Every training document is used in one phase, in
            which shards train in parallel and their parameter updates are then averaged.
        max_broadcast_words: Maximum number of frequent words whose counts are broadcast, at 17
            bytes each. The remaining counts are joined. This does not affect the base score.
    """

    context: int = 4
    width: int = 16
    units: int = 256
    own_words: int = 95
    shard_tokens: int = 2_000_000
    rates: tuple[float, ...] = (0.02, 0.01, 0.003)
    max_broadcast_words: int = 1_000_000
    seed: int = 0

    def __post_init__(self):
        if (
            self.units.bit_count() != 1
            or not 2 <= self.own_words + 2 <= self.units <= _NUM_SUFFIXES
        ):
            raise ValueError(
                "units must be a power of two, from own_words + 2 to 65,536"
            )


@dataclass(frozen=True)
class _Lexicon:
    """The size-limited broadcast vocabulary, with totals for the full vocabulary."""

    words: np.ndarray
    counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    # Per unit, the sum of add-one smoothed word counts, plus 1 for a suffix class's unknown word.
    masses: np.ndarray
    tokens: int
    distinct: int


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, suffixes and bounds of each text's lower-cased words and end token."""
    words = Words(pc.ascii_lower(texts))
    penultimate_bytes = words.data[words.ends - 2] * (words.ends - words.starts > 1)
    suffixes = penultimate_bytes.astype(np.int32) << 8 | words.data[words.ends - 1]
    return (
        np.insert(words.hashes().view(np.int64), words.bounds[1:], END_TOKEN),
        np.insert(suffixes, words.bounds[1:], END_TOKEN),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, suffixes, _ = _tokenize(batch["text"])
    codes, words = pd.factorize(hashes)
    word_suffixes = np.empty(len(words), np.int32)
    word_suffixes[codes] = suffixes
    return pa.record_batch(
        {"word": words, "ending": word_suffixes, "count": np.bincount(codes)}
    )


def _most_frequent_words(vocab_df: DataFrame, max_words: int) -> pa.Table:
    """Collect the end token and up to ``max_words`` words, using a power-of-two count threshold."""
    bit_length = length(F.bin("count"))
    histogram = sorted(vocab_df.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = np.cumsum([size for _, size in histogram])
    top_buckets = [
        bits
        for (bits, _), total in zip(histogram, running_totals)
        if total <= max_words
    ]
    common_df = vocab_df.where(
        bit_length.isin(top_buckets) | (col("word") == END_TOKEN)
    )
    return common_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _build_lexicon(vocab_df: DataFrame, training: TrainingConfig) -> _Lexicon:
    common_words = _most_frequent_words(vocab_df, training.max_broadcast_words)
    words, suffixes, counts = (column.to_numpy() for column in common_words.columns)

    totals = vocab_df.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    all_suffixes, token_counts, distinct_counts = (
        column.to_numpy() for column in totals.columns
    )
    suffix_masses = np.bincount(
        all_suffixes, token_counts + distinct_counts, _NUM_SUFFIXES
    ).astype(float)

    # The end token and top words get the first units. Unassigned suffixes share the next one.
    fallback_unit = training.own_words + 1
    dedicated_idx = np.argsort(words != END_TOKEN, kind="stable")[:fallback_unit]
    np.subtract.at(suffix_masses, suffixes[dedicated_idx], counts[dedicated_idx] + 1)
    classes = np.arange(fallback_unit + 1, training.units)
    suffix_units = np.full(_NUM_SUFFIXES, fallback_unit, np.uint16)
    suffix_units[np.argsort(-suffix_masses, kind="stable")[: len(classes)]] = classes
    word_units = suffix_units[suffixes]
    word_units[dedicated_idx] = np.arange(len(dedicated_idx))

    masses = np.bincount(suffix_units, suffix_masses, training.units) + 1
    masses[: len(dedicated_idx)] += counts[dedicated_idx]
    corpus_totals = int(token_counts.sum()), int(distinct_counts.sum())
    return _Lexicon(words, counts, word_units, suffix_units, masses, *corpus_totals)


def _encode(lexicon: _Lexicon, batches: Batches) -> Batches:
    vocab_index = pd.Index(lexicon.words)
    log_counts = np.append(np.log10(lexicon.counts + 1), 0)
    word_units = lexicon.word_units
    for batch in batches:
        hashes, suffixes, bounds = _tokenize(batch["text"])
        word_ids = vocab_index.get_indexer(hashes)
        units = lexicon.ending_units[suffixes]
        is_common = word_ids >= 0
        units[is_common] = word_units[word_ids[is_common]]
        tokens = (hashes % _WORD_SLOTS * len(lexicon.masses) + units).astype(
            _TOKEN_DTYPE
        )
        rare_idx = np.flatnonzero(~is_common)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "units": ragged.to_binary(tokens, bounds),
                "n_common": ragged.sums(is_common, bounds),
                "common_logs": ragged.sums(log_counts[word_ids], bounds, np.float64),
                "rare": ragged.to_lists(
                    hashes[rare_idx], np.searchsorted(rare_idx, bounds)
                ),
            }
        )


def _decode(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary-encoded texts into tokens and bounds."""
    data, bounds = ragged.from_binary(units)
    return data.view(_TOKEN_DTYPE), bounds // _TOKEN_DTYPE.itemsize


def _changes(model: LogBilinear) -> SparseVectors:
    """Return the shard update layout: token-weighted parameter deltas, then the token count."""
    return SparseVectors(len(model.parameters) + 1, model.width)


def _train_shard(
    model: LogBilinear, rate: float, step_size: int, seed: int, batches: Batches
) -> Batches:
    trainer, n_tokens = None, 0
    for batch in batches:
        trainer = trainer or Trainer(
            model, rate, [seed, abs(batch["ticket"][0].as_py())]
        )
        tokens, bounds = _decode(batch["units"])
        trainer.learn(model.grams(tokens, bounds), step_size)
        n_tokens += len(tokens)
    if trainer:
        delta = trainer.model.parameters - model.parameters
        yield _changes(model).pack(np.append(delta, 1) * n_tokens)


def _train(
    encoded: DataFrame, lexicon: _Lexicon, training: TrainingConfig
) -> LogBilinear:
    unigram = lexicon.masses / lexicon.masses.sum()
    model = LogBilinear.initial(
        unigram, training.context, training.width, training.seed, _WORD_SLOTS
    )
    n_phases = len(training.rates)
    n_shards = 1 + lexicon.tokens // (n_phases * training.shard_tokens)
    step_size = max(64, lexicon.tokens // (n_phases * n_shards * _SHARD_STEPS))
    train_df = encoded.where("NOT held_out").selectExpr(
        "units", "xxhash64(doc_id, units) AS ticket"
    )
    for phase, rate in enumerate(training.rates):
        phase_df = train_df.where(pmod("ticket", lit(n_phases)) == phase)
        updates_df = map_batches(
            phase_df.repartition(n_shards, "ticket").sortWithinPartitions("ticket"),
            partial(_train_shard, model, rate, step_size, training.seed),
            BLOCKS_SCHEMA,
            _UNIT_BATCH_BYTES,
        )
        total = _changes(model).total(updates_df)
        if n_tokens := total[-1]:
            model = replace(
                model, parameters=np.float32(model.parameters + total[:-1] / n_tokens)
            )
    return model


def _score_units(
    model: LogBilinear, masses: np.ndarray, batch: pa.RecordBatch
) -> pa.RecordBatch:
    tokens, bounds = _decode(batch["units"])
    ngrams = model.grams(tokens, bounds)
    log_scores = model.log_probabilities(ngrams) - np.log(masses)[ngrams[:, -1]]
    return pa.record_batch(
        {
            "n_tokens": np.diff(bounds),
            "unit_logs": ragged.sums(log_scores, bounds, np.float64) / math.log(10),
        }
    )


def score_documents(
    docs: DataFrame, held_out: Column, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    A text's tokens are its ASCII-lower-cased words plus an end token. Each input row produces
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, and two log10 probabilities: ``base_score`` from add-one smoothed unigram
    counts and ``score`` from the model, along with the model's ``perplexity``. Results are
    independent of input order and partitioning, up to rounding.

    A null text is treated as empty, so it has only the end token. A null ``held_out`` is treated as
    false. Duplicate rows are all used in training and get identical scores. With no training data,
    the distribution over units is uniform. Each text is scored whole and needs about a dozen times
    its size in task memory. Empty input returns no rows, and other columns are ignored.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts_df = docs.select(col("doc_id").cast("long"), is_held_out, sanitized_text())
    with workspace(docs.sparkSession) as materialize_temp:
        word_counts_df = map_batches(
            texts_df.where("NOT held_out").select("text"),
            partial(map, _count_words),
            "word long, ending int, count long",
            2 * BATCH_BYTES,
        )
        agg_exprs = F.min("ending").alias("ending"), F.sum("count").alias("count")
        vocab_df = materialize_temp(word_counts_df.groupBy("word").agg(*agg_exprs))
        lexicon = _build_lexicon(vocab_df, training)
        encoded = map_batches(
            texts_df,
            partial(_encode, lexicon),
            "doc_id long, held_out boolean, units binary, n_common long, common_logs double, "
            "rare array<long>",
        )
        encoded = materialize_temp(
            encoded.withColumn("row", monotonically_increasing_id())
        )
        model = _train(encoded, lexicon, training)

        rare_stats_df = (
            join_skewed(
                encoded.select("row", explode("rare").alias("word")), vocab_df, "word"
            )
            .groupBy("row")
            .agg(count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS rare_logs"))
        )
        scored_df = append_batch_columns(
            encoded.drop("rare"),
            [col("units")],
            partial(map, partial(_score_units, model, lexicon.masses)),
            "n_tokens long, unit_logs double",
            _UNIT_BATCH_BYTES,
        )
        log_count_sum = col("common_logs") + coalesce("rare_logs", lit(0))
        score = log_count_sum + col("unit_logs")
        log_denominator = math.log10(lexicon.tokens + lexicon.distinct + 1)
        return materialize(
            scored_df.drop("units")
            .join(rare_stats_df, "row", "left")
            .select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_common") + coalesce("n_rare", lit(0))).alias("n_known"),
                lit(lexicon.tokens).cast("long").alias("train_tokens"),
                (log_count_sum - col("n_tokens") * log_denominator).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
            )
        )
