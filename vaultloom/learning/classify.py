"""Text classification for suggesting task labels and note folders.

The model is a naive Bayes classifier that keeps only the word-class pairs that occur significantly
more often than chance. It is stored as a table, fitted by aggregation and applied with a join, so
neither the vocabulary nor the set of classes has to fit on one machine.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    log,
    sqrt,
    when,
)

from vaultloom.functions import paths
from vaultloom.functions.text import words
from vaultloom.functions.times import parse_time, timestamp_ntz_literal
from vaultloom.functions.titles import first_usable_label
from vaultloom.operators.corpus import filter_notes
from vaultloom.operators.frames import unnest
from vaultloom.operators.keyed import (
    join_skewed,
    keep_first_per_key,
    repartition_if_small,
)
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

MIN_CONFIDENCE = 0.05

_SMOOTHING = 0.1


def _fixed_point_log(ratio: Column) -> Column:
    """Return the logarithm as a fixed-point integer, so that sums are order-independent."""
    return (log(ratio) * 1e6).cast("long")


def _compute_word_class_scores(
    train_df: DataFrame,
    classes: DataFrame,
    n_rows: int,
    max_class_rows: int,
    min_confidence: float,
) -> DataFrame:
    """Compute the log lift (``points``) and prior penalty (``handicap``) of word-class pairs.

    Only pairs with a significant positive association are kept.
    """
    pair_counts = (
        unnest(train_df, "words", "word", "known")
        .groupBy("word", "known")
        .agg(count("*").alias("seen"))
    )
    word_counts = pair_counts.groupBy("word").agg(F.sum("seen").alias("word_rows"))
    expected = expr("double(word_rows) * class_rows") / n_rows
    observed = col("seen")
    return (
        join_skewed(join_skewed(pair_counts, word_counts, "word"), classes, "known")
        .filter(observed - expected > sqrt(observed))
        .filter(observed >= col("word_rows") * min_confidence)
        .select(
            "word",
            col("known").alias("suggested"),
            _fixed_point_log((observed + _SMOOTHING) / (expected + _SMOOTHING)).alias(
                "points"
            ),
            _fixed_point_log(max_class_rows / col("class_rows")).alias("handicap"),
        )
    )


def classify(
    df: DataFrame, key: str, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Fit on the ``trained`` rows to predict ``known`` from ``words``, then classify every row.

    Returns ``key``, ``known``, ``trained`` and ``suggested``. Rows with no positive class score
    fall back to the majority class. Without training rows, the suggestion is null.

    A word contributes only to classes with at least a ``min_confidence`` share of its rows. The
    default prunes the model to at most twenty classes per word, which bounds the fan-out of the
    scoring join; 0 disables this pruning.
    """
    df = materialize(df.withColumn("words", array_distinct("words")))
    train_df = df.filter("trained")
    base_df = df.select(key, "known", "trained")
    classes = train_df.groupBy("known").agg(count("*").alias("class_rows"))
    n_rows, max_class_rows, majority_class = classes.selectExpr(
        "sum(class_rows)", "max(class_rows)", "min_by(known, (-class_rows, known))"
    ).first()
    if not n_rows:
        return base_df.withColumn("suggested", lit(None).cast("string"))
    model = materialize(
        _compute_word_class_scores(
            train_df, classes, n_rows, max_class_rows, min_confidence
        )
    )
    scores = (
        join_skewed(unnest(df, "words", "word", key), model, "word")
        .groupBy(key, "suggested")
        .agg(expr("sum(points) - max(handicap) AS score"))
        .filter("score > 0")
    )
    predictions = keep_first_per_key(scores, [key], [desc("score"), "suggested"]).drop(
        "score"
    )
    return base_df.join(predictions, key, "left").fillna({"suggested": majority_class})


def _with_training_flag(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Flag training rows: those with a ``known`` class that were ``created`` before the cutoff."""
    is_training = isnotnull("known") & (col("created") < timestamp_ntz_literal(cutoff))
    return df.withColumn("trained", coalesce(is_training, lit(False))).drop("created")


def suggest_task_labels(
    tasks: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest a label per task, training on titles of labelled tasks created before the cutoff."""
    examples = tasks.select(
        "id",
        first_usable_label("labels", rules).alias("known"),
        parse_time("created_at", rules.utc_offset_minutes).alias("created"),
        words("content").alias("words"),
    )
    predictions = classify(_with_training_flag(examples, cutoff), "id", min_confidence)
    return predictions.toDF("id", "known_label", "trained", "suggested_label")


def suggest_note_folders(
    files: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest a top-level folder per note, training on filed notes created before the cutoff.

    Notes in the vault root or in the default label's folder are treated as unfiled.
    """
    folder = paths.top_folder("path", rules.vault_root)
    examples = repartition_if_small(filter_notes(files)).select(
        "path",
        when(~folder.isin("", rules.default_label), folder).alias("known"),
        col("ctime").alias("created"),
        words(concat_ws(" ", paths.note_name("path"), "text")).alias("words"),
    )
    predictions = classify(
        _with_training_flag(examples, cutoff), "path", min_confidence
    )
    return predictions.toDF("path", "known_folder", "trained", "suggested_folder")
