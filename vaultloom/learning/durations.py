"""Predict the time from creation to completion for non-recurring tasks."""

import json
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    datediff,
    expm1,
    expr,
    from_json,
    greatest,
    isnotnull,
    lit,
    log1p,
    pmod,
    struct,
    transform,
    weekday,
    when,
)

from vaultloom.functions.text import words
from vaultloom.functions.times import days_between, parse_date, timestamp_ntz_literal
from vaultloom.operators.ingest import flatten_tasks
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.sources.scratch import materialize

# The target and fixed features have dedicated slots. Labels and words hash into separate ranges.
_DURATION, _INTERCEPT, _DAYS_ALLOWED, _IS_SUBTASK, _HAS_DUE, _HAS_DUE_TIME, _MONDAY = (
    range(7)
)
_LABEL_SLOTS = range(_MONDAY + 7, 512)
_WORD_SLOTS = range(512, 4096)

# Values are fixed-point integers (thousandths), so that sums are order-independent.
_SCALE = 1_000

# L2 penalty, equivalent to this many pseudo-observations in which a feature has no effect.
_RIDGE_PENALTY = 10


def _make_feature(slot: int | Column, value: int | Column = 1) -> Column:
    scaled = F.round(lit(value) * _SCALE).cast("long")
    return struct(lit(slot).alias("slot"), scaled.alias("value"))


def _hash_features(tokens: Column, slots: range) -> Column:
    hashed = transform(
        tokens, lambda token: slots.start + pmod(F.hash(token), len(slots))
    )
    return transform(array_distinct(hashed), lambda slot: _make_feature(slot))


def _build_examples(
    tasks: DataFrame, completions: DataFrame, cutoff: datetime, rules: Rules
) -> DataFrame:
    """Build features (``terms``), the duration and a training flag for each non-recurring task.

    Tasks without a creation time are excluded.
    """
    first_completions = completions.groupBy(col("task_id").alias("id")).agg(
        F.min("completed_at").alias("done")
    )
    created = col("created_at")
    duration_days = days_between(created, col("done"))
    days_until_due = datediff(parse_date("due_date"), created.cast("date"))
    base_features = array(
        _make_feature(_INTERCEPT),
        _make_feature(_DAYS_ALLOWED, log1p(greatest(days_until_due, lit(0)))),
        when(isnotnull("parent_id"), _make_feature(_IS_SUBTASK)),
        when(isnotnull(days_until_due), _make_feature(_HAS_DUE)),
        when(isnotnull("due_datetime"), _make_feature(_HAS_DUE_TIME)),
        _make_feature(_MONDAY + weekday(created.cast("date"))),
    )
    labels = _hash_features(array_compact(coalesce("labels", array())), _LABEL_SLOTS)
    features = concat(
        array_compact(base_features),
        labels,
        _hash_features(words("content"), _WORD_SLOTS),
    )
    return (
        flatten_tasks(tasks, rules)
        .filter("due_is_recurring IS NOT TRUE AND created_at IS NOT NULL")
        .join(first_completions, "id", "left")
        .withColumn("actual_days", when(duration_days >= 0, duration_days))
        .select(
            "id",
            "actual_days",
            (
                isnotnull("actual_days") & (created < timestamp_ntz_literal(cutoff))
            ).alias("trained"),
            features.alias("terms"),
        )
    )


def _fit_ridge(examples: DataFrame) -> np.ndarray | None:
    """Solve the normal equations for each slot's weight, or return ``None`` without examples."""
    terms = array_append("terms", _make_feature(_DURATION, log1p("actual_days"))).alias(
        "terms"
    )
    gram_entries = (
        examples.select(terms)
        .selectExpr("explode(terms) AS a", "terms")
        .selectExpr("a", "explode(terms) AS b")
        .filter("a.slot <= b.slot")
        .groupBy(col("a.slot").alias("row"), col("b.slot").alias("column"))
        .agg(expr("double(sum(CAST(a.value * b.value AS decimal(18))))"))
        .toArrow()
    )
    if not len(gram_entries):
        return None
    rows, columns, totals = (column.to_numpy() for column in gram_entries.columns)
    slots, (rows, columns) = np.unique([rows, columns], return_inverse=True)
    gram_matrix = np.zeros((len(slots), len(slots)))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = totals / _SCALE**2
    gram_matrix[np.diag_indices(len(slots))] += _RIDGE_PENALTY * (slots != _INTERCEPT)
    weights = np.zeros(_WORD_SLOTS.stop)
    weights[slots[1:]] = np.linalg.solve(
        gram_matrix[1:, 1:], gram_matrix[1:, _DURATION]
    )
    return weights


def predict_days_to_complete(
    tasks: DataFrame,
    completions: DataFrame,
    cutoff: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each non-recurring task's ``predicted_days`` and, if completed, its ``actual_days``.

    The model is a ridge regression of log duration on the task's words, labels and due date. It is
    fitted in a single pass over the completed tasks created before the cutoff.
    """
    examples = materialize(_build_examples(tasks, completions, cutoff, rules))
    predicted_days = lit(None).cast("double")
    if (coefficients := _fit_ridge(examples.filter("trained"))) is not None:
        weights = from_json(
            lit(json.dumps(coefficients.round(6).tolist())), "array<double>"
        )
        score = aggregate(
            "terms", lit(0.0), lambda acc, t: acc + weights[t.slot] * t.value
        )
        predicted_days = F.round(expm1(greatest(score / _SCALE, lit(0.0))), 4)
    return examples.select(
        "id", "actual_days", "trained", predicted_days.alias("predicted_days")
    )
