"""Fuzzy matching and model-based suggestions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from vaultloom.learning import classify, durations, link_suggestions, similarity, topics
from vaultloom.plans.index import indexed_names
from vaultloom.plans.sync import published_files
from vaultloom.queries import load_files, load_notes, start
from vaultloom.queries.activity import load_completion_times
from vaultloom.schemas import NOTE_FILES, TASK_DETAILS, WIKI_FILES

# Data from this period before the run is excluded from training so it can be used for evaluation.
HOLDOUT_PERIOD = timedelta(days=62)


def similar_task_titles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return pairs of near-duplicate top-level task titles."""
    run = start(spark, data_dir, **settings)
    return similarity.similar_task_titles(run.read(TASK_DETAILS))


def match_untracked_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Match manually created notes to similarly titled tasks before a sync creates duplicates."""
    run = start(spark, data_dir, **settings)
    return similarity.match_untracked_notes(load_notes(run), run.read(TASK_DETAILS))


def suggest_task_labels(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = classify.MIN_CONFIDENCE,
    **settings
) -> DataFrame:
    """Suggest a label for every task, training on the titles of older labelled tasks.

    A word counts toward a label only if at least ``min_confidence`` of its tasks have that label.
    """
    run = start(spark, data_dir, **settings)
    cutoff = run.as_of - HOLDOUT_PERIOD
    return classify.suggest_task_labels(
        run.read(TASK_DETAILS), cutoff, run.rules, min_confidence
    )


def suggest_note_folders(
    spark: SparkSession,
    data_dir: str,
    min_confidence: float = classify.MIN_CONFIDENCE,
    **settings
) -> DataFrame:
    """Suggest a top-level folder for every note, training on older filed notes.

    A word counts toward a folder only if at least ``min_confidence`` of its notes are filed there.
    """
    run = start(spark, data_dir, **settings)
    cutoff = run.as_of - HOLDOUT_PERIOD
    return classify.suggest_note_folders(
        load_files(run), cutoff, run.rules, min_confidence
    )


def predict_days_to_complete(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Predict the days to complete each non-recurring task, training on older completed tasks."""
    run = start(spark, data_dir, **settings)
    tasks = run.read(TASK_DETAILS)
    times = load_completion_times(run)
    return durations.predict_days_to_complete(
        tasks, times, run.as_of - HOLDOUT_PERIOD, run.rules
    )


def suggest_links_for_orphans(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Suggest the top three link targets for each orphan note."""
    run = start(spark, data_dir, **settings)
    return link_suggestions.suggest_links_for_orphans(
        run.read(NOTE_FILES), rules=run.rules, also_linked=indexed_names(run)
    )


def suggest_wiki_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Suggest the top three link targets for each orphan note in the hand-written vault."""
    run = start(spark, data_dir, **settings)
    return link_suggestions.suggest_links_for_orphans(
        run.read(WIKI_FILES), rules=run.rules
    )


def backtest_wiki_links(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Suggest links for hand-written notes with held-out links, and flag the correct ones."""
    run = start(spark, data_dir, **settings)
    return link_suggestions.backtest_link_suggestions(
        run.read(WIKI_FILES), rules=run.rules
    )


def note_topics(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Return each live or archived note's dominant topic, with that topic's keywords."""
    run = start(spark, data_dir, **settings)
    return topics.note_topics(published_files(run.state))
