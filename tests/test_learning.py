"""Test similarity matching against brute force and model predictions against held-out rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import fmean, median

import pytest

from tests.support import (
    LONG_AGO,
    NOW,
    assert_matches_sql,
    assert_rows,
    collect_by_key,
    create_df,
    create_mined_notes_df,
    note,
    settings,
    sql,
    task,
    collect_tuples,
)
from vaultloom.learning import classify, durations, link_suggestions, similarity, topics
from vaultloom.queries import links_sql, suggestions, suggestions_sql
from vaultloom.schemas import NOTE_FILES, TASK_DETAILS


def grams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard(a, b):
    overlap = len(a & b)
    return overlap and overlap / (len(a) + len(b) - overlap)


def exact_similar_pairs(texts):
    trigrams = {text: grams(text) for text in texts}
    pairs = combinations(sorted(trigrams.items()), 2)
    return {
        (a, b): score for (a, x), (b, y) in pairs if (score := jaccard(x, y)) >= 0.7
    }


def assert_high_recall(result_df, expected):
    rows = collect_tuples(result_df)
    actual = {(a, b): score for a, b, score in rows}
    assert len(actual) == len(rows) >= 0.95 * len(expected) > 0
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})


def top_folder(path):
    return "".join(path.rpartition("/")[0].split("/")[2:3])


def test_similar_titles(spark, medium_data):
    contents = sql(
        medium_data, "SELECT content FROM task_details WHERE parent_id IS NULL"
    )
    expected = exact_similar_pairs(
        {content.lower() for (content,) in collect_tuples(contents)}
    )
    assert_high_recall(suggestions.similar_task_titles(spark, medium_data), expected)


def test_splitting_large_buckets_preserves_all_pairs(spark):
    rng = random.Random(0)
    texts = {f"weekly review {rng.getrandbits(32):08x}" for _ in range(400)}
    texts |= {text + "s" for text in sorted(texts)[:50]}
    texts |= {f"a long title that all of these share {i}" for i in range(60)}
    texts_df = spark.createDataFrame(
        [(text, True, True) for text in texts], ["text", "is_left", "is_right"]
    )
    split_df = similarity.similar_texts(texts_df, crowded_bucket=4)
    assert_high_recall(split_df, exact_similar_pairs(texts))
    assert set(collect_tuples(split_df)) == set(
        collect_tuples(similarity.similar_texts(texts_df, crowded_bucket=10**6))
    )


@pytest.mark.parametrize("hashes_per_band", similarity.BAND_LENGTHS)
def test_every_band_length_finds_pairs_near_threshold(spark, hashes_per_band):
    rng = random.Random(1)
    prefixes = [f"{rng.getrandbits(108):027x}" for _ in range(300)]
    texts = {f"{prefix}{rng.getrandbits(20):05x}" for prefix in prefixes * 2}
    texts_df = spark.createDataFrame(
        [(text, True, True) for text in texts], ["text", "is_left", "is_right"]
    )
    pairs_df = similarity.similar_texts(texts_df, hashes_per_band=hashes_per_band)
    assert_high_recall(pairs_df, exact_similar_pairs(texts))


def test_untracked_notes_match_unclaimed_top_level_tasks(spark):
    names = [
        "Plan the trip",
        "old/plan the trip",
        "Plan the trips",
        "🌱 Émigré stories",
        "ab",
    ]
    titles = [
        "PLAN THE TRIP",
        "plan the trip",
        "🌱 émigré storie",
        "ab",
        "something else",
    ]
    files = [*map(note, names), note("other/Plan the trip", "taskid: claimed")]
    tasks = [task(str(i), title) for i, title in enumerate(titles)]
    tasks += [
        task("claimed", "plan the trip"),
        task("sub", "plan the trip", parent_id="0"),
    ]
    scores = {
        (f"/vault/{name}.md", str(i)): jaccard(
            grams(name.rpartition("/")[2].lower()), grams(title.lower())
        )
        for name, (i, title) in product(names, enumerate(titles))
    }
    matches_df = similarity.match_untracked_notes(
        create_mined_notes_df(spark, files), create_df(spark, TASK_DETAILS, tasks)
    )
    assert_high_recall(
        matches_df, {pair: score for pair, score in scores.items() if score >= 0.7}
    )


def test_untracked_matches_on_sample_tables(spark, medium_data):
    exact_matches = collect_tuples(
        sql(medium_data, suggestions_sql.ALL_UNTRACKED_MATCHES)
    )
    expected = {(path, task_id): score for path, task_id, score in exact_matches}
    assert_high_recall(suggestions.match_untracked_notes(spark, medium_data), expected)


GROUND_TRUTH_SQL = {
    suggestions.suggest_task_labels: suggestions_sql.KNOWN_LABELS,
    suggestions.suggest_note_folders: suggestions_sql.KNOWN_FOLDERS,
    suggestions.predict_days_to_complete: suggestions_sql.ACTUAL_DURATIONS,
}


@pytest.mark.parametrize("query", GROUND_TRUTH_SQL)
def test_every_messy_row_has_ground_truth_and_prediction(spark, messy_data, query):
    result_df = query(spark, messy_data)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(
        result_df.dropna(subset=prediction_col).drop(prediction_col),
        messy_data,
        GROUND_TRUTH_SQL[query],
    )


@pytest.mark.parametrize(
    "query, margin",
    [(suggestions.suggest_task_labels, 0.25), (suggestions.suggest_note_folders, 0.5)],
)
def test_classifiers_beat_majority_class_baseline_on_held_out_rows(
    spark, medium_data, query, margin
):
    rows = collect_by_key(query(spark, medium_data)).values()
    train_counts = Counter(label for label, is_train, _ in rows if is_train)
    held_out = [
        (label, predicted)
        for label, is_train, predicted in rows
        if label and not is_train
    ]
    assert {predicted for *_, predicted in rows} <= train_counts.keys()
    baseline = fmean(
        label == train_counts.most_common(1)[0][0] for label, _ in held_out
    )
    assert (
        fmean(label == predicted for label, predicted in held_out) > baseline + margin
    )


def test_trains_only_on_dated_rows_before_cutoff(spark):
    def predict_labels(*tasks):
        return collect_by_key(
            classify.suggest_task_labels(
                create_df(spark, TASK_DETAILS, tasks), LONG_AGO
            )
        )

    held_out = [
        task("new", "water plants", labels=["garden"]),
        task("undated", "", created_at="n/a"),
    ]
    assert predict_labels(*held_out) == {
        "new": ("garden", False, None),
        "undated": (None, False, None),
    }
    train_task = task(
        "old",
        "?",
        labels=["wait", None, "discipline"],
        created_at="2023-01-01T00:00:00Z",
    )
    assert predict_labels(train_task, *held_out) == {
        "old": ("journal", True, "journal"),
        "new": ("garden", False, "journal"),
        "undated": (None, False, "journal"),
    }


def test_duration_model_beats_median_baseline_on_held_out_tasks(spark, medium_data):
    result = collect_by_key(suggestions.predict_days_to_complete(spark, medium_data))
    rows = result.values()
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    train_median = median(actual for actual, is_train, _ in rows if is_train)
    held_out = [
        (actual, predicted)
        for actual, is_train, predicted in rows
        if actual and not is_train
    ]
    error = fmean(
        abs(math.log1p(actual) - math.log1p(predicted))
        for actual, predicted in held_out
    )
    assert error < 0.7 * fmean(
        abs(math.log1p(actual) - math.log1p(train_median)) for actual, _ in held_out
    )
    assert (
        collect_by_key(suggestions.predict_days_to_complete(spark, medium_data))
        == result
    )


def test_duration_model_uses_rare_predictive_word(spark):
    rng = random.Random(0)
    fillers = [f"filler{i}" for i in range(600)]
    titles = [
        " ".join(rng.sample(fillers, 20) + ["permit"] * (n < 50)) for n in range(3_000)
    ]
    tasks_df = create_df(
        spark, TASK_DETAILS, [task(str(n), title) for n, title in enumerate(titles)]
    )
    completions_df = spark.range(1, 3_000).selectExpr(
        "string(id) AS task_id",
        "TIMESTAMP_NTZ '2024-01-02' + make_dt_interval(if(id < 50, 29, 0)) AS completed_at",
    )
    predictions = collect_by_key(
        durations.predict_days_to_complete(tasks_df, completions_df, NOW)
    )
    assert predictions["0"][-1] > 12 and predictions["50"][-1] < 1.5


def test_topics_use_all_informative_words(spark):
    texts = [" ".join(f"w{i // 2}x{n}" for n in range(50)) for i in range(200)]
    files_df = create_df(
        spark, NOTE_FILES, [note(str(n), text) for n, text in enumerate(texts)]
    )
    topics_by_path = collect_by_key(
        topics.note_topics(files_df.selectExpr("'live' AS tier", "*")).drop("tier")
    )
    assert all(
        topic and len(keywords) == 6 for topic, keywords in topics_by_path.values()
    )
    assert all(
        topics_by_path[f"/vault/{n}.md"] == topics_by_path[f"/vault/{n ^ 1}.md"]
        for n in range(200)
    )


def test_topic_covering_a_third_of_notes_retains_keywords(spark):
    large_topic_text = "agenda budget client deadline meeting review"
    texts = [large_topic_text] * 100 + [
        " ".join(f"w{n % 10}x{k}" for k in range(6)) for n in range(200)
    ]
    files_df = create_df(
        spark, NOTE_FILES, [note(str(n), f"the {text}") for n, text in enumerate(texts)]
    )
    topics_by_path = collect_by_key(
        topics.note_topics(files_df.selectExpr("'live' AS tier", "*")).drop("tier")
    )
    for n, text in enumerate(texts):
        topic, keywords = topics_by_path[f"/vault/{n}.md"]
        assert topic and list(keywords) == text.split()


def test_unsupervised_topics_recover_folder_structure(spark, medium_data):
    rows = collect_tuples(suggestions.note_topics(spark, medium_data))
    live_count = sql(medium_data, links_sql.OUT_DEGREE).num_rows
    assert len({row[:2] for row in rows}) == len(rows)
    assert len(rows) == live_count + sql(medium_data, "FROM archive_store").num_rows
    folder_counts = defaultdict(Counter)
    for _, path, topic, keywords in rows:
        assert bool(topic) == bool(keywords)
        folder_counts[topic][top_folder(path)] += 1
    purity = sum(max(counts.values()) for counts in folder_counts.values()) / len(rows)
    assert purity > 2.5 * max(sum(folder_counts.values(), Counter()).values()) / len(
        rows
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows(suggestions.note_topics(spark, medium_data), rows)


def test_every_orphan_gets_three_suggestions(spark):
    files = [note(f"a/N{n}", f"garden tools [[N{n + 1}]]") for n in range(20)]
    orphans = [note("b/7", "garden tools"), note("b/8", None)]
    suggestions_df = link_suggestions.suggest_links_for_orphans(
        create_df(spark, NOTE_FILES, files + orphans)
    )
    expected = [
        (orphan["path"], position) for orphan in orphans for position in (1, 2, 3)
    ]
    assert_rows(suggestions_df.select("path", "position"), expected)


def test_suggestions_beat_popularity_baseline_with_predictive_folders_and_words(spark):
    projects = [note(f"plans/Project {n}", f"code{n} name{n}") for n in range(60)]
    hubs = [note(f"f{n}/Hub {n}") for n in range(7)]
    files, held_out_links = [], set()
    for n in range(700):
        targets = ["Home", f"Hub {n % 7}", f"Project {n % 60}"]
        links = " ".join(f"[[{target}]]" for target in targets) if n >= 100 else ""
        files.append(note(f"f{n % 7}/{n}", f"code{n % 60} name{n % 60} {links}"))
        held_out_links |= {
            (files[-1]["path"], target) for target in targets if not links
        }
    files_df = create_df(spark, NOTE_FILES, [note("Home"), *projects, *hubs, *files])
    suggestions_df = link_suggestions.suggest_links_for_orphans(files_df).select(
        "path", "suggested_name"
    )
    # Baseline: the three most linked notes (Home and two hubs) cover 130 of the 300 held-out links.
    assert len(held_out_links.intersection(collect_tuples(suggestions_df))) > 270


def test_suggestions_are_comparable_to_popularity_baseline_with_weak_features(
    spark, medium_data
):
    edges = set(collect_tuples(sql(medium_data, links_sql.NOTE_EDGES)))
    without_inlinks = sql(
        medium_data, f"SELECT file FROM ({links_sql.LINK_DEGREES}) WHERE inlink_cnt = 0"
    )
    held_out_paths = {path for (path,) in collect_tuples(without_inlinks)} & {
        source for source, _ in edges
    }
    files = sql(medium_data, "FROM note_files").to_pylist()
    for file in files:
        if file["path"] in held_out_paths:
            file["text"] = re.sub(r"\[\[.*?\]\]", "", file["text"])

    rows = collect_tuples(
        link_suggestions.suggest_links_for_orphans(create_df(spark, NOTE_FILES, files))
    )
    predicted_edges = [
        (path, target) for path, _, _, target, _ in rows if path in held_out_paths
    ]
    assert len(set(predicted_edges)) == len(predicted_edges) > 2.9 * len(held_out_paths)
    assert all(path != target for path, target in predicted_edges)
    random_precision = (
        sum(source in held_out_paths for source, _ in edges)
        / len(held_out_paths)
        / len(files)
    )
    assert fmean(pair in edges for pair in predicted_edges) > 2 * random_precision
    most_linked = dict(Counter(target for _, target in edges).most_common(3))
    baseline_hits = len(edges.intersection(product(held_out_paths, most_linked)))
    assert len(edges.intersection(predicted_edges)) > 0.9 * baseline_hits
