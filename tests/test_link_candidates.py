"""Test candidate generation and training examples for orphan link suggestions."""

from pyspark.sql.functions import col

from tests.support import assert_rows, create_df, note, collect_tuples
from vaultloom.learning import link_pairs, link_suggestions
from vaultloom.schemas import NOTE_FILES
from vaultloom.sources.scratch import materialize


def run_link_suggestions(spark, files):
    return link_suggestions.suggest_links_for_orphans(
        create_df(spark, NOTE_FILES, files)
    )


def test_finds_most_similar_note_in_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(link_pairs, "_TILE_NOTES", 16)
    common_text = " ".join(f"common{n}" for n in range(200))
    paired_notes = [note(f"a/{n}", f"{common_text} twin{n // 2}") for n in range(60)]
    suggestions_df = run_link_suggestions(
        spark, paired_notes + [note(f"b/{n}") for n in range(100, 300)]
    )
    top_ranked_df = suggestions_df.filter(
        "position = 1 AND path LIKE '/vault/a/%'"
    ).select("path", "suggested_name")
    assert_rows(top_ranked_df, [(f"/vault/a/{n}.md", str(n ^ 1)) for n in range(60)])


def test_duplicates_are_compared_once_but_each_counts_as_training_example(
    spark, monkeypatch
):
    label_counts = {}

    def count_labels(examples_df):
        label_counts.update(collect_tuples(examples_df.groupBy("label").sum("count")))
        return col("word_overlap")

    monkeypatch.setattr(link_suggestions, "_learn_score", count_labels)
    duplicates = [
        note(str(n), "garden tools" + " [[999]]" * (n >= 200)) for n in range(100, 400)
    ]
    suggestions_df = run_link_suggestions(
        spark, [*duplicates, note("999", "garden tools")]
    )
    # Each training note links to one of the 300 other notes, giving 299 negatives per positive.
    assert label_counts[0] == 299 * label_counts[1] > 0
    top_targets = {
        n: [other for other in range(100, 104) if other != n][:3]
        for n in range(100, 200)
    }
    expected = [
        (f"/vault/{n}.md", str(other)) for n in top_targets for other in top_targets[n]
    ]
    assert_rows(suggestions_df.select("path", "suggested_name"), expected)


def test_note_linked_only_from_training_notes_counts_as_linked(spark):
    files = [note(str(n)) for n in range(100)]
    train_rows = (
        create_df(spark, NOTE_FILES, files)
        .filter("pmod(xxhash64(path), 4) = 0")
        .head(3)
    )
    for file in files:
        if file["path"] in {row.path for row in train_rows}:
            file["text"] = "[[999]]"
    top_ranked_df = run_link_suggestions(spark, [*files, note("999")]).filter(
        "position = 1"
    )
    assert_rows(top_ranked_df.select("suggested_name"), [("999",)] * 97)


def test_candidates_use_selected_link_count_field(spark):
    targets_df = spark.createDataFrame(
        [("hub", [(1, 3, 2), (2, 1, 0)]), ("taught", [(1, 1, 0)]), ("alone", None)],
        "path string, habits array<struct<group: long, total: long, shown: long>>",
    ).selectExpr("*", "array(1L) AS scopes", "array(9L) AS buckets", "'' AS kind")

    def collect_candidates(count_field):
        candidates_df = link_suggestions._build_candidates(
            targets_df, count_field, 1, materialize
        )
        return {row.path: (row.links, row.groups) for row in candidates_df.collect()}

    unlinked = None, [1, 9]
    assert collect_candidates("shown") == {
        "hub": ({1: 2}, [1, 9]),
        "taught": unlinked,
        "alone": unlinked,
    }
    assert collect_candidates("total") == {
        "hub": ({1: 3, 2: 1}, [1, 2, 9]),
        "taught": ({1: 1}, [1, 9]),
        "alone": unlinked,
    }
