"""Tests for the feature vectors used in topic modelling and their shuffle cost."""

import random

import pyarrow as pa

from tests.support import create_df, note, settings, shuffled_bytes
from vaultloom.learning import topics
from vaultloom.schemas import NOTE_FILES


def test_weights_with_same_feature_index_are_summed_per_note():
    notes = [[(7, 10), (0, 4_000), (7, 4_090)], [(7, 1)]]
    encoded_terms = [
        [index * topics._IDF_LEVELS + idf for index, idf in note_terms]
        for note_terms in notes
    ]
    (result_batch,) = topics._sum_slots(
        [pa.record_batch({"path": ["a", "b"], "uses": encoded_terms})]
    )
    terms = [
        [tuple(term.values()) for term in note_terms]
        for note_terms in result_batch["terms"].to_pylist()
    ]
    assert terms == [[(0, 4_000), (7, 4_100)], [(7, 1)]]


def test_note_topics_shuffles_rows_per_note_not_per_word(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(200)]
    files = [note(str(n), " ".join(rng.sample(words, 60))) for n in range(2_000)]
    files_df = create_df(spark, NOTE_FILES, files).selectExpr("'live' AS tier", "*")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as shuffle_size:
            topic_rows = topics.note_topics(files_df, passes=1).collect()
    assert len(topic_rows) == len(files) and all(row.topic for row in topic_rows)
    assert shuffle_size[0] < 30 * 60 * len(files)
