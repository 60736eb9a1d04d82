"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

from pyspark.sql.functions import array

from tests.support import NOW
from vaultloom.functions import markdown, paths, text, times, titles
from vaultloom.rules import DEFAULT_RULES, Rules


def assert_expression_results(spark, expression, cases, data_type="string"):
    """Assert that an expression on the ``value`` column matches each (input, expected) pair."""
    cases = list(cases.items()) if isinstance(cases, dict) else cases
    df = spark.createDataFrame([(value,) for value, _ in cases], f"value {data_type}")
    assert [tuple(row) for row in df.select("value", expression).collect()] == cases


def test_link_targets(spark):
    cases = {
        "[[A]] [[B|b]] [[A]]": ["A", "B", "A"],
        "![[p.png]] [[A#h|x|y]] [[d/A]]": ["p.png", "A#h", "d/A"],
        "[[a [[b]]": ["a [[b"],
        "[[]] [[|x]]": ["", ""],
        "[[x [draft]]]": ["x [draft"],
        "[[broken\nline]] [[broken\rline]] [[ok]]": ["ok"],
        "[[one line]]": ["one line"],
        "": [],
        None: [],
    }
    assert_expression_results(spark, markdown.extract_link_targets("value"), cases)


def test_long_line_of_unclosed_links_is_scanned_once(spark):
    adversarial_df = spark.range(1).selectExpr(
        r"repeat('[[', 1000000 + id) || '\n[[last]]' AS text"
    )
    assert adversarial_df.select(markdown.extract_link_targets("text")).first()[0] == [
        "last"
    ]


def test_replace_link_targets_preserves_surrounding_text(spark):
    original = "[[A|a]] [[open\r\n![[B]]] [[A]]\r"
    df = spark.createDataFrame(
        [(original, ["$1\\", None, None, "🌱"])], "text string, new array<string>"
    )
    targets, rewritten = df.select(
        markdown.extract_link_targets_with_nulls("text"),
        markdown.replace_link_targets("text", "new"),
    ).first()
    assert targets == ["A", None, "B", "A"]
    assert rewritten == "[[$1\\|a]] [[open\r\n![[B]]] [[🌱]]\r"


def test_tags(spark):
    cases = {
        "#a #b": ["a", "b"],
        "see #a now": ["see", "a", "now"],
        "#a  #b ": ["a", "", "b", ""],
        "#a\r\n#b\rplain\n#": ["a", "b", ""],
        "#a\t#b": ["a\tb"],
        "# Heading": [],
        "C# and #x": [],
        None: [],
    }
    assert_expression_results(spark, markdown.extract_tags("value"), cases)


def test_task_ids(spark):
    cases = {
        'taskid: "1"': ["1"],
        'x\rtaskid: "1, 2,1"\r\n': ["1", " 2", "1"],
        "taskid:": [""],
        "taskid": ["taskid"],
        "taskids: a:b": ["b"],
        'taskid:\t" 3"\xa0': [" 3"],
        " taskid: 1\ntaskid: 2\ntaskid: 3": ["2"],
        "﻿taskid: 1": [],
        "x taskid: 1": [],
        None: [],
    }
    assert_expression_results(spark, markdown.extract_task_ids("value"), cases)


def test_is_note(spark):
    cases = {
        "/vault/a.md": True,
        "/vault/.hidden.md": True,
        "/vault/a.MD": False,
        "/vault/.trash/a.md": False,
        "/vault/v1.2/sub/a.md": False,
    }
    assert_expression_results(spark, paths.is_note("value"), cases)


def test_note_name_strips_only_final_extension(spark):
    cases = {
        "/vault/cmd notes.md": "cmd notes",
        "/vault/a.md.md": "a.md",
        "/vault/.md": "",
    }
    assert_expression_results(spark, paths.note_name("value"), cases)


def test_parse_time_converts_to_local_time(spark):
    cases = {
        "2024-03-01T20:00:00.987654321Z": datetime(2024, 3, 2, 1, 30),
        "2024-03-01T20:00:00": datetime(2024, 3, 2, 1, 30),
        "2024-03-01T20:00:00-00:30": datetime(2024, 3, 2, 2, 0),
        "2024-03-10T02:30:00+05:30": datetime(2024, 3, 10, 2, 30),
        "1969-12-31T23:59:59.9Z": datetime(1970, 1, 1, 5, 29, 59),
        **dict.fromkeys(
            [
                *(
                    "2023-02-30T10:00:00Z",
                    "2024-03-01T24:00:00Z",
                    "2024-03-01T10:00:60Z",
                ),
                *(
                    "2024-03-01 20:00:00",
                    "2024-03-01T20:00:00Z\n",
                    "2024-03-01T20:00:00+25:00",
                ),
                *("0000-01-01T00:00:00Z", "2024-03-01", "", None),
            ]
        ),
    }
    assert_expression_results(spark, times.parse_time("value", 330), cases)


def test_parse_date_accepts_only_valid_zero_padded_dates(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "": None,
    }
    assert_expression_results(spark, times.parse_date("value"), cases)


def test_idle_days_truncates_toward_zero(spark):
    ctimes = [
        (2023, 12, 2, 0, 0, 1),
        (2023, 12, 2),
        (2024, 2, 1, 23),
        (2024, 2, 2),
        (2023, 11, 1),
    ]
    files = spark.createDataFrame(
        [(datetime(*ctime), datetime(2020, 1, 1)) for ctime in ctimes],
        "ctime timestamp_ntz, mtime timestamp_ntz",
    )
    assert [days for (days,) in files.select(times.idle_days(NOW)).collect()] == [
        60,
        61,
        0,
        -1,
        92,
    ]


def test_titles_for_new_and_renamed_notes(spark):
    cases = {
        "buy WELL-known @home": ["Buy Well-known", "buy WELL-known"],
        "mail a@b.c now!": ["Mail Now!", "mail"],
        " émigré  ПЛАН\t": [" Émigré  План\t", "émigré  ПЛАН"],
        "why?": ["Why?", "why?"],
        "@home": ["", ""],
    }
    assert_expression_results(
        spark,
        array(titles.title_for_create("value"), titles.title_for_rename("value")),
        cases,
    )


def test_routing_label(spark):
    cases = [
        (None, "todoist"),
        ([], "todoist"),
        (["wait"], None),
        (["wait", None, "work"], "todoist"),
        (["wait", "mindfulness"], "journal"),
        (["obsidian", "work"], "fleeter"),
        (["Wait"], "Wait"),
    ]
    assert_expression_results(
        spark, titles.routing_label("value", DEFAULT_RULES), cases, "array<string>"
    )


def test_routing_label_uses_custom_rules(spark):
    rules = Rules(default_label="inbox", skipped_labels=(), label_aliases={})
    cases = [([], "inbox"), (["wait"], "wait"), (["discipline"], "discipline")]
    assert_expression_results(
        spark, titles.routing_label("value", rules), cases, "array<string>"
    )


def test_trigrams_count_code_points(spark):
    cases = {"a🌱🌱b": ["a🌱🌱", "🌱🌱b"], "aaaa": ["aaa"], "a\nb": ["a\nb"], "ab": []}
    assert_expression_results(spark, text.trigrams("value"), cases)
