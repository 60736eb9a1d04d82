"""Small test corpora. All texts defined here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mi",
    "bb": "str ond el berg ver sch ung ist ach orf",
    "cc": "да ло ри ст ов на ко ме ть ча",
}


def generate_text(seed, words=60, lang="aa") -> str:
    """Generate sentences of random words in one of three synthetic languages."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(words)
    )
    return " ".join(
        word + "." * (n % 9 == 8 or n == words - 1) for n, word in enumerate(tokens)
    )


def edge_case_rows(first_id=1000) -> list[tuple]:
    """Return rows covering nulls, blanks, unusual characters, long texts and duplicate ids/rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "a",
        "12 34 !?",
        "nul\0byte, no\u00a0break, İstanbul ΟΔΟΣ e\u0301 ▁mark 😀 漢字かな <|endoftext|> it's",
        "x" * 30_000,
        generate_text("long", 20_000),
    ]
    duplicate_row = (first_id - 1, generate_text("twice"))
    same_id_rows = [
        (first_id - 2, generate_text("one")),
        (first_id - 2, generate_text("other")),
    ]
    null_id_rows = [(None, generate_text("no id")), (None, None)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        *null_id_rows,
    ]


def create_documents_df(spark, rows, *extra_columns):
    """Create a documents DataFrame with extra columns that may collide with an operator's own."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    names = dict.fromkeys(["computed", "key", "original", "with.dot", *extra_columns])
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def read_sample_rows(data_dir, table="documents") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def split_lowercase_words(text) -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return WORD_PATTERN.findall((text or "").encode().lower().decode())
