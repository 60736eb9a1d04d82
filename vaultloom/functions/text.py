"""General string expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
)

from vaultloom.functions import ColumnLike

# The characters that have the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnLike) -> Column:
    """The text without Unicode white space at either end. ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: ColumnLike) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def size_in_bytes(text: ColumnLike) -> Column:
    """The length of the text in UTF-8, 0 for null."""
    return octet_length(null_to_empty(text))


def words(text: ColumnLike) -> Column:
    """The lower-cased words of the text, in order. A word starts with a letter."""
    return regexp_extract_all(
        lower(null_to_empty(text)),
        lit(r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}\p{N}]*+"),
        0,
    )


def trigrams(text: ColumnLike) -> Column:
    """The distinct runs of three code points in the text."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))
