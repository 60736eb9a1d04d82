"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless
documented otherwise, it returns one row per input row, with all input columns plus its output
columns. An output column overwrites any input column of the same name. IDs may be null or
duplicated, and invalid UTF-8 bytes in a text are decoded as the replacement character.

Nothing else in the library depends on this package.
"""
