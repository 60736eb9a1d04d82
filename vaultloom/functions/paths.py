"""Column expressions for ``/``-separated vault paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    contains,
    endswith,
    lit,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    substring_index,
    transform,
)

from vaultloom.functions import ColumnLike

NOTE_SUFFIX = ".md"


def file_name(path: ColumnLike) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def directory(path: ColumnLike) -> Column:
    """Return everything before the last ``/``, or an empty string if there is none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def strip_note_suffix(name: ColumnLike) -> Column:
    """Remove one trailing ``.md``. Earlier occurrences are preserved."""
    return regexp_replace(name, r"\.md\z", "")


def note_name(path: ColumnLike) -> Column:
    """Return the name used to link to a note: its file name without the suffix."""
    return strip_note_suffix(file_name(path))


def extension(path: ColumnLike) -> Column:
    """Return the file extension including the dot, or an empty string if there is none."""
    return regexp_extract(path, r"\.[^./]*+\z", 0)


def note_path(folder: ColumnLike, name: ColumnLike) -> Column:
    """Build a note's path from its folder and name. Returns null if the folder is null."""
    return concat(folder, lit("/"), name, lit(NOTE_SUFFIX))


def is_visible_directory(path: ColumnLike) -> Column:
    """Check whether a directory can contain notes. A dot marks trash and settings directories."""
    return ~contains(path, lit("."))


def is_note(path: ColumnLike) -> Column:
    """Check whether a file is a note: it ends in ``.md`` and no ancestor directory has a dot."""
    return endswith(path, lit(NOTE_SUFFIX)) & ~rlike(path, lit(r"\.[^./]*+/"))


def top_folder(path: ColumnLike, vault_root: str) -> Column:
    """Return a file's top-level vault directory, or an empty string for files in the root."""
    return regexp_extract(path, rf"\A\Q{vault_root}\E/([^/]*+)/", 1)


def directory_and_ancestors(path: ColumnLike) -> Column:
    """Return an array containing the directory and all of its ancestors."""
    return transform(
        split(path, "/"),
        lambda _, depth: call_function("substring_index", path, lit("/"), depth + 1),
    )
