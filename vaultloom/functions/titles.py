"""Column expressions that derive a note's name, label and text from a task's title and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    create_map,
    expr,
    format_string,
    get,
    lit,
    replace,
    rlike,
    size,
    transform,
    try_element_at,
    when,
)

from vaultloom.functions import ColumnLike
from vaultloom.functions.text import strip
from vaultloom.rules import Rules


def title_for_create(content: str) -> Column:
    """Build a new note's title from its task: drop words containing ``@``, capitalise the rest."""
    filtered_words_sql = (
        f"filter(split({content}, ' '), word -> NOT contains(word, '@'))"
    )
    capitalised_sql = f"transform({filtered_words_sql}, word -> upper(left(word, 1)) || lower(substr(word, 2)))"
    return expr(f"array_join({capitalised_sql}, ' ')")


def title_for_rename(content: str) -> Column:
    """Build a renamed note's title from its task: drop words containing ``@`` or ``!``."""
    filtered_words_sql = f"filter(split({content}, ' '), word -> word NOT LIKE '%@%' AND word NOT LIKE '%!%')"
    return strip(expr(f"array_join({filtered_words_sql}, ' ')"))


def sanitize_title(title: ColumnLike) -> Column:
    """Remove question marks from a title, since some file systems do not allow them."""
    return replace(title, lit("?"))


def is_invalid_name(name: ColumnLike) -> Column:
    """Check whether a note name is empty or contains a path separator."""
    return rlike(name, lit(r"\A\z|[/\\]"))


def first_usable_label(labels: ColumnLike, rules: Rules) -> Column:
    """Return the first non-null, non-skipped label with aliases resolved, or null if none."""
    usable_labels = array_compact(labels)
    for skipped_label in rules.skipped_labels:
        usable_labels = array_remove(usable_labels, skipped_label)
    label = get(usable_labels, 0)
    alias_map = create_map(
        *(lit(name) for pair in rules.label_aliases.items() for name in pair)
    )
    return coalesce(try_element_at(alias_map.cast("map<string,string>"), label), label)


def routing_label(labels: ColumnLike, rules: Rules) -> Column:
    """Return the label that determines a task's folder. Missing and null labels use the default."""
    default_label = lit(rules.default_label)
    filled_labels = when(
        size(labels) > 0,
        transform(labels, lambda label: coalesce(label, default_label)),
    ).otherwise(array(default_label))
    return first_usable_label(filled_labels, rules)


def render_note_text(
    task_id: ColumnLike, label: ColumnLike, url: ColumnLike, rules: Rules
) -> Column:
    """Render a new note from the template, tagged with the marker and the task's label."""
    tag_line = array_join(
        array_distinct(array(lit(rules.marker), concat(lit("#"), label))), " "
    )
    return format_string(rules.note_template, task_id, tag_line, url)
