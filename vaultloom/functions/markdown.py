"""Column expressions that extract links, tags and task ids from the full text of a note.

Null text is treated as empty, and only CR and LF are line terminators. Every pattern runs in time
linear in the text length, even on malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

from vaultloom.functions.text import WHITE_SPACE

# Matches a link, or an unclosed ``[[`` plus the rest of its line. Consuming the rest of the line
# avoids rescanning it for every unclosed ``[[``. Group 1 captures the text after the ``[[`` of a
# closed link, and is empty otherwise.
_LINK_CANDIDATE_PATTERN = r"r'\[\[(?:([^\r\n]*?\]\])|[^\r\n]*+)'"

# The literal prefix lets the regex engine skip ahead; the lookbehind anchors it to a line start.
_TASK_ID_LINE_PATTERN = r"r'taskid(?<![^\r\n]taskid)[^\r\n]*+'"


def _link_target_sql(link_body: str) -> str:
    """Build SQL that extracts the target from the text after ``[[``, up to the alias or ``]]``."""
    return f"substring_index(substring_index({link_body}, ']]', 1), '|', 1)"


def _link_candidates_sql(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), {_LINK_CANDIDATE_PATTERN}, 1)"


def extract_link_targets(text: str) -> Column:
    """Extract the target of every ``[[target|alias]]`` link, preserving order and duplicates."""
    return expr(
        f"transform(array_remove({_link_candidates_sql(text)}, ''), rest -> {_link_target_sql('rest')})"
    )


def extract_link_targets_with_nulls(text: str) -> Column:
    """Like :func:`extract_link_targets`, but emit a null for each unclosed link."""
    return expr(
        f"transform({_link_candidates_sql(text)}, rest -> if(rest = '', NULL, {_link_target_sql('rest')}))"
    )


def replace_link_targets(text: str, new_targets: str) -> Column:
    """Replace link targets, leaving aliases and all other text unchanged.

    ``new_targets`` must align by position with :func:`extract_link_targets_with_nulls`; a null
    element leaves that link unchanged.
    """
    link_suffix_sql = f"substr(link, 3 + length({_link_target_sql('substr(link, 3)')}))"
    links_sql = f"""zip_with(
        regexp_extract_all({text}, {_LINK_CANDIDATE_PATTERN}, 0), {new_targets},
        (link, new_target) -> coalesce('[[' || new_target || {link_suffix_sql}, link))"""
    segments_sql = f"""zip_with(
        split({text}, {_LINK_CANDIDATE_PATTERN}), {links_sql}, (prose, link) -> concat_ws('', prose, link))"""
    return expr(f"array_join({segments_sql}, '')")


def strip_links(text: str) -> Column:
    """Replace each link with a space."""
    return regexp_replace(text, r"\[\[[^\[\]\r\n]*+\]\]", " ")


def extract_tags(text: str) -> Column:
    """Extract the space-separated tokens of every tag line, with ``#`` characters removed.

    A tag line contains a ``#`` but no ``#`` followed by a space, which would make it a heading.
    Plain words, empty tokens and duplicates on a tag line are all included.
    """
    lines_sql = rf"split(coalesce({text}, ''), r'[\r\n]')"
    tag_lines_sql = (
        f"filter({lines_sql}, line -> contains(line, '#') AND NOT contains(line, '# '))"
    )
    return expr(
        f"flatten(transform({tag_lines_sql}, line -> split(replace(line, '#'), ' ')))"
    )


def extract_task_ids(text: str) -> Column:
    """Extract the comma-separated ids, untrimmed, from the first line starting with ``taskid``."""
    line_sql = f"get(regexp_extract_all({text}, {_TASK_ID_LINE_PATTERN}, 0), 0)"
    ids_sql = f"btrim(substring_index({line_sql}, ':', -1), '{WHITE_SPACE}')"
    return expr(f"""coalesce(split(replace({ids_sql}, '"'), ','), array())""")
