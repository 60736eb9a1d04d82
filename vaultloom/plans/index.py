"""The generated archive index, exposed as a note.

The index grows with the archive, so it is stored as one row per line, outside the files table. All
vault readers add it back through this module, which never collects its text or links into one row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from vaultloom import schemas
from vaultloom.functions.markdown import extract_link_targets
from vaultloom.functions.text import size_in_bytes
from vaultloom.functions.times import timestamp_ntz_literal
from vaultloom.operators import corpus, links
from vaultloom.operators.ordering import number_rows
from vaultloom.plans.running import Run

_WRITTEN_AT_KEY = "index_written_at"


def _parse_notes_with_size(files: DataFrame, *extra_cols: str) -> DataFrame:
    return corpus.parse_notes(
        files, size_in_bytes("text").cast("long").alias("size_bytes"), *extra_cols
    )


@dataclass(frozen=True)
class Index:
    """The archive index's lines, edge table rows, path and write timestamp."""

    lines: DataFrame
    edges: DataFrame
    path: str
    written_at: datetime

    @classmethod
    def of(cls, run: Run) -> "Index | None":
        """Load the run's index, or return ``None`` if it has not been generated yet."""
        if not run.state.locations(schemas.INDEX_NOTE):
            return None
        written_at = datetime.fromisoformat(
            run.state.marks.get(_WRITTEN_AT_KEY, run.as_of.isoformat())
        )
        lines = run.read(schemas.ARCHIVE_INDEX)
        edges = run.read(schemas.INDEX_LINKS)
        return cls(lines, edges, run.rules.index_path, written_at)

    def _files(self, df: DataFrame) -> DataFrame:
        timestamp = timestamp_ntz_literal(self.written_at)
        return df.withColumns(
            {"path": lit(self.path), "ctime": timestamp, "mtime": timestamp}
        )

    def line_files(self) -> DataFrame:
        """Return each line as a file row with the index's path and timestamps."""
        return self._files(self.lines.selectExpr("position", "line AS text"))

    def note(self) -> DataFrame:
        """Return the index as a single parsed note. ``links`` holds the links of only one line."""

        def concat_in_order(column: str) -> str:
            collected = f"collect_list(struct(position, {column})) FILTER (WHERE size({column}) > 0)"
            return f"flatten(sort_array({collected}).{column}) AS {column}"

        placeholder = self.lines.sparkSession.range(1, numPartitions=1).selectExpr(
            "id", "''"
        )
        lines = _parse_notes_with_size(
            self.line_files().union(self._files(placeholder)), "position"
        )
        return lines.groupBy("path", "fname", "ctime", "mtime").agg(
            expr(concat_in_order("ids")),
            expr(concat_in_order("tags")),
            expr("max(links) AS links"),
            expr("sum(size_bytes) + count_if(position > 1) AS size_bytes"),
        )

    def linked_names(self) -> DataFrame:
        """Return the distinct names that the index links to."""
        return links.linked_names(_parse_notes_with_size(self.line_files()))

    def single_links(self) -> DataFrame:
        """Return one parsed note row per distinct link target, or one row if there are no links."""
        targets = self.edges.select("outlinks").distinct()
        names = targets.selectExpr(
            "'' AS text", "array_compact(array(outlinks)) AS target"
        )
        return _parse_notes_with_size(self._files(names), "target").withColumn(
            "links", col("target")
        )


def _build_index_edges(lines: DataFrame, path: str) -> DataFrame:
    """Build the index's edge rows. Names can contain brackets, so a line can have several links."""
    targets = lines.select(
        col("position").alias("line"), posexplode(extract_link_targets("line"))
    )
    numbered = number_rows(targets, ["line", "pos"]).select("position", "col")
    placeholder = lines.sparkSession.range(1, numPartitions=1).selectExpr("id", "NULL")
    edges = numbered.union(placeholder.filter(~numbered.exists()))
    return edges.select(
        lit(path).alias("file"), "position", col("col").alias("outlinks")
    )


def stage_index(run: Run, lines: DataFrame) -> None:
    """Stage the index as a table of lines, a table of links and the note text."""
    path = run.rules.index_path
    sorted_lines = lines.orderBy("position").select("line")
    run.together(
        lambda: run.state.replace(schemas.ARCHIVE_INDEX, lines),
        lambda: run.state.replace(schemas.INDEX_LINKS, _build_index_edges(lines, path)),
        lambda: run.state.replace_document(schemas.INDEX_NOTE, path, sorted_lines),
    )
    run.state.marks[_WRITTEN_AT_KEY] = run.as_of.isoformat()


def with_index(
    run: Run, df: DataFrame, get_index_rows: Callable[[Index], DataFrame]
) -> DataFrame:
    """Union rows derived from the files with the corresponding rows of the index, if it exists."""
    index = Index.of(run)
    return df.unionByName(get_index_rows(index).select(df.columns)) if index else df


def parse_run_notes(run: Run) -> DataFrame:
    """Parse the notes among the run's files and add their ``size_bytes``."""
    return _parse_notes_with_size(run.read(schemas.NOTE_FILES))


def indexed_names(run: Run) -> DataFrame | None:
    """Return the names that the index links to, or ``None`` if it has not been generated yet."""
    index = Index.of(run)
    return index and index.linked_names()
