"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from vaultloom import schemas
from vaultloom.operators.corpus import parse_notes

NOW = datetime(2024, 2, 1)
RECENT = NOW - timedelta(days=1)
LONG_AGO = NOW - timedelta(days=100)

INPUT_TABLES = {
    table.source: table
    for table in (
        schemas.COMPLETIONS,
        schemas.TASK_DETAILS,
        schemas.ACTIVE_TASKS,
        schemas.API_RESPONSES,
        schemas.NOTE_FILES,
        schemas.DIRS,
        schemas.ARCHIVE_STORE,
        schemas.HISTORY,
        schemas.NOTES,
        schemas.TOMBSTONES,
        schemas.ARCHIVE_LOG,
        schemas.ENCRYPTED_SETTINGS,
    )
}


def task(task_id, content, **fields):
    """Build a task record in the format returned by the API."""
    url = f"https://tasks.example.com/{task_id}"
    return (
        dict(id=task_id, content=content, created_at="2024-01-01T00:00:00Z", url=url)
        | fields
    )


def event(uid, task_id, completed_at="2024-01-10T00:00:00Z"):
    """Build a completion feed row."""
    return dict(uid=uid, task_id=task_id, completed_at=completed_at)


def make_task_row(uid, task_id, content="task", **fields):
    """Build a row for the history or all-tasks table."""
    timestamps = dict(
        completed_at=LONG_AGO, created_at=LONG_AGO, load_timestamp=LONG_AGO
    )
    return dict(uid=uid, id=task_id, content=content, url="u", **timestamps) | fields


def note(name, text="", touched=RECENT):
    """Build a Markdown file row; ``name`` may include directories relative to the vault root."""
    return dict(path=f"/vault/{name}.md", text=text, ctime=touched, mtime=touched)


def make_scan_row(name, task_id, touched=RECENT):
    """Build a stored scan row or a tombstone."""
    title = f"{name.rpartition('/')[2]}.md"
    return note(name, touched=touched) | dict(title=title, ids=task_id, tags=[])


def make_archive_log_row(name, task_id=None, archived_at=RECENT):
    """Build an archive log row."""
    return dict(
        file=f"/vault/{name}.md",
        fname=name.rpartition("/")[2],
        ctime=LONG_AGO,
        mtime=LONG_AGO,
        todoist_id=task_id,
        idle_time=61,
        archival_timestamp=archived_at,
    )


def _to_arrow_table(table, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))


def create_df(spark, table, records):
    """Create a DataFrame with the table's schema; missing fields are null."""
    return spark.createDataFrame(_to_arrow_table(table, records), table.schema)


def create_mined_notes_df(spark, files):
    """Create a DataFrame of parsed notes from note file records."""
    return parse_notes(create_df(spark, schemas.NOTE_FILES, files))


def append_parquet_file(folder, name, records):
    """Append records to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        _to_arrow_table(INPUT_TABLES[name], records),
        table_dir / f"{file_index}.parquet",
    )


def write_tables(folder, **tables) -> str:
    """Write all input tables to ``folder`` and return its path; omitted tables are empty."""
    for name in INPUT_TABLES:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def sql(data_dir, statement) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def collect_tuples(result) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table, converting lists to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        _to_hashable(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_by_key(result) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_tuples(result)
    rows_by_key = {
        key: rest[0] if len(rest) == 1 else tuple(rest) for key, *rest in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_rows(result, expected):
    """Assert that the result has exactly the expected rows, including duplicates, in any order."""
    actual_rows = Counter(collect_tuples(result))
    expected_rows = Counter(map(_to_hashable, expected))
    assert (
        actual_rows == expected_rows
    ), f"extra: {[*actual_rows - expected_rows][:5]}, missing: {[*expected_rows - actual_rows][:5]}"


def assert_matches_sql(result, data_dir, statement):
    """Assert that the result has the same columns and rows as a DuckDB query."""
    expected = sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_rows(result, collect_tuples(expected))


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_document_text(state, name) -> str:
    """Read a document from the state directory by concatenating its part files in order."""
    part_files = sorted(Path(*state.locations(name)).glob("part-*"))
    return (
        b"".join(part.read_bytes() for part in part_files).decode().removesuffix("\n")
    )


def count_scanned_rows(df, column) -> int:
    """Execute a DataFrame and count the output rows of the file scans that read ``column``."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    matching_scans = [scan for scan in scans if column in scan.schema().fieldNames()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


@contextmanager
def shuffled_bytes(spark):
    """Yield a list and, on exit, append the number of shuffle bytes written within the block."""

    def get_shuffle_write_bytes():
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    initial_bytes = get_shuffle_write_bytes()
    result = []
    yield result
    result.append(get_shuffle_write_bytes() - initial_bytes)
