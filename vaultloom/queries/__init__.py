"""Entry points for all jobs and reports, each taking a SparkSession and an input directory.

Each returns one DataFrame and accepts these optional keyword arguments:

``as_of``
    The local timestamp of the run.
``state_dir``
    The state directory to read from and, for jobs, to publish to. Defaults to a new directory
    under the shared directory, so the call does not modify existing data.
``fresh_files``
    Read the vault from the input directory even if the state directory has one.
``rules``
    The vault's conventions.

Each module has a companion ``_sql`` module with equivalent queries in DuckDB SQL. The tests
compare their results.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vaultloom.plans.index import Index, parse_run_notes, with_index
from vaultloom.plans.running import Run
from vaultloom.schemas import NOTE_FILES
from vaultloom.sources.scratch import materialize

# A fixed default keeps results reproducible. Scheduled runs pass their own timestamp.
DEFAULT_RUN_TIME = datetime(2024, 2, 1)


def start(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_RUN_TIME, **settings
) -> Run:
    """Create the run context for a query."""
    return Run.open(spark, data_dir, as_of, **settings)


def load_notes(run: Run) -> DataFrame:
    """Load the vault's parsed notes. A generated index includes only a subset of its links."""
    return with_index(run, parse_run_notes(run), Index.note)


def load_materialized_notes(run: Run, *columns: str) -> DataFrame:
    """Materialize the parsed notes with the given columns to avoid reading note text twice."""
    return materialize(load_notes(run).select("path", "fname", "mtime", *columns))


def load_files(run: Run) -> DataFrame:
    """Load the vault's files. A generated index is included with empty text."""

    def build_index_stub(index: Index) -> DataFrame:
        return index.note().withColumn("text", lit(""))

    return with_index(run, run.read(NOTE_FILES), build_index_stub)
