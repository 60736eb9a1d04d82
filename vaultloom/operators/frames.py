"""Operators that reshape a DataFrame without a shuffle."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer, isnotnull, lit
from pyspark.sql.types import StructType

from vaultloom.functions import ColumnLike, paths
from vaultloom.functions.times import timestamp_ntz_literal


def flatten_struct(
    df: DataFrame, column: str, prefix: str = "", exclude: Collection[str] = ()
) -> DataFrame:
    """Replace a struct column with one column per field. A null struct yields typed nulls."""
    fields = [name for name in df.schema[column].dataType.names if name not in exclude]
    flattened_cols = {prefix + name: col(f"{column}.{name}") for name in fields}
    return df.withColumns(flattened_cols).drop(column)


def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, cast and reorder columns to match ``schema``, filling missing columns with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = dict(df.dtypes)
    columns = []
    for field in schema:
        quoted_name = f"`{field.name.replace('`', '``')}`"
        if source_types.get(field.name) == field.dataType.simpleString():
            columns.append(quoted_name)
        else:
            value = col(quoted_name) if field.name in source_types else lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(columns)


def with_run_timestamp(df: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Add the run timestamp as a column. Jobs never read the clock, so runs are reproducible."""
    return df.withColumn(name, timestamp_ntz_literal(as_of))


def with_path_parts(df: DataFrame, column: str) -> DataFrame:
    """Add the ``dir_path``, ``file_name``, note name (``fname``) and ``extension`` of a path."""
    return df.withColumns(
        {
            "dir_path": paths.directory(column),
            "file_name": paths.file_name(column),
            "fname": paths.note_name(column),
            "extension": paths.extension(column),
        }
    )


def unnest(
    df: DataFrame, array: ColumnLike, name: str, *keep_cols: ColumnLike
) -> DataFrame:
    """Return one row per non-null array element: ``keep_cols``, then the element as ``name``.

    With a plain ``explode``, Spark infers a filter on the array and pushes it down, which evaluates
    the array expression three times. ``explode_outer`` evaluates it once.
    """
    return df.select(*keep_cols, explode_outer(array).alias(name)).filter(
        isnotnull(name)
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but block predicate pushdown for an expensive expression.

    Spark would inline the expression into every predicate it pushes down. Predicates on a
    generator's output are not pushed down, so exploding a single-element array evaluates it once.
    """
    return df.withColumn(name, explode(F.array(value)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
