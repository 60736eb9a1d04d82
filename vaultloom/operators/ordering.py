"""Consecutive global row numbers, without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from vaultloom.functions import ColumnLike
from vaultloom.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "position"
) -> DataFrame:
    """Prepend a column that numbers all rows from 1 in the given order.

    Rows are range-partitioned and numbered within each partition. Per-partition counts then give
    the offsets that make those numbers global. The partitions are materialized first because their
    bounds come from a sample and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets = [0] * (stats[-1][0] + 1 if stats else 1)
    rows_before = 0
    for partition_id, min_row_id, num_rows in stats:
        offsets[partition_id] = rows_before + 1 - min_row_id
        rows_before += num_rows
    row_number = expr(f"_row + array({', '.join(map(str, offsets))})[_range]")
    return partitioned.select(row_number.alias(name), *df.columns)
