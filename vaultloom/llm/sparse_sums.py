"""Distributed summation of large sparse vectors, such as updates to a model's embeddings.

Each vector is reshaped into fixed-width rows. Only nonzero rows are packed into binary blocks and
shuffled, so shuffle size scales with the nonzero data rather than the vector length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from vaultloom.llm import ragged
from vaultloom.llm.running import Batches

BLOCKS_SCHEMA = "block int, rows binary, values binary"

_ROWS_PER_BLOCK = 512
_PARTITIONS_PER_SUM = 256


@dataclass(frozen=True)
class SparseVectors:
    """Sparse block encoding for vectors of length ``size``, split into rows of ``width`` values."""

    size: int
    width: int

    def pack(self, vector: np.ndarray) -> pa.RecordBatch:
        """Pack a vector's nonzero rows into float32 blocks."""
        matrix = np.pad(np.float32(vector), (0, -self.size % self.width)).reshape(
            -1, self.width
        )
        row_idx = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
        bounds = ragged.run_bounds(row_idx // _ROWS_PER_BLOCK)
        return pa.record_batch(
            {
                "block": row_idx[bounds[:-1]] // _ROWS_PER_BLOCK,
                "rows": ragged.to_binary(row_idx, bounds),
                "values": ragged.to_binary(
                    matrix[row_idx].ravel(), bounds * self.width
                ),
            }
        )

    def total(self, blocks: DataFrame) -> np.ndarray:
        """Sum all packed vectors using a two-level tree aggregation.

        Each block is summed within groups of partitions and then across groups, so no task receives
        a block from every partition and only one vector is collected to the driver.
        """

        def sum_partition(batches: Batches) -> Batches:
            yield self.pack(self._sum(batches))

        partition_group = floor(spark_partition_id() / _PARTITIONS_PER_SUM)
        grouped = blocks.withColumn("neighbours", partition_group).repartition(
            "block", "neighbours"
        )
        sums = (
            grouped.mapInArrow(sum_partition, BLOCKS_SCHEMA)
            .repartition("block")
            .mapInArrow(sum_partition, BLOCKS_SCHEMA)
        )
        return self._sum(sums.toArrow().to_batches())

    def _sum(self, batches: Batches) -> np.ndarray:
        matrix = np.zeros((-(-self.size // self.width), self.width))
        for batch in batches:
            row_idx, values = (
                ragged.from_binary(batch[name])[0] for name in ("rows", "values")
            )
            np.add.at(
                matrix,
                row_idx.view(np.int32),
                values.view(np.float32).reshape(-1, self.width),
            )
        return matrix.ravel()[: self.size]
