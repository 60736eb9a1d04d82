"""Parquet table upserts whose cost scales with batch size rather than table size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from vaultloom.operators.keyed import semi_join_batch, keep_first_per_key
from vaultloom.schemas import BOOLEAN, LONG, Table, struct
from vaultloom.sources.state import State

_UPSERT_METADATA_SCHEMA = struct(version=LONG, withdrawn=BOOLEAN)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: changes are appended, and reads return the latest row per key.

    The state compacts appended parts of similar size. The table is rewritten to drop superseded
    rows only when it exceeds ``max_parts`` parts, which takes thousands of appends.
    """

    table: Table
    keys: tuple[str, ...]
    max_parts: int = 28

    def read(self, state: State) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._current(state, state.read(self._stored)).drop(
            *_UPSERT_METADATA_SCHEMA.names
        )

    def lookup(self, state: State, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, deduplicating only the matches."""
        stored_df = state.read(self._stored).join(keys_df, list(self.keys), "left_semi")
        return self._current(state, stored_df).select(self.table.schema.names)

    def lookup_by(self, state: State, batch_df: DataFrame, join_col: str) -> DataFrame:
        """Return the current rows that match a materialized batch on ``join_col``.

        The value of ``join_col`` must never change for a given key.
        """
        stored_df = semi_join_batch(state.read(self._stored), batch_df, join_col)
        return self._current(state, stored_df).select(self.table.schema.names)

    def upsert(
        self, state: State, updates_df: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Stage upserts for the rows in ``updates_df`` and deletes for those in ``withdrawn``."""
        changes_df = updates_df.withColumn("withdrawn", lit(False))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("withdrawn", lit(True))
            )
        stored_df = state.append(
            self._stored, changes_df.withColumn("version", lit(state.version))
        )
        if len(state.locations(self.table.name)) > self.max_parts:
            state.replace(self._stored, self._current(state, stored_df))

    @property
    def _stored(self) -> Table:
        return self.table.widened(_UPSERT_METADATA_SCHEMA)

    def _current(self, state: State, stored_df: DataFrame) -> DataFrame:
        if len(state.locations(self.table.name)) > 1:
            stored_df = keep_first_per_key(stored_df, self.keys, [desc("version")])
        return stored_df.filter("NOT withdrawn")
