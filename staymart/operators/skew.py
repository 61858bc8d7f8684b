"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staymart.sources.storage import materialized


class LookupTable:
    """A narrow table with one row per key, materialized and counted once to choose a safe join strategy.

    Tables of up to ``max_broadcast_rows`` are broadcast. Larger ones use a salted join that spreads each key
    over up to ``salts`` tasks. Lookup rows are replicated only for the salts that occur with their key, so
    rare keys are not needlessly duplicated.
    """

    def __init__(
        self, table: DataFrame, *, max_broadcast_rows: int = 500_000, salts: int = 1024
    ) -> None:
        self.table = materialized(table, "lookup")
        self._is_small = self.table.count() <= max_broadcast_rows
        self._salts = salts

    def attach(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        *,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to the lookup table, matching ``join_keys`` to the table's leading columns.

        The salt is hashed from the ``spread_by`` columns, which should vary within a join key.
        """
        lookup = self.table.toDF(*join_keys, *self.table.columns[len(join_keys) :])
        if self._is_small:
            return df.join(broadcast(lookup), list(join_keys), how)
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64({', '.join(spread_by)}), {self._salts}) AS salt"
        )
        salted_lookup = (
            salted_df.select(*join_keys, "salt")
            .distinct()
            .join(lookup, list(join_keys))
        )
        return salted_df.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")
