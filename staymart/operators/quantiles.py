"""Exact order statistics of positive values, without sorting a whole group in a single task.

Rows are pre-aggregated into value counts, which are then summed into narrow logarithmic buckets. Each group
has a bounded number of buckets, and only those containing a requested rank are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.operators.tallies import count_by

# Each bucket has a relative width of about 0.4%.
BUCKETS_PER_LOG_UNIT = 256


def compute_order_statistics(
    rows: DataFrame, keys: Sequence[str], value_col: str, **ranks: str
) -> DataFrame:
    """Compute each group's size ``n``, ``mean`` and value at each named rank. Accepts pre-aggregated rows.

    Ranks are 1-based in ascending order and given as SQL expressions over ``n``, such as ``(n + 3) div 4``.
    """
    value_counts, buckets = _bucket_values(rows, keys, value_col)
    contains_rank = " OR ".join(
        f"({rank}) - band_before BETWEEN 1 AND band_copies" for rank in ranks.values()
    )
    rank_aggs = {
        name: f"max(if(({rank}) - before BETWEEN 1 AND copies, {value_col}, NULL))"
        for name, rank in ranks.items()
    }
    return (
        _with_rank_offsets(value_counts, buckets.filter(contains_rank), value_col)
        .groupBy(*keys)
        .agg(*named_columns(n="max(n)", mean="max(mean)", **rank_aggs))
    )


def compute_medians(
    rows: DataFrame, keys: Sequence[str], value_col: str, **ranks: str
) -> DataFrame:
    """Extend ``compute_order_statistics`` with the ``median``, averaging the middle two values for even ``n``."""
    stats = compute_order_statistics(
        rows,
        keys,
        value_col,
        lower_middle="(n + 1) div 2",
        upper_middle="n div 2 + 1",
        **ranks,
    )
    return stats.selectExpr(
        *keys, "n", "mean", "lower_middle / 2 + upper_middle / 2 AS median", *ranks
    )


def positions(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each distinct value's count (``copies``) and the count of smaller values (``before``), per group."""
    return _with_rank_offsets(*_bucket_values(rows, keys, value_col), value_col).select(
        *keys, value_col, "copies", "before"
    )


def _bucket_values(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> tuple[DataFrame, DataFrame]:
    # A struct join key is null-safe for the group keys and lets both sides of the join share one scan.
    bucket_key = f"struct({', '.join(keys)}, level) AS band"
    value_counts = count_by(rows, *keys, value_col).selectExpr(
        "*", f"floor(ln({value_col}) * {BUCKETS_PER_LOG_UNIT}) AS level"
    )
    buckets = (
        value_counts.groupBy(*keys, "level")
        .agg(
            *named_columns(
                band_copies="sum(copies)", band_sum=f"sum({value_col} * copies)"
            )
        )
        .selectExpr(
            bucket_key,
            "band_copies",
            f"sum(band_copies) {over(keys, 'level')} - band_copies AS band_before",
            f"sum(band_copies) {over(keys)} AS n",
            f"sum(band_sum) {over(keys)} / sum(band_copies) {over(keys)} AS mean",
        )
    )
    return value_counts.selectExpr("*", bucket_key), buckets


def _with_rank_offsets(
    value_counts: DataFrame, buckets: DataFrame, value_col: str
) -> DataFrame:
    rank_offset = (
        f"band_before + sum(copies) {over(['band'], value_col)} - copies AS before"
    )
    return value_counts.join(buckets, "band").selectExpr("*", rank_offset)
