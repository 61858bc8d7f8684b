"""Pre-aggregated tables (tallies), in which each row represents ``copies`` identical rows.

Reports aggregate duplicates before joining or shuffling to avoid skew: a listing with a third of all rows
costs no more than any other. Reports that accept pre-aggregated input also accept unaggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns

# Aggregate expressions over pre-aggregated calendar rows.
ROW_COUNT = "sum(copies)"
AVAILABLE_ROW_COUNT = "sum(if(available = 'true', copies, 0))"
PRICED_ROW_COUNT = "sum(if(price > 0, copies, 0))"
PRICE_SUM = "sum(if(price > 0, price * copies, NULL))"


def has_counts(df: DataFrame) -> bool:
    return "copies" in df.columns


def ensure_counts(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column set to 1, unless ``df`` already has one."""
    return df if has_counts(df) else df.selectExpr("*", "1L AS copies")


def ensure_month_masks(calendar: DataFrame) -> DataFrame:
    """Return ``calendar`` with row counts, and with ``month`` and a ``days`` bitmask in place of the date.

    Bit 0 is the first of the month. Both ``month`` and ``days`` are null for rows with a null date.
    """
    if "days" in calendar.columns:
        return calendar
    return ensure_counts(calendar).selectExpr(
        "* EXCEPT (calendar_date)",
        "trunc(calendar_date, 'MM') AS month",
        "shiftleft(1L, dayofmonth(calendar_date) - 1) AS days",
    )


def count_by(df: DataFrame, *group_cols: str) -> DataFrame:
    """Group by ``group_cols`` and return each group's total row count as ``copies``."""
    return ensure_counts(df).groupBy(*group_cols).agg(*named_columns(copies=ROW_COUNT))


def count_by_month(calendar: DataFrame, *group_cols: str) -> DataFrame:
    """Group by ``group_cols`` and ``month``, merging the ``days`` bitmasks and summing ``copies``."""
    return (
        ensure_month_masks(calendar)
        .groupBy(*group_cols, "month")
        .agg(*named_columns(days="bit_or(days)", copies=ROW_COUNT))
    )
