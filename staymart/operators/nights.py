"""Bitmask encoding of the calendar: one row per listing and month, one bit per night.

Masks are aggregated with a bitwise OR, which removes duplicates before the shuffle and reduces it to about a
thirtieth of the calendar. Downstream windows run over a listing's months, or one month's distinct prices,
instead of daily rows. The input calendar may be unaggregated or pre-aggregated by month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.operators.tallies import ensure_month_masks
from staymart.schemas import SNAPSHOT_KEY

LISTING_CALENDAR_KEY = (*SNAPSHOT_KEY, "listing_id")
NIGHT_KEY = (*LISTING_CALENDAR_KEY, "calendar_date")

_STATE_CONDITIONS = {"open": "available = 'true'", "closed": "available = 'false'"}

# Explode to one row per bit position, which is the day offset from the first of the month.
EXPLODE_DAYS = "explode(sequence(0, 30)) AS day"


def build_month_masks(
    calendar: DataFrame, *group_cols: str, **conditions: str
) -> DataFrame:
    """Build a bitmask of the nights matching each named condition, per listing, snapshot and ``month``.

    ``group_cols`` are additional grouping columns. Rows with a null listing id or date set no bits, but their
    snapshot still appears in the result.
    """
    days_mask = "if(listing_id IS NULL OR days IS NULL, 0L, days)"
    masks = {
        name: f"bit_or(if({condition}, {days_mask}, 0L))"
        for name, condition in conditions.items()
    }
    return (
        ensure_month_masks(calendar)
        .groupBy(*LISTING_CALENDAR_KEY, "month", *group_cols)
        .agg(*named_columns(**masks))
    )


def build_availability_masks(calendar: DataFrame) -> DataFrame:
    """Build monthly bitmasks of ``open`` and ``closed`` nights. A night is open if any of its rows is available."""
    masks = build_month_masks(calendar, **_STATE_CONDITIONS)
    return masks.selectExpr(
        *LISTING_CALENDAR_KEY, "month", "open", "closed & ~open AS closed"
    )


def build_price_masks(calendar: DataFrame) -> DataFrame:
    """Build a bitmask per listing, month and ``price`` of the nights where it is the ``lowest`` positive price.

    Each row also includes the ``open`` and ``closed`` masks for the whole month.
    """
    month_key = [*LISTING_CALENDAR_KEY, "month"]
    lower_price_window = over(
        month_key, "price", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return build_month_masks(
        calendar, "price", priced="price > 0", **_STATE_CONDITIONS
    ).select(
        *month_key,
        "price",
        *named_columns(
            lowest=f"priced & ~coalesce(bit_or(priced) {lower_price_window}, 0)",
            open=f"bit_or(open) {over(month_key)}",
            closed=f"bit_or(closed) {over(month_key)} & ~bit_or(open) {over(month_key)}",
        ),
    )


def find_consecutive_runs(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``run_start`` and ``run_end`` of each run of consecutive nights set in ``mask``, per key.

    Only the first and last night of each run are expanded into rows.
    """
    month_window = over(keys, "month")
    previous_night_bit = f"if(lag(month) {month_window} = add_months(month, -1), lag(ends_set) {month_window}, 0)"
    next_night_bit = f"if(lead(month) {month_window} = add_months(month, 1), lead(mask) {month_window} & 1, 0)"
    boundaries = (
        masks.filter("mask != 0")
        .selectExpr("*", "dayofmonth(last_day(month)) - 1 AS last_day")
        .selectExpr("*", "getbit(mask, last_day) AS ends_set")
        .select(
            *keys,
            "month",
            *named_columns(
                firsts=f"mask & ~(shiftleft(mask, 1) | {previous_night_bit})",
                lasts=f"mask & ~(shiftright(mask, 1) | shiftleft({next_night_bit}, last_day))",
            ),
        )
        .selectExpr("*", EXPLODE_DAYS)
        .filter("getbit(firsts | lasts, day) = 1")
        .selectExpr("*", "date_add(month, day) AS run_start")
    )
    run_end = f"if(getbit(lasts, day) = 1, run_start, lead(run_start) {over(keys, 'run_start')})"
    return (
        boundaries.selectExpr("*", f"{run_end} AS run_end")
        .filter("getbit(firsts, day) = 1")
        .select(*keys, "run_start", "run_end")
    )
