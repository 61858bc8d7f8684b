"""Data quality checks for missing and unparseable values in raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.cleaning.tables import with_pushdown_barrier
from staymart.functions import cells
from staymart.functions.expressions import literals, named_columns
from staymart.schemas import PARSED_TYPES, SNAPSHOT_KEY, Dataset, Kind


def missing_value_profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count nulls, null tokens and unparseable values per snapshot and raw column."""
    profile_exprs = (
        f"""struct('{column}' AS column_name, count(*) AS row_count, count(*) - count(`{column}`) AS null_cells,
            count_if(`{column}` IN ({literals(cells.NULL_TOKENS)})) AS token_cells,
            count_if({cells.is_unparseable(f"`{column}`", kind)}) AS lost_cells)"""
        for column, kind in dataset.cells.items()
    )
    profiles = raw.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(profiles=f"array({', '.join(profile_exprs)})")
    )
    return profiles.selectExpr(*SNAPSHOT_KEY, "inline_outer(profiles)")


def find_rejected_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return raw rows with an unparseable number, price or date, listing the failures in ``rejected_columns``."""
    rejected_name_exprs = ", ".join(
        f"if({cells.is_unparseable(f'`{column}`', kind)}, '{column}', NULL)"
        for column, kind in _get_parsed_columns(dataset).items()
    )
    flagged = with_pushdown_barrier(
        raw.selectExpr("*", f"concat_ws(',', {rejected_name_exprs}) AS rejected"),
        ["rejected"],
    )
    return flagged.filter("rejected != ''").selectExpr(
        "* EXCEPT (rejected)", "split(rejected, ',') AS rejected_columns"
    )


def rejected_values(rejected: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each unparseable value from ``find_rejected_rows`` per column, with its first and last snapshot."""
    map_entries = ", ".join(
        f"'{column}', `{column}`" for column in _get_parsed_columns(dataset)
    )
    return (
        rejected.selectExpr("*", "explode(rejected_columns) AS column_name")
        .groupBy(
            "column_name", *named_columns(raw_value=f"map({map_entries})[column_name]")
        )
        .agg(
            *named_columns(
                cells="count(*)",
                first_snapshot="min(snapshot_date)",
                last_snapshot="max(snapshot_date)",
            )
        )
    )


def _get_parsed_columns(dataset: Dataset) -> dict[str, Kind]:
    return {
        column: kind for column, kind in dataset.cells.items() if kind in PARSED_TYPES
    }
