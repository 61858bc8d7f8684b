"""Clean whole tables, either row by row or pre-aggregated for reports that only need value counts."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions import cells
from staymart.operators.tallies import count_by_month, count_by
from staymart.schemas import CALENDAR, SNAPSHOT_KEY, Dataset


def clean(
    raw_df: DataFrame,
    dataset: Dataset,
    columns: Sequence[str] | None = None,
    *,
    carry: Sequence[str] = (),
    null_tokens: Sequence[str] = cells.NULL_TOKENS,
    processed_date: datetime.date | None = None,
) -> DataFrame:
    """Clean and cast raw string columns to the dataset's schema, without dropping or shuffling rows.

    Schema columns missing from ``raw_df`` are filled with null, and extra columns are dropped unless
    listed in ``carry``. ``columns`` selects a subset of the schema. ``processed_date`` defaults to today.
    """
    exprs = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})"
        for field in dataset.schema
    }
    exprs["processed_date"] = (
        f"DATE '{processed_date.isoformat()}'" if processed_date else "current_date()"
    )
    input_columns = set(raw_df.columns)
    if "city" in input_columns:
        exprs["city"] = "city"
    if "snapshot_date" in input_columns:
        exprs["snapshot_date"] = "CAST(snapshot_date AS DATE)"
    for raw_name, kind in dataset.cells.items():
        if raw_name in input_columns:
            exprs[dataset.column_of(raw_name)] = cells.clean_cell(
                f"`{raw_name}`", kind, null_tokens
            )
    output_columns = columns or dataset.schema.names
    return raw_df.selectExpr(
        *(f"{exprs[name]} AS `{name}`" for name in output_columns), *carry
    )


def with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Block predicate pushdown on newly cleaned ``columns`` that a report will filter or join on.

    Spark pushes a filter below a projection by inlining the expression, which would evaluate each rule two
    or three times per row without pruning any data. Filters on a generator's output cannot be pushed down, so
    these columns are routed through one. Defaults to all but city and snapshot, whose filters can prune data.
    """
    barrier_columns = columns or [
        name for name in df.columns if name not in SNAPSHOT_KEY
    ]
    other_columns = (f"`{name}`" for name in df.columns if name not in barrier_columns)
    return df.selectExpr(
        *other_columns,
        f"inline(array(struct({', '.join(f'`{name}`' for name in barrier_columns)})))",
    )


def clean_value_counts(
    raw_df: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Clean each distinct combination of raw values for ``columns`` once, with its row count in ``copies``.

    A calendar has only a few distinct prices per listing and a few hundred dates overall, so aggregating
    first avoids most of the cleaning. Different raw values that clean to the same value stay in separate rows.
    """
    raw_names = {dataset.column_of(raw_name): raw_name for raw_name in dataset.cells}
    counts_df = count_by(raw_df, *(raw_names.get(name, name) for name in columns))
    return with_pushdown_barrier(clean(counts_df, dataset, columns, carry=["copies"]))


def clean_monthly_value_counts(
    raw_calendar: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``clean_value_counts``, but per ``month`` and with a bitmask of the ``days`` the counted rows fall on."""
    counts_df = count_by_month(
        clean(raw_calendar, CALENDAR, ["calendar_date"], carry=columns), *columns
    )
    return with_pushdown_barrier(
        clean(counts_df, CALENDAR, columns, carry=["month", "days", "copies"])
    )
