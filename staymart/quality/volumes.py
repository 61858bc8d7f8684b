"""Row count checks that detect incomplete or duplicated snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.operators.combine import union_dataset_reports
from staymart.schemas import SNAPSHOT_KEY, Dataset


def snapshot_volume_check(
    tables: Mapping[Dataset, DataFrame], *, tolerance: float = 0.25
) -> DataFrame:
    """Compare each dataset's row count per snapshot with its previous non-empty snapshot for the same city.

    ``status`` is missing, first, shrunk or grown (by more than ``tolerance``), or ok. Truncated or duplicated
    deliveries pass value-level checks, so run this check before relying on a new snapshot.
    """
    dataset_names = [dataset.name for dataset in tables]
    preceding_window = over(
        ["dataset", "city"],
        "snapshot_date",
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    status_expr = f"""CASE WHEN row_count = 0 THEN 'missing' WHEN previous_rows IS NULL THEN 'first'
                      WHEN row_count < (1 - {tolerance}) * previous_rows THEN 'shrunk'
                      WHEN row_count > (1 + {tolerance}) * previous_rows THEN 'grown' ELSE 'ok' END"""
    return (
        union_dataset_reports(tables, lambda df, _: df.select(*SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *named_columns(
                **{name: f"count_if(dataset = '{name}')" for name in dataset_names}
            )
        )
        .unpivot(list(SNAPSHOT_KEY), dataset_names, "dataset", "row_count")
        .selectExpr(
            "*", f"last(nullif(row_count, 0), true) {preceding_window} AS previous_rows"
        )
        .selectExpr("*", f"{status_expr} AS status")
    )
