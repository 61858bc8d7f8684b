"""Helpers for unioning DataFrames with the same schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from staymart.schemas import Dataset


def stacked(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), frames)


def union_dataset_reports(
    tables: Mapping[Dataset, DataFrame],
    report_fn: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a leading ``dataset`` column."""
    return stacked(
        report_fn(df, dataset).selectExpr(f"'{dataset.name}' AS dataset", "*")
        for dataset, df in tables.items()
    )
