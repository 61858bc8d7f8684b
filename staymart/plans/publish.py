"""Publish raw tables as Parquet for analysis or as CSV for data exchange, and migrate CSV tables to Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from staymart.cleaning.tables import clean
from staymart.functions.expressions import named_columns
from staymart.operators.combine import union_dataset_reports, stacked
from staymart.plans.ingest import INGEST_PARTITION_KEY, PARTITIONS_PER_RUN
from staymart.schemas import DATASETS, SNAPSHOT_KEY, Dataset
from staymart.session import run_concurrently
from staymart.sources import csv_files, storage, tables
from staymart.sources import deliveries as delivered
from staymart.sources.csv_tables import CsvTable, Dialect


class MigrationError(RuntimeError):
    """Raised when a migrated table's row counts do not match the source CSV table."""


def publish(
    raw_df: DataFrame, dataset: Dataset, warehouse: str, *, by_snapshot: bool = False
) -> tables.PartitionedTable:
    """Clean raw rows and write them to the dataset's table, overwriting only the affected snapshot partitions.

    Set ``by_snapshot`` if the input is already partitioned by snapshot, to skip the shuffle that prevents small files.
    """
    table = tables.get_published_table(raw_df.sparkSession, warehouse, dataset)
    table.write(
        clean(raw_df if by_snapshot else tables.rebalance_for_write(raw_df), dataset)
    )
    return table


def publish_all(
    spark: SparkSession, raw_tables: Mapping[Dataset, DataFrame], warehouse: str
) -> None:
    run_concurrently(
        spark,
        lambda dataset: publish(raw_tables[dataset], dataset, warehouse),
        raw_tables,
    )


def export(
    raw_df: DataFrame,
    dataset: Dataset,
    folder: str,
    dialect: Dialect = Dialect.QUOTED,
    *,
    gzipped: bool = False,
) -> CsvTable:
    """Clean raw rows and write them as CSV under ``{folder}/{dataset}``, overwriting only the affected snapshots."""
    table = CsvTable(
        raw_df.sparkSession, f"{folder}/{dataset.name}", dataset, dialect, gzipped
    )
    table.write(clean(tables.rebalance_for_write(raw_df), dataset))
    return table


def transform_files(deliveries: DataFrame, folder: str) -> DataFrame:
    """Clean the latest CSV deliveries, write them to quoted CSV tables, and store and return each file's outcome.

    Every partition that has a data file is overwritten, even if its files contain no rows.
    """
    files = delivered.get_latest(deliveries)
    partitions = tables.collect_partitions(
        files.filter(delivered.IS_DATA_FILE), INGEST_PARTITION_KEY
    )
    batches = list(batched(partitions, PARTITIONS_PER_RUN)) or [()]
    record_counts = stacked(
        _transform_partitions(files, deliveries, batch, folder) for batch in batches
    )
    outcomes = csv_files.with_file_outcomes(files, record_counts)
    outcomes = outcomes.selectExpr(
        *csv_files.FILE_COLUMNS, "status", "records AS rows_written", "salvaged_records"
    )
    return storage.write_and_read(outcomes, f"{folder}/outcomes")


def _transform_partitions(
    files: DataFrame,
    deliveries: DataFrame,
    partitions: Sequence[tables.Partition],
    folder: str,
) -> DataFrame:
    """Clean and write the files in ``partitions``, and return the record count per file."""
    spark = deliveries.sparkSession
    blocks = csv_files.unpack(
        tables.filter_to_partitions(files, INGEST_PARTITION_KEY, partitions),
        deliveries,
        readable_if=tables.HAS_STORABLE_CITY,
    )

    def write_dataset(dataset: Dataset) -> None:
        cleaned_df = clean(
            csv_files.raw_rows(csv_files.repartition_blocks(blocks), dataset), dataset
        )
        dataset_partitions = [
            partition[1:] for partition in partitions if partition[0] == dataset.name
        ]
        CsvTable(spark, f"{folder}/{dataset.name}", dataset).replace(
            cleaned_df, dataset_partitions
        )

    with storage.cached(blocks):
        run_concurrently(spark, write_dataset, DATASETS)
        return storage.materialized(
            csv_files.count_records_per_file(blocks), "record-counts"
        )


def migrate(
    spark: SparkSession,
    csv_folder: str,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> DataFrame:
    """Convert quoted CSV tables to Parquet, validate each partition's row count, and return a reconciliation report.

    The report includes the new tables' null counts and price sums, for comparison with other copies of the data.
    """

    def convert_to_parquet(dataset: Dataset) -> tuple[Dataset, DataFrame]:
        csv_df = CsvTable(spark, f"{csv_folder}/{dataset.name}", dataset).read()
        tables.get_published_table(spark, warehouse, dataset).write(csv_df)
        return dataset, csv_df

    def reconcile(csv_df: DataFrame, dataset: Dataset) -> DataFrame:
        aggregates = named_columns(
            parquet_rows="count(*)", **build_control_totals(dataset)
        )
        parquet_totals = (
            tables.get_published_table(spark, warehouse, dataset)
            .read()
            .groupBy(*SNAPSHOT_KEY)
            .agg(*aggregates)
        )
        return (
            csv_df.groupBy(*SNAPSHOT_KEY)
            .agg(*named_columns(csv_rows="count(*)"))
            .join(parquet_totals, list(SNAPSHOT_KEY), "left")
        )

    reconciliation_df = union_dataset_reports(
        dict(run_concurrently(spark, convert_to_parquet, datasets)), reconcile
    )
    reconciliation_df = storage.write_and_read(
        reconciliation_df, f"{warehouse}/migration_check"
    )
    if mismatch := reconciliation_df.filter("NOT csv_rows <=> parquet_rows").first():
        raise MigrationError(f"Row counts differ after conversion: {mismatch}")
    return reconciliation_df


def build_control_totals(dataset: Dataset) -> dict[str, str]:
    """Build the null count and price sum SQL aggregates used to reconcile two copies of a dataset."""
    non_null_count_expr = " + ".join(f"count(`{name}`)" for name in dataset.columns)
    return {
        "null_cells": f"{len(dataset.columns)} * count(*) - ({non_null_count_expr})",
        "price_sum": (
            "sum(price)" if "price" in dataset.cells else "CAST(NULL AS DOUBLE)"
        ),
    }


def read_latest_snapshots(table: tables.PartitionedTable) -> DataFrame:
    """Read each city's latest snapshot. Partitions are pruned by folder name, so older snapshots are never opened."""
    return table.read(dict(table.partitions()).items())
