"""Ingestion and publishing jobs that run on the input tables in a data folder.

Each job writes under ``output_dir``, or a new folder in shared scratch storage, and returns a DataFrame
read back from that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.expressions import named_columns
from staymart.market.availability import monthly_calendar_summary
from staymart.operators.combine import union_dataset_reports
from staymart.plans import ingest, publish, reporting
from staymart.plans.end_to_end import SnapshotPipeline
from staymart.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    REVIEWS,
    SNAPSHOT_KEY,
    Dataset,
)
from staymart.sources import csv_files, deliveries, inputs, storage, tables
from staymart.sources.catalog import Database
from staymart.sources.csv_tables import Dialect
from staymart.sources.raw_zone import RawZone

PLAIN_EXPORT_COLUMNS = (
    "id",
    "name",
    "description",
    "host_id",
    "neighbourhood",
    "amenities",
    "accommodates",
    "price",
    "review_scores_rating",
)


def run_snapshots_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "staymart",
) -> DataFrame:
    """Extract, load, register and analyse the manifest's files; return table row counts and the market overview."""
    pipeline = SnapshotPipeline(
        spark, storage.resolve_output_folder(spark, output_dir, "snapshots"), database
    )
    pipeline.run(
        inputs.table(spark, data_dir, "city_manifest"),
        inputs.table(spark, data_dir, "landed_files"),
    )
    datasets_by_alias = {
        "listing_rows": LISTINGS,
        "calendar_rows": CALENDAR,
        "review_rows": REVIEWS,
    }
    published_tables = _read_published_tables(spark, pipeline.database.warehouse)
    row_counts = (
        published_tables[dataset].selectExpr("count(*)").scalar().alias(name)
        for name, dataset in datasets_by_alias.items()
    )
    return pipeline.result("market_overview").select(*row_counts, "*")


def extract_manifest_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the manifest's files into raw folders and report which are missing or corrupt."""
    raw_zone = RawZone(spark, storage.resolve_output_folder(spark, output_dir, "raw"))
    manifest = inputs.table(spark, data_dir, "city_manifest")
    landed_files = inputs.table(spark, data_dir, "landed_files")
    return raw_zone.extract(manifest, landed_files).drop("target")


def scan_raw_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the manifest's files, then list every CSV file in the raw folders with its record count."""
    raw_zone = RawZone(spark, storage.resolve_output_folder(spark, output_dir, "raw"))
    extract_manifest_files(spark, data_dir, raw_zone.folder)
    raw_files = raw_zone.csv_files()
    files = deliveries.with_file_name_metadata(raw_files)
    outcomes = csv_files.with_file_outcomes(
        files, csv_files.count_records_per_file(csv_files.unpack(files, raw_files))
    )
    return outcomes.select("file_name", "dataset", "status", "records")


def transform_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the landed files, write them as fully quoted CSV, and return each file's outcome."""
    landed_files = inputs.table(spark, data_dir, "landed_files")
    outcomes = publish.transform_files(
        landed_files, storage.resolve_output_folder(spark, output_dir, "processed")
    )
    return outcomes.drop("salvaged_records")


def ingest_listing_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed listing files and return the published table."""
    return _ingest_and_read(spark, data_dir, output_dir, LISTINGS)


def ingest_calendar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed calendar files and return the published table."""
    return _ingest_and_read(spark, data_dir, output_dir, CALENDAR)


def ingest_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed review files and return the published table."""
    return _ingest_and_read(spark, data_dir, output_dir, REVIEWS)


def ingest_all_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the landed files and return the row count of every published partition."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    ingest.ingest(inputs.table(spark, data_dir, "landed_files"), warehouse)
    return _count_partition_rows(spark, warehouse, "row_count")


def ingest_with_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid and malformed deliveries together, store each file's outcome, and return per-partition metrics."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    all_deliveries = inputs.read_all_deliveries(spark, data_dir)
    ingest.ingest(all_deliveries, warehouse)
    outcomes = storage.write_and_read(
        ingest.get_file_outcomes(all_deliveries, warehouse), f"{warehouse}/outcomes"
    )
    file_aggregates = {
        "files": "count(*)",
        "unreadable_files": "count_if(status = 'unreadable')",
        "salvaged_files": "count_if(salvaged_records > 0)",
        "salvaged_rows": "coalesce(sum(salvaged_records), 0)",
    }

    def compute_snapshot_metrics(df: DataFrame, dataset: Dataset) -> DataFrame:
        text_expr = {LISTINGS: "description", REVIEWS: "comments"}.get(dataset, "''")
        aggregates = {
            "listings": f"count(DISTINCT {dataset.listing_column})",
            "text_chars": f"sum(length({text_expr}))",
        }
        return _aggregate_by_snapshot(
            df,
            row_count="count(*)",
            **aggregates,
            **publish.build_control_totals(dataset),
        )

    count_cols = ["row_count", "listings", "null_cells", "text_chars"]
    return (
        outcomes.filter(deliveries.IS_DATA_FILE)
        .groupBy(*ingest.INGEST_PARTITION_KEY)
        .agg(*named_columns(**file_aggregates))
        .join(
            union_dataset_reports(
                _read_published_tables(spark, warehouse), compute_snapshot_metrics
            ),
            list(ingest.INGEST_PARTITION_KEY),
            "left",
        )
        .fillna(0, count_cols)
        .select(
            *ingest.INGEST_PARTITION_KEY, *file_aggregates, *count_cols, "price_sum"
        )
    )


def reload_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file's earliest delivery, then its latest, and compare partition row counts before and after."""
    warehouse = storage.new_scratch_path(spark, "warehouse")
    landed_files = inputs.table(spark, data_dir, "landed_files")
    ingest.ingest(landed_files, warehouse, files=deliveries.get_earliest(landed_files))
    counts_before = storage.materialized(
        _count_partition_rows(spark, warehouse, "rows_before"), "rows-before"
    )
    ingest.ingest(landed_files, warehouse)
    return (
        deliveries.with_file_name_metadata(
            landed_files.groupBy("file_name").agg(
                *named_columns(repeated="count(*) > 1")
            )
        )
        .filter(deliveries.IS_DATA_FILE)
        .groupBy(*ingest.INGEST_PARTITION_KEY)
        .agg(*named_columns(replaced="bool_or(repeated)"))
        .join(counts_before, list(ingest.INGEST_PARTITION_KEY), "left")
        .join(
            _count_partition_rows(spark, warehouse, "rows_after"),
            list(ingest.INGEST_PARTITION_KEY),
            "left",
        )
        .fillna({"rows_before": 0, "rows_after": 0})
    )


def resume_interrupted_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: load all listings, write calendar output without updating the ledger, then restart.

    ``finished_in_run`` is 1 before the crash and 2 after it, regardless of how many ledger runs each phase takes.
    """
    warehouse = storage.new_scratch_path(spark, "warehouse")
    landed_files = inputs.table(spark, data_dir, "landed_files")
    ingest.ingest(landed_files, warehouse, [LISTINGS])
    with ingest.started_run(landed_files, warehouse, [CALENDAR]) as interrupted_run:
        interrupted_run.write(CALENDAR)
    last_run_before_restart = storage.get_last_run_number(
        spark, ingest.ledger(spark, warehouse).folder
    )
    ingest.ingest(landed_files, warehouse)
    return (
        ingest.ledger(spark, warehouse)
        .read()
        .filter("readable")
        .groupBy(*ingest.INGEST_PARTITION_KEY)
        .agg(
            *named_columns(
                finished_in_run=f"if(max(run) <= {last_run_before_restart}, 1, 2)",
                files="count(*)",
            )
        )
        .join(
            _count_partition_rows(spark, warehouse, "row_count"),
            list(ingest.INGEST_PARTITION_KEY),
            "left",
        )
        .fillna({"row_count": 0})
    )


def publish_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish the three raw tables, and count the rows and listings of each partition."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    publish.publish_all(spark, inputs.read_raw_tables(spark, data_dir), warehouse)
    return union_dataset_reports(
        _read_published_tables(spark, warehouse),
        lambda df, dataset: _aggregate_by_snapshot(
            df,
            row_count="count(*)",
            listings=f"count(DISTINCT {dataset.listing_column})",
        ),
    )


def publish_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and publish only the reviews, and return the published table."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    return publish.publish(
        inputs.raw(spark, data_dir, REVIEWS), REVIEWS, warehouse
    ).read()


def scan_latest_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the calendar, then summarise each city's latest snapshot by month, pruning older partitions."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    table = publish.publish(inputs.raw(spark, data_dir, CALENDAR), CALENDAR, warehouse)
    return monthly_calendar_summary(publish.read_latest_snapshots(table))


def scan_latest_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the listings, then read names and prices from only the latest snapshot of each city."""
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    table = publish.publish(inputs.raw(spark, data_dir, LISTINGS), LISTINGS, warehouse)
    return publish.read_latest_snapshots(table).select(
        *SNAPSHOT_KEY, "id", "name", "price"
    )


def rebuild_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "staymart_catalog",
) -> DataFrame:
    """Publish the raw tables, register them in a fresh database, and return row and column counts per partition."""
    catalog = _publish_and_register(spark, data_dir, output_dir, database)
    partition_stats = union_dataset_reports(
        {dataset: catalog.table(dataset) for dataset in DATASETS},
        lambda df, _: _aggregate_by_snapshot(
            df, row_count="count(*)", column_count=str(len(df.columns))
        ),
    )
    return storage.materialized(
        partition_stats.withColumnRenamed("dataset", "table_name"), "catalog-partitions"
    )


def reset_database(
    spark: SparkSession, data_dir: str, database: str = "staymart_reset"
) -> DataFrame:
    """Check that a database reset preserves data: register the reviews, reset, and count the rows still in storage."""
    catalog = Database(spark, database, storage.new_scratch_path(spark, "warehouse"))
    table = publish.publish(
        inputs.raw(spark, data_dir, REVIEWS), REVIEWS, catalog.warehouse
    )
    catalog.rebuild()
    catalog.reset()
    is_registered = spark.catalog.tableExists(catalog.table_name(REVIEWS))
    return _aggregate_by_snapshot(
        table.read(), stored_rows="count(*)", registered=str(is_registered)
    )


def register_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "staymart_csv",
) -> DataFrame:
    """Export the reviews as CSV, register an external table over the files, and query it by name."""
    catalog = Database(
        spark, database, storage.resolve_output_folder(spark, output_dir, "exports")
    )
    csv_table = publish.export(
        inputs.raw(spark, data_dir, REVIEWS), REVIEWS, catalog.warehouse
    )
    catalog.reset()
    catalog.register(REVIEWS, csv_options=csv_table.options)
    partition_stats = _aggregate_by_snapshot(
        catalog.table(REVIEWS), row_count="count(*)", latest_review="max(review_date)"
    )
    return storage.materialized(partition_stats, "catalog-partitions")


def recover_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "staymart_recovered",
) -> DataFrame:
    """Publish the reviews to an already registered table's location, and recover the new partitions."""
    catalog = Database(
        spark, database, storage.resolve_output_folder(spark, output_dir, "warehouse")
    )
    catalog.rebuild()
    publish.publish(inputs.raw(spark, data_dir, REVIEWS), REVIEWS, catalog.warehouse)
    catalog.recover_partitions(REVIEWS)
    return storage.materialized(
        _aggregate_by_snapshot(catalog.table(REVIEWS), row_count="count(*)"),
        "catalog-partitions",
    )


def run_all_analyses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "staymart_analyses",
) -> DataFrame:
    """Publish and register the raw tables, store all eleven analysis results, and return their primary metrics."""
    catalog = _publish_and_register(spark, data_dir, output_dir, database)
    return reporting.extract_primary_metrics(
        reporting.run_analyses(catalog, f"{catalog.warehouse}/results")
    )


def export_quoted_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned reviews as fully quoted CSV and read them back."""
    return _export_and_read(spark, data_dir, output_dir, REVIEWS, Dialect.QUOTED)


def export_quoted_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned listings as fully quoted CSV and read their 79 source columns back."""
    return _export_and_read(spark, data_dir, output_dir, LISTINGS, Dialect.QUOTED).drop(
        "processed_date"
    )


def export_plain_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned reviews as minimally quoted CSV and read them back."""
    return _export_and_read(spark, data_dir, output_dir, REVIEWS, Dialect.PLAIN)


def export_plain_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned listings as minimally quoted CSV and read their main columns back."""
    return _export_and_read(
        spark, data_dir, output_dir, LISTINGS, Dialect.PLAIN
    ).select(*PLAIN_EXPORT_COLUMNS, *SNAPSHOT_KEY)


def _ingest_and_read(
    spark: SparkSession, data_dir: str, output_dir: str | None, dataset: Dataset
) -> DataFrame:
    warehouse = storage.resolve_output_folder(spark, output_dir, "warehouse")
    ingest.ingest(inputs.table(spark, data_dir, "landed_files"), warehouse, [dataset])
    return tables.get_published_table(spark, warehouse, dataset).read()


def _export_and_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    dataset: Dataset,
    dialect: Dialect,
) -> DataFrame:
    folder = storage.resolve_output_folder(spark, output_dir, "exports")
    return publish.export(
        inputs.raw(spark, data_dir, dataset), dataset, folder, dialect
    ).read()


def _publish_and_register(
    spark: SparkSession, data_dir: str, output_dir: str | None, database: str
) -> Database:
    catalog = Database(
        spark, database, storage.resolve_output_folder(spark, output_dir, "warehouse")
    )
    publish.publish_all(
        spark, inputs.read_raw_tables(spark, data_dir), catalog.warehouse
    )
    catalog.rebuild()
    return catalog


def _read_published_tables(
    spark: SparkSession, warehouse: str
) -> dict[Dataset, DataFrame]:
    return {
        dataset: tables.get_published_table(spark, warehouse, dataset).read()
        for dataset in DATASETS
    }


def _count_partition_rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return union_dataset_reports(
        _read_published_tables(spark, warehouse),
        lambda df, _: _aggregate_by_snapshot(df, **{name: "count(*)"}),
    )


def _aggregate_by_snapshot(rows: DataFrame, **aggregates: str) -> DataFrame:
    return rows.groupBy(*SNAPSHOT_KEY).agg(*named_columns(**aggregates))
