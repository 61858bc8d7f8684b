"""Read the input tables of a data folder, each stored as ``{name}.parquet`` (a file or a folder of files).

A warehouse of published tables can replace the data folder when only cleaned rows are needed. Reports
then skip the cleaning step. Only raw value audits and load jobs require the original data folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from staymart.cleaning.tables import (
    clean,
    clean_monthly_value_counts,
    clean_value_counts,
    with_pushdown_barrier,
)
from staymart.operators.tallies import count_by_month, count_by
from staymart.schemas import (
    CALENDAR,
    DATASETS,
    LISTINGS,
    REVIEWS,
    SNAPSHOT_KEY,
    Dataset,
)
from staymart.sources import deliveries, storage, tables

_DELIVERY_SCHEMA = (
    "delivery_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY"
)

SCHEMAS = {
    **{f"raw_{dataset.name}": dataset.raw_schema for dataset in DATASETS},
    "landed_files": _DELIVERY_SCHEMA,
    "damaged_files": _DELIVERY_SCHEMA,
    "city_manifest": "snapshot STRING, name STRING, files ARRAY<STRING>, base_url STRING",
    "area_census": "city STRING, neighbourhood STRING, census_year INT, residents BIGINT, dwellings BIGINT",
    "city_events": "event_id BIGINT, city STRING, title STRING, start_date DATE, end_date DATE",
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``landed_files``, merged with ``damaged_files`` (exports with malformed quoting) if that table exists."""
    landed = table(spark, data_dir, "landed_files")
    if not storage.exists(spark, f"{data_dir}/damaged_files.parquet"):
        return landed
    return deliveries.merge_feeds(landed, table(spark, data_dir, "damaged_files"))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, *, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if storage.is_file(spark, path) else path
    )


def raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw table."""
    return table(spark, data_dir, f"raw_{dataset.name}")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    return {dataset: raw(spark, data_dir, dataset) for dataset in DATASETS}


def is_published(spark: SparkSession, data_dir: str, dataset: Dataset) -> bool:
    """Return whether ``data_dir`` has a published table and no raw table for the dataset."""
    has_raw = storage.exists(spark, f"{data_dir}/raw_{dataset.name}.parquet")
    return not has_raw and storage.exists(
        spark, tables.get_published_table(spark, data_dir, dataset).folder
    )


def cleaned(
    spark: SparkSession, data_dir: str, dataset: Dataset, *columns: str
) -> DataFrame:
    """Read a dataset's cleaned rows. Specifying ``columns`` makes filters and joins on them cheaper."""
    if is_published(spark, data_dir, dataset):
        return (
            tables.get_published_table(spark, data_dir, dataset)
            .read()
            .select(*columns or ["*"])
        )
    cleaned_df = clean(raw(spark, data_dir, dataset), dataset, columns)
    return with_pushdown_barrier(cleaned_df) if columns else cleaned_df


def listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the city, snapshot date, ``id`` and given columns of the cleaned listings."""
    return cleaned(spark, data_dir, LISTINGS, *SNAPSHOT_KEY, "id", *columns)


def calendar(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the cleaned calendar."""
    return cleaned(spark, data_dir, CALENDAR, *columns)


def reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the cleaned reviews."""
    return cleaned(spark, data_dir, REVIEWS, *columns)


def read_calendar_counts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the given calendar columns with row counts in ``copies``. Intended for low-cardinality columns."""
    return _read_counts(spark, data_dir, CALENDAR, columns)


def read_review_counts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given review columns with row counts in ``copies``. Intended for low-cardinality columns."""
    return _read_counts(spark, data_dir, REVIEWS, columns)


def read_calendar_months(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the given calendar columns by ``month``, with row counts in ``copies`` and a bitmask of ``days`` covered."""
    if is_published(spark, data_dir, CALENDAR):
        return count_by_month(calendar(spark, data_dir), *columns)
    return clean_monthly_value_counts(raw(spark, data_dir, CALENDAR), columns)


def snapshots(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the cleaned ``columns`` for each snapshot date, oldest first.

    Raw input is first staged in a scratch table partitioned by date, so it is scanned once for all dates.
    """
    if is_published(spark, data_dir, dataset):
        source = tables.get_published_table(spark, data_dir, dataset)
    else:
        cleaned_df = clean(
            tables.rebalance_for_write(raw(spark, data_dir, dataset)), dataset, columns
        )
        folder = storage.new_scratch_path(spark, "snapshots")
        source = tables.PartitionedTable(
            spark, folder, cleaned_df.schema, ["snapshot_date"]
        )
        source.write(cleaned_df)
    get_date = itemgetter(-1)
    for _, partitions in groupby(sorted(source.partitions(), key=get_date), get_date):
        yield source.read(partitions).select(*columns)


def _read_counts(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    if is_published(spark, data_dir, dataset):
        return count_by(cleaned(spark, data_dir, dataset), *columns)
    return clean_value_counts(raw(spark, data_dir, dataset), dataset, columns)
