"""Streaming ingestion of delivered files into the three published tables.

The tables have the same layout and schema as in a batch load. Ingestion state is stored alongside them: a ledger
tracks which delivery of each file name is loaded and in which batch, and ``deliveries`` stores each batch's cleaned
rows with their delivery id. A micro-batch rebuilds only the published snapshots that its files belong to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from staymart.cleaning.tables import clean
from staymart.functions.expressions import named_columns
from staymart.schemas import DATASETS, SNAPSHOT_KEY, Dataset
from staymart.session import run_concurrently
from staymart.sources import csv_files, storage, tables
from staymart.sources import deliveries as delivered
from staymart.sources.tables import PartitionedTable, collect_partitions
from staymart.streaming import sinks

_LEDGER_SCHEMA = """file_name STRING, delivery_id BIGINT, landed_at TIMESTAMP_NTZ, city STRING,
    snapshot_date DATE, dataset STRING, status STRING, records BIGINT, salvaged_records BIGINT, batch BIGINT"""


@dataclass(frozen=True)
class StreamingWarehouse:
    """The tables, ingestion ledger and checkpoint for one stream of deliveries."""

    spark: SparkSession
    folder: str

    def follow(
        self, deliveries: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that loads each file, unless a newer delivery with the same name is already loaded."""
        return sinks.start(deliveries, self.folder, self.load_batch, trigger_interval)

    def table(self, dataset: Dataset) -> PartitionedTable:
        """Return the dataset's published table."""
        return tables.get_published_table(self.spark, self.folder, dataset)

    def delivered_rows(self, dataset: Dataset) -> PartitionedTable:
        """Return the staging table: the published rows plus ``delivery_id`` and ``batch`` lineage columns."""
        schema = dataset.schema.add("delivery_id", LongType()).add("batch", LongType())
        return PartitionedTable(
            self.spark,
            f"{self.folder}/deliveries/{dataset.name}",
            schema,
            [*SNAPSHOT_KEY, "batch"],
        )

    @property
    def ledger(self) -> PartitionedTable:
        """The table of applied deliveries, each with its ``status``: bad_name, skipped, unreadable or ok."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/ledger",
            StructType.fromDDL(_LEDGER_SCHEMA),
            ["batch"],
        )

    def load_batch(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Replays are idempotent because only earlier batches' ledger entries are used."""
        new_files = storage.materialized(
            self._newer_than_loaded(deliveries, batch_id), "arrived-files"
        )
        superseded = new_files.filter("loaded.records > 0").selectExpr(
            "dataset", *SNAPSHOT_KEY, "loaded.batch", "loaded.delivery_id"
        )
        all_stale_partitions = collect_partitions(
            superseded, ["dataset", *SNAPSHOT_KEY, "batch"]
        )

        with storage.cached(
            csv_files.unpack(
                new_files, deliveries, readable_if=tables.HAS_STORABLE_CITY
            )
        ) as blocks:
            incoming_partitions = collect_partitions(
                blocks.filter("header IS NOT NULL"), ["dataset", *SNAPSHOT_KEY]
            )

            def load_dataset(dataset: Dataset) -> None:
                stale_partitions = [
                    key[1:] for key in all_stale_partitions if key[0] == dataset.name
                ]
                if affected_partitions := {
                    key[1:3]
                    for key in incoming_partitions + all_stale_partitions
                    if key[0] == dataset.name
                }:
                    staging = self.delivered_rows(dataset)
                    raw_df = csv_files.raw_rows(
                        csv_files.repartition_blocks(blocks), dataset
                    )
                    cleaned_df = clean(
                        raw_df, dataset, carry=["delivery_id", f"{batch_id}L AS batch"]
                    )
                    staging.replace(
                        cleaned_df.unionByName(
                            staging.read(stale_partitions).join(
                                superseded, "delivery_id", "left_anti"
                            )
                        ),
                        stale_partitions,
                    )
                    current_df = staging.read(affected_partitions).drop(
                        "delivery_id", "batch"
                    )
                    self.table(dataset).replace(
                        tables.rebalance_for_write(current_df), affected_partitions
                    )

            run_concurrently(deliveries.sparkSession, load_dataset, DATASETS)
            outcomes = csv_files.with_file_outcomes(
                new_files.drop("loaded"), csv_files.count_records_per_file(blocks)
            )
            self.ledger.write(outcomes.selectExpr("*", f"{batch_id}L AS batch"))

    def _newer_than_loaded(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's latest delivery per file name, if it supersedes the one already ``loaded``."""
        latest_loaded = (
            self.ledger.read()
            .filter(f"batch < {batch_id}")
            .groupBy("file_name")
            .agg(
                *named_columns(
                    loaded="max(struct(landed_at, delivery_id, batch, records))"
                )
            )
        )
        is_newer = "loaded IS NULL OR (landed_at, delivery_id) > (loaded.landed_at, loaded.delivery_id)"
        return (
            delivered.get_latest(deliveries)
            .join(latest_loaded, "file_name", "left")
            .filter(is_newer)
        )
