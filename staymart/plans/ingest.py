"""Incrementally load delivered CSV files into the published tables.

A ledger stored alongside the tables tracks which delivery of each file was loaded. A run reprocesses only
partitions with a file whose current delivery does not match the ledger, and updates the ledger only after
writing them. This handles initial loads, new deliveries, redeliveries and crash recovery.
Each run processes a bounded number of partitions, so a large backlog is never unpacked or listed all at once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymart.cleaning.tables import clean
from staymart.functions.expressions import literals, named_columns
from staymart.schemas import DATASETS, SNAPSHOT_KEY, Dataset
from staymart.session import run_concurrently
from staymart.sources import csv_files, storage, tables
from staymart.sources import deliveries as delivered

log = logging.getLogger(__name__)

INGEST_PARTITION_KEY = ("dataset", *SNAPSHOT_KEY)
PARTITIONS_PER_RUN = 1024

_LEDGER_SCHEMA = """file_name STRING, delivery_id BIGINT, city STRING, snapshot_date DATE, readable BOOLEAN,
    header_fields INT, records BIGINT, short_records BIGINT, long_records BIGINT, invalid_bytes BIGINT,
    salvaged_records BIGINT, run INT, dataset STRING"""
_RUN_SUMMARY_AGGREGATES = {
    "files": "count(*)",
    "unreadable_files": "count_if(NOT readable)",
    "records": "sum(records)",
    "ragged_records": "sum(short_records + long_records)",
    "salvaged_records": "sum(salvaged_records)",
}


def ledger(spark: SparkSession, warehouse: str) -> tables.PartitionedTable:
    """Return the ledger table, with one row per file and run. It also reports unreadable, ragged and repaired files."""
    return tables.PartitionedTable(
        spark,
        f"{warehouse}/ledger",
        StructType.fromDDL(_LEDGER_SCHEMA),
        ["run", "dataset"],
    )


def get_latest_ledger_entries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each file's latest ledger entry, which describes the currently loaded delivery."""
    entries = ledger(spark, warehouse).read()
    return (
        entries.groupBy("file_name")
        .agg(*named_columns(entry="max_by(struct(*), run)"))
        .select("entry.*")
    )


def get_file_outcomes(deliveries: DataFrame, warehouse: str) -> DataFrame:
    """Return the outcome of each file's latest delivery. Assumes ``ingest`` has loaded all datasets."""
    readable_entries = get_latest_ledger_entries(
        deliveries.sparkSession, warehouse
    ).filter("readable")
    return csv_files.with_file_outcomes(
        delivered.get_latest(deliveries), readable_entries
    )


def ingest(
    deliveries: DataFrame,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    files: DataFrame | None = None,
    units_per_run: int = PARTITIONS_PER_RUN,
) -> None:
    """Load pending deliveries into the published tables. Nothing is written if the tables are up to date.

    ``deliveries`` must contain all files of a partition, not just the new ones. ``files`` selects one delivery
    per file name and defaults to the latest. Records with misplaced quotes are repaired and counted in the ledger.
    A file whose city is not a valid folder name is recorded as unreadable.
    """
    finished = False
    while not finished:
        with started_run(
            deliveries, warehouse, datasets, files=files, units_per_run=units_per_run
        ) as run:
            run_concurrently(deliveries.sparkSession, run.load, datasets)
        finished = run.is_last


@dataclass(frozen=True)
class Run:
    """An ingestion run over a batch of pending partitions (``units``), whose files are unpacked in ``blocks``."""

    number: int
    warehouse: str
    units: list[tables.Partition]
    blocks: DataFrame
    is_last: bool

    def load(self, dataset: Dataset) -> None:
        """Write the dataset's pending partitions while computing file statistics, then update the ledger."""
        if self._partitions(dataset):
            entries = self.ledger_entries(dataset).persist()
            try:
                run_concurrently(
                    self.blocks.sparkSession,
                    call,
                    [partial(self.write, dataset), entries.count],
                )
                self.record(dataset)
            finally:
                entries.unpersist()

    def write(self, dataset: Dataset) -> None:
        """Overwrite the dataset's pending partitions, including any output from earlier attempts."""
        if partitions := self._partitions(dataset):
            cleaned_df = clean(
                csv_files.raw_rows(
                    csv_files.repartition_blocks(self._blocks(dataset)), dataset
                ),
                dataset,
            )
            tables.get_published_table(
                self.blocks.sparkSession, self.warehouse, dataset
            ).replace(cleaned_df, partitions)

    def record(self, dataset: Dataset) -> None:
        """Mark the dataset's pending partitions as complete in the ledger."""
        if self._partitions(dataset):
            ledger_table = ledger(self.blocks.sparkSession, self.warehouse)
            ledger_table.write(self.ledger_entries(dataset))
            if log.isEnabledFor(logging.INFO):
                summary = (
                    ledger_table.read([(str(self.number), dataset.name)])
                    .agg(*named_columns(**_RUN_SUMMARY_AGGREGATES))
                    .first()
                )
                log.info(
                    "Run %d loaded %s: %s", self.number, dataset.name, summary.asDict()
                )

    def ledger_entries(self, dataset: Dataset) -> DataFrame:
        """Compute the dataset's per-file statistics for this run, without repartitioning the blocks."""
        return csv_files.compute_file_statistics(self._blocks(dataset)).selectExpr(
            "*", f"{self.number} AS run"
        )

    def _partitions(self, dataset: Dataset) -> list[tables.Partition]:
        return [
            partition[1:] for partition in self.units if partition[0] == dataset.name
        ]

    def _blocks(self, dataset: Dataset) -> DataFrame:
        return self.blocks.filter(f"dataset = '{dataset.name}'")


@contextmanager
def started_run(
    deliveries: DataFrame,
    warehouse: str,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    files: DataFrame | None = None,
    units_per_run: int = PARTITIONS_PER_RUN,
) -> Iterator[Run]:
    """Find the next batch of pending partitions from the ledger, and yield a run with their unpacked blocks cached."""
    spark = deliveries.sparkSession
    ledger_table = ledger(spark, warehouse)
    file_filter = f"{delivered.IS_DATA_FILE} AND dataset IN ({literals(dataset.name for dataset in datasets)})"
    files = (delivered.get_latest(deliveries) if files is None else files).filter(
        file_filter
    )
    pending_files = files.join(
        get_latest_ledger_entries(spark, warehouse),
        list(delivered.DELIVERY_KEY),
        "left_anti",
    )
    partitions = tables.collect_partitions(
        pending_files.select(*INGEST_PARTITION_KEY)
        .distinct()
        .orderBy(*INGEST_PARTITION_KEY)
        .limit(units_per_run),
        INGEST_PARTITION_KEY,
    )

    run_number = storage.get_last_run_number(spark, ledger_table.folder) + 1
    if partitions:
        # Reserve the run number now, so it is not reused if the run fails before writing to the ledger.
        storage.make_folder(spark, f"{ledger_table.folder}/run={run_number}")
    blocks = csv_files.unpack(
        tables.filter_to_partitions(files, INGEST_PARTITION_KEY, partitions),
        deliveries,
        readable_if=tables.HAS_STORABLE_CITY,
    )
    with storage.cached(blocks):
        yield Run(
            run_number,
            warehouse,
            partitions,
            blocks,
            is_last=len(partitions) < units_per_run,
        )
