"""End-to-end pipeline from a manifest and landed files to published tables and analysis results."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staymart.plans import ingest, reporting
from staymart.sources import deliveries as delivered
from staymart.sources import storage
from staymart.sources.catalog import Database
from staymart.sources.raw_zone import RawZone

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "register", "analyse")


@dataclass(frozen=True)
class SnapshotPipeline:
    """A four-stage pipeline whose stages share only a database and the ``raw``, ``tables`` and ``results`` folders.

    Each stage is idempotent and can run independently.
    """

    spark: SparkSession
    folder: str
    database_name: str = "staymart"

    @property
    def raw_zone(self) -> RawZone:
        return RawZone(self.spark, f"{self.folder}/raw")

    @property
    def database(self) -> Database:
        return Database(self.spark, self.database_name, f"{self.folder}/tables")

    def run(
        self,
        manifest: DataFrame | None,
        deliveries: DataFrame | None,
        stages: Collection[str] = STAGES,
    ) -> None:
        """Run the selected stages in order. Only ``extract`` needs the manifest and the deliveries."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown_stages))}")
        if "extract" in stages:
            self.extract(manifest, deliveries)
        if "load" in stages:
            self.load()
        if "register" in stages:
            self.register()
        if "analyse" in stages:
            self.analyse()
        log.info(
            "Files by outcome: %s",
            dict(self.file_report().groupBy("outcome").count().collect()),
        )

    def extract(self, manifest: DataFrame, deliveries: DataFrame) -> DataFrame:
        """Extract the requested files into the raw zone and return the outcome of each request."""
        return self.raw_zone.extract(manifest, deliveries)

    def load(self) -> None:
        """Clean and publish the raw zone's CSV files that are new or changed since the last load."""
        ingest.ingest(
            storage.materialized(self.raw_zone.csv_files(), "raw-files"),
            self.database.warehouse,
        )

    def register(self) -> None:
        """Rebuild the database and register the published tables."""
        self.database.rebuild()

    def analyse(self, where: str = "true") -> dict[str, DataFrame]:
        """Run the standard analyses on the registered tables, optionally filtering snapshots with ``where``.

        Registers the tables if the database is missing, as the catalog does not persist without a metastore.
        """
        if not self.spark.catalog.databaseExists(self.database_name):
            self.register()
        return reporting.run_analyses(
            self.database, f"{self.folder}/results", where=where
        )

    def file_report(self) -> DataFrame:
        """Return each file's current ``outcome``, and its ``salvaged_records`` count if it has been read.

        The outcome is missing, corrupt, skipped (not a data file), extracted (not yet loaded), unreadable or loaded.
        """
        outcome_expr = f"""CASE WHEN status != 'ok' THEN status
                           WHEN status = 'ok' AND ({delivered.IS_DATA_FILE}) IS NOT TRUE THEN 'skipped'
                           WHEN readable THEN 'loaded' WHEN NOT readable THEN 'unreadable' ELSE 'extracted' END"""
        ledger_df = ingest.get_latest_ledger_entries(
            self.spark, self.database.warehouse
        )
        return (
            delivered.with_file_name_metadata(self.raw_zone.requested_files())
            .join(
                ledger_df.selectExpr(
                    "file_name AS raw_name", "readable", "salvaged_records"
                ),
                "raw_name",
                "full",
            )
            .selectExpr(
                "coalesce(file_name, raw_name) AS file_name",
                f"{outcome_expr} AS outcome",
                "salvaged_records",
            )
        )

    def result(self, analysis_name: str) -> DataFrame:
        """Read a stored analysis result in its original row order."""
        result_df = self.spark.read.parquet(
            storage.escape_glob(f"{self.folder}/results/{analysis_name}")
        )
        return result_df.orderBy("row_order").drop("row_order")
