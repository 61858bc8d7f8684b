"""Register published folders as external tables in the Spark catalog."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.expressions import literal
from staymart.schemas import DATASETS, SNAPSHOT_KEY, Dataset
from staymart.sources import storage, tables

_OWNER_COMMENT = "Rental market tables registered by staymart"


@dataclass(frozen=True)
class Database:
    """A database of external tables. Dropping it removes their metadata but keeps their data files."""

    spark: SparkSession
    name: str
    warehouse: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.name):
            raise ValueError(f"Not a valid database name: {self.name!r}")

    def rebuild(self) -> None:
        """Recreate the database and register the three published tables with all their partitions."""
        self.reset()
        for dataset in DATASETS:
            self.register(dataset)

    def reset(self) -> None:
        """Drop the database and recreate it empty.

        Dropping a database deletes its managed tables and its directory, so this raises ``ValueError``
        if the database was not created by this library or contains managed tables.
        """
        catalog = self.spark.catalog
        if catalog.databaseExists(self.name):
            if catalog.getDatabase(self.name).description != _OWNER_COMMENT:
                raise ValueError(
                    f"Database {self.name} was not created by staymart and is left as it is"
                )
            if managed_tables := [
                table.name
                for table in catalog.listTables(self.name)
                if table.tableType == "MANAGED"
            ]:
                raise ValueError(
                    f"Dropping database {self.name} would delete the data of {', '.join(managed_tables)}"
                )
            self.spark.sql(f"DROP DATABASE {self.name} CASCADE")
        location = literal(
            storage.qualify_path(self.spark, f"{self.warehouse}/_databases/{self.name}")
        )
        self.spark.sql(
            f"CREATE DATABASE {self.name} COMMENT {literal(_OWNER_COMMENT)} LOCATION {location}"
        )

    def register(
        self, dataset: Dataset, *, csv_options: Mapping[str, str] | None = None
    ) -> None:
        """Register a dataset's folder as an external Parquet table, or a CSV table if ``csv_options`` is given."""
        storage_format = "parquet"
        if csv_options:
            options = ", ".join(
                f"{key} {literal(value)}" for key, value in csv_options.items()
            )
            storage_format = f"csv OPTIONS ({options})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(dataset)} ({dataset.schema.toDDL()})"
            f" USING {storage_format} PARTITIONED BY ({', '.join(SNAPSHOT_KEY)})"
            f" LOCATION {literal(storage.qualify_path(self.spark, self._folder(dataset)))}"
        )
        self.recover_partitions(dataset)

    def recover_partitions(self, dataset: Dataset) -> None:
        """Register partitions published since the table was created."""
        if storage.exists(self.spark, self._folder(dataset)):
            self.spark.catalog.recoverPartitions(self.table_name(dataset))

    def table_name(self, dataset: Dataset) -> str:
        return f"{self.name}.{dataset.name}"

    def table(self, dataset: Dataset) -> DataFrame:
        return tables.fill_null_partition_values(
            self.spark.table(self.table_name(dataset))
        )

    def _folder(self, dataset: Dataset) -> str:
        return f"{self.warehouse}/{dataset.name}"
