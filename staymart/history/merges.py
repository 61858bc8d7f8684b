"""Persistent tables that hold the latest version of each listing, review and night.

A merge keeps the greatest row per key under a total order that starts with the snapshot date, which makes
merges idempotent and independent of snapshot order. Only affected partitions are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymart.functions.expressions import named_columns
from staymart.operators.skew import LookupTable
from staymart.schemas import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEY, Dataset
from staymart.sources import storage
from staymart.sources.tables import (
    PartitionedTable,
    rebalance_for_write,
    id_bucket_expr,
    collect_partitions,
)

# Tie-breakers for rows with the same id and snapshot date. The greatest value wins, and nulls sort lowest.
_LISTING_ORDER = (
    "last_scraped",
    "price",
    "city",
    "name",
    "host_id",
    "neighbourhood_cleansed",
    "room_type",
)
_REVIEW_ORDER = (
    "review_date",
    "comments",
    "listing_id",
    "reviewer_id",
    "reviewer_name",
    "city",
)

# The cleaned columns that each merge reads.
MERGED_COLUMNS = {
    LISTINGS: ("id", *_LISTING_ORDER, "snapshot_date"),
    REVIEWS: ("id", *_REVIEW_ORDER, "snapshot_date"),
    CALENDAR: ("listing_id", "calendar_date", "available", "price", *SNAPSHOT_KEY),
}

# Sorting this many nights takes roughly 200 MB of memory per task.
NIGHTS_PER_TASK = 1_500_000


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per id, stored as a narrow ``index`` that references full records in ``versions``.

    Most rows in a snapshot are unchanged. They only update ``last_seen`` in the index, so their stored text is
    neither read nor rewritten.
    """

    spark: SparkSession
    folder: str
    dataset: Dataset
    order: tuple[str, ...]

    @property
    def index(self) -> PartitionedTable:
        """Each id's first and last seen dates, its current version's ``fingerprint``, and the ``run`` that wrote it."""
        schema_ddl = "id STRING, fingerprint BINARY, run INT, first_seen DATE, last_seen DATE, bucket INT, city STRING"
        return PartitionedTable(
            self.spark,
            f"{self.folder}/index",
            StructType.fromDDL(schema_ddl),
            ["bucket", "city"],
        )

    @property
    def versions(self) -> PartitionedTable:
        """New and changed rows per run. Written before the index, so a crash leaves no dangling index entries."""
        schema = StructType(
            [self.dataset.schema[name] for name in ("id", *self.order)]
        ).add("run", "integer")
        return PartitionedTable(self.spark, f"{self.folder}/versions", schema, ["run"])

    @property
    def log(self) -> PartitionedTable:
        """Audit log of merged snapshots, with their row counts and null id counts."""
        schema_ddl = (
            "city STRING, snapshot_date DATE, row_count BIGINT, rows_without_id BIGINT"
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/log", StructType.fromDDL(schema_ddl)
        )

    def read(self) -> DataFrame:
        """Return the current version of each id, with its ``first_seen`` and ``last_seen`` dates."""
        current = (
            self.index.read().drop("city").join(self.versions.read(), ["id", "run"])
        )
        return current.select("id", *self.order, "first_seen", "last_seen")

    def merge(self, df: DataFrame) -> None:
        """Upsert cleaned rows, reading only their index buckets and rewriting only the partitions that change."""
        counts = named_columns(
            row_count="count(*)", rows_without_id="count_if(id IS NULL)"
        )
        self.log.write(df.groupBy(*SNAPSHOT_KEY).agg(*counts))
        run_number = storage.get_last_run_number(self.spark, self.versions.folder) + 1
        resolved = self._decided(storage.materialized(self._news(df), "merge-news"))
        new_versions = resolved.filter("wins").selectExpr(
            "id", "version.*", f"{run_number} AS run"
        )
        self.versions.write(new_versions)

        index_updates = resolved.selectExpr(
            "id",
            "if(wins, fingerprint, old.fingerprint) AS fingerprint",
            f"if(wins, {run_number}, old.run) AS run",
            "least(first_seen, old.first_seen) AS first_seen",
            "greatest(last_seen, old.last_seen) AS last_seen",
            "bucket",
            "if(wins, version.city, old.city) AS city",
        )
        partition_keys = resolved.selectExpr(
            "bucket", "explode(array(old.city, if(wins, version.city, NULL))) AS city"
        )
        if affected_partitions := collect_partitions(
            partition_keys, self.index.partition_by
        ):
            unchanged = self.index.read(affected_partitions).join(
                index_updates, "id", "anti"
            )
            self.index.replace(
                rebalance_for_write(
                    unchanged.unionByName(index_updates), self.index.partition_by
                ),
                affected_partitions,
            )

    def _news(self, df: DataFrame) -> DataFrame:
        """Join each id's latest incoming ``version`` to its ``old`` index entry, dropping no-op updates."""
        latest_expr = (
            f"max(struct(snapshot_date, struct({', '.join(self.order)}) AS version))"
        )
        incoming = df.filter("id IS NOT NULL").selectExpr(
            "*", f"{id_bucket_expr('id')} AS bucket"
        )
        existing = self.index.read(collect_partitions(incoming, ["bucket"])).selectExpr(
            "id", "struct(*) AS old"
        )
        date_range_exprs = {
            "first_seen": "min(snapshot_date)",
            "last_seen": "max(snapshot_date)",
        }
        is_tied = "last_seen = old.last_seen AND fingerprint != old.fingerprint"
        return (
            incoming.groupBy("id")
            .agg(
                *named_columns(
                    best=latest_expr, bucket="min(bucket)", **date_range_exprs
                )
            )
            .selectExpr(
                "* EXCEPT (best)",
                "best.version",
                "unhex(sha2(to_json(best.version), 256)) AS fingerprint",
            )
            .join(existing, "id", "left")
            .selectExpr("*", f"{is_tied} AS tied")
            .filter(
                "old IS NULL OR tied OR first_seen < old.first_seen OR last_seen > old.last_seen"
            )
        )

    def _decided(self, updates: DataFrame) -> DataFrame:
        """Add a ``wins`` flag for versions that become current. Stored versions are read only to break date ties."""
        stored_versions = self.versions.read(
            collect_partitions(updates.filter("tied").select("old.run"), ["run"])
        )
        stored_versions = stored_versions.selectExpr(
            "id", "run", f"struct({', '.join(self.order)}) AS rival"
        )
        is_newer = "last_seen > old.last_seen AND fingerprint != old.fingerprint"
        return (
            updates.selectExpr("*", "old.run")
            .join(stored_versions, ["id", "run"], "left")
            .selectExpr(
                "*", f"old IS NULL OR if(tied, version > rival, {is_newer}) AS wins"
            )
        )


def current_listings(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table holding the latest version of each listing. Removed listings are retained."""
    return UpsertTable(spark, f"{folder}/current_listings", LISTINGS, _LISTING_ORDER)


def review_history(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the table holding the latest version of each review. Withdrawn reviews are retained."""
    return UpsertTable(spark, f"{folder}/review_history", REVIEWS, _REVIEW_ORDER)


def with_active_flag(table: UpsertTable) -> DataFrame:
    """Read the table and flag rows as ``active`` if they appear in their city's latest snapshot."""
    latest_snapshots = LookupTable(
        table.log.read()
        .groupBy("city")
        .agg(*named_columns(newest="max(snapshot_date)"))
    )
    joined = latest_snapshots.attach(table.read(), ["city"], spread_by=["id"])
    return joined.selectExpr("* EXCEPT (newest)", "last_seen = newest AS active")


def latest_nights(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table with one row per listing and night. Partitions for past years are never rewritten."""
    schema_ddl = """city STRING, listing_id STRING, calendar_date DATE, available STRING, price DOUBLE,
        first_seen DATE, last_seen DATE, stay_year INT"""
    return PartitionedTable(
        spark,
        f"{folder}/latest_nights",
        StructType.fromDDL(schema_ddl),
        ["city", "stay_year"],
    )


def merge_nights(
    table: PartitionedTable,
    calendar: DataFrame,
    *,
    nights_per_task: int = NIGHTS_PER_TASK,
) -> None:
    """Upsert cleaned calendar rows into ``latest_nights``, breaking ties within a snapshot by lowest price.

    A single range shuffle co-locates each night's rows and limits the number of output files. Partitions are
    sized by row count, because the data compresses so well that sizing by bytes would make sorts spill to disk.
    """
    key = ("city", "stay_year", "listing_id", "calendar_date")
    valid_nights = calendar.dropna(subset=list(CALENDAR.key)).selectExpr(
        "*", "year(calendar_date) AS stay_year"
    )
    incoming = valid_nights.selectExpr(
        *key,
        "available",
        "price",
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
    )
    nights = table.read(collect_partitions(incoming, table.partition_by)).unionByName(
        incoming
    )
    num_partitions = max(
        table.spark.sparkContext.defaultParallelism,
        -(-nights.count() // nights_per_task),
    )
    sort_key = "struct(-unix_date(last_seen), isnull(price), price, isnull(available), available)"
    merged = (
        nights.repartitionByRange(num_partitions, *key)
        .groupBy(*key)
        .agg(
            *named_columns(
                winner=f"min({sort_key})",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .select(*key, "winner.available", "winner.price", "first_seen", "last_seen")
    )
    table.write(merged)
