"""List, merge and deduplicate file deliveries. The same file name may be delivered multiple times.

A delivery has a ``file_name``, a ``delivery_id`` that is unique within that name, a ``landed_at``
timestamp, and either inline ``content`` or a ``path`` to it. Deduplication uses only metadata and never
reads the content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from staymart.functions import file_names
from staymart.functions.expressions import named_columns
from staymart.sources import storage
from staymart.tasks.unpacking import list_files

DELIVERY_KEY = ("file_name", "delivery_id")
IS_DATA_FILE = (
    f"dataset != '{file_names.OTHER_DATASET}' AND {file_names.is_csv('file_name')}"
)

# Metadata for this many files takes roughly 40 MB.
MAX_BROADCAST_FILES = 200_000


def scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under ``folder`` as deliveries, with their ``length``. A rewritten file is a new delivery.

    Spark's built-in listing skips empty files, but an empty delivery must still supersede an earlier one.
    """
    root = storage.qualify_path(spark, folder)
    listing = spark.range(1, numPartitions=1).mapInArrow(
        lambda batches: (
            file_batch for _ in batches for file_batch in list_files(root)
        ),
        "path STRING, length BIGINT, landed_at TIMESTAMP_NTZ",
    )
    return storage.materialized(listing, "listing").selectExpr(
        "xxhash64(path, landed_at, length) AS delivery_id",
        "substring_index(path, '/', -1) AS file_name",
        "*",
    )


def merge_feeds(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two feeds, keeping the later delivery when a key appears in both. Ties go to ``second``."""
    times = [
        feed.selectExpr(*DELIVERY_KEY, f"landed_at AS at_{index}")
        for index, feed in enumerate((first, second))
    ]
    stale = (
        times[0]
        .join(times[1], list(DELIVERY_KEY))
        .selectExpr(*DELIVERY_KEY, "if(at_0 > at_1, 1, 0) AS feed")
    )
    merged = first.selectExpr("*", "0 AS feed").unionByName(
        second.selectExpr("*", "1 AS feed")
    )
    if stale_count := stale.count():
        merged = merged.join(
            broadcast(stale) if stale_count <= MAX_BROADCAST_FILES else stale,
            stale.columns,
            "anti",
        )
    return merged.drop("feed")


def with_file_name_metadata(files: DataFrame) -> DataFrame:
    """Add ``city``, ``snapshot_date`` and ``dataset`` parsed from the file name, or nulls if it is malformed."""
    return files.selectExpr("*", file_names.parse_file_name("file_name"))


def get_latest(deliveries: DataFrame) -> DataFrame:
    """Return metadata for the latest delivery of each file name. It supersedes earlier ones even if corrupt."""
    return _deduplicate_by_name(deliveries, "max")


def get_earliest(deliveries: DataFrame) -> DataFrame:
    """Return metadata for the earliest delivery of each file name."""
    return _deduplicate_by_name(deliveries, "min")


def with_content(files: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Join ``files`` to their content or path, partitioned for parallel extraction."""
    if "content" in deliveries.columns:
        # Broadcast the file metadata to avoid shuffling the content, unless there are too many files.
        is_small = (
            deliveries.count() <= MAX_BROADCAST_FILES
            or files.count() <= MAX_BROADCAST_FILES
        )
        return deliveries.select(*DELIVERY_KEY, "content").join(
            broadcast(files) if is_small else files, list(DELIVERY_KEY)
        )
    # Repartition explicitly: the path list is so small that Spark would process every file in a single task.
    spark = deliveries.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        deliveries.select(*DELIVERY_KEY, "path")
        .join(files, list(DELIVERY_KEY))
        .repartition(num_tasks, "file_name")
    )


def build_inventory(deliveries: DataFrame) -> DataFrame:
    """List every delivery with its file name metadata and stored size, flagging the latest for each name."""
    latest = get_latest(deliveries).selectExpr("delivery_id", "true AS is_latest")
    return (
        with_file_name_metadata(
            deliveries.selectExpr(
                "delivery_id",
                "file_name",
                "bigint(octet_length(content)) AS size_bytes",
            )
        )
        .join(latest, "delivery_id", "left")
        .selectExpr(
            "* EXCEPT (size_bytes, is_latest)",
            f"{file_names.is_archive('file_name')} AS compressed",
            "size_bytes",
            "is_latest IS NOT NULL AS is_current",
        )
    )


def _deduplicate_by_name(deliveries: DataFrame, agg_func: str) -> DataFrame:
    deduped = deliveries.groupBy("file_name").agg(
        *named_columns(chosen=f"{agg_func}(struct(landed_at, delivery_id))")
    )
    return with_file_name_metadata(deduped.select("file_name", "chosen.*"))
