"""Compact the small files left in a partitioned table by frequent loads, without changing the data."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staymart.functions.expressions import named_columns
from staymart.sources import storage, tables
from staymart.sources.tables import Partition, PartitionedTable

TARGET_FILE_BYTES = 128 << 20

_PARTITIONS_PER_BATCH = 1024
_FILE_METADATA_TYPE = "STRUCT<file_path STRING, file_size BIGINT, row_index BIGINT>"


class CompactionError(RuntimeError):
    """Raised when a partition and its staged copy have different row counts. The partition is left unchanged."""


def get_partition_file_stats(table: PartitionedTable) -> DataFrame:
    """Return the number of non-empty ``files``, their ``stored_bytes`` and their ``row_count`` per partition."""
    file_stats = (
        _read_with_file_metadata(table)
        .groupBy(*table.partition_by, "origin.file_path", "origin.file_size")
        .count()
    )
    aggregates = named_columns(
        files="count(*)", stored_bytes="sum(file_size)", row_count="sum(count)"
    )
    return file_stats.groupBy(*table.partition_by).agg(*aggregates)


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with more files than their size requires, and report ``files_before`` and ``files_after``.

    Other partitions are left unchanged. The original files are replaced only after their rows are staged in shared
    storage and the row counts are validated. The staged copy is retained, so a crash mid-overwrite loses no data.
    """
    partition_cols = list(table.partition_by)
    partition_stats = get_partition_file_stats(table).selectExpr(
        "*", f"ceil(stored_bytes / {target_bytes:d}) AS allowance"
    )
    stats_before = storage.materialized(partition_stats, "files-before")
    fragmented_df = stats_before.filter("files > allowance")
    for partitions in batched(
        tables.collect_partitions(fragmented_df, partition_cols), _PARTITIONS_PER_BATCH
    ):
        _rewrite_partitions(
            table,
            partitions,
            tables.filter_to_partitions(fragmented_df, partition_cols, partitions),
        )
    stats_after = get_partition_file_stats(table).selectExpr(
        *partition_cols, "files AS files_after", "row_count"
    )
    return stats_before.selectExpr(*partition_cols, "files AS files_before").join(
        stats_after, partition_cols
    )


def _rewrite_partitions(
    table: PartitionedTable,
    partitions: tuple[Partition, ...],
    partition_stats: DataFrame,
) -> None:
    partition_cols = list(table.partition_by)
    source_df = _read_with_file_metadata(table, partitions).join(
        broadcast(partition_stats.select(*partition_cols, "allowance")), partition_cols
    )
    bucketed_df = source_df.selectExpr(
        "* EXCEPT (origin, allowance)", "pmod(xxhash64(origin), allowance) AS new_file"
    )
    staged_df = storage.materialized(bucketed_df, "compaction")
    if (
        mismatch := partition_stats.join(
            staged_df.groupBy(*partition_cols).count(), partition_cols, "left"
        )
        .filter("NOT row_count <=> count")
        .first()
    ):
        raise CompactionError(f"Row counts differ before compaction: {mismatch}")
    table.write(
        staged_df.repartition(*partition_cols, "new_file").select(*table.schema.names)
    )


def _read_with_file_metadata(
    table: PartitionedTable, partitions: tuple[Partition, ...] | None = None
) -> DataFrame:
    """Read the table with an ``origin`` struct holding each row's source file path, file size and row index."""
    scan_df = table.scan(partitions)
    if scan_df is None:
        return table.read([]).selectExpr(
            "*", f"CAST(NULL AS {_FILE_METADATA_TYPE}) AS origin"
        )
    metadata_expr = "struct(_metadata.file_path, _metadata.file_size, _metadata.row_index) AS origin"
    return tables.fill_null_partition_values(
        scan_df.selectExpr("*", metadata_expr), table.partition_by
    )
