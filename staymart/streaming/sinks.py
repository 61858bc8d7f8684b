"""Sinks that update stored tables from micro-batches with exactly-once semantics.

On restart, Spark replays the unfinished batch with the same batch id. Each batch therefore writes its
entries to its own log partitions, which a replay overwrites, and then rebuilds the affected partitions of
the result. No state store or watermark is used, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staymart.sources import storage
from staymart.sources.tables import (
    PartitionedTable,
    rebalance_for_write,
    collect_partitions,
)


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint in ``folder``.

    With a ``trigger_interval`` such as "5 minutes" it keeps running. Otherwise it processes the available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode("update").start()


@dataclass(frozen=True)
class IncrementalTable:
    """A result table that ``derive`` computes from log entries, each partition independently of the others."""

    entry_columns: str
    partition_by: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]

    def log(self, spark: SparkSession, folder: str) -> PartitionedTable:
        schema = StructType.fromDDL(f"{self.entry_columns}, batch BIGINT")
        return PartitionedTable(
            spark, f"{folder}/log", schema, [*self.partition_by, "batch"]
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the stored result as of the last completed batch."""
        schema = self.derive(self.log(spark, folder).read(partitions=[])).schema
        return PartitionedTable(
            spark, f"{folder}/table", schema, self.partition_by
        ).read()

    def update(
        self, spark: SparkSession, folder: str, entries: DataFrame, batch_id: int
    ) -> None:
        """Write one batch's entries to the log and rebuild the affected partitions."""
        log_table = self.log(spark, folder)
        with storage.cached(entries):
            affected_partitions = collect_partitions(entries, self.partition_by)
            log_table.write(
                rebalance_for_write(entries, self.partition_by).selectExpr(
                    "*", f"{batch_id}L AS batch"
                )
            )
        if affected_partitions:
            result_df = rebalance_for_write(
                self.derive(log_table.read(affected_partitions)), self.partition_by
            )
            PartitionedTable(
                spark, f"{folder}/table", result_df.schema, self.partition_by
            ).replace(result_df, affected_partitions)
