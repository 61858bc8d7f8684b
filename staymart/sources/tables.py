"""Tables stored in Hive-style ``column=value`` partition directories."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, broadcast, col, expr
from pyspark.sql.types import StringType, StructType

from staymart.functions.expressions import literal
from staymart.schemas import SNAPSHOT_KEY, Dataset
from staymart.sources import storage

# A partition's values as strings, in partition column order.
Partition = tuple[str, ...]

# Part of the storage layout of tables keyed by id. Changing it requires rebuilding existing tables.
NUM_ID_BUCKETS = 8

# The characters Spark percent-encodes in partition directory names, and its placeholder for an empty value.
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# SQL predicate: the city is usable in a directory name. File systems allow 255 bytes and no null character.
HAS_STORABLE_CITY = (
    f"octet_length(city) + 2 * regexp_count(city, {literal(_ESCAPED_CHARS_PATTERN.pattern)}) <= {255 - len('city=')}"
    " AND NOT contains(city, chr(0))"
)


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose partitions can be read and overwritten without listing or modifying the others."""

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: Sequence[str] = SNAPSHOT_KEY
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``. A partition may specify just its leading values."""
        scan_df = self.scan(partitions)
        if scan_df is None:
            return storage.empty_frame(self.spark, self.schema)
        df = fill_null_partition_values(scan_df, self.partition_by)
        return df if df.columns == self.schema.names else df.select(*self.schema.names)

    def scan(self, partitions: Iterable[Partition] | None = None) -> DataFrame | None:
        """Return the raw file scan, which exposes Spark's ``_metadata`` column, or None if no requested path exists."""
        paths = (
            [self.folder] if partitions is None else map(self._folder_of, partitions)
        )
        existing_paths = [
            storage.escape_glob(path)
            for path in paths
            if storage.exists(self.spark, path)
        ]
        if not existing_paths:
            return None
        return self.spark.read.load(
            existing_paths,
            self.file_format,
            self.schema,
            basePath=self.folder,
            **self.options,
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df).partitionBy(*self.partition_by).save(
            self.folder, partitionOverwriteMode="dynamic"
        )

    def replace(self, df: DataFrame, partitions: Iterable[Partition]) -> None:
        """Overwrite ``partitions`` with ``df``, truncating any that receive no rows."""
        paths = (
            map(self._folder_of, partitions)
            if storage.exists(self.spark, self.folder)
            else ()
        )
        old_files = {path: storage.find_any_file(self.spark, path) for path in paths}
        self.write(df)
        for path, old_file in old_files.items():
            if old_file and storage.exists(self.spark, old_file):
                self._writer(
                    storage.empty_frame(self.spark, self.schema).drop(
                        *self.partition_by
                    )
                ).save(path)

    def partitions(self) -> list[Partition]:
        """List the stored partitions using directory names only."""
        paths = storage.glob_paths(
            self.spark, self.folder, "/".join(f"{name}=*" for name in self.partition_by)
        )
        return sorted(
            tuple(
                map(_decode_partition_value, path.split("/")[-len(self.partition_by) :])
            )
            for path in paths
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )

    def _folder_of(self, partition: Partition) -> str:
        levels = (
            f"{name}={_encode_partition_value(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        return "/".join([self.folder, *levels])


def get_published_table(
    spark: SparkSession, warehouse_dir: str, dataset: Dataset
) -> PartitionedTable:
    """Return a dataset's warehouse table, stored as ``{dataset}/city=.../snapshot_date=.../``."""
    return PartitionedTable(spark, f"{warehouse_dir}/{dataset.name}", dataset.schema)


def write_and_read_partitioned(
    df: DataFrame, folder: str, partition_by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Write ``df`` to the partitioned table at ``folder`` and read the table back."""
    table = PartitionedTable(df.sparkSession, folder, df.schema, partition_by)
    table.write(rebalance_for_write(df, partition_by))
    return table.read()


def fill_null_partition_values(
    df: DataFrame, partition_by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Restore empty-string partition values, which Spark reads as null. These columns never hold real nulls."""
    string_columns = [
        name for name in partition_by if df.schema[name].dataType == StringType()
    ]
    return df.withColumns(
        {name: expr(f"coalesce({name}, '')") for name in string_columns}
    )


def id_bucket_expr(column: str) -> str:
    """Return a SQL expression that hashes an id into one of ``NUM_ID_BUCKETS`` buckets."""
    return f"pmod(hash({column}), {NUM_ID_BUCKETS})"


def rebalance_for_write(
    df: DataFrame, partition_by: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Rebalance ``df`` to write a few well-sized files. Spark splits skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by)


def collect_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Collect the distinct non-null partitions of ``df``. The result scales with partition count, not row count."""
    partition_rows = df.select(*partition_by).distinct().collect()
    return sorted(
        tuple(map(str, row)) for row in partition_rows if None not in tuple(row)
    )


def filter_to_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Sequence[Partition]
) -> DataFrame:
    """Filter ``df`` to the given ``partitions``. The list must be small enough to broadcast."""
    partitions_df = df.sparkSession.createDataFrame(
        pa.table({"wanted": pa.array(partitions, pa.list_(pa.string()))})
    )
    partition_key = array(*(col(name).cast("string") for name in partition_by))
    return df.join(
        broadcast(partitions_df), partition_key == partitions_df["wanted"], "semi"
    )


def _encode_partition_value(value: str) -> str:
    return (
        _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", value)
        or _HIVE_DEFAULT_PARTITION
    )


def _decode_partition_value(level: str) -> str:
    value = level.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
