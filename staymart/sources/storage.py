"""Shared storage helpers for scratch folders, intermediate tables and listings on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Keep row groups small: when rows are text blocks, a reader may hold a whole decompressed group in memory.
_SCRATCH_ROW_GROUP_BYTES = 32 << 20


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the session's checkpoint directory, which is shared by all executors.

    The directory may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='staymart-')}")
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, label)


def write_and_read(frame: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table at ``folder`` with ``frame`` and read it back."""
    frame.write.mode("overwrite").parquet(folder)
    return read_or_empty(frame.sparkSession, folder, frame.schema)


def read_or_empty(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``folder``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(escape_glob(folder))


def materialized(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` to a scratch table and read it back.

    This truncates its lineage in a way that survives executor loss, and gives Spark accurate size statistics,
    so later joins broadcast it only if it is small.
    """
    folder = new_scratch_path(frame.sparkSession, label)
    frame.write.option("parquet.block.size", _SCRATCH_ROW_GROUP_BYTES).parquet(folder)
    return read_or_empty(frame.sparkSession, folder, frame.schema)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so that concurrent jobs do not each compute it.
    """
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority, so that it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_last_run_number(spark: SparkSession, folder: str) -> int:
    """Return the highest ``run=N`` partition number in ``folder``, or 0 if there are none."""
    return max(
        (int(path.rpartition("=")[2]) for path in glob_paths(spark, folder, "run=*")),
        default=0,
    )


def find_any_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of an arbitrary file in ``folder``, or None if the folder is missing or empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    return entries.next().getPath().toString() if entries.hasNext() else None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
