"""Helpers for building small input tables in tests."""

from __future__ import annotations

import csv
import datetime
import gzip
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart.schemas import DATASETS

JANUARY, FEBRUARY, MARCH, APRIL = (
    datetime.date(2025, month, 15) for month in (1, 2, 3, 4)
)

ARROW_SCHEMAS = {
    **{
        f"raw_{dataset.name}": to_arrow_schema(dataset.raw_schema)
        for dataset in DATASETS
    },
    "landed_files": pa.schema(
        {
            "delivery_id": pa.int64(),
            "file_name": pa.string(),
            "landed_at": pa.timestamp("us"),
            "content": pa.binary(),
        }
    ),
    "city_manifest": pa.schema(
        {
            "snapshot": pa.string(),
            "name": pa.string(),
            "files": pa.list_(pa.string()),
            "base_url": pa.string(),
        }
    ),
    "area_census": pa.schema(
        {
            "city": pa.string(),
            "neighbourhood": pa.string(),
            "census_year": pa.int32(),
            "residents": pa.int64(),
            "dwellings": pa.int64(),
        }
    ),
    "city_events": pa.schema(
        {
            "event_id": pa.int64(),
            "city": pa.string(),
            "title": pa.string(),
            "start_date": pa.date32(),
            "end_date": pa.date32(),
        }
    ),
}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file of an input table. Columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path)


def write_data_dir(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder``. Tables that are not provided are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_csv_bytes(records: Iterable[Sequence], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def make_delivery(
    delivery_id: int,
    file_name: str,
    content: bytes,
    *,
    hour: int = 0,
    packed: bool = False,
) -> dict:
    """Build a ``landed_files`` row, gzipping ``.gz`` content unless ``packed`` marks it as already compressed."""
    return {
        "delivery_id": delivery_id,
        "file_name": file_name,
        "landed_at": datetime.datetime(2025, 5, 1, hour),
        "content": (
            gzip.compress(content, mtime=0)
            if file_name.endswith(".gz") and not packed
            else content
        ),
    }


def make_deliveries_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    schema_ddl = (
        "delivery_id BIGINT, file_name STRING, landed_at TIMESTAMP_NTZ, content BINARY"
    )
    return make_df(spark, schema_ddl, (delivery.values() for delivery in deliveries))


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, to detect which files a job wrote."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }
