"""Helpers for passing input columns through an operator and joining narrow results back to full documents."""

from __future__ import annotations

import json
import pickle
import threading
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, lit, struct

from staymart.functions.expressions import named_columns
from staymart.sources.storage import materialized

MAX_BROADCAST_BYTES = 32 << 20


def pack_input_row(rows: DataFrame, **expressions: str) -> DataFrame:
    """Pack the input columns into a ``carried`` struct to avoid name collisions, and add the given expressions."""
    return rows.select(struct("*").alias("carried"), *named_columns(**expressions))


def unpack_with_results(rows: DataFrame, **results: str) -> DataFrame:
    """Unpack the ``carried`` struct and append the result columns, replacing any with the same name."""
    passthrough_columns = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("carried")[name].alias(name) for name in passthrough_columns),
        *named_columns(**results),
    )


def materialize_for_join(
    rows: DataFrame, label: str, row_bytes: str | int
) -> DataFrame:
    """Materialise ``rows``, adding a broadcast hint if the sum of ``row_bytes`` is at most ``MAX_BROADCAST_BYTES``."""
    table = materialized(rows, label)
    (total_bytes,) = table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return broadcast(table) if total_bytes <= MAX_BROADCAST_BYTES else table


def constant(value: list | dict, data_type: str) -> Column:
    """Build a literal of a few thousand items, passed to Spark as one JSON string that the optimiser parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def large_constant(spark: SparkSession, items: pa.Array) -> Column:
    """Build a very large array literal backed by a session variable.

    The optimiser constant-folds the variable into a single block of bytes. An ordinary literal uses one object
    per item and is printed in full in every plan description that Spark retains.
    """
    # A variable is null until it is set, so threads must not share one.
    variable_name = (
        f"staymart_{sha256(pickle.dumps(items)).hexdigest()}_{threading.get_ident()}"
    )
    items_df = spark.createDataFrame(
        pa.table({"items": pa.ListArray.from_arrays([0, len(items)], items)})
    )
    spark.sql(
        f"DECLARE OR REPLACE VARIABLE {variable_name} {items_df.schema['items'].dataType.simpleString()}"
    )
    spark.sql(
        f"SET VARIABLE {variable_name} = (SELECT items FROM {{row}})", row=items_df
    )
    return col(f"system.session.{variable_name}")
