"""Readers for the corpus tables in a data directory, each stored as ``{name}.parquet`` (a file or a directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``doc_id``, ``text`` and any additional ``columns`` from the documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", *columns
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality ``label`` of each manually annotated document: 1 for good, 0 for bad."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label"
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet").select(
        "conv_id", "turn", "role", "text"
    )
