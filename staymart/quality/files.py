"""Data quality checks that run on the unpacked blocks of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import literals
from staymart.schemas import DATASETS
from staymart.sources import csv_files


def csv_defect_report(blocks: DataFrame) -> DataFrame:
    """Count total records, records with too few or too many fields, and invalid bytes per readable file."""
    file_stats = csv_files.compute_file_statistics(blocks).filter("readable")
    return file_stats.select(
        "file_name",
        "header_fields",
        "records",
        "short_records",
        "long_records",
        "invalid_bytes",
    )


def header_drift_report(blocks: DataFrame) -> DataFrame:
    """Report header columns that are missing, extra or reordered relative to the dataset's declared schema."""
    when_clauses = " ".join(
        f"WHEN '{dataset.name}' THEN array({literals(dataset.cells)})"
        for dataset in DATASETS
    )
    change_expr = "CASE WHEN found_at = 0 THEN 'absent' WHEN declared_at = 0 THEN 'extra' ELSE 'moved' END"
    return (
        csv_files.with_parsed_header(
            blocks.filter("block_no = 0 AND header IS NOT NULL")
        )
        .selectExpr(
            "file_name",
            "dataset",
            "names",
            f"CASE dataset {when_clauses} END AS declared",
        )
        .selectExpr(
            "*",
            "explode(if(names = declared, array(), array_union(names, declared))) AS column_name",
        )
        .selectExpr(
            "*",
            "int(array_position(declared, column_name)) AS declared_at",
            "int(array_position(names, column_name)) AS found_at",
        )
        .filter("declared_at != found_at")
        .selectExpr(
            "file_name",
            "column_name",
            "dataset",
            f"{change_expr} AS change",
            "nullif(declared_at, 0) AS declared_position",
            "nullif(found_at, 0) AS found_position",
        )
    )
