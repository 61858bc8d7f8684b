"""Repair CSV records that have too few or too many fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions import cells
from staymart.schemas import Kind
from staymart.sources.csv_files import split_numbered_records, with_parsed_header

_OPENS_QUOTE = """startswith(field, '"') AND NOT endswith(field, '"')"""
_CLOSES_QUOTE = """endswith(field, '"') AND NOT endswith(field, '""')"""

# The 1-based start index in ``fields`` of each repaired value, followed by an exclusive end index.
_FIELD_START_INDEXES = f"""aggregate(
    fields,
    named_struct('starts', CAST(array() AS ARRAY<INT>), 'seen', 0, 'joining', false),
    (walk, field) -> named_struct(
        'starts', if(walk.joining, walk.starts, array_append(walk.starts, walk.seen + 1)),
        'seen', walk.seen + 1,
        'joining', if(walk.joining, NOT ({_CLOSES_QUOTE}), {_OPENS_QUOTE})),
    walk -> array_append(walk.starts, walk.seen + 1))"""


def repair_ragged_records(blocks: DataFrame) -> DataFrame:
    """Repair records with the wrong field count, returning one row per header position with its cleaned text.

    A field that starts with a quote but does not end with one is treated as the first fragment of a value
    split on embedded commas. Fragments are rejoined, and the record is then truncated or padded.
    """
    fragments = (
        "slice(fields, get(starts, index), get(starts, index + 1) - get(starts, index))"
    )
    return (
        split_numbered_records(with_parsed_header(blocks))
        .filter("size(fields) != width")
        .selectExpr("*", f"{_FIELD_START_INDEXES} AS starts")
        .selectExpr("*", "posexplode(names) AS (index, column_name)")
        .selectExpr("*", f"array_join({fragments}, ',') AS cell")
        .selectExpr(
            "file_name",
            "record_no",
            "index + 1 AS position",
            "column_name",
            f"{cells.clean_cell('cell', Kind.TEXT)} AS value",
            "size(starts) <= size(fields) AS rejoined",
        )
    )
