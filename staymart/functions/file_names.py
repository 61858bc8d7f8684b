"""Extract metadata from landed file names of the form ``{city}_{YYYY-MM-DD}_{file}``."""

from __future__ import annotations

from staymart.functions import cells
from staymart.functions.expressions import literal, bind_value
from staymart.schemas import DATASETS

OTHER_DATASET = "other"

# Anchor on the date, because a city name may itself contain underscores.
_NAME = literal(r"(?s)\A(.*?)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(.*)\z")


def infer_dataset(file: str) -> str:
    """Return the first dataset whose name occurs in ``file`` (case-insensitive), or ``other`` if none does."""
    when_clauses = " ".join(
        f"WHEN contains(lower({file}), '{dataset.name}') THEN '{dataset.name}'"
        for dataset in DATASETS
    )
    return f"CASE {when_clauses} ELSE '{OTHER_DATASET}' END"


def parse_file_name(file_name: str) -> str:
    """Parse a file name into ``city``, ``snapshot_date`` and ``dataset`` columns, all null if it is malformed."""
    city, day, file = (
        f"regexp_extract({file_name}, {_NAME}, {group})" for group in (1, 2, 3)
    )
    parts = f"struct({city} AS city, {bind_value(day, 'day', cells.date('day'))} AS day, {file} AS file)"
    is_valid = "part.city != '' AND part.day IS NOT NULL AND part.file != ''"
    columns = f"struct(part.city AS city, part.day AS snapshot_date, {infer_dataset('part.file')} AS dataset)"
    return f"inline(array({bind_value(parts, 'part', f'if({is_valid}, {columns}, NULL)')}))"


def is_archive(file_name: str) -> str:
    return f"endswith({file_name}, '.gz')"


def is_csv(file_name: str) -> str:
    """Check whether the file name has a plain or gzipped CSV extension."""
    return f"(endswith({file_name}, '.csv') OR endswith({file_name}, '.csv.gz'))"
