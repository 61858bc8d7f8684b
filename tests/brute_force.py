"""Reference implementation of the cleaning rules and landed file parsing, using Python's standard library."""

from __future__ import annotations

import csv
import datetime
import gzip
import io
import math
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from staymart.schemas import DATASETS, Dataset, Kind

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}

# Raise the field size limit because an unclosed quote turns the rest of a file into a single field.
csv.field_size_limit(1 << 30)


def clean_cell(cell: str | None, kind: Kind):
    if cell in (None, "", "N/A", "NaN", "null", "NULL"):
        return None
    if kind is Kind.PLAIN:
        return cell
    if kind is Kind.DATE:
        return _parse_date(cell)
    if kind in (Kind.TEXT, Kind.FLAG):
        words = (
            re.sub(r"(http://|https://|www\.).+", "", word) for word in cell.split()
        )
        text = " ".join(filter(None, words)) or None
        return (
            {"t": "true", "f": "false"}.get(text.lower(), text.lower())
            if text and kind is Kind.FLAG
            else text
        )
    numeric_text = (re.sub("[$,]", "", cell) if kind is Kind.PRICE else cell).strip()
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", numeric_text, re.ASCII
    ) or math.isinf(float(numeric_text)):
        return None
    if kind is Kind.INTEGER:
        return (
            int(float(numeric_text))
            if -(2**31) <= int(float(numeric_text)) < 2**31
            else None
        )
    return float(numeric_text)


def decompress_content(file_name: str, content: bytes) -> bytes | None:
    if not file_name.endswith(".gz"):
        return content
    try:
        return gzip.decompress(content) if content else None
    except (EOFError, OSError, zlib.error):
        return None


def infer_dataset(file_name: str) -> str:
    return next(
        (name for name in DATASETS_BY_NAME if name in file_name.lower()), "other"
    )


@dataclass
class ParsedFile:
    """A delivered file parsed in plain Python."""

    name: str
    delivery_id: int
    content: bytes | None
    city: str | None = None
    snapshot: datetime.date | None = None
    dataset: str | None = None
    status: str = "bad_name"
    header: list[str] | None = None
    records: list[list[str]] | None = None
    invalid_bytes: int = 0

    def __post_init__(self) -> None:
        parts = re.split(r"_(\d{4}-\d\d-\d\d)_", self.name, maxsplit=1)
        if len(parts) < 3 or not (parts[0] and parts[2] and _parse_date(parts[1])):
            return
        self.city, self.snapshot, self.dataset = (
            parts[0],
            _parse_date(parts[1]),
            infer_dataset(parts[2]),
        )
        if self.dataset == "other" or not self.name.endswith((".csv", ".csv.gz")):
            self.status = "skipped"
            return
        text = (self.content or b"").decode(errors="ignore")
        self.invalid_bytes = len(self.content or b"") - len(text.encode())
        rows = list(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        )
        self.status = "ok" if rows else "unreadable"
        self.header, *self.records = rows or [None]

    @property
    def unit(self) -> tuple:
        return self.dataset, self.city, self.snapshot

    def raw_rows(self) -> list[tuple]:
        column_indices = [
            self.header.index(column) if column in self.header else None
            for column in DATASETS_BY_NAME[self.dataset].cells
        ]
        return [
            tuple(map(dict(enumerate(record)).get, column_indices))
            for record in self.records
        ]

    def clean_rows(self) -> list[tuple]:
        column_kinds = DATASETS_BY_NAME[self.dataset].cells.values()
        return [
            (*map(clean_cell, row, column_kinds), self.city, self.snapshot)
            for row in self.raw_rows()
        ]


def parse_deliveries(
    deliveries: Iterable[dict], *, earliest: bool = False
) -> list[ParsedFile]:
    """Parse the latest delivery for each file name, or the earliest if ``earliest`` is set."""
    sorted_deliveries = sorted(
        deliveries,
        key=lambda row: (row["landed_at"], row["delivery_id"]),
        reverse=earliest,
    )
    deliveries_by_name = {row["file_name"]: row for row in sorted_deliveries}
    return [
        ParsedFile(name, row["delivery_id"], decompress_content(name, row["content"]))
        for name, row in deliveries_by_name.items()
    ]


def expected_table_rows(
    parsed_files: Iterable[ParsedFile], dataset: Dataset
) -> list[tuple]:
    """Return the rows the files should add to a published table, excluding the processing date column."""
    return [
        row
        for file in parsed_files
        if file.status == "ok" and file.dataset == dataset.name
        for row in file.clean_rows()
    ]


def expected_requests(manifest: Iterable[dict]) -> set[tuple[str, str, str]]:
    return {
        (
            f"{row['name']}_{row['snapshot']}_{file_name}",
            f"{base_url}/{row['snapshot']}/data/{file_name}",
            infer_dataset(file_name),
        )
        for row in manifest
        if row["name"]
        and row["snapshot"]
        and (base_url := (row["base_url"] or "").rstrip("/"))
        for file_name in row["files"] or ()
        if file_name is not None
    }


def _parse_date(text: str) -> datetime.date | None:
    try:
        return (
            datetime.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None
