"""Read delivered CSV files, plain or gzipped, with unreliable headers and field counts.

Each file is first split into *blocks*: a few hundred kilobytes of complete records, plus the file's header. Records
with malformed quoting are moved to ``damaged``, and ``mended`` holds their indexes in the block. All later steps,
including repair, are Spark expressions, so the blocks of a large file can be processed in parallel.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from staymart.functions import csv_mending, csv_text
from staymart.functions.expressions import literal, literals, named_columns, over
from staymart.schemas import SNAPSHOT_KEY, Dataset
from staymart.sources import deliveries as delivered
from staymart.sources.deliveries import DELIVERY_KEY
from staymart.tasks.records import LOOKAHEAD
from staymart.tasks.unpacking import PLACEHOLDER, text_blocks

FILE_COLUMNS = (*DELIVERY_KEY, *SNAPSHOT_KEY, "dataset")
BLOCK_KEY = (*DELIVERY_KEY, "block_no")
BLOCK_SIZE = 256 << 10

_BLOCK_SCHEMA = """file_name STRING, delivery_id BIGINT, city STRING, snapshot_date DATE, dataset STRING,
    block_no BIGINT, header STRING, text STRING, invalid_bytes BIGINT, mended ARRAY<INT>, damaged ARRAY<STRING>"""
_BLOCKS_PER_RUN = 32


def unpack(
    files: DataFrame,
    deliveries: DataFrame,
    *,
    block_size: int = BLOCK_SIZE,
    lookahead: int = LOOKAHEAD,
    headers_only: bool = False,
    readable_if: str = "true",
) -> DataFrame:
    """Split the data files in ``files`` into blocks, removing invalid bytes and any byte order mark.

    A corrupt archive, a file without a header, or one that fails the ``readable_if`` predicate yields one empty block
    with a null ``header``. ``block_size`` does not affect the parsed records. A quote that is still open after
    ``lookahead`` characters is treated as unclosed.
    """
    sources = delivered.with_content(
        files.filter(delivered.IS_DATA_FILE).select(*FILE_COLUMNS), deliveries
    )
    exprs = (
        f"if({readable_if}, {name}, NULL) AS {name}"
        for name in sources.columns
        if name not in FILE_COLUMNS
    )
    split_into_blocks = partial(
        text_blocks,
        block_size=block_size,
        lookahead=lookahead,
        headers_only=headers_only,
    )
    return sources.selectExpr(*FILE_COLUMNS, *exprs).mapInArrow(
        split_into_blocks, _BLOCK_SCHEMA
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Colocate small files by output partition, and distribute large files in groups of consecutive blocks."""
    with_block_run = blocks.selectExpr(
        "*", f"block_no div {_BLOCKS_PER_RUN} AS block_run"
    )
    return with_block_run.hint("rebalance", "dataset", *SNAPSHOT_KEY, "block_run").drop(
        "block_run"
    )


def repair_blocks(blocks: DataFrame) -> DataFrame:
    """Fix the quoting of ``damaged`` records and reinsert them into the text. No-op if already repaired."""
    if "damaged" not in blocks.columns:
        return blocks
    segments = f"split(text, {literal(PLACEHOLDER)})"
    repaired = csv_mending.repair_records("damaged", "header")
    merged = f"array_join(zip_with({segments}, {repaired}, (sound, record) -> concat_ws('', sound, record)), '')"
    return blocks.selectExpr(
        "* EXCEPT (text, damaged)", f"if(size(damaged) = 0, text, {merged}) AS text"
    )


def read_valid_blocks(
    deliveries: DataFrame, dataset: Dataset | None = None
) -> DataFrame:
    """Return rebalanced, repaired blocks of the current readable data files, optionally filtered by ``dataset``."""
    files = delivered.get_latest(deliveries)
    blocks = unpack(
        files.filter(f"dataset = '{dataset.name}'") if dataset else files, deliveries
    )
    return repair_blocks(
        blocks.filter("header IS NOT NULL").hint("rebalance", *BLOCK_KEY)
    )


def with_parsed_header(blocks: DataFrame) -> DataFrame:
    """Repair the blocks and replace the header with its column ``names`` and field count (``width``)."""
    with_names = repair_blocks(blocks).selectExpr(
        "* EXCEPT (header)", f"{csv_text.parse_fields('header')} AS names"
    )
    return with_names.selectExpr("*", "size(names) AS width")


def split_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, replacing ``text`` with ``fields`` and a per-block ``record_index``."""
    explode_expr = f"posexplode({csv_text.records('text')}) AS (record_index, record)"
    records = repair_blocks(blocks).selectExpr("* EXCEPT (text)", explode_expr)
    return records.selectExpr(
        "* EXCEPT (record)", f"{csv_text.parse_fields('record')} AS fields"
    )


def raw_rows(blocks: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the dataset's raw records with file metadata and a ``ragged`` flag.

    Columns are matched by header name, so their order may vary between files. A value is null if the
    file lacks its column or the record is too short. Extra fields are ignored.
    """
    field_indexes = f"transform(array({literals(dataset.cells)}), cell -> int(array_position(names, cell)) - 1)"
    indexed_blocks = with_parsed_header(
        blocks.filter(f"dataset = '{dataset.name}'")
    ).selectExpr(*FILE_COLUMNS, "text", "width", f"{field_indexes} AS places")
    column_exprs = (
        f"get(fields, places[{index}]) AS `{column}`"
        for index, column in enumerate(dataset.cells)
    )
    return split_records(indexed_blocks).selectExpr(
        *FILE_COLUMNS, *column_exprs, "size(fields) != width AS ragged"
    )


def split_numbered_records(blocks: DataFrame) -> DataFrame:
    """Apply ``split_records`` and add ``record_no``, each record's 1-based position in its file."""
    sizes = blocks.selectExpr(
        *BLOCK_KEY, f"size({csv_text.records('text')}) AS records"
    )
    offsets = sizes.selectExpr(
        *BLOCK_KEY,
        f"sum(records) {over(DELIVERY_KEY, 'block_no')} - records AS records_before",
    )
    with_offsets = split_records(blocks).join(offsets, list(BLOCK_KEY))
    return with_offsets.selectExpr(
        "*", "records_before + record_index + 1 AS record_no"
    )


def map_records_to_header(blocks: DataFrame) -> DataFrame:
    """Return each record with its 1-based position in the file, flagging repaired records as ``salvaged``.

    ``cells`` is a JSON object mapping header names to the record's raw values.
    """
    value = "get(fields, int(array_position(names, name)) - 1)"
    return split_numbered_records(with_parsed_header(blocks)).selectExpr(
        "file_name",
        "dataset",
        "record_no",
        "array_contains(mended, record_index) AS salvaged",
        f"to_json(map_from_entries(transform(array_distinct(names), name -> struct(name, {value})))) AS cells",
    )


def compute_file_statistics(blocks: DataFrame) -> DataFrame:
    """Compute each file's ``readable`` flag and its header field, record and error counts."""
    valid_records = f"array_remove({csv_text.records('text')}, {literal(PLACEHOLDER)})"
    damaged = (
        csv_mending.repaired_field_counts("damaged", "header")
        if "damaged" in blocks.columns
        else "array()"
    )
    field_counts = f"concat(transform({valid_records}, record -> {csv_text.width('record')}), {damaged})"
    return (
        blocks.selectExpr(
            "*", f"{csv_text.width('header')} AS width", f"{field_counts} AS widths"
        )
        .groupBy(*FILE_COLUMNS)
        .agg(
            *named_columns(
                readable="count(width) > 0",
                header_fields="max(width)",
                records="sum(size(widths))",
                short_records="sum(size(filter(widths, each -> each < width)))",
                long_records="sum(size(filter(widths, each -> each > width)))",
                invalid_bytes="sum(invalid_bytes)",
                salvaged_records="sum(size(mended))",
            )
        )
    )


def count_records_per_file(blocks: DataFrame) -> DataFrame:
    """Count the ``records`` and ``salvaged_records`` in each readable file."""
    counts = named_columns(
        records=f"sum(size({csv_text.records('text')}))",
        salvaged_records="sum(size(mended))",
    )
    return blocks.filter("header IS NOT NULL").groupBy(*DELIVERY_KEY).agg(*counts)


def with_file_outcomes(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a ``status`` (bad_name, skipped, unreadable or ok) to each file, plus its record counts if ok."""
    status = f"""CASE WHEN dataset IS NULL THEN 'bad_name' WHEN NOT ({delivered.IS_DATA_FILE}) THEN 'skipped'
                      WHEN records IS NULL THEN 'unreadable' ELSE 'ok' END"""
    counts = counts.select(*DELIVERY_KEY, "records", "salvaged_records")
    return files.join(counts, list(DELIVERY_KEY), "left").selectExpr(
        "*", f"{status} AS status"
    )
