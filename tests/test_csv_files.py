"""Test CSV unpacking, splitting, repair and export. The malformed text here is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from staymart.cleaning.tables import clean
from staymart.schemas import LISTINGS, REVIEWS
from staymart.sources import csv_files, deliveries, inputs
from staymart.sources.csv_tables import CsvTable, Dialect
from staymart.tasks.records import split_segments
from tests import brute_force
from tests.builders import (
    JANUARY,
    make_csv_bytes,
    make_delivery,
    make_df,
    make_deliveries_df,
    read_rows,
)
from tests.comparing import assert_same_rows, collect_rows

FILE_NAME = "a_2025-01-15_reviews.csv"


def unpack_blocks(spark, content: bytes, name: str = FILE_NAME, **options):
    files_df = make_deliveries_df(spark, make_delivery(1, name, content))
    return csv_files.unpack(deliveries.get_latest(files_df), files_df, **options)


@pytest.mark.parametrize("block_size", [2, 300, csv_files.BLOCK_SIZE])
def test_records_and_record_numbers_are_independent_of_block_size(
    spark, awkward_dir, block_size
):
    files_df = inputs.table(spark, awkward_dir, "landed_files")
    blocks_df = csv_files.unpack(
        deliveries.get_latest(files_df), files_df, block_size=block_size
    )
    readable_files = [
        file
        for file in brute_force.parse_deliveries(read_rows(awkward_dir, "landed_files"))
        if file.status == "ok"
    ]
    assert_same_rows(
        csv_files.split_numbered_records(blocks_df).select(
            "file_name", "record_no", "fields"
        ),
        [
            (file.name, record_no, record)
            for file in readable_files
            for record_no, record in enumerate(file.records, 1)
        ],
    )
    stats_df = (
        csv_files.compute_file_statistics(blocks_df)
        .filter("readable")
        .select("file_name", "invalid_bytes")
    )
    assert_same_rows(
        stats_df, [(file.name, file.invalid_bytes) for file in readable_files]
    )


def test_large_file_is_split_into_bounded_blocks(spark):
    content = make_csv_bytes(
        [
            ["id", "comments"],
            *([index, 'two\nlines, and a " too'] for index in range(5000)),
        ]
    )
    sizes = collect_rows(
        unpack_blocks(spark, content, f"{FILE_NAME}.gz", block_size=4096).selectExpr(
            "length(text)"
        )
    )
    assert len(sizes) > 20 and max(sizes)[0] <= 2 * 4096


def test_long_field_with_embedded_quotes_is_not_truncated(spark):
    comment = 'a "b",\n' * 200_000
    raw_df = csv_files.raw_rows(
        unpack_blocks(
            spark, make_csv_bytes([["comments", "id"], [comment, "1"], ["", "2"]])
        ),
        REVIEWS,
    )
    assert_same_rows(raw_df.select("id", "comments"), [("1", comment), ("2", "")])


def test_mid_field_quote_and_bare_carriage_return_are_read_literally(spark):
    raw_df = csv_files.raw_rows(
        unpack_blocks(spark, b'id,comments\n1,50" screen\n2,a\rb\n3,"x"'), REVIEWS
    )
    assert_same_rows(
        raw_df.select("id", "comments"),
        [("1", '50" screen'), ("2", "a\rb"), ("3", "x")],
    )


DAMAGED_COMMENTS = {
    '"never closed, sadly': "never closed, sadly",
    'never opened, sadly"': "never opened, sadly",
    '"a "great" flat, really"': 'a "great" flat, really',
    'a 50" screen': 'a 50" screen',
    'nice, a 50" screen, too': 'nice, a 50" screen, too',
    '"first line\nsecond, last': "first line\nsecond, last",
    'first, line\r\n\r\nsecond\nlast"': "first, line\r\n\r\nsecond\nlast",
    '"said ""hi"", left': 'said "hi", left',
    'said ""hi"", left"': 'said "hi", left',
}
VALID_COMMENTS = (
    "fine,\nthanks",
    "Stayed twice:\n2023-05-01,2023-06-01",
    "Bill:\n5,88,3\nFair.",
    "\nlate",
    "plain",
)


@pytest.mark.parametrize("block_size", [2, 300, csv_files.BLOCK_SIZE])
@pytest.mark.parametrize("last_columns", [["id"], []], ids=["middle", "last"])
def test_repair_recovers_malformed_records_and_preserves_adjacent_records(
    spark, block_size, last_columns
):
    trailing_fields = ["7"] * len(last_columns)
    content = make_csv_bytes([["listing_id", "comments", *last_columns]])
    expected = []
    for malformed_comment, repaired_comment in DAMAGED_COMMENTS.items():
        for valid_comment in VALID_COMMENTS:
            adjacent_records = [
                ["N/A", valid_comment, *trailing_fields],
                ["3", "a, b", *trailing_fields],
            ]
            content += (
                f"{','.join([' 1', malformed_comment, *trailing_fields])}\r\n".encode()
                + make_csv_bytes(adjacent_records)
            )
            expected += [
                (True, " 1", repaired_comment, *trailing_fields),
                *((False, *record) for record in adjacent_records),
            ]
    actual = (
        csv_files.map_records_to_header(
            unpack_blocks(spark, content, block_size=block_size)
        )
        .orderBy("record_no")
        .collect()
    )
    assert [
        (row.salvaged, *json.loads(row.cells).values()) for row in actual
    ] == expected
    assert [row.record_no for row in actual] == list(range(1, len(expected) + 1))


def test_unclosed_quote_in_large_file_causes_no_data_loss_or_oversized_blocks(spark):
    content = (
        b'listing_id,price\n1,"$5\n'
        + b"2,$1234567890123456789012345678901234.00\n" * 500_000
    )
    blocks_df = unpack_blocks(spark, content, f"{FILE_NAME}.gz")
    assert (
        blocks_df.selectExpr("max(length(text))").first()[0] <= 2 * csv_files.BLOCK_SIZE
    )
    assert collect_rows(
        csv_files.count_records_per_file(blocks_df).select(
            "records", "salvaged_records"
        )
    ) == [(500_001, 1)]


def test_repair_of_single_file_is_distributed_across_tasks(spark, many_small_tasks):
    comment = "never closed, " + "sadly " * 100
    record = f'1,"{comment}\n'
    assert list(split_segments(iter([f"id,comments\n{record}"]), 1000))[1:] == [
        (record, True)
    ]
    blocks_df = csv_files.read_valid_blocks(
        make_deliveries_df(
            spark, make_delivery(1, FILE_NAME, f"id,comments\n{record * 2000}".encode())
        )
    )
    rows = (
        csv_files.raw_rows(blocks_df, REVIEWS)
        .selectExpr("comments", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.comments for row in rows] == [comment] * 2000
    assert len({row.task for row in rows}) > 1


def test_file_statistics_reflect_repaired_records(spark):
    blocks_df = unpack_blocks(
        spark,
        b'id,comments,date\n1,"a, b,c\n2,"short\n3,a,b,long\n4,_"_,c\n5,"_""_",c\n',
    )
    for input_df in (blocks_df, csv_files.repair_blocks(blocks_df)):
        actual_df = csv_files.compute_file_statistics(input_df).select(
            "records", "short_records", "long_records", "salvaged_records"
        )
        assert collect_rows(actual_df) == [(5, 1, 1, 3)]


@pytest.mark.parametrize("header", ["id,a,b", "a,id", "a,b", "id"])
def test_random_text_is_repaired_to_same_valid_csv_regardless_of_block_size(
    spark, header
):
    rng, files = random.Random(1), []
    for delivery_id in range(2000):
        text = f"{header}\n{''.join(rng.choices(['"', '"', ',', ',', '\n', '\r\n', '1', 'x', ' '], k=30))}"
        whole_text_segments = list(split_segments(iter([text]), 1000))
        per_line_segments = list(
            split_segments(iter(io.StringIO(text, newline="\n")), 1)
        )
        assert [segment for segment in whole_text_segments if segment[1]] == [
            segment for segment in per_line_segments if segment[1]
        ]
        assert (
            len(
                {
                    "".join(segment_text for segment_text, _ in segments[1:])
                    for segments in (whole_text_segments, per_line_segments)
                }
            )
            == 1
        )
        files.append(
            make_delivery(delivery_id, f"{delivery_id}{FILE_NAME}", text.encode())
        )
    files_df = make_deliveries_df(spark, *files)
    texts_by_block_size = {1000: defaultdict(str), 1: defaultdict(str)}
    for block_size, texts_by_file in texts_by_block_size.items():
        blocks_df = csv_files.repair_blocks(
            csv_files.unpack(
                deliveries.get_latest(files_df), files_df, block_size=block_size
            )
        )
        for delivery_id, _, text in sorted(
            collect_rows(blocks_df.select("delivery_id", "block_no", "text"))
        ):
            texts_by_file[delivery_id] += text
    assert texts_by_block_size[1000] == texts_by_block_size[1] and len(
        texts_by_block_size[1]
    ) == len(files)
    for repaired_text in texts_by_block_size[1].values():
        list(csv.reader(io.StringIO(repaired_text, newline=""), strict=True))
        assert not any(
            is_malformed
            for _, is_malformed in split_segments(
                iter([f"{header}\n{repaired_text}"]), 1000
            )
        )


def test_repair_leaves_correctly_quoted_records_unchanged_regardless_of_field_count(
    spark, data_dir
):
    assert (
        csv_files.read_valid_blocks(inputs.table(spark, data_dir, "landed_files"))
        .filter("size(mended) > 0")
        .isEmpty()
    )
    blocks_df = unpack_blocks(spark, b'id,comments\n1,"""cut", at," commas"""\n')
    assert collect_rows(csv_files.split_records(blocks_df).select("fields")) == [
        (["1", '"cut', " at", ' commas"'],)
    ]


@pytest.mark.parametrize(
    "dialect, lines",
    [
        (
            Dialect.QUOTED,
            [
                '"listing_id","id","review_date","reviewer_id","reviewer_name","comments"',
                r'"","7","2025-01-02","","","a \"b\", c\\"',
            ],
        ),
        (
            Dialect.PLAIN,
            [
                "listing_id,id,review_date,reviewer_id,reviewer_name,comments",
                ',7,2025-01-02,,,"a ""b"", c\\"',
            ],
        ),
    ],
)
def test_export_uses_configured_dialect(spark, tmp_path, dialect, lines):
    schema = "id STRING, date STRING, comments STRING, city STRING, snapshot_date DATE"
    raw_df = make_df(spark, schema, [("7", "2025-01-02", 'a "b", c\\', "a b", JANUARY)])
    CsvTable(spark, str(tmp_path), REVIEWS, dialect).write(clean(raw_df, REVIEWS))
    (file,) = tmp_path.glob("city=a b/snapshot_date=2025-01-15/*.csv")
    assert file.read_text().splitlines() == lines


@pytest.mark.parametrize("dialect", Dialect)
@pytest.mark.parametrize(
    "dataset, columns",
    [
        (LISTINGS, ["id", "source", "name", "neighbourhood"]),
        (REVIEWS, ["listing_id", "id", "comments"]),
    ],
)
def test_random_text_round_trips_through_export(
    spark, tmp_path, dialect, dataset, columns
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a\"\\,\r\n \t#'\0\ufeff", k=rng.randrange(6)))
        for _ in range(2000)
    ]
    rows = [(*rng.choices(texts, k=len(columns)), "a", JANUARY) for _ in range(4000)]
    raw_df = make_df(
        spark,
        f"{' STRING, '.join(columns)} STRING, city STRING, snapshot_date DATE",
        rows,
    )
    cleaned_df = clean(raw_df.repartition(2), dataset)
    table = CsvTable(spark, str(tmp_path), dataset, dialect)
    table.write(cleaned_df)
    assert_same_rows(
        table.read().select(columns), collect_rows(cleaned_df.select(columns))
    )
    assert_same_rows(
        table.read().select(columns[-1]), collect_rows(cleaned_df.select(columns[-1]))
    )
