"""Check reports against hand-computed results on a small dataset with nulls, duplicates, ties and a missing snapshot."""

from __future__ import annotations

import datetime

import pytest

from staymart.registry import JOBS
from tests.builders import APRIL, FEBRUARY, JANUARY, write_data_dir
from tests.comparing import assert_same_rows, collect_rows

# City "a" has no March snapshot, so April follows February.
LISTINGS = (
    (
        "snapshot_date",
        "id",
        "price",
        "room_type",
        "neighbourhood_cleansed",
        "amenities",
        "minimum_nights",
    ),
    (JANUARY, "1", "$100", "Whole", "Beach", '["Wifi", " wifi ", "Pool"]', "2"),
    (JANUARY, "1", "$120", None, "Beach", None, "2"),
    (JANUARY, "2", "$50", None, None, '["WIFI", ""]', "1"),
    (JANUARY, "3", "$50", "Whole", "Beach", "[]", "1"),
    (FEBRUARY, "1", "$100", "Whole", "Beach", "not a list", "2"),
    (FEBRUARY, None, "$70", "Whole", "Beach", '["Pool"]', "1"),
    (APRIL, "1", "N/A", "Whole", "Beach", '["Pool"]', "2"),
    (APRIL, "2", "$50", None, None, None, "1"),
)

# 2 June 2025 is a Monday.
CALENDAR = (
    ("snapshot_date", "listing_id", "date", "available", "price"),
    (JANUARY, "2", "2025-06-02", "t", "$50"),
    (FEBRUARY, "1", "2025-06-02", "t", "$100"),
    (FEBRUARY, "1", "2025-06-03", "t", "$100"),
    (FEBRUARY, "1", "2025-06-04", "f", None),
    (APRIL, "1", "2025-06-02", "f", "$200"),
    (APRIL, "1", "2025-06-02", "f", "$200"),
    (APRIL, "1", "2025-06-03", "t", "$50"),
    (APRIL, "1", "2025-06-03", "f", "$90"),
    (APRIL, "1", "2025-06-04", "f", "$0"),
    (APRIL, "2", "2025-06-02", "f", None),
    (APRIL, None, "2025-06-20", None, "$60"),
)

REVIEWS = (
    ("snapshot_date", "id", "date", "reviewer_id", "listing_id"),
    (JANUARY, "10", "2024-12-01", "7", "1"),
    (JANUARY, "11", "2024-12-01", "7", None),
    (FEBRUARY, "10", "2024-12-01", "7", "1"),
    (FEBRUARY, "12", "2024-12-11", "7", "2"),
    (FEBRUARY, "12", "2024-12-11", "7", "2"),
    (FEBRUARY, "13", "2025-01-15", "8", "1"),
    (APRIL, "10", None, "7", "1"),
    (APRIL, "11", "2024-12-01", "7", None),
    (APRIL, "12", "2024-12-11", "7", "2"),
    (APRIL, "14", None, "8", "1"),
    (APRIL, None, "2024-01-01", "8", "1"),
)

EVENTS = (
    ("event_id", "start_date", "end_date"),
    (1, datetime.date(2025, 6, 2), None),
    (2, datetime.date(2025, 7, 4), datetime.date(2025, 7, 5)),
    (3, datetime.date(2025, 6, 3), datetime.date(2025, 6, 2)),
)

EXPECTED = {
    "listing_churn": [
        ("a", JANUARY, None, 3, 0, 3, 0, 0),
        ("a", FEBRUARY, JANUARY, 1, 1, 0, 0, 2),
        ("a", APRIL, FEBRUARY, 2, 1, 0, 1, 0),
    ],
    "listing_change_history": [
        ("a", "1", 1, JANUARY, APRIL, 100.0, "Whole", None),
        ("a", "1", 2, APRIL, None, None, "Whole", None),
        ("a", "2", 1, JANUARY, FEBRUARY, 50.0, None, None),
        ("a", "2", 2, APRIL, None, 50.0, None, None),
        ("a", "3", 1, JANUARY, FEBRUARY, 50.0, "Whole", None),
    ],
    "booking_pickup": [("a", APRIL, "2025-06", 3, 2, 1, 0, 0.5)],
    "night_repricing": [("a", APRIL, "2025-06", 1, 0, 1, 0.5)],
    "late_and_withdrawn_reviews": [
        ("a", FEBRUARY, "2024-12", 1, 1),
        ("a", APRIL, "2025-01", 0, 1),
    ],
    "monthly_occupancy_and_revenue": [
        ("a", JANUARY, None, "2025-06", 1, 0, 0.0, 0.0, None),
        ("a", FEBRUARY, "Beach", "2025-06", 3, 1, 1 / 3, 0.0, None),
        ("a", APRIL, "Beach", "2025-06", 3, 2, 2 / 3, 200.0, 200.0),
        ("a", APRIL, None, "2025-06", 1, 1, 1.0, 0.0, None),
    ],
    "reviewer_loyalty_profiles": [
        ("7", 3, 2, 1, datetime.date(2024, 12, 1), datetime.date(2024, 12, 11), 5.0, 10)
    ],
    "amenity_price_premium": [
        ("a", JANUARY, "wifi", 2, 2 / 3, 75.0, 1.5),
        ("a", JANUARY, "pool", 1, 1 / 3, 100.0, 2.0),
    ],
    "event_price_uplift": [
        (1, 4, 3, 137.5, 80.0, 137.5 / 80, 0.5, 2 / 3),
        (2, 0, 1, None, 60.0, None, None, 0.0),
    ],
    "stranded_nights": [
        ("a", JANUARY, None, 1, 0, 0.0),
        ("a", FEBRUARY, "Whole", 2, 0, 0.0),
        ("a", APRIL, "Whole", 1, 1, 1.0),
    ],
    "weekday_price_index": [
        ("a", JANUARY, 1, 1, 100.0),
        ("a", FEBRUARY, 1, 1, 100.0),
        ("a", FEBRUARY, 2, 1, 100.0),
        ("a", APRIL, 1, 1, 200.0),
        ("a", APRIL, 2, 1, 50.0),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    input_data = {
        "raw_listings": LISTINGS,
        "raw_calendar": CALENDAR,
        "raw_reviews": REVIEWS,
        "city_events": EVENTS,
    }
    tables = {
        name: [dict(zip(header, row), city="a") for row in rows]
        for name, (header, *rows) in input_data.items()
    }
    return write_data_dir(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, market, name):
    assert_same_rows(JOBS[name](spark, market), EXPECTED[name])


def test_cube_distinguishes_null_values_from_subtotals(spark, market):
    cube_df = (
        JOBS["market_cube"](spark, market)
        .filter(f"snapshot_date = '{APRIL}'")
        .drop("city", "snapshot_date")
    )
    assert len(collect_rows(cube_df)) == 14
    assert_same_rows(
        cube_df.filter("subtotal_level IN (0, 3, 7)"),
        [
            (0, "Beach", "Whole", "2025-06", 1, 5, 1, 135.0),
            (0, None, None, "2025-06", 1, 1, 0, None),
            (3, "Beach", None, None, 1, 5, 1, 135.0),
            (3, None, None, None, 1, 1, 0, None),
            (7, None, None, None, 2, 6, 1, 135.0),
        ],
    )


def test_rule_traces_show_missing_value_tokens_as_null(spark, tmp_path):
    calendar_row = {
        "listing_id": "NULL",
        "available": "NaN",
        "minimum_nights": "2.5",
        "city": "a",
        "snapshot_date": APRIL,
    }
    data_dir = write_data_dir(tmp_path, raw_calendar=[calendar_row])
    trace_dfs = [
        JOBS[f"trace_{rule}_rule"](spark, data_dir)
        for rule in ("text", "flag", "number")
    ]
    assert [df.filter("raw_value IS NOT NULL").first().value for df in trace_dfs] == [
        None,
        None,
        2.0,
    ]
