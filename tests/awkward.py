"""A small synthetic dataset dominated by dirty values, duplicates and ties.

All names, comments and corrupted files here are made up for the tests.
"""

from __future__ import annotations

import datetime
import gzip
import random

from staymart.schemas import CALENDAR, DATASETS, LISTINGS, REVIEWS, Dataset, Kind
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_csv_bytes,
    make_delivery,
)

SNAPSHOTS = {
    "north_bay": (JANUARY, FEBRUARY, MARCH, APRIL),
    "são brás": (JANUARY, MARCH),
    "007": (FEBRUARY, APRIL),
    "_o'x/50%+{b}=[c]: d": (JANUARY, FEBRUARY, MARCH),
}

NULL_TOKENS = (None, "", "N/A", "NaN", "null", "NULL")
DIRTY_TEXTS = (
    " N/A ",
    "Null",
    "None",
    "www.a.example",
    "awww.so sweet",
    "http:// x HTTP://A.EXAMPLE",
    "see https://a.example/x,\u00a0ok",
    'say "hi", twice',
    '"',
    '""',
    '"quoted"',
    "ends in \\",
    'back\\"slash\\\\"',
    "a\r\n\tb\u2028c\x1f\x85 ",
    "lone\rreturn",
    "line\nbreak",
    " \u3000 ",
    "#tag",
    "\ufffd \U0001f600 \uff5e zero\u200bwidth",
)
DIRTY_NUMBERS = (
    "0",
    "-1",
    " 3 ",
    "\u00a04\u2003",
    "2.",
    ".5",
    "2.9",
    "+1e1",
    "1e999",
    "2147483648",
    "1,000",
    "12d",
    "inf",
    "٣",
    "1\n",
)
DIRTY_PRICES = (
    "$0.00",
    "-$15.00",
    "$",
    "1.200,00",
    "1.234,56",
    "2e2",
    " $1,340.505 ",
    "€70",
    "$250,000.00",
    "nan",
    "0x10",
)
DIRTY_DATES = (
    "2025",
    "2025-2-9",
    "2025-02-30",
    "2025-02-03 00:00:00",
    " 2025-02-03",
    "2025-02-03\n",
    "0000-01-01",
    "2024-02-29",
)
DIRTY_FLAGS = ("T", "F", "TRUE", " t ", "False", "Yes", "0", "f www.a.example")
DIRTY_VALUES_BY_KIND = {
    Kind.PLAIN: DIRTY_TEXTS,
    Kind.TEXT: DIRTY_TEXTS,
    Kind.NUMBER: DIRTY_NUMBERS,
    Kind.INTEGER: DIRTY_NUMBERS,
    Kind.PRICE: DIRTY_PRICES,
    Kind.DATE: DIRTY_DATES,
    Kind.FLAG: DIRTY_FLAGS,
}

_IDS = ("1", "2", " 2", "10", "007", "9223372036854775809", *map(str, range(20, 40)))
_AMENITIES = (
    "[]",
    '["Pool", " pool ", ""]',
    '["Caf\\u00e9", "50\\" screen","Pool"]',
    '[ "CAFÉ" ]',
    '["Pool", 1]',
    '["Pool", null]',
    "['Pool']",
    '["Pool",]',
    '["Pool"] x',
    '["Po',
)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    raw_tables = {}
    for dataset, num_rows in ((LISTINGS, 30), (CALENDAR, 500), (REVIEWS, 60)):
        raw_tables[f"raw_{dataset.name}"] = rows = []
        for city, snapshot_dates in SNAPSHOTS.items():
            for snapshot_date in snapshot_dates:
                snapshot_rows = [
                    _generate_row(dataset, rng)
                    | {"city": city, "snapshot_date": snapshot_date}
                    for _ in range(num_rows)
                ]
                rows += snapshot_rows + rng.choices(snapshot_rows, k=num_rows // 5)
        # Add a snapshot with no valid rows in the middle of a city's history.
        rows.append({"city": "são brás", "snapshot_date": FEBRUARY})
        rng.shuffle(rows)
    landed_files = _generate_landed_files(rng)
    return raw_tables | {
        "landed_files": landed_files,
        "city_manifest": _generate_manifest(landed_files),
        "area_census": _generate_census(rng),
        "city_events": _generate_events(rng),
    }


def _generate_row(dataset: Dataset, rng: random.Random) -> dict:
    choice = rng.choice
    listing_id = "1" if rng.random() < 1 / 3 else choice(_IDS)
    price = f"${choice((40, 80, 100, 100, 150)) + choice((0, 0.01, 0.02)):,.2f}"
    if dataset is LISTINGS:
        host_id = rng.randrange(40)
        base_values = {
            "id": choice(_IDS),
            "name": choice(("Loft", "loft", "Étage")),
            "host_id": str(host_id),
            "host_name": choice(("Ana", "Ana", "Bo")),
            "host_since": choice(("2019-05-01", "2021-13-01")),
            "host_is_superhost": choice(("t", "f", " T")),
            "neighbourhood_cleansed": choice(
                ("Beach", "Beach", "Beach", "beach", "Água")
            ),
            "latitude": f"{choice((-24.3, -24.3, 89.996)) + rng.randrange(6) / 1000:.4f}",
            "longitude": choice(("179.999", "-179.998", "180", "179.996")),
            "property_type": choice(("Flat", "House")),
            "room_type": choice(("Whole", "Whole", "Room")),
            "accommodates": choice(("2", "4")),
            "minimum_nights": choice(("1", "2", "5")),
            "amenities": choice(_AMENITIES),
            "price": price,
            "number_of_reviews": choice(("0", "1", "4", "5", "19", "20")),
            "review_scores_rating": choice(("4.5", "4.51", "5")),
            "license": choice(
                (
                    f"L-{host_id // 2}",
                    f"L-{(host_id + 1) // 2}" if host_id % 9 else None,
                    "Exempt",
                    f"l-{host_id}",
                )
            ),
        }
    elif dataset is CALENDAR:
        stay_date = datetime.date(2025, 12, 24) + datetime.timedelta(
            rng.randrange(75 if listing_id == "1" else 14)
        )
        base_values = {
            "listing_id": listing_id,
            "date": str(stay_date),
            "available": choice("ttf"),
            "price": price,
        }
    else:
        review_id = rng.randrange(90)
        review_date = datetime.date(2025, 3, 20) - datetime.timedelta(
            (review_id // 2) ** 2 // 2 + choice((0, 0, 0, 40))
        )
        base_values = {
            "listing_id": listing_id,
            "id": str(review_id),
            "date": str(review_date),
            "reviewer_id": str(review_id // 6 if review_id % 3 else review_id % 11),
            "reviewer_name": choice(("Uma", "Uma", "Vic")),
        }
    row = {}
    for column, kind in dataset.cells.items():
        draw = rng.random()
        row[column] = (
            base_values[column]
            if column in base_values and draw > 0.12
            else choice(NULL_TOKENS if draw < 0.06 else DIRTY_VALUES_BY_KIND[kind])
        )
    return row


def _generate_file_content(dataset: Dataset, rng: random.Random) -> bytes:
    header = list(dataset.cells)
    if rng.random() < 0.6:
        header = rng.sample([*header, "ID", "extra, column", header[0]], len(header))
    records = [header]
    for _ in range(rng.choice((0, 3, 8, 25))):
        row = _generate_row(dataset, rng)
        record = [row.get(name, "x") for name in header]
        extra_fields = rng.choice(
            ([""], ['"kept', " at", ' desk""', 'here"', "z"], ['"open', "to the end"])
        )
        records.append(
            rng.choice(
                [record] * 6
                + [record[:-2], record[:1], record[:-1] + extra_fields + [""], []]
            )
        )
    content = make_csv_bytes(records, rng.choice(("\n", "\r\n")))
    if rng.random() < 0.3:
        content = content.replace(b"0", b"\xff0\xe2\x82", 3) + b"\xc3"
    elif rng.random() < 0.3:
        content = content.removesuffix(b"\n").removesuffix(b"\r")
    return rng.choice((b"", b"", b"\xef\xbb\xbf", b"\r\n\n")) + content


def _generate_landed_files(rng: random.Random) -> list[dict]:
    delivery_ids = iter(rng.sample(range(1000), 1000))
    landed_files = []
    for city, snapshot_dates in SNAPSHOTS.items():
        for dataset in DATASETS:
            name = dataset.name
            for file in (
                f"{name}.csv",
                f"{name}.csv.gz",
                f"2024-01-01_{name.upper()} b.csv.gz",
            ):
                file_name = (
                    f"{city}_{snapshot_dates[0 if file.startswith(name) else 1]}_{file}"
                )
                for _ in range(rng.choice((1, 1, 2, 3))):
                    landed_files.append(
                        make_delivery(
                            next(delivery_ids),
                            file_name,
                            _generate_file_content(dataset, rng),
                            hour=rng.randrange(2),
                        )
                    )
                    if file.endswith(".gz") and rng.random() < 0.2:
                        landed_files[-1]["content"] = landed_files[-1]["content"][:-4]
    valid_csv = make_csv_bytes(
        [list(REVIEWS.cells), ["1", "2", "2025-01-01", "3", "Uma", "fine"]]
    )
    gzipped_csv = gzip.compress(valid_csv, mtime=0)
    edge_case_files = {
        "reviews.csv": valid_csv,
        "x_2025-02-30_2025-02-01_reviews.csv": valid_csv,
        "_2025-02-01_reviews.csv": valid_csv,
        "x_2025-02-01_": valid_csv,
        "listings town_2025-02-01_areas.csv": valid_csv,
        "x_2025-02-01_reviews.csv.tmp": valid_csv,
        "x_2025-02-01_reviews.CSV": valid_csv,
        "x_2025-02-01_reviews_calendar.csv": valid_csv,
        "x_2025-02-01_reviews-empty.csv": b"",
        "x_2025-02-01_reviews-blank.csv": b"\xef\xbb\xbf\r\n\n",
        "x_2025-02-01_reviews-empty.csv.gz": b"",
        "x_2025-02-01_reviews-not-packed.csv.gz": valid_csv,
        "x_2025-02-01_reviews-two-members.csv.gz": gzipped_csv + gzipped_csv,
        "x_2025-02-01_reviews-trailing.csv.gz": gzipped_csv + b"junk",
        "y_2025-02-01_listings.csv.gz": gzipped_csv[:20],
    }
    return landed_files + [
        make_delivery(next(delivery_ids), name, content, packed=True)
        for name, content in edge_case_files.items()
    ]


def _generate_manifest(landed_files: list[dict]) -> list[dict]:
    rows = []
    for city, snapshot_dates in {
        **SNAPSHOTS,
        "x": ["2025-02-01"],
        "listings town": ["2025-02-01"],
    }.items():
        for snapshot_date in snapshot_dates[:2]:
            prefix = f"{city}_{snapshot_date}_"
            files = [
                delivery["file_name"].removeprefix(prefix)
                for delivery in landed_files
                if delivery["file_name"].startswith(prefix)
            ]
            files = [
                None,
                "never-landed.csv",
                *(file for file in files if city != "007" or "REVIEWS" not in file),
            ]
            rows.append(
                {
                    "snapshot": str(snapshot_date),
                    "name": city,
                    "files": files,
                    "base_url": "https://a.example//",
                }
            )
    overrides = (
        {},
        {"base_url": "https://b.example"},
        {"base_url": "/"},
        {"name": ""},
        {"snapshot": None},
        {"files": None},
    )
    return rows + [rows[0] | override for override in overrides]


def _generate_census(rng: random.Random) -> list[dict]:
    return [
        {
            "city": rng.choice(list(SNAPSHOTS)),
            "neighbourhood": rng.choice(("Beach", " BEACH ", "ÁGUA", "Agua")),
            "census_year": rng.choice((2013, 2025, 2026)),
            "residents": rng.choice((None, 0, 500, 800)),
            "dwellings": rng.choice((None, 0, 200, 300)),
        }
        for _ in range(60)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in range(20):
        start = datetime.date(2025, 12, 1) + datetime.timedelta(rng.randrange(130))
        end = rng.choice(
            (None, *(start + datetime.timedelta(days) for days in (-1, 0, 3, 40)))
        )
        city = rng.choice([*SNAPSHOTS, "elsewhere"])
        events.append(
            {"event_id": event_id, "city": city, "start_date": start, "end_date": end}
        )
    return events
