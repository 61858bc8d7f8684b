"""Tests for the pricing reports that cannot be verified with SQL alone."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from staymart.pricing import index, jobs, nearby, outliers
from staymart.schemas import CALENDAR
from staymart.sources import inputs
from tests.builders import JANUARY, make_df
from tests.comparing import assert_same_rows, collect_rows

_CALENDAR_SCHEMA = "city STRING, listing_id STRING, calendar_date DATE, price DOUBLE"


def make_skewed_listings() -> list[tuple]:
    """Generate spatially skewed listings.

    Covers a dense district, a single coordinate with a third of the rows, the antimeridian,
    the North Pole and one isolated listing.
    """
    rng = random.Random(8)
    coords = [(rng.gauss(48.85, 0.003), rng.gauss(2.35, 0.004)) for _ in range(1500)]
    coords += [(48.851, 2.351)] * 900
    coords += [
        (rng.gauss(-16.8, 0.003), (rng.gauss(180, 0.003) + 180) % 360 - 180)
        for _ in range(150)
    ]
    coords += [
        (90 - rng.random() * 0.006, rng.uniform(-180, 180)) for _ in range(150)
    ] + [(0.0, 0.0)]
    prices = [rng.choice((100.0, float(rng.randint(40, 400)))) for _ in coords]
    return [
        ("a", JANUARY, str(i), "Whole", price, *coord)
        for i, (price, coord) in enumerate(zip(prices, coords))
    ]


@pytest.mark.parametrize("tile_size", [50_000, 400])
def test_neighbours_match_brute_force_search(spark, tile_size):
    rows = make_skewed_listings()
    price, lat, lon = np.array(
        [(row[4], math.radians(row[5]), math.radians(row[6])) for row in rows]
    ).T
    expected = []
    for i, row in enumerate(rows):
        haversine = (
            np.sin((lat - lat[i]) / 2) ** 2
            + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        )
        nearby_prices = price[
            (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 500)
            & (np.arange(len(rows)) != i)
        ]
        median = float(np.median(nearby_prices)) if len(nearby_prices) else None
        expected.append(
            (*row[:3], row[4], len(nearby_prices), median, median and row[4] / median)
        )
    schema = """city STRING, snapshot_date DATE, id STRING, room_type STRING, price DOUBLE,
        latitude DOUBLE, longitude DOUBLE"""
    assert_same_rows(
        nearby.nearby_price_comparison(
            make_df(spark, schema, rows), tile_size=tile_size
        ),
        expected,
    )


def test_dense_district_is_spatially_partitioned_with_bounded_replication(spark):
    rng = random.Random(9)
    coords = [(rng.uniform(0, 9000), rng.uniform(0, 9000), 1200.0) for _ in range(8000)]
    rows = [("a", JANUARY, "Whole", 100.0, *coord) for coord in coords]
    schema = "city STRING, snapshot_date DATE, room_type STRING, price DOUBLE, x DOUBLE, y DOUBLE, z DOUBLE"
    balanced, skewed = nearby.partition_into_cubes(
        make_df(spark, schema, rows), reach=500.0, tile_size=500
    )
    assert skewed is None
    assert sum(sites.count() for sites, _ in balanced) == len(rows)
    matched_dfs = (
        candidates.join(sites, ["cube_x", "cube_y", "cube_z"], "semi")
        for sites, candidates in balanced
    )
    assert sum(candidates.count() for candidates in matched_dfs) <= 4 * len(rows)


def test_price_index_matches_a_dense_least_squares_fit(spark, sample_dir):
    log_prices = defaultdict(lambda: defaultdict(list))
    for city, listing, calendar_date, price in collect_rows(
        inputs.calendar(
            spark, sample_dir, "city", "listing_id", "calendar_date", "price"
        )
    ):
        if listing and calendar_date and price and price > 0:
            log_prices[city][listing, f"{calendar_date:%Y-%m}"].append(math.log(price))
    expected = []
    for city, observations in log_prices.items():
        listings, months = (sorted(set(keys)) for keys in zip(*observations))
        design = [
            [month == x for x in months[1:]] + [listing == x for x in listings]
            for listing, month in observations
        ]
        effects = np.linalg.lstsq(
            np.array(design, float),
            [np.mean(values) for values in observations.values()],
        )[0]
        for month, effect in zip(months, [0, *effects]):
            expected.append(
                (
                    city,
                    month,
                    sum(month == x for _, x in observations),
                    100 * math.exp(effect),
                )
            )
    assert_same_rows(jobs.like_for_like_price_index(spark, sample_dir), expected)


def test_price_index_chains_months_and_leaves_unconnected_ones_null(spark):
    prices = {
        "1": {1: 10.0, 2: 20.0},
        "2": {2: 500.0, 4: 750.0},
        "3": {3: 7.0, 5: 9.0},
        "4": {6: 1.0},
        None: {1: 3.0, 6: 3.0},
    }
    rows = [
        ("a", listing, datetime.date(2025, month, 9), price)
        for listing in prices
        for month, price in prices[listing].items()
    ]
    rows += [
        ("a", "1", None, 5.0),
        ("a", "1", datetime.date(2025, 3, 1), 0.0),
        ("b", "1", datetime.date(2025, 7, 1), 5.0),
    ]
    result_df = index.like_for_like_price_index(make_df(spark, _CALENDAR_SCHEMA, rows))
    assert_same_rows(
        result_df.select("city", "stay_month", "price_index"),
        [
            ("a", f"2025-0{month}", value)
            for month, value in enumerate((100.0, 200.0, None, 300.0, None, None), 1)
        ]
        + [("b", "2025-07", 100.0)],
    )


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(9)
    groups = {
        "ladder": [round(rng.gauss(100, 5), 2) for _ in range(60)]
        + [100 * math.exp(0.4 * 4**step) for step in range(5)],
        "equal": [80.0] * 30,
        "nearly equal": [1_000_000.0] * 50 + [1_000_000.01],
        "single": [5.0],
    }
    expected = []
    for city, prices in groups.items():
        inliers, iterations = np.array(prices), 0
        while (
            np.ptp(inliers)
            and (
                is_outlier := abs(np.log(inliers) - np.log(inliers).mean())
                > 3 * np.log(inliers).std()
            ).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                city,
                JANUARY,
                iterations,
                len(inliers),
                len(prices) - len(inliers),
                *map(float, (inliers.min(), inliers.max(), inliers.mean())),
            )
        )
    assert expected[0][2] >= 5
    rows = [
        (city, JANUARY, price)
        for city in groups
        for price in (*groups[city], 0.0, None)
    ]
    assert_same_rows(
        outliers.clip_prices_until_stable(
            make_df(spark, "city STRING, snapshot_date DATE, price DOUBLE", rows)
        ),
        expected,
    )


def test_price_at_exactly_three_standard_deviations_is_kept(spark):
    rows = [
        (str(boundary), JANUARY, float(price))
        for boundary in range(101, 400, 7)
        for price in [100] * 9 + [boundary]
    ]
    result_df = outliers.clip_prices_until_stable(
        make_df(spark, "city STRING, snapshot_date DATE, price DOUBLE", rows)
    )
    assert set(collect_rows(result_df.select("rounds", "kept_rows"))) == {(0, 10)}


def test_all_price_outliers_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    low_count, high_count = (
        jobs.price_outliers(spark, awkward_dir, str(tmp_path))
        .selectExpr("sum(low_rows)", "sum(high_rows)")
        .first()
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/price_quarantine")
    assert set(CALENDAR.schema.names) < set(quarantine_df.columns)
    assert_same_rows(
        quarantine_df.filter("listing_id IS NOT NULL").groupBy("reason").count(),
        [("low", low_count), ("high", high_count)],
    )
    assert not quarantine_df.filter("listing_id IS NULL").isEmpty()
