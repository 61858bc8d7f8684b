"""The models beat their baselines on held-out data, with no target leakage."""

from __future__ import annotations

import math
import statistics
from collections import Counter

from staymart.models import jobs
from staymart.operators.nights import NIGHT_KEY
from staymart.sources import inputs
from tests.builders import FEBRUARY, JANUARY, read_rows, write_data_dir
from tests.comparing import assert_same_rows, collect_rows


def test_price_model_beats_median_baseline_and_ignores_held_out_prices(
    spark, sample_dir, tmp_path
):
    predictions_df = jobs.predict_listing_price(spark, sample_dir, f"{tmp_path}/model")
    priced_rows = predictions_df.filter("price IS NOT NULL").collect()
    baseline_price = statistics.median(
        row.price for row in priced_rows if not row.held_out
    )
    model_error = statistics.median(
        abs(math.log(row.predicted_price / row.price))
        for row in priced_rows
        if row.held_out
    )
    assert model_error <= 0.7 * statistics.median(
        abs(math.log(baseline_price / row.price)) for row in priced_rows if row.held_out
    )
    reported_metrics = spark.read.parquet(
        f"{tmp_path}/model/listing_price/error"
    ).first()
    assert math.isclose(reported_metrics.model_error, model_error, rel_tol=0.05)

    rows = read_rows(sample_dir, "raw_listings")[::-1]
    rows = [
        (
            row | {"price": "$9.00"}
            if (row["id"] or "").strip()[-1:] in ("0", "5")
            else row
        )
        for row in rows
    ]
    rerun_df = jobs.predict_listing_price(
        spark, write_data_dir(tmp_path / "altered", raw_listings=rows)
    )
    assert_same_rows(rerun_df.drop("price"), collect_rows(predictions_df.drop("price")))


def test_price_model_handles_missing_and_unseen_feature_values(
    spark, awkward_dir, tmp_path
):
    rows = [
        *read_rows(awkward_dir, "raw_listings"),
        {"id": "5", "city": "unseen", "snapshot_date": JANUARY, "bedrooms": "1e300"},
    ]
    predictions = jobs.predict_listing_price(
        spark, write_data_dir(tmp_path, raw_listings=rows)
    ).collect()
    assert "unseen" in {row.city for row in predictions}
    assert all(0 < row.predicted_price < math.inf for row in predictions)


def test_occupancy_model_beats_base_rate_and_ignores_latest_snapshot_labels(
    spark, sample_dir, tmp_path
):
    availability_df = (
        inputs.calendar(spark, sample_dir, *NIGHT_KEY, "available")
        .filter("available IN ('true', 'false')")
        .dropna()
    )
    closed_by_night = {
        row[:4]: row[4] == "false" for row in sorted(collect_rows(availability_df))
    }
    nights = [(*night, is_closed) for night, is_closed in closed_by_night.items()]
    latest_snapshots = dict(sorted(night[:2] for night in nights))
    base_rate = statistics.fmean(
        night[4] for night in nights if night[1] < latest_snapshots[night[0]]
    )
    predictions = collect_rows(jobs.predict_night_occupancy(spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in predictions],
        [night for night in nights if night[1] == latest_snapshots[night[0]]],
    )
    assert sum((row[5] - row[4]) ** 2 for row in predictions) <= 0.93 * sum(
        (base_rate - row[4]) ** 2 for row in predictions
    )

    rows = read_rows(sample_dir, "raw_calendar")
    for row in rows:
        if (
            row["snapshot_date"] == latest_snapshots[row["city"]]
            and row["available"] == "f"
        ):
            row["available"] = "t"
    altered_dir = write_data_dir(
        tmp_path, raw_calendar=rows, raw_listings=read_rows(sample_dir, "raw_listings")
    )
    rerun_probabilities = {
        row[:4]: row[5]
        for row in collect_rows(jobs.predict_night_occupancy(spark, altered_dir))
    }
    assert all(
        math.isclose(rerun_probabilities[row[:4]], row[5], abs_tol=1e-6)
        for row in predictions
    )


def test_occupancy_model_returns_valid_probabilities_for_edge_cases(spark, awkward_dir):
    predictions = jobs.predict_night_occupancy(spark, awkward_dir).collect()
    assert predictions and all(0 <= row.p_closed <= 1 for row in predictions)


def test_models_handle_zero_or_one_training_example(spark, tmp_path):
    listing = {"id": "5", "price": "$80", "city": "a", "snapshot_date": FEBRUARY}
    night = {
        "listing_id": "5",
        "date": "2025-03-01",
        "available": "f",
        "city": "a",
        "snapshot_date": FEBRUARY,
    }
    no_examples_dir = write_data_dir(
        tmp_path / "none", raw_listings=[listing], raw_calendar=[night]
    )
    assert (
        jobs.predict_listing_price(spark, no_examples_dir).first().predicted_price
        is None
    )
    assert jobs.predict_night_occupancy(spark, no_examples_dir).first().p_closed is None

    listings = [listing, listing | {"id": "1", "price": "$50"}]
    nights = [night, night | {"snapshot_date": JANUARY}]
    one_example_dir = write_data_dir(
        tmp_path / "one", raw_listings=listings, raw_calendar=nights
    )
    assert {
        row.predicted_price
        for row in jobs.predict_listing_price(spark, one_example_dir).collect()
    } == {50.0}
    assert (
        0.5 < jobs.predict_night_occupancy(spark, one_example_dir).first().p_closed <= 1
    )


def test_forecast_beats_prior_year_mean_and_ignores_test_year(
    spark, sample_dir, tmp_path
):
    reviews = collect_rows(
        inputs.reviews(spark, sample_dir, "city", "id", "review_date").dropna()
    )
    demand = Counter(
        (city, month)
        for city, _, month in {
            (city, review_id, f"{day:%Y-%m}") for city, review_id, day in reviews
        }
    )
    months = [
        f"{year}-{month:02}" for year in (2023, 2024, 2025) for month in range(1, 13)
    ]
    prior_months = months[2:14]
    test_months = months[14:26]
    forecasts = collect_rows(jobs.forecast_review_demand(spark, sample_dir))
    assert_same_rows(
        [row[:4] for row in forecasts],
        [
            (
                city,
                month,
                demand[city, month],
                sum(demand[city, prior_month] for prior_month in prior_months) / 12,
            )
            for city in {city for city, month in demand if month < test_months[0]}
            for month in test_months
        ],
    )
    assert sum(abs(row[4] - row[2]) for row in forecasts) <= 0.85 * sum(
        abs(row[3] - row[2]) for row in forecasts
    )

    rows = [
        row
        for row in read_rows(sample_dir, "raw_reviews")
        if (row["date"] or "") < test_months[0]
    ]
    rerun_df = jobs.forecast_review_demand(
        spark, write_data_dir(tmp_path, raw_reviews=rows)
    )
    assert_same_rows(rerun_df.drop("actual"), [row[:2] + row[3:] for row in forecasts])


def test_forecast_is_finite_for_short_and_very_old_histories(spark, tmp_path):
    dates_by_city = {
        "one month": ["2023-12-05"],
        "ancient": ["0001-01-01"],
        "gone": ["2015-01-01", "2016-05-01"],
        "new": ["2024-06-01"],
    }
    rows = [
        {"id": day, "date": day, "city": city, "snapshot_date": JANUARY}
        for city in dates_by_city
        for day in dates_by_city[city]
    ]
    forecasts = jobs.forecast_review_demand(
        spark, write_data_dir(tmp_path, raw_reviews=rows)
    ).collect()
    assert Counter(row.city for row in forecasts) == {
        "one month": 12,
        "ancient": 12,
        "gone": 12,
    }
    assert all(0 <= row.forecast < math.inf for row in forecasts)


def test_segmentation_separates_frequent_from_one_time_guests(spark, tmp_path):
    dates_by_guest_type = {
        "regular": [
            f"{year}-{month:02}-01" for year in range(2020, 2025) for month in (3, 11)
        ],
        "newcomer": ["2024-12-01"],
        "lapsed": ["2017-03-01"],
    }
    rows = [
        {
            "id": f"{guest_type}{guest_index}{day}",
            "reviewer_id": f"{guest_type} {guest_index}",
            "listing_id": day,
            "date": day,
            "city": "a",
            "snapshot_date": snapshot_date,
        }
        for guest_type, days in dates_by_guest_type.items()
        for guest_index in range(20)
        for day in days
        for snapshot_date in (JANUARY, FEBRUARY)
    ]
    segments = jobs.segment_guests(
        spark, write_data_dir(tmp_path, raw_reviews=rows)
    ).collect()
    assert Counter(
        (row.reviewer_id.split()[0], row.segment, row.description) for row in segments
    ) == {
        ("regular", 1, "recent frequent guest"): 20,
        ("newcomer", 2, "recent one-time guest"): 20,
        ("lapsed", 3, "lapsed one-time guest"): 20,
    }


def test_segmentation_is_deterministic_with_one_row_per_guest(spark, awkward_dir):
    segments = collect_rows(jobs.segment_guests(spark, awkward_dir))
    assert segments and len({row[0] for row in segments}) == len(segments)
    assert_same_rows(jobs.segment_guests(spark, awkward_dir), segments)
