"""Sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

from staymart.guests import jobs, sketches
from staymart.sources import inputs
from tests.builders import FEBRUARY, JANUARY, write_data_dir
from tests.comparing import collect_rows


def collect_attributed_reviews(spark, data_dir) -> list[tuple]:
    return collect_rows(
        inputs.reviews(spark, data_dir, "city", "reviewer_id", "review_date").dropna()
    )


def assert_frequent_items(actual: list[tuple], exact_counts: Counter) -> None:
    city_totals = Counter(city for city, _ in exact_counts.elements())
    reported = {
        (city, reviewer_id): (estimate, total)
        for city, reviewer_id, estimate, total in actual
    }
    assert len(reported) == len(actual)
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * city_totals[key[0]]
    } <= set(reported)
    for key, (estimate, total) in reported.items():
        assert total == city_totals[key[0]]
        assert exact_counts[key] >= 0.001 * total >= abs(estimate - exact_counts[key])


def test_distinct_reviewer_estimates_are_within_five_percent(spark, data_dir):
    reviewers_by_group = defaultdict(list)
    for city, reviewer_id, review_date in collect_attributed_reviews(spark, data_dir):
        for key in product((city, None), (review_date.year, None)):
            reviewers_by_group[key].append(reviewer_id)
    actual = {
        (city, year): metrics
        for city, year, *metrics in collect_rows(
            jobs.distinct_reviewers(spark, data_dir)
        )
    }
    assert actual.keys() == reviewers_by_group.keys()
    for key, (row_count, estimate) in actual.items():
        assert row_count == len(reviewers_by_group[key])
        assert abs(estimate - len(set(reviewers_by_group[key]))) <= max(
            2, 0.05 * len(set(reviewers_by_group[key]))
        )


def test_new_snapshot_extends_stored_sketches(spark, tmp_path):
    for snapshot_date, reviewer_ids in (
        (JANUARY, range(0, 30_000)),
        (FEBRUARY, range(10_000, 50_000)),
    ):
        rows = [
            {
                "reviewer_id": str(reviewer_id),
                "date": "2024-06-01",
                "city": "a",
                "snapshot_date": snapshot_date,
            }
            for reviewer_id in reviewer_ids
        ]
        result_df = jobs.distinct_reviewers(
            spark,
            write_data_dir(tmp_path / str(snapshot_date), raw_reviews=rows),
            f"{tmp_path}/out",
        )
    assert [
        (row_count, abs(estimate - 50_000) < 2500)
        for *_, row_count, estimate in collect_rows(result_df)
    ] == [(70_000, True)] * 4


def test_frequent_reviewer_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        (city, reviewer_id)
        for city, reviewer_id, _ in collect_attributed_reviews(spark, data_dir)
    )
    assert_frequent_items(
        collect_rows(jobs.frequent_reviewers(spark, data_dir)), exact_counts
    )


def test_finds_frequent_reviewers_when_cardinality_exceeds_sketch_capacity(spark):
    reviewer_id_expr = """CASE WHEN id % 500 = 1 THEN 'on the limit' WHEN id % 1100 = 2 THEN 'too rare'
                    WHEN id % 3 = 0 THEN 'everywhere' ELSE string(id) END"""
    reviews_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "'a' AS city",
        f"{reviewer_id_expr} AS reviewer_id",
        "DATE '2024-06-01' AS review_date",
    )
    actual = collect_rows(sketches.frequent_reviewers(reviews_df))
    assert_frequent_items(
        actual, Counter(collect_rows(reviews_df.select("city", "reviewer_id")))
    )
    assert len(actual) == 2
