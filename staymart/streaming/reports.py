"""Reports maintained incrementally from streams of raw rows.

Each ``start_*_stream`` function starts a query that updates one ``IncrementalTable`` in ``folder``. Results do not
depend on arrival order, batch size or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staymart.cleaning.tables import clean, clean_value_counts, with_pushdown_barrier
from staymart.functions.expressions import month_label, named_columns
from staymart.history.changes import price_changes, price_observations
from staymart.market.analyses import availability_by_date
from staymart.operators.entities import LISTING_KEY, key_by_listing, one_row_per_listing
from staymart.operators.nights import LISTING_CALENDAR_KEY
from staymart.operators.tallies import PRICE_SUM, ROW_COUNT
from staymart.schemas import CALENDAR, LISTINGS, REVIEWS, SNAPSHOT_KEY
from staymart.sources import storage
from staymart.sources.tables import id_bucket_expr, collect_partitions
from staymart.streaming.sinks import IncrementalTable, start

_SEGMENT_KEY = (*SNAPSHOT_KEY, "neighbourhood_cleansed", "room_type")
_BUCKET_EXPR = f"{id_bucket_expr('id')} AS bucket"
_PRICE_AGGREGATES = {
    "priced_rows": "sum(priced_rows)",
    "price_sum": "sum(price_sum)",
    "min_price": "min(min_price)",
    "max_price": "max(max_price)",
}


def _aggregate_availability(log: DataFrame) -> DataFrame:
    return availability_by_date(log, *SNAPSHOT_KEY)


def _aggregate_reviews_by_month(log: DataFrame) -> DataFrame:
    return log.groupBy("city", "review_month").agg(
        *named_columns(total_reviews="count(*)", latest_review="max(review_date)")
    )


def _compute_price_changes(log: DataFrame) -> DataFrame:
    return price_changes(log).selectExpr("*", _BUCKET_EXPR)


def _aggregate_prices_by_segment(log: DataFrame) -> DataFrame:
    segment_stats = log.groupBy(*_SEGMENT_KEY).agg(*named_columns(**_PRICE_AGGREGATES))
    return segment_stats.selectExpr(
        *_SEGMENT_KEY,
        "priced_rows",
        "price_sum / priced_rows AS avg_price",
        "min_price",
        "max_price",
    )


DAILY_AVAILABILITY = IncrementalTable(
    "city STRING, snapshot_date DATE, calendar_date DATE, available STRING, copies BIGINT",
    SNAPSHOT_KEY,
    _aggregate_availability,
)
MONTHLY_REVIEWS = IncrementalTable(
    "city STRING, id STRING, review_date DATE, review_month STRING",
    ["review_month"],
    _aggregate_reviews_by_month,
)
NEIGHBOURHOOD_PRICES = IncrementalTable(
    """city STRING, snapshot_date DATE, neighbourhood_cleansed STRING, room_type STRING, priced_rows BIGINT,
    price_sum DOUBLE, min_price DOUBLE, max_price DOUBLE""",
    SNAPSHOT_KEY,
    _aggregate_prices_by_segment,
)
PRICE_CHANGES = IncrementalTable(
    "city STRING, snapshot_date DATE, id STRING, price DOUBLE, bucket INT",
    ["city", "bucket"],
    _compute_price_changes,
)


def start_daily_availability_stream(
    raw_calendar: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``DAILY_AVAILABILITY``.

    Each batch logs its own counts per snapshot, date and availability flag. Cleaning runs on those counts, not on every row.
    """
    group_columns = [*SNAPSHOT_KEY, "calendar_date", "available"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        DAILY_AVAILABILITY.update(
            raw_calendar.sparkSession,
            folder,
            clean_value_counts(batch_df, CALENDAR, group_columns),
            batch_id,
        )

    return start(
        raw_calendar.select(*SNAPSHOT_KEY, "date", "available"),
        folder,
        process_batch,
        trigger_interval,
    )


def start_monthly_reviews_stream(
    raw_reviews: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``MONTHLY_REVIEWS``, deduplicating on (city, id, date).

    A review may be resent years later, so deduplication keys can never expire. The log holds each review
    once and is used instead of a state store that would grow without bound. A batch reads only the
    months it contains, and rewrites only those with new reviews.
    """
    spark = raw_reviews.sparkSession
    review_key = ["city", "id", "review_date"]
    month_expr = f"{month_label('review_date')} AS review_month"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(
            batch_df.distinct().selectExpr("*", month_expr)
        ) as incoming_df:
            existing_df = MONTHLY_REVIEWS.log(spark, folder).read(
                collect_partitions(incoming_df, ["review_month"])
            )
            MONTHLY_REVIEWS.update(
                spark,
                folder,
                incoming_df.join(
                    existing_df.filter(f"batch < {batch_id}"), review_key, "anti"
                ),
                batch_id,
            )

    return start(
        with_pushdown_barrier(clean(raw_reviews, REVIEWS, review_key)).dropna(),
        folder,
        process_batch,
        trigger_interval,
    )


def start_neighbourhood_prices_stream(
    raw_calendar: DataFrame,
    listings: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains ``NEIGHBOURHOOD_PRICES``, joining calendar rows to static cleaned listings.

    Each batch is pre-aggregated to one row per listing before the join. This avoids the skew that a listing
    with very many rows would cause in a direct stream-static join.
    """
    segments = one_row_per_listing(
        listings, "neighbourhood_cleansed", "room_type"
    ).dropna()
    segments = storage.write_and_read(segments, f"{folder}/listings")
    listing_aggregates = {
        "priced_rows": ROW_COUNT,
        "price_sum": PRICE_SUM,
        "min_price": "min(price)",
        "max_price": "max(price)",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment_stats = (
            key_by_listing(clean_value_counts(batch_df, CALENDAR, batch_df.columns))
            .filter("price > 0")
            .groupBy(*LISTING_KEY)
            .agg(*named_columns(**listing_aggregates))
            .join(segments, list(LISTING_KEY))
            .groupBy(*_SEGMENT_KEY)
            .agg(*named_columns(**_PRICE_AGGREGATES))
        )
        NEIGHBOURHOOD_PRICES.update(
            raw_calendar.sparkSession, folder, segment_stats, batch_id
        )

    return start(
        raw_calendar.select(*LISTING_CALENDAR_KEY, "price"),
        folder,
        process_batch,
        trigger_interval,
    )


def start_price_changes_stream(
    raw_listings: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``PRICE_CHANGES``.

    The log stores every observed price, not just the changes, because a late-arriving snapshot can
    create, alter or cancel the change that follows it. A batch recomputes only the affected id buckets in each city.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        observations = price_observations(batch_df).selectExpr("*", _BUCKET_EXPR)
        PRICE_CHANGES.update(raw_listings.sparkSession, folder, observations, batch_id)

    return start(
        clean(raw_listings, LISTINGS, [*LISTING_KEY, "price"]),
        folder,
        process_batch,
        trigger_interval,
    )
