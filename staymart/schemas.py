"""The three datasets of a snapshot: their columns, the kind of each cell and their table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Every table is partitioned by these two columns, whose values come from the file name.
SNAPSHOT_KEY = ("city", "snapshot_date")
SNAPSHOT_FIELDS = (
    StructField("city", StringType()),
    StructField("snapshot_date", DateType()),
)


class Kind(Enum):
    """What a raw cell holds, which decides its cleaning rule and its type."""

    PLAIN = "plain"
    TEXT = "text"
    FLAG = "flag"
    NUMBER = "number"
    INTEGER = "integer"
    PRICE = "price"
    DATE = "date"


PARSED_TYPES = {
    Kind.NUMBER: DoubleType(),
    Kind.INTEGER: IntegerType(),
    Kind.PRICE: DoubleType(),
    Kind.DATE: DateType(),
}


@dataclass(frozen=True, eq=False)
class Dataset:
    """One of the tables in a snapshot.

    ``cells`` lists the raw columns in their declared order. ``key`` should identify a row within a
    snapshot, though nothing enforces it. ``stamped`` tables record the day they were processed.
    """

    name: str
    cells: Mapping[str, Kind]
    key: tuple[str, ...]
    listing_column: str
    renames: Mapping[str, str] = field(default_factory=dict)
    stamped: bool = False

    def column_of(self, cell: str) -> str:
        """The name that a raw column has in the cleaned table."""
        return self.renames.get(cell, cell)

    def with_kinds(self, **kinds: Kind) -> Dataset:
        """This dataset with cells added or read as another kind, for example to keep a web address."""
        return replace(self, cells={**self.cells, **kinds})

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [
                *(StructField(cell, StringType()) for cell in self.cells),
                *SNAPSHOT_FIELDS,
            ]
        )

    @property
    def schema(self) -> StructType:
        """The cleaned table's schema, partition columns last."""
        fields = [
            StructField(self.column_of(cell), PARSED_TYPES.get(kind, StringType()))
            for cell, kind in self.cells.items()
        ]
        if self.stamped:
            fields.append(StructField("processed_date", DateType()))
        return StructType([*fields, *SNAPSHOT_FIELDS])

    @property
    def columns(self) -> list[str]:
        """The cleaned columns that are stored in files rather than in folder names."""
        return [name for name in self.schema.names if name not in SNAPSHOT_KEY]


# The columns of the source's listings file, in the order it publishes them.
LISTINGS = Dataset(
    name="listings",
    key=("id",),
    listing_column="id",
    stamped=True,
    cells={
        "id": Kind.TEXT,
        "listing_url": Kind.TEXT,
        "scrape_id": Kind.PLAIN,
        "last_scraped": Kind.PLAIN,
        "source": Kind.PLAIN,
        "name": Kind.TEXT,
        "description": Kind.TEXT,
        "neighborhood_overview": Kind.TEXT,
        "picture_url": Kind.TEXT,
        "host_id": Kind.TEXT,
        "host_url": Kind.TEXT,
        "host_name": Kind.TEXT,
        "host_since": Kind.PLAIN,
        "host_location": Kind.PLAIN,
        "host_about": Kind.TEXT,
        "host_response_time": Kind.TEXT,
        "host_response_rate": Kind.PLAIN,
        "host_acceptance_rate": Kind.PLAIN,
        "host_is_superhost": Kind.PLAIN,
        "host_thumbnail_url": Kind.TEXT,
        "host_picture_url": Kind.TEXT,
        "host_neighbourhood": Kind.PLAIN,
        "host_listings_count": Kind.PLAIN,
        "host_total_listings_count": Kind.PLAIN,
        "host_verifications": Kind.TEXT,
        "host_has_profile_pic": Kind.PLAIN,
        "host_identity_verified": Kind.PLAIN,
        "neighbourhood": Kind.PLAIN,
        "neighbourhood_cleansed": Kind.TEXT,
        "neighbourhood_group_cleansed": Kind.PLAIN,
        "latitude": Kind.NUMBER,
        "longitude": Kind.NUMBER,
        "property_type": Kind.TEXT,
        "room_type": Kind.TEXT,
        "accommodates": Kind.INTEGER,
        "bathrooms": Kind.NUMBER,
        "bathrooms_text": Kind.PLAIN,
        "bedrooms": Kind.NUMBER,
        "beds": Kind.NUMBER,
        "amenities": Kind.TEXT,
        "price": Kind.PRICE,
        "minimum_nights": Kind.INTEGER,
        "maximum_nights": Kind.INTEGER,
        "minimum_minimum_nights": Kind.INTEGER,
        "maximum_minimum_nights": Kind.INTEGER,
        "minimum_maximum_nights": Kind.INTEGER,
        "maximum_maximum_nights": Kind.INTEGER,
        "minimum_nights_avg_ntm": Kind.NUMBER,
        "maximum_nights_avg_ntm": Kind.NUMBER,
        "calendar_updated": Kind.PLAIN,
        "has_availability": Kind.PLAIN,
        "availability_30": Kind.INTEGER,
        "availability_60": Kind.INTEGER,
        "availability_90": Kind.INTEGER,
        "availability_365": Kind.INTEGER,
        "calendar_last_scraped": Kind.PLAIN,
        "number_of_reviews": Kind.INTEGER,
        "number_of_reviews_ltm": Kind.INTEGER,
        "number_of_reviews_l30d": Kind.INTEGER,
        "availability_eoy": Kind.INTEGER,
        "number_of_reviews_ly": Kind.INTEGER,
        "estimated_occupancy_l365d": Kind.NUMBER,
        "estimated_revenue_l365d": Kind.NUMBER,
        "first_review": Kind.PLAIN,
        "last_review": Kind.PLAIN,
        "review_scores_rating": Kind.NUMBER,
        "review_scores_accuracy": Kind.NUMBER,
        "review_scores_cleanliness": Kind.NUMBER,
        "review_scores_checkin": Kind.NUMBER,
        "review_scores_communication": Kind.NUMBER,
        "review_scores_location": Kind.NUMBER,
        "review_scores_value": Kind.NUMBER,
        "license": Kind.TEXT,
        "instant_bookable": Kind.PLAIN,
        "calculated_host_listings_count": Kind.INTEGER,
        "calculated_host_listings_count_entire_homes": Kind.INTEGER,
        "calculated_host_listings_count_private_rooms": Kind.INTEGER,
        "calculated_host_listings_count_shared_rooms": Kind.INTEGER,
        "reviews_per_month": Kind.NUMBER,
    },
)

CALENDAR = Dataset(
    name="calendar",
    key=("listing_id", "calendar_date"),
    listing_column="listing_id",
    renames={"date": "calendar_date"},
    cells={
        "listing_id": Kind.TEXT,
        "date": Kind.DATE,
        "available": Kind.FLAG,
        "price": Kind.PRICE,
        "adjusted_price": Kind.PRICE,
        "minimum_nights": Kind.INTEGER,
        "maximum_nights": Kind.INTEGER,
    },
)

REVIEWS = Dataset(
    name="reviews",
    key=("id",),
    listing_column="listing_id",
    renames={"date": "review_date"},
    cells={
        "listing_id": Kind.TEXT,
        "id": Kind.TEXT,
        "date": Kind.DATE,
        "reviewer_id": Kind.TEXT,
        "reviewer_name": Kind.TEXT,
        "comments": Kind.TEXT,
    },
)

# In the order in which a file name is tested for them.
DATASETS = (LISTINGS, CALENDAR, REVIEWS)
