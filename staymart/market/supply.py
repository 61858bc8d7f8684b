"""Listing supply metrics by property type, neighbourhood and host."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.operators.entities import one_row_per_listing
from staymart.schemas import SNAPSHOT_KEY


def neighbourhood_property_mix(listings: DataFrame) -> DataFrame:
    """Return each property type's listing count, share and rank within its neighbourhood. Ties share a rank."""
    area_key = (*SNAPSHOT_KEY, "neighbourhood_cleansed")
    return (
        one_row_per_listing(listings, "neighbourhood_cleansed", "property_type")
        .filter("neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL")
        .groupBy(*area_key, "property_type")
        .agg(*named_columns(listings="count(*)"))
        .selectExpr(
            "*",
            f"listings / sum(listings) {over(area_key)} AS share",
            f"rank() {over(area_key, 'listings DESC')} AS type_rank",
        )
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Compute host concentration metrics per snapshot, including the Herfindahl index (``concentration``).

    Hosts are pre-aggregated by portfolio size. A snapshot of n listings has fewer than sqrt(2n) distinct
    sizes, so finding its ten largest hosts only needs a small sort.
    """
    portfolio_sizes = (
        one_row_per_listing(listings, "host_id")
        .filter("host_id IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "host_id")
        .agg(*named_columns(size="count(*)"))
        .groupBy(*SNAPSHOT_KEY, "size")
        .agg(*named_columns(hosts="count(*)"))
        .selectExpr(
            "*", f"sum(hosts) {over(SNAPSHOT_KEY, 'size DESC')} - hosts AS larger_hosts"
        )
    )
    total_listings = "sum(size * hosts)"
    return portfolio_sizes.groupBy(*SNAPSHOT_KEY).agg(
        *named_columns(
            listings=total_listings,
            hosts="sum(hosts)",
            multi_hosts="sum(if(size > 1, hosts, 0))",
            multi_share=f"sum(if(size > 1, size * hosts, 0)) / {total_listings}",
            top10_share=f"sum(size * least(hosts, greatest(10 - larger_hosts, 0))) / {total_listings}",
            concentration=f"sum(pow(size, 2) * hosts) / pow({total_listings}, 2)",
        )
    )


def licence_coverage(listings: DataFrame) -> DataFrame:
    """Count listings with a licence number, a placeholder or a null licence, per snapshot and neighbourhood.

    Any value containing a digit counts as a licence number. Far fewer ``licences`` than ``licensed``
    listings indicates that numbers are being reused.
    """
    has_licence_number = "license RLIKE '[0-9]'"
    return (
        one_row_per_listing(listings, "neighbourhood_cleansed", "license")
        .groupBy(*SNAPSHOT_KEY, "neighbourhood_cleansed")
        .agg(
            *named_columns(
                licensed=f"count_if({has_licence_number})",
                licences=f"count(DISTINCT if({has_licence_number}, license, NULL))",
                placeholders=f"count_if(NOT {has_licence_number})",
                unstated="count_if(license IS NULL)",
                licensed_share=f"count_if({has_licence_number}) / count(*)",
            )
        )
    )


def listings_per_resident(listings: DataFrame, census: DataFrame) -> DataFrame:
    """Compute listings per thousand residents and dwellings, using the latest census as of the snapshot year.

    Area names are joined case-insensitively. If a census has several revisions, the largest figures are used.
    """
    census_by_year = (
        census.filter("residents > 0")
        .groupBy(
            "city", *named_columns(area="lower(trim(neighbourhood))"), "census_year"
        )
        .agg(*named_columns(figures="max(struct(census_year, residents, dwellings))"))
    )
    return (
        listings.filter("neighbourhood_cleansed IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, *named_columns(area="lower(neighbourhood_cleansed)"))
        .agg(*named_columns(listings="count(DISTINCT id)"))
        .join(census_by_year, ["city", "area"], "left")
        .groupBy(*SNAPSHOT_KEY, "area", "listings")
        .agg(
            *named_columns(
                latest="max(if(census_year <= year(snapshot_date), figures, NULL))"
            )
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "area",
            "listings",
            "latest.*",
            "1000 * listings / latest.residents AS per_1000_residents",
            "if(latest.dwellings > 0, 1000 * listings / latest.dwellings, NULL) AS per_1000_dwellings",
        )
    )
