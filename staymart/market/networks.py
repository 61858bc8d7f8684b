"""Identify operators whose listings span multiple host accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns
from staymart.operators.components import connected_components
from staymart.operators.skew import LookupTable
from staymart.sources.storage import materialized


def operator_networks(listings: DataFrame) -> DataFrame:
    """Group hosts into connected components linked by shared licences. Return one row per host.

    Only licences containing a digit link hosts, which excludes placeholders like "Exempt". The operator id
    is the minimum host id in the component.
    """
    host_listings = listings.filter("host_id IS NOT NULL").selectExpr(
        "host_id", "id", "if(license RLIKE '[0-9]', license, NULL) AS license"
    )
    host_listings = materialized(host_listings.distinct(), "host-holdings")
    components = LookupTable(
        connected_components(
            materialized(_build_licence_edges(host_listings), "host-links")
        )
    )
    labelled_listings = components.attach(
        host_listings, ["host_id"], spread_by=["id"], how="left"
    ).selectExpr("host_id", "id", "coalesce(component, host_id) AS component")
    operators = labelled_listings.groupBy("component").agg(
        *named_columns(
            operator_id="min(host_id)",
            operator_hosts="count(DISTINCT host_id)",
            operator_listings="count(DISTINCT id)",
        )
    )
    hosts = labelled_listings.select("host_id", "component").distinct()
    return (
        LookupTable(operators)
        .attach(hosts, ["component"], spread_by=["host_id"])
        .drop("component")
    )


def _build_licence_edges(host_listings: DataFrame) -> DataFrame:
    """Build an edge from each host sharing a licence to that licence's minimum host id, avoiding all-pairs edges."""
    licensed_listings = host_listings.filter("license IS NOT NULL")
    shared_licences = (
        licensed_listings.groupBy("license")
        .agg(*named_columns(first_holder="min(host_id)", last_holder="max(host_id)"))
        .filter("first_holder != last_holder")
    )
    return (
        LookupTable(shared_licences)
        .attach(licensed_listings, ["license"], spread_by=["host_id", "id"])
        .filter("host_id != first_holder")
        .selectExpr("host_id AS node", "first_holder AS other")
        .distinct()
    )
