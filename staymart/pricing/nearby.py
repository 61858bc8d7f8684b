"""Compare each listing's price with the exact median of similar nearby listings.

Listing pairs are never materialized. Listings are deduplicated by position into *sites*, and counted by
position and price as *offers*. Positions are 3D Cartesian coordinates, so the poles and the antimeridian
need no special handling. Space is partitioned into cubes, and each cube's sites are cogrouped with the
offers within the search radius (``reach``) of that cube. Each cogroup is a *tile*.

Cubes with too many offers are split recursively, as in an octree. If a cube is still too dense once its edge
equals the search radius, its sites are hash-partitioned (``lane``) and its offers are range-partitioned by
price (``slab``). A first pass counts each site's offers per price range so a second can locate the median.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from staymart.functions.expressions import named_columns, over
from staymart.operators.combine import stacked
from staymart.operators.entities import LISTING_KEY, one_row_per_listing
from staymart.operators.quantiles import positions
from staymart.operators.skew import LookupTable
from staymart.operators.tallies import count_by
from staymart.schemas import SNAPSHOT_KEY
from staymart.sources.storage import materialized
from staymart.tasks.neighbourhoods import MIDDLE_RANKS, find_middle_prices

EARTH_RADIUS_M = 6_371_000

# Root cubes are roughly city-sized, so few offers are replicated across boundaries and few tiles are nearly empty.
_MAX_OCTREE_DEPTH = 6
_SITE_KEY = (*SNAPSHOT_KEY, "room_type", "x", "y", "z")
_CUBE_KEY = (*SNAPSHOT_KEY, "room_type", "depth", "cube_x", "cube_y", "cube_z")
_TILE_KEY = (*_CUBE_KEY, "lane", "slab")
_MIDDLE_PRICE_COLUMNS = tuple(f"middle_{offset}" for offset in range(MIDDLE_RANKS))
_SEARCH_RESULT_COLUMNS = ("found", *_MIDDLE_PRICE_COLUMNS)

SitesAndOffers = tuple[DataFrame, DataFrame]


def nearby_price_comparison(
    listings: DataFrame, *, radius_m: float = 500.0, tile_size: int = 50_000
) -> DataFrame:
    """Compare each listing's price with the median of others in its snapshot and room type within ``radius_m``.

    Listings without a positive price, a room type or valid coordinates are excluded.
    ``tile_size`` is the approximate maximum number of sites or offers a task holds at once.
    It does not affect the result.
    """
    reach = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    geolocated = materialized(_get_geolocated_listings(listings), "located-listings")
    # Site statistics include the listing itself. Excluding it shifts the ranks at or above its price by one.
    lower, upper = (
        f"if({column} < price, {column}, {next_column})"
        for column, next_column in zip(_MIDDLE_PRICE_COLUMNS, _MIDDLE_PRICE_COLUMNS[1:])
    )
    median_expr = f"CASE WHEN found % 2 = 0 THEN {lower} WHEN found > 1 THEN {lower} / 2 + {upper} / 2 END"
    return (
        LookupTable(_compute_neighbour_stats(geolocated, reach, tile_size))
        .attach(geolocated, _SITE_KEY, spread_by=["id"])
        .selectExpr(
            *LISTING_KEY,
            "price",
            "found - 1 AS neighbours",
            f"{median_expr} AS neighbour_median",
        )
        .selectExpr("*", "price / neighbour_median AS price_ratio")
    )


def _get_geolocated_listings(listings: DataFrame) -> DataFrame:
    axis_distance = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return (
        one_row_per_listing(listings, "room_type", "price", "latitude", "longitude")
        .filter(
            "price > 0 AND room_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        )
        .selectExpr(
            *LISTING_KEY,
            "room_type",
            "price",
            f"{axis_distance} * cos(radians(longitude)) AS x",
            f"{axis_distance} * sin(radians(longitude)) AS y",
            f"{EARTH_RADIUS_M} * sin(radians(latitude)) AS z",
        )
    )


def partition_into_cubes(
    geolocated: DataFrame, reach: float, tile_size: int
) -> tuple[list[SitesAndOffers], SitesAndOffers | None]:
    """Return the sites and offers of sparse cubes by increasing depth, and of any cubes still dense at max depth."""
    sites = (
        geolocated.select(*_SITE_KEY)
        .distinct()
        .selectExpr("*", "0L AS cheaper", "0L AS dearer")
    )
    offers = count_by(geolocated, *_SITE_KEY, "price")
    sparse_cubes = []
    for depth in range(_MAX_OCTREE_DEPTH + 1):
        edge_length = reach * 2 ** (_MAX_OCTREE_DEPTH - depth)
        sites, offers = _assign_to_subcubes(
            sites, depth, edge_length, margin=0
        ), _assign_to_subcubes(offers, depth, edge_length, margin=1.001 * reach)
        dense_cubes = LookupTable(
            offers.groupBy(*_CUBE_KEY)
            .agg(*named_columns(cuts=f"ceil(count(*) / {tile_size:d})"))
            .filter("cuts > 1")
        )
        if dense_cubes.table.isEmpty():
            return [*sparse_cubes, (sites, offers)], None
        with_split_counts = (
            dense_cubes.attach(df, _CUBE_KEY, spread_by="xyz", how="left")
            for df in (sites, offers)
        )
        sites, offers = (materialized(df, "cubes") for df in with_split_counts)
        sparse_cubes.append(
            tuple(df.filter("cuts IS NULL").drop("cuts") for df in (sites, offers))
        )
        sites, offers = sites.filter("cuts > 1"), offers.filter("cuts > 1")
    return sparse_cubes, (sites, offers)


def _assign_to_subcubes(
    df: DataFrame, depth: int, edge_length: float, margin: float
) -> DataFrame:
    """Replicate each row to every cube within ``margin``, limited to its parent cube's eight children, if any."""
    for axis in "xyz":
        min_index, max_index = (
            f"floor(({axis} {sign} {margin}D) / {edge_length}D)" for sign in "-+"
        )
        if depth:
            min_index = f"greatest({min_index}, 2 * cube_{axis})"
            max_index = f"least({max_index}, 2 * cube_{axis} + 1)"
        df = df.withColumn(
            f"cube_{axis}", expr(f"explode(sequence({min_index}, {max_index}))")
        )
    return df.withColumn("depth", lit(depth)).drop("cuts")


def _compute_neighbour_stats(
    geolocated: DataFrame, reach: float, tile_size: int
) -> DataFrame:
    """Return each site's listing count within ``reach`` (``found``) and the prices at the middle ranks."""
    sparse_cubes, dense_cubes = partition_into_cubes(geolocated, reach, tile_size)
    sparse_stats = _search_tiles(
        *map(stacked, zip(*sparse_cubes)), _CUBE_KEY, reach
    ).select(*_SITE_KEY, *_SEARCH_RESULT_COLUMNS)
    return (
        sparse_stats.unionByName(_search_dense_cubes(*dense_cubes, reach, tile_size))
        if dense_cubes
        else sparse_stats
    )


def _search_dense_cubes(
    sites: DataFrame, offers: DataFrame, reach: float, tile_size: int
) -> DataFrame:
    """Search dense cubes in two passes. Tied prices may span range partitions, since their order is irrelevant."""
    price_ranks = positions(
        offers.drop("copies"), _CUBE_KEY, "price"
    ).withColumnRenamed("copies", "equals")
    offers = offers.join(price_ranks, [*_CUBE_KEY, "price"]).selectExpr(
        *offers.columns,
        f"(before + pmod(xxhash64(x, y, z), equals)) div {tile_size:d} AS slab",
    )
    offers = materialized(offers, "offer-slabs").selectExpr(
        "*", "explode(sequence(0L, cuts - 1)) AS lane"
    )
    sites = sites.selectExpr(
        "*",
        "pmod(xxhash64(x, y, z), cuts) AS lane",
        "explode(sequence(0L, cuts - 1)) AS slab",
    )

    running_count = f"sum(found) {over(_SITE_KEY, 'slab')}"
    range_counts = _search_tiles(sites, offers, _TILE_KEY, reach).selectExpr(
        *_TILE_KEY,
        *"xyz",
        f"{running_count} - found AS cheaper",
        f"sum(found) {over(_SITE_KEY)} - {running_count} AS dearer",
    )
    return (
        _search_tiles(
            materialized(range_counts, "slab-counts"), offers, _TILE_KEY, reach
        )
        .groupBy(*_SITE_KEY)
        .agg(
            *named_columns(**{name: f"max({name})" for name in _SEARCH_RESULT_COLUMNS})
        )
    )


def _search_tiles(
    sites: DataFrame, offers: DataFrame, tile_key: tuple[str, ...], reach: float
) -> DataFrame:
    result_fields = [
        StructField("found", LongType()),
        *(StructField(name, DoubleType()) for name in _MIDDLE_PRICE_COLUMNS),
    ]
    # Both sides share a lineage. Unless one is re-aliased with toDF, Spark prunes the shared columns from the other.
    return (
        sites.groupBy(*tile_key)
        .cogroup(offers.toDF(*offers.columns).groupBy(*tile_key))
        .applyInArrow(
            lambda left, right: find_middle_prices(left, right, reach),
            StructType([*sites.schema, *result_fields]).toNullable(),
        )
    )
