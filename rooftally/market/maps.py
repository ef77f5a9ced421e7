"""Geospatial listing reports: hotspots, nearby comparables and heat map grids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo
from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.operators.components import with_component
from rooftally.operators.crowds import (
    DENSE_GROUP_SIZE,
    LinkRule,
    has_spatial_skew,
    mark_dense_groups,
    find_spanning_links,
)
from rooftally.operators.nearest import find_nearest_neighbours
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.operators.quantiles import group_quantiles, median
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive

CELLS_PER_DEGREE = (8, 64, 512)

N_COMPARABLES = 5
COMPARABLE_RADIUS_M = 1000

HOTSPOT_RADIUS_M = 100
HOTSPOT_MIN_NEIGHBOURS = 20


def find_hotspots(
    points: DataFrame,
    radius_m: int = HOTSPOT_RADIUS_M,
    min_neighbours: int = HOTSPOT_MIN_NEIGHBOURS,
    crowd_size: int = DENSE_GROUP_SIZE,
) -> DataFrame:
    """Cluster points with DBSCAN and return each point's ``point_kind`` and ``hotspot_id``.

    A core point has at least ``min_neighbours`` points within the radius, itself included. Each connected component of core
    points is a hotspot, identified by its smallest ``row_id``. A border point takes the smallest hotspot id within the radius.
    """
    find_neighbours = partial(pairs_within, radius_m=radius_m)
    points = checkpoint(points.select("row_id", *geo.AXES))
    crowd_size = max(crowd_size, min_neighbours)
    is_skewed = has_spatial_skew(points, (), radius_m, crowd_size)
    marked = (
        mark_dense_groups(points, (), radius_m, crowd_size)
        if is_skewed
        else with_columns(points, crowd="bigint(NULL)")
    )

    # Points in a dense group are always core points, so skip counting their neighbours.
    classified = find_neighbours(marked.filter("crowd IS NULL"), points).groupBy(
        *marked.columns
    )
    classified = checkpoint(
        classified.agg(*aliased_columns(is_core=f"count(*) >= {min_neighbours}"))
    )
    core_points = (
        classified.filter("is_core")
        .drop("is_core")
        .union(marked.filter("crowd IS NOT NULL"))
    )
    non_core_points = classified.filter("NOT is_core")
    if is_skewed:
        edges = find_spanning_links(core_points, LinkRule(radius_m, find_neighbours))
    else:
        edges = (
            find_neighbours(core_points, core_points)
            .filter("row_id < other_row_id")
            .select("row_id", "other_row_id")
        )

    core_points = checkpoint(with_component(core_points, "row_id", edges, "hotspot_id"))
    border_points = (
        find_neighbours(non_core_points, core_points)
        .groupBy("row_id")
        .agg(*aliased_columns(hotspot_id="min(other_hotspot_id)"))
    )
    border_and_noise = non_core_points.join(border_points, "row_id", "left")
    return core_points.selectExpr("row_id", "'core' AS point_kind", "hotspot_id").union(
        border_and_noise.selectExpr(
            "row_id", "IF(hotspot_id IS NULL, 'noise', 'border')", "hotspot_id"
        )
    )


def listing_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dense clusters of listings, such as new developments: 20 or more within 100 m."""
    return find_hotspots(
        as_points(
            get_harmonised_listings(
                read_archive(spark, input_dir), "latitude", "longitude"
            )
        )
    )


def nearby_comparables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each listing's five nearest neighbours within 1 km with the same portal, deal type and bedroom count."""
    match_keys = ("listing_source", "deal", "bedrooms")
    listings = get_harmonised_listings(
        read_archive(spark, input_dir),
        "deal",
        "bedrooms",
        "amount",
        "latitude",
        "longitude",
    )
    points = (
        as_points(listings).select("row_id", "amount", *match_keys, *geo.AXES).dropna()
    )
    return find_nearest_neighbours(
        points, match_keys, N_COMPARABLES, COMPARABLE_RADIUS_M
    ).selectExpr(
        "row_id",
        "neighbour_rank AS comparable_rank",
        "other_row_id AS comparable_row_id",
        "distance_m",
        "amount / other_amount AS amount_ratio",
    )


def map_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the listing count and median amount per grid cell at three zoom levels, for heat maps."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), "deal", "amount", "latitude", "longitude"
    )
    geolocated = listings.dropna(subset=["deal", "latitude"])
    with_zoom_levels = geolocated.selectExpr(
        "*", f"explode(array{CELLS_PER_DEGREE}) AS cells_per_degree"
    )
    with_cells = with_columns(
        with_zoom_levels,
        cell_y="int(floor(latitude * cells_per_degree))",
        cell_x="int(floor(longitude * cells_per_degree))",
    )
    aggregations = {"n_listings": "count(*)", "median_amount": median("amount")}
    return group_quantiles(
        with_cells, ("cells_per_degree", "cell_y", "cell_x", "deal"), aggregations
    )
