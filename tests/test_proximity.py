"""Test matching, nearest neighbours and hotspots against brute force on duplicate, dense, antimeridian and polar points."""

import random

import pytest
from pyspark.sql import functions as F

from rooftally.history.current import HARMONISED_FIELDS, get_harmonised_listings
from rooftally.homes.clusters import home_master, portal_overlap
from rooftally.homes.matching import build_match_edges, find_cross_portal_matches
from rooftally.homes.relisting import find_relistings
from rooftally.market.districts import infer_districts
from rooftally.market.maps import find_hotspots
from rooftally.operators.components import connected_components
from rooftally.operators.crowds import has_spatial_skew
from rooftally.operators.nearest import find_nearest_neighbours
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import SCHEMAS
from tests import brute_force
from tests.builders import (
    make_archive_row,
    archive_date,
    make_dataframe,
    create_input_folder,
    haversine_metres,
    offset_coordinates,
    collect_sorted_rows,
)

# One threshold that the test data reaches, and one that it doesn't.
DENSITY_THRESHOLDS = [6, 10**6]


def make_points_df(spark, rows):
    return checkpoint(
        as_points(
            get_harmonised_listings(
                make_dataframe(spark, rows, SCHEMAS["listing_archive"]),
                *HARMONISED_FIELDS,
            )
        )
    )


@pytest.fixture(scope="module")
def town():
    rng = random.Random(5)

    def make_cluster(size, north, east, spread, origin=(51.5, 0.0)):
        return [
            offset_coordinates(
                north + rng.gauss(0, spread), east + rng.gauss(0, spread), origin
            )
            for _ in range(size)
        ]

    locations = [
        *make_cluster(150, 0, 0, 0),
        *make_cluster(60, 30, 20, 0),
        *make_cluster(250, 0, 130, 25),
        *make_cluster(80, 400, 0, 2),
        *make_cluster(80, 400, 107, 2),
        *make_cluster(200, 0, 0, 900),
        *make_cluster(40, 0, 0, 40, origin=(-17.0, 180.0)),
        *(
            {"latitude": 90 - rng.random() / 1500, "longitude": rng.uniform(-180, 180)}
            for _ in range(40)
        ),
    ]
    rng.shuffle(locations)
    return [
        make_archive_row(
            row_id,
            listing_source=rng.choice("aabc"),
            bedrooms=rng.choice([2, 2, 2, 2, 3, None]),
            price=rng.choice([95_000.0, 100_000.0, 100_001.0, 105_000.0, 120_000.0]),
            agent=rng.choice(["oak", "oak", "elm", None]),
            run_date=archive_date(rng.choice([0, 1, 2, 60, 61, 62, 130])),
            **location,
        )
        for row_id, location in enumerate(locations)
    ]


@pytest.fixture(scope="module")
def points(spark, town):
    return make_points_df(spark, town)


def test_density_thresholds_cover_skewed_and_unskewed_paths(points):
    finest_keys = ["listing_source", "agent_name", "bedrooms"]
    assert [
        has_spatial_skew(points, finest_keys, 50, threshold)
        for threshold in DENSITY_THRESHOLDS
    ] == [True, False]


def test_pairs_are_found_exactly_once(town, points):
    expected = [
        (left["row_id"], right["row_id"])
        for left in town
        for right in town
        if haversine_metres(left, right) <= 30
    ]
    assert (
        collect_sorted_rows(pairs_within(points, points, 30), "row_id", "other_row_id")
        == expected
    )


@pytest.mark.parametrize("per_block", [3, 10**6])
def test_cross_portal_matches_agree_with_brute_force(town, points, per_block):
    assert collect_sorted_rows(
        find_cross_portal_matches(points, per_block)
    ) == brute_force.matches(town)


def test_matches_at_skewed_location_are_spread_across_partitions(spark):
    rows = [
        make_archive_row(
            row_id, listing_source="ab"[row_id % 2], **offset_coordinates(0, 0)
        )
        for row_id in range(2000)
    ]
    matches = find_cross_portal_matches(make_points_df(spark, rows), per_block=25)
    partition_counts = [
        count
        for (count,) in collect_sorted_rows(
            matches.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(partition_counts) == 1000 * 1000
        and max(partition_counts) < sum(partition_counts) / 3
    )


def test_district_inference_is_independent_of_density_threshold(spark, town):
    rows = [
        row | {"displayaddress": [None, "AB1", "AB2", "AB3"][row["row_id"] % 4]}
        for row in town
    ]
    listings = checkpoint(
        get_harmonised_listings(
            make_dataframe(spark, rows, SCHEMAS["listing_archive"]), *HARMONISED_FIELDS
        )
    )
    skew_path_rows, pairwise_rows = (
        collect_sorted_rows(infer_districts(listings, threshold))
        for threshold in DENSITY_THRESHOLDS
    )
    assert skew_path_rows == pairwise_rows


@pytest.mark.parametrize("crowd_size", DENSITY_THRESHOLDS)
def test_relistings_agree_with_brute_force(town, points, crowd_size):
    assert collect_sorted_rows(
        find_relistings(points, crowd_size)
    ) == brute_force.relistings(town)


@pytest.mark.parametrize("crowd_size", DENSITY_THRESHOLDS)
def test_nearest_neighbours_agree_with_brute_force(town, points, crowd_size):
    neighbours = find_nearest_neighbours(
        points, ["listing_source"], 5, 1000, crowd_size
    )
    columns = ("row_id", "neighbour_rank", "other_row_id", "distance_m")
    assert collect_sorted_rows(neighbours, *columns) == brute_force.nearest(
        town, 5, 1000
    )


@pytest.mark.parametrize("crowd_size", DENSITY_THRESHOLDS)
def test_hotspots_agree_with_brute_force(town, points, crowd_size):
    assert collect_sorted_rows(
        find_hotspots(points, 100, 6, crowd_size)
    ) == brute_force.hotspots(town, 100, 6)


def test_match_edges_give_same_components_as_pairwise_matches(town, points):
    pairs = [match[:2] for match in brute_force.matches(town)]
    assert brute_force.components(
        collect_sorted_rows(build_match_edges(points, crowd_size=6))
    ) == brute_force.components(pairs)


def test_dense_cluster_needs_about_one_edge_per_listing(spark):
    rng, size = random.Random(9), 6000
    rows = [
        make_archive_row(
            row_id,
            listing_source="abc"[row_id % 3],
            **offset_coordinates(5 + rng.random(), 5 + rng.random()),
        )
        for row_id in range(size)
    ]
    # Enumerating every matching pair would produce twelve million edges.
    edges = collect_sorted_rows(build_match_edges(make_points_df(spark, rows)))
    assert len(edges) < 2 * size
    assert brute_force.components(edges) == dict.fromkeys(range(size), 0)


def test_same_portal_duplicates_connect_only_through_cross_portal_match(spark):
    rows = [
        make_archive_row(row_id, **offset_coordinates(0, 1000 * (row_id % 2)))
        for row_id in range(40)
    ]
    rows.append(make_archive_row(40, listing_source="b", **offset_coordinates(10, 0)))
    components = brute_force.components(
        collect_sorted_rows(
            build_match_edges(make_points_df(spark, rows), crowd_size=6)
        )
    )
    assert components == dict.fromkeys(range(0, 41, 2), 0)


def test_dense_clusters_merge_through_single_pair_within_radius(spark):
    locations = 200 * [offset_coordinates(5, 5), offset_coordinates(5, 106)] + [
        offset_coordinates(5, 5.4),
        offset_coordinates(5, 105.6),
    ]
    rows = [
        make_archive_row(row_id, **location)
        for row_id, location in enumerate(locations)
    ]
    hotspots = find_hotspots(make_points_df(spark, rows), 100, 20, crowd_size=20)
    assert collect_sorted_rows(
        hotspots.select("point_kind", "hotspot_id").distinct()
    ) == [("core", 0)]


def make_diagonal_strips(rows_per_strip, offset_m):
    """Build two diagonal strips of listings whose bounding boxes are much closer than any cross-strip pair of points."""
    rng = random.Random(4)
    positions = [
        (rng.uniform(0, 20), strip) for strip in (0, 1) for _ in range(rows_per_strip)
    ]
    return [
        make_archive_row(
            n,
            listing_source="abc"[n % 3],
            **offset_coordinates(
                position + offset_m * strip, position - offset_m * strip
            ),
        )
        for n, (position, strip) in enumerate(positions)
    ]


def test_dense_strips_just_outside_radius_remain_separate_hotspots(spark):
    hotspots = find_hotspots(make_points_df(spark, make_diagonal_strips(30_000, 71.5)))
    assert collect_sorted_rows(hotspots.groupBy("hotspot_id").count()) == [
        (0, 30_000),
        (30_000, 30_000),
    ]


@pytest.mark.parametrize("is_bridged", [False, True])
def test_dense_strips_form_one_home_only_if_a_pair_is_within_radius(spark, is_bridged):
    rows = make_diagonal_strips(5000, 36.1)
    if is_bridged:
        # These two points are within the match radius of each other, but of no other point in the opposite strip.
        rows[4999] |= offset_coordinates(10.25, 9.75)
        rows[9999] |= offset_coordinates(45.85, -25.85)
    homes = (
        connected_components(build_match_edges(make_points_df(spark, rows)))
        .groupBy("component")
        .count()
    )
    assert collect_sorted_rows(homes) == (
        [(0, 10_000)] if is_bridged else [(0, 5000), (5000, 5000)]
    )


def test_home_is_resolved_across_matches_and_relistings(spark, tmp_path, output):
    archive = [
        make_archive_row(
            1, run_date=archive_date(0), price=320_000.0, **offset_coordinates(0, 0)
        ),
        make_archive_row(
            2, run_date=archive_date(9), price=290_000.0, **offset_coordinates(40, 0)
        ),
        make_archive_row(
            3,
            run_date=archive_date(12),
            listing_source="c",
            agent=None,
            displayaddress="AB2",
            **offset_coordinates(80, 0),
        ),
        make_archive_row(4, listing_source="b"),
    ]
    folder = create_input_folder(tmp_path, listing_archive=archive)
    assert collect_sorted_rows(home_master(spark, folder, output)) == [
        (
            1,
            3,
            "a+c",
            archive_date(0),
            archive_date(12),
            "sale",
            300_000.0,
            2,
            "AB2",
            "oak & elm",
            290_000.0,
        ),
        (
            4,
            1,
            "b",
            archive_date(0),
            archive_date(0),
            "sale",
            300_000.0,
            2,
            "AB1",
            "oak & elm",
            300_000.0,
        ),
    ]
    homes = spark.read.parquet(f"{output}/listing_homes")
    assert collect_sorted_rows(homes, "row_id", "home_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
    ]
    assert collect_sorted_rows(portal_overlap(spark, folder)) == [
        ("a+c", "a", 1, 12.0),
        ("b", "b", 1, None),
    ]
