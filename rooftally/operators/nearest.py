"""Exact k-nearest-neighbour search that scales linearly with the number of points, regardless of density."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.functions import geo
from rooftally.functions.sql import comma_separated, aliased_columns, with_columns
from rooftally.operators.crowds import (
    DENSE_GROUP_SIZE,
    has_spatial_skew,
    mark_dense_groups,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.partitions import repartition_small_scan
from rooftally.operators.proximity import pairs_within
from rooftally.sources.scratch import checkpoint

_CELL_RADII = 2.5


def find_nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    radius_m: int,
    dense_group_size: int = DENSE_GROUP_SIZE,
    seeks: str = "true",
    sought: str = "true",
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours that have the same ``keys`` and are within ``radius_m``.

    The result has the schema of ``pairs_within``, plus ``distance_m`` and a 1-based ``neighbour_rank``. Distance
    ties, in whole metres, go to the smaller ``row_id``. The SQL predicates ``seeks`` and ``sought`` select the
    query points and the candidate neighbours respectively.
    """
    points = checkpoint(points)
    if has_spatial_skew(points, keys, radius_m, dense_group_size):
        marked_points = mark_dense_groups(points, keys, radius_m, dense_group_size)
        candidates = _find_dense_candidates(
            marked_points.filter(seeks), marked_points.filter(sought), keys, k, radius_m
        )
    else:
        candidates = pairs_within(
            repartition_small_scan(points).filter(seeks),
            points.filter(sought),
            radius_m,
            keys,
            _CELL_RADII,
        )
    with_distances = with_columns(
        candidates.filter("row_id != other_row_id"), distance_m=geo.distance_m()
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY row_id ORDER BY distance_m, other_row_id)"
    )
    return with_columns(with_distances, neighbour_rank=rank_expr).filter(
        f"neighbour_rank <= {k}"
    )


def _find_dense_candidates(
    query_points: DataFrame,
    candidate_points: DataFrame,
    keys: Sequence[str],
    k: int,
    radius_m: int,
) -> DataFrame:
    """Return a small set of candidate pairs that includes every query point's nearest neighbours.

    Of the points at one location, only the first k + 1 can be nearest neighbours. A point that shares a small
    cell with k others only needs to search as far as that cell is wide, so it uses a smaller radius.
    """
    location_key = [*keys, *geo.AXES]
    # Spark applies the rank limit in each task before the shuffle, so a hot location is never shuffled in full.
    rank_expr = f"row_number() OVER (PARTITION BY {comma_separated(location_key)} ORDER BY row_id)"
    eligible = checkpoint(
        with_columns(candidate_points, _place=rank_expr)
        .filter(f"_place <= {k + 1}")
        .drop("_place")
    )

    halved_radii = [radius_m >> shift for shift in range(1, radius_m.bit_length())] or [
        radius_m
    ]
    explode_radii = (
        f"explode(array({comma_separated(map(str, halved_radii))})) AS radius"
    )
    dense_locations = (
        query_points.filter("crowd IS NOT NULL").select(*location_key).distinct()
    )
    cell_key = [*keys, "radius", "_cell"]

    def assign_cells(points: DataFrame) -> DataFrame:
        return with_columns(
            points.selectExpr(*location_key, explode_radii),
            _cell=geo.fine_grid_cell("radius"),
        )

    dense_cells = (
        assign_cells(eligible.filter("crowd IS NOT NULL"))
        .groupBy(*cell_key)
        .count()
        .filter(f"count > {k}")
    )
    search_radii = (
        null_safe_join(assign_cells(dense_locations), dense_cells, cell_key)
        .groupBy(*location_key)
        .agg(*aliased_columns(radius="min(radius)"))
    )
    queries_with_radius = null_safe_join(
        query_points, checkpoint(search_radii), location_key, "left"
    )

    nearby_points = _filter_near_centres(
        eligible, dense_locations, keys, radius_m
    ).selectExpr("*", explode_radii)
    reduced_radius_pairs = pairs_within(
        queries_with_radius.filter("radius IS NOT NULL"),
        nearby_points,
        "radius",
        [*keys, "radius"],
        _CELL_RADII,
    )
    full_radius_pairs = pairs_within(
        queries_with_radius.filter("radius IS NULL"),
        eligible,
        radius_m,
        keys,
        _CELL_RADII,
    )
    return full_radius_pairs.unionByName(
        reduced_radius_pairs.drop("other_radius")
    ).drop("radius", "crowd", "other_crowd")


def _filter_near_centres(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], radius_m: int
) -> DataFrame:
    """Keep points in a centre's fine grid cell or an adjacent one, which covers half the radius around the centre."""
    cell_expr = geo.fine_grid_cell(radius_m + 1)
    cells = centres.select(*keys, *aliased_columns(_cell=cell_expr)).distinct()
    for axis in geo.AXES:
        cells = cells.selectExpr(
            "*", f"explode(sequence(_cell.{axis} - 1, _cell.{axis} + 1)) AS {axis}"
        )
    cells = cells.selectExpr(*keys, f"struct({comma_separated(geo.AXES)}) AS _cell")
    return null_safe_join(
        with_columns(points, _cell=cell_expr), cells, [*keys, "_cell"], "left_semi"
    ).drop("_cell")
