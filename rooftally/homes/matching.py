"""Match listings of the same home across portals."""

import math

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo
from rooftally.functions.sql import literals, aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.operators.crowds import (
    DENSE_GROUP_SIZE,
    LinkRule,
    has_spatial_skew,
    mark_dense_groups,
    find_spanning_links,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.schema import PORTALS
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive

SAME_HOME_RADIUS_M = 50
# Matching amounts differ by at most 1/20 (5%) of the larger amount.
AMOUNT_TOLERANCE_DIVISOR = 20

_BLOCKING_KEYS = ("deal", "bedrooms")
_MATCH_COLUMNS = ("listing_source", "amount", *_BLOCKING_KEYS, *geo.AXES)
_LOG_TOLERANCE = math.log(AMOUNT_TOLERANCE_DIVISOR / (AMOUNT_TOLERANCE_DIVISOR - 1))
_CELL_SIZE_IN_RADII = 8
_LISTINGS_PER_BLOCK = 500


def _select_matchable(points: DataFrame) -> DataFrame:
    return points.select("row_id", *_MATCH_COLUMNS).dropna()


def _find_matching_pairs(
    points: DataFrame,
    others: DataFrame,
    portal_order: str = "!=",
    per_block: int | None = None,
) -> DataFrame:
    """Return matching pairs whose portals satisfy the ``portal_order`` comparison operator.

    '!=' returns each pair in both directions, and '<' returns it once. Portal and price band are part of the join
    key, so co-located listings with incompatible portals or price bands are never compared.
    """
    # Bands are several tolerances wide, so most listings probe one band and those near a boundary probe two.
    margin = 1.001 * _LOG_TOLERANCE
    band_width = 6 * _LOG_TOLERANCE
    bands_expr = f"sequence(floor((ln(amount) - {margin}) / {band_width}), floor((ln(amount) + {margin}) / {band_width}))"
    left = (
        points.selectExpr("*", f"explode(array({literals(PORTALS)})) AS portal")
        .filter(f"listing_source {portal_order} portal")
        .selectExpr("*", f"explode({bands_expr}) AS band")
    )
    right = with_columns(
        others, portal="listing_source", band=f"floor(ln(amount) / {band_width})"
    )
    pairs = pairs_within(
        left,
        right,
        SAME_HOME_RADIUS_M,
        [*_BLOCKING_KEYS, "portal", "band"],
        _CELL_SIZE_IN_RADII,
        per_block,
    )
    return pairs.filter(
        f"{AMOUNT_TOLERANCE_DIVISOR} * abs(amount - other_amount) <= greatest(amount, other_amount)"
    )


_MATCH_RULE = LinkRule(
    radius_m=SAME_HOME_RADIUS_M,
    pairs=_find_matching_pairs,
    keys=_BLOCKING_KEYS,
    compared=("amount", "listing_source"),
    may_link=f"""{AMOUNT_TOLERANCE_DIVISOR} * (box.low.amount - other_box.high.amount) <= box.low.amount
        AND {AMOUNT_TOLERANCE_DIVISOR} * (other_box.low.amount - box.high.amount) <= other_box.low.amount
        AND least(box.low.listing_source, other_box.low.listing_source)
            < greatest(box.high.listing_source, other_box.high.listing_source)""",
)


def find_cross_portal_matches(
    points: DataFrame, per_block: int | None = _LISTINGS_PER_BLOCK
) -> DataFrame:
    """Return all cross-portal listing pairs that share blocking keys and are close in location and amount."""
    matchable = _select_matchable(points)
    return _find_matching_pairs(matchable, matchable, "<", per_block).selectExpr(
        "least(row_id, other_row_id) AS left_row_id",
        "greatest(row_id, other_row_id) AS right_row_id",
        f"{geo.distance_m()} AS distance_m",
    )


def build_match_edges(
    points: DataFrame, crowd_size: int = DENSE_GROUP_SIZE
) -> DataFrame:
    """Return edges between row ids that give the same connected components as ``find_cross_portal_matches``.

    Avoids enumerating all pairs within dense groups.
    """
    # All amounts in the same ``step`` bucket are within tolerance of each other.
    matchable = with_columns(
        _select_matchable(points), step=f"floor(ln(amount) / {0.999 * _LOG_TOLERANCE})"
    )
    group_keys = [*_BLOCKING_KEYS, "step"]
    if not has_spatial_skew(matchable, group_keys, SAME_HOME_RADIUS_M, crowd_size):
        return find_cross_portal_matches(points, per_block=None).drop("distance_m")

    # Duplicates on the match columns have the same matches, so only one representative is compared.
    # They belong to the same home only if that representative has a match.
    representatives = matchable.groupBy(*_MATCH_COLUMNS, "step").agg(
        *aliased_columns(row_id="min(row_id)")
    )
    has_multiple_portals = "min(listing_source) < max(listing_source)"
    marked = mark_dense_groups(
        representatives,
        group_keys,
        SAME_HOME_RADIUS_M,
        crowd_size,
        having=has_multiple_portals,
    )
    edges = checkpoint(find_spanning_links(marked, _MATCH_RULE))
    matched = marked.join(
        edges.selectExpr("explode(array(one, other)) AS row_id").distinct(), "row_id"
    )
    duplicates = null_safe_join(
        matchable,
        matched.selectExpr(*_MATCH_COLUMNS, "row_id AS original"),
        _MATCH_COLUMNS,
    )
    return edges.union(
        duplicates.filter("row_id != original").select("original", "row_id")
    )


def cross_portal_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find listings on different portals with the same deal and bedrooms, within 50 m and 5% in amount."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir),
        *_BLOCKING_KEYS,
        "amount",
        "latitude",
        "longitude",
    )
    return find_cross_portal_matches(checkpoint(_select_matchable(as_points(listings))))
