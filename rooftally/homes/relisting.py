"""Detect homes relisted on the same portal under a new id."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo
from rooftally.functions.sql import aliased_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.homes.matching import SAME_HOME_RADIUS_M
from rooftally.operators.crowds import (
    DENSE_GROUP_SIZE,
    has_spatial_skew,
    mark_dense_groups,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.pick import last_per_key
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive

MAX_RELISTING_GAP_DAYS = 60

_RELISTING_KEYS = ("listing_source", "agent_name", "deal", "bedrooms")
_GAP_DAYS_EXPR = "datediff(first_seen, other_last_seen)"
_IN_RELISTING_WINDOW = (
    f"{_GAP_DAYS_EXPR} >= 1 AND {_GAP_DAYS_EXPR} <= {MAX_RELISTING_GAP_DAYS}"
)
_CANDIDATE_COLUMNS = (
    "row_id",
    "other_row_id AS previous_row_id",
    f"{_GAP_DAYS_EXPR} AS gap_days",
)


def find_relistings(
    points: DataFrame, dense_group_size: int = DENSE_GROUP_SIZE
) -> DataFrame:
    """Find each listing's predecessor: the nearby listing that ended most recently in the 60 days before it began.

    Both must have the same portal, agent, deal and bedrooms. Ties are broken by the highest row_id.
    """
    listings = points.select(
        "row_id", "first_seen", "last_seen", *_RELISTING_KEYS, *geo.AXES
    ).dropna()
    if has_spatial_skew(
        listings, _RELISTING_KEYS, SAME_HOME_RADIUS_M, dense_group_size
    ):
        marked = mark_dense_groups(
            listings, _RELISTING_KEYS, SAME_HOME_RADIUS_M, dense_group_size
        )
        predecessors = listings.groupBy(*_RELISTING_KEYS, *geo.AXES, "last_seen").agg(
            *aliased_columns(row_id="max(row_id)")
        )
        sparse_listings = marked.filter("crowd IS NULL")
        dense_listings = marked.filter("crowd IS NOT NULL")
        candidates = _find_all_candidates(sparse_listings, predecessors).union(
            _find_pruned_candidates(dense_listings, predecessors)
        )
    else:
        candidates = _find_all_candidates(listings, listings)
    return last_per_key(candidates, ["row_id"], ("-gap_days", "previous_row_id"))


def _find_all_candidates(listings: DataFrame, predecessors: DataFrame) -> DataFrame:
    pairs = pairs_within(
        listings, predecessors, SAME_HOME_RADIUS_M, _RELISTING_KEYS, cell_radii=8
    )
    return pairs.filter(_IN_RELISTING_WINDOW).selectExpr(*_CANDIDATE_COLUMNS)


def _find_pruned_candidates(
    dense_listings: DataFrame, predecessors: DataFrame
) -> DataFrame:
    """Return candidate predecessors for listings in dense groups, pruning those that cannot rank first.

    Listings with the same group and start date share a best in-group candidate, which serves as a lower bound.
    Candidates ranking at least as high are shortlisted once per group and date, then filtered by their distance
    to each listing.
    """
    rank_expr = "struct(other_last_seen, other_row_id)"
    min_coords = aliased_columns(**{axis: f"min({axis})" for axis in geo.AXES})
    group_starts = dense_listings.groupBy("crowd", "first_seen", *_RELISTING_KEYS).agg(
        *min_coords
    )
    group_ends = dense_listings.groupBy(
        "crowd", *aliased_columns(other_last_seen="last_seen")
    ).agg(*aliased_columns(other_row_id="max(row_id)"))
    lower_bound = aliased_columns(
        to_beat=f"max({rank_expr}) FILTER (WHERE {_IN_RELISTING_WINDOW})"
    )
    group_starts = (
        null_safe_join(group_starts, group_ends, ["crowd"])
        .groupBy(*group_starts.columns)
        .agg(*lower_bound)
    )

    window_start_expr = (
        f"coalesce(to_beat.other_last_seen, first_seen - {MAX_RELISTING_GAP_DAYS})"
    )
    candidate_dates = group_starts.selectExpr(
        "*", f"explode(sequence({window_start_expr}, first_seen - 1)) AS last_seen"
    )
    shortlist = (
        pairs_within(
            candidate_dates,
            predecessors,
            2 * SAME_HOME_RADIUS_M + 1,
            [*_RELISTING_KEYS, "last_seen"],
        )
        .filter(f"to_beat IS NULL OR {rank_expr} >= to_beat")
        .select(
            "crowd",
            "first_seen",
            *(f"other_{column}" for column in ("row_id", "last_seen", *geo.AXES)),
        )
    )
    pairs = null_safe_join(dense_listings, shortlist, ["crowd", "first_seen"])
    return pairs.filter(f"{geo.distance_m()} <= {SAME_HOME_RADIUS_M}").selectExpr(
        *_CANDIDATE_COLUMNS
    )


def relisted_homes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find homes that an agent relisted on the same portal under a new id to make them appear new."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir),
        "deal",
        "bedrooms",
        "agent_name",
        "latitude",
        "longitude",
    )
    return find_relistings(
        checkpoint(as_points(listings).drop("property_id", "n_rows"))
    )
