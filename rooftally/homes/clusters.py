"""Cluster listings into homes and build one master record per home."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import comma_separated, aliased_columns, named_struct
from rooftally.history.current import get_harmonised_listings
from rooftally.homes.matching import build_match_edges
from rooftally.homes.relisting import find_relistings
from rooftally.operators.components import with_component
from rooftally.operators.joins import null_safe_join
from rooftally.operators.proximity import as_points
from rooftally.schema import LISTING_KEY, PORTALS
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive

MATCHING_FIELDS = ("deal", "amount", "bedrooms", "agent_name", "latitude", "longitude")

_PUBLISHED_FIELDS = ("deal", "amount", "bedrooms", "district", "agent_name")

# Aggregates over a home's listings: its portals (e.g. 'a+c') and its first-seen date on each, earliest first.
_PORTAL_PRESENCE_EXPRS = [
    f"IF(any(listing_source = '{portal}'), '{portal}', NULL)" for portal in PORTALS
]
_SOURCES_EXPR = f"concat_ws('+', {comma_separated(_PORTAL_PRESENCE_EXPRS)})"
_PORTAL_FIRST_SEEN_EXPRS = [
    named_struct(
        day=f"min(first_seen) FILTER (WHERE listing_source = '{portal}')",
        portal=f"'{portal}'",
    )
    for portal in PORTALS
]
_SORTED_FIRST_SEEN_EXPR = f"sort_array(filter(array({comma_separated(_PORTAL_FIRST_SEEN_EXPRS)}), arrival -> arrival.day IS NOT NULL))"


def get_listings_with_home_id(archive: DataFrame, *extra_fields: str) -> DataFrame:
    """Return harmonised listings with ``home_id``, the smallest row_id reachable through matches and relistings."""
    return assign_home_ids(
        checkpoint(
            get_harmonised_listings(archive, *MATCHING_FIELDS, *extra_fields).drop(
                "n_rows"
            )
        ),
        "home_id",
    )


def assign_home_ids(listings: DataFrame, output_column: str) -> DataFrame:
    """Add ``output_column`` with the smallest row_id in each listing's connected component.

    ``listings`` must contain the ``MATCHING_FIELDS`` and is evaluated multiple times.
    """
    points = as_points(listings)
    return with_component(
        listings,
        "row_id",
        build_match_edges(points).union(find_relistings(points).drop("gap_days")),
        output_column,
    )


def build_home_records(listings: DataFrame) -> DataFrame:
    """Aggregate listings to one row per home, taking the latest non-null value of each published field."""
    latest_non_null_exprs = {
        field: f"max_by({field}, struct(last_seen, row_id)) FILTER (WHERE {field} IS NOT NULL)"
        for field in _PUBLISHED_FIELDS
    }
    return listings.groupBy("home_id").agg(
        *aliased_columns(
            n_listings="count(*)",
            sources=_SOURCES_EXPR,
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        ),
        *aliased_columns(**latest_non_null_exprs, lowest_amount="min(amount)"),
    )


def home_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a shared id to all listings of a home, following matches and relistings transitively."""
    members = get_listings_with_home_id(read_archive(spark, input_dir)).select(
        "row_id", "home_id"
    )
    return null_safe_join(
        members,
        members.groupBy("home_id").agg(*aliased_columns(n_listings="count(*)")),
        ["home_id"],
    )


def home_master(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one record per home to ``homes`` and the listing-to-home mapping to ``listing_homes``."""
    output_folder = resolve_output_folder(spark, output_dir)
    listings = checkpoint(
        get_listings_with_home_id(read_archive(spark, input_dir), "district")
    )
    write_table(
        listings.select(*LISTING_KEY, "row_id", "home_id"),
        output_folder,
        "listing_homes",
    )
    return write_table(build_home_records(listings), output_folder, "homes")


def portal_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count homes by portal combination and the portal that listed them first, with its mean lead time in days."""
    lead_days_expr = "datediff(get(arrivals, 1).day, arrivals[0].day) AS lead_days"
    return (
        get_listings_with_home_id(read_archive(spark, input_dir))
        .groupBy("home_id")
        .agg(*aliased_columns(sources=_SOURCES_EXPR, arrivals=_SORTED_FIRST_SEEN_EXPR))
        .selectExpr("sources", "arrivals[0].portal AS leader", lead_days_expr)
        .groupBy(
            "sources", *aliased_columns(first_source="IF(lead_days = 0, 'tie', leader)")
        )
        .agg(*aliased_columns(n_homes="count(*)", mean_lead_days="avg(lead_days)"))
    )
