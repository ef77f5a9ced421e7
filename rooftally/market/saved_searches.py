"""Match listings against saved searches and emit one alert per search and listing.

Searches far outnumber a run's listings and each has its own radius and amount range. Searches are therefore grouped
into a few bucket *scales*, by their radius rounded up to a power of two and by the width of their range. Each search
is assigned to one grid cell and one price band at its scale, and each listing is replicated to the few buckets that
could contain a matching search. Only those candidate pairs are evaluated.
"""

import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import geo
from rooftally.functions.sql import (
    comma_separated,
    literal,
    aliased_columns,
    named_struct,
    with_columns,
)
from rooftally.history.current import HARMONISED_FIELDS
from rooftally.jobs.extract import Crawl
from rooftally.operators.pick import first_per_key
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.schema import LISTING_KEY, ddl
from rooftally.sources.scratch import resolve_output_folder, stage, staging_area
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import empty_table, read_table

ALERT_TYPES = {
    "search_id": "BIGINT",
    "listing_source": "STRING",
    "property_id": "STRING",
    "run_date": "DATE",
    "amount": "DOUBLE",
    "distance_m": "INT",
    "listing_url": "STRING",
}

_ALERT_KEY = ["search_id", *LISTING_KEY]
_MATCH_FIELDS = ("deal", "amount", "bedrooms", "latitude", "longitude")
_READ_COLUMNS = (
    *LISTING_KEY,
    *(
        "transactionType",
        "bedrooms",
        "price",
        "price_currency",
        "rent_freq",
        "latitude",
        "longitude",
        "listing_url",
    ),
)
_BUCKET_SCALE_COLUMNS = ("reach_m", "band_width")
_HALF_EARTH_CIRCUMFERENCE_M = 20_015_087
_SEARCHES_PER_BLOCK = 2_000


def match_saved_searches(
    listings: DataFrame,
    searches: DataFrame,
    searches_per_block: int = _SEARCHES_PER_BLOCK,
) -> DataFrame:
    """Return one row per matching search and listing, from the earliest run in which they match.

    A listing matches a search if it has the search's ``deal``, at least ``min_bedrooms``, an amount from ``min_amount``
    to ``max_amount``, and lies within ``radius_m`` whole metres of its position. A null bedroom or amount limit
    is unbounded. A search with no deal, position or radius never matches, nor does a listing missing its id or any
    compared field. Rows with the same ``search_id`` are alternative criteria (OR) for one search.
    """
    match_columns = aliased_columns(
        **{name: HARMONISED_FIELDS[name] for name in _MATCH_FIELDS}
    )
    valid_listings = listings.select(
        *LISTING_KEY, "run_date", "listing_url", *match_columns
    ).dropna(subset=LISTING_KEY + _MATCH_FIELDS)
    # Deduplicate across runs: an unchanged listing cannot produce new matches.
    listing_points = stage(
        as_points(
            first_per_key(valid_listings, [*LISTING_KEY, *_MATCH_FIELDS], ["run_date"])
        )
    )
    bucketed_searches = stage(_bucket_searches(searches))
    # Safe to collect: there are at most 2 deals, 20 radius buckets and 8 band widths.
    distinct_scales = (
        bucketed_searches.filter("deal IN ('sale', 'rent')")
        .select("deal", *_BUCKET_SCALE_COLUMNS)
        .distinct()
        .collect()
    )
    scales = [
        named_struct(wished=literal(deal), reach_m=radius, band_width=f"{width}D")
        for deal, radius, width in distinct_scales
    ]
    if not scales:
        return empty_table(listings.sparkSession, ddl(ALERT_TYPES))

    listings_by_scale = listing_points.selectExpr(
        "*", f"inline(array({comma_separated(scales)}))"
    ).filter("deal = wished")
    bucketed_listings = listings_by_scale.selectExpr(
        "*",
        f"explode(array({_price_band('amount')} - 1, {_price_band('amount')})) AS band",
    )
    candidate_pairs = pairs_within(
        bucketed_listings,
        bucketed_searches,
        "reach_m",
        ["deal", *_BUCKET_SCALE_COLUMNS, "band"],
        per_block=searches_per_block,
    )
    match_condition = "bedrooms >= coalesce(other_min_bedrooms, bedrooms) AND amount BETWEEN other_lowest AND other_highest"
    pairs_with_distance = with_columns(
        candidate_pairs.filter(match_condition),
        search_id="other_search_id",
        distance_m=geo.distance_m(),
    )
    matches = pairs_with_distance.filter("distance_m <= other_radius_m").select(
        *ALERT_TYPES
    )
    return first_per_key(matches, _ALERT_KEY, ["run_date"])


def _bucket_searches(searches: DataFrame) -> DataFrame:
    """Return valid searches with their scale and their minimum amount's ``band``. A range spans at most two bands."""
    normalised_searches = with_columns(
        searches.filter("search_id IS NOT NULL AND deal IS NOT NULL AND radius_m >= 0"),
        latitude=HARMONISED_FIELDS["latitude"],
        longitude=HARMONISED_FIELDS["longitude"],
        # No listing has an amount below one pound.
        lowest="greatest(min_amount, 1D)",
        highest=f"least(max_amount, {sys.float_info.max}D)",
    )
    searches_with_scale = with_columns(
        as_points(normalised_searches).filter("lowest <= highest"),
        reach_m=f"int(least(pow(2, ceil(log2(greatest(radius_m, 64)))), {_HALF_EARTH_CIRCUMFERENCE_M}))",
        band_width="pow(4, ceil(log(4, greatest(1.001 * ln(highest / lowest), 0.2))))",
    )
    criteria_columns = ("deal", "min_bedrooms", "lowest", "highest", "radius_m")
    return searches_with_scale.selectExpr(
        "search_id",
        *criteria_columns,
        *geo.AXES,
        *_BUCKET_SCALE_COLUMNS,
        f"{_price_band('lowest')} AS band",
    )


def _price_band(amount: str) -> str:
    return f"floor(ln({amount}) / band_width)"


def append_search_alerts(
    crawl: Crawl,
    searches: DataFrame,
    folder: str,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Append new matches from the given runs (all by default) to ``alerts`` and return the full table.

    The append is atomic and idempotent, so runs can be processed in one batch, incrementally from the oldest, or
    retried after a failure without creating duplicate alerts.
    """
    spark = searches.sparkSession
    alerts = SnapshotTable(spark, f"{folder}/alerts", ddl(ALERT_TYPES), "run_date")
    with staging_area(spark):
        matches = match_saved_searches(
            crawl.of_runs(run_dates).distinct_listings(_READ_COLUMNS), searches
        )
        if alerts.periods():
            matches = stage(matches)
            # Semi-join first so that only existing alerts for the matched listings are shuffled.
            existing_alerts = alerts.read().join(
                matches.select(*LISTING_KEY).distinct(), list(LISTING_KEY), "left_semi"
            )
            matches = matches.join(existing_alerts, _ALERT_KEY, "left_anti")
        alerts.append(alerts.version + 1, matches)
    return alerts.read()


def saved_search_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Match the runs' listings from all portals against ``saved_searches`` and append new matches to ``alerts``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/saved_search_alerts"
    searches = read_table(spark, input_dir, "saved_searches")
    return append_search_alerts(
        Crawl.read(spark, input_dir, run_dates=run_dates), searches, folder, run_dates
    )
