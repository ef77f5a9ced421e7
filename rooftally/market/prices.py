"""Price statistics by location and property type."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import (
    case_when,
    comma_separated,
    aliased_columns,
    with_columns,
)
from rooftally.functions.vocabulary import AMENITIES, amenity_flags, parse_square_feet
from rooftally.history.current import get_harmonised_listings
from rooftally.operators.joins import null_safe_join
from rooftally.operators.partitions import repartition_small_scan
from rooftally.operators.quantiles import Quantile, group_quantiles, median
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive

# Grouping key that defines a peer group of comparable listings.
PEER_KEY = ("district", "deal", "bedrooms")

# An outlier differs from its peer group's median by more than this factor. Groups below the minimum size are skipped.
OUTLIER_FACTOR = 3
OUTLIER_MIN_PEERS = 5

SEGMENT_FLAGS = ("commercial", "students", "development")


def compare_to_peers(listings: DataFrame) -> DataFrame:
    """Add ``group_median`` and outlier ``direction`` ('high', 'low' or null), dropping null amounts and peer keys."""
    listings = listings.dropna(subset=[*PEER_KEY, "amount"])
    peer_stats = group_quantiles(
        listings, PEER_KEY, {"n_peers": "count(*)", "group_median": median("amount")}
    )
    direction = case_when(
        [
            (f"n_peers < {OUTLIER_MIN_PEERS}", "NULL"),
            (f"amount > {OUTLIER_FACTOR} * group_median", "'high'"),
            (f"{OUTLIER_FACTOR} * amount < group_median", "'low'"),
        ]
    )
    return with_columns(
        null_safe_join(listings, peer_stats, PEER_KEY), direction=direction
    )


def price_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag amounts far from their peer group's median, such as typos and concatenated digits."""
    listings = compare_to_peers(
        get_harmonised_listings(read_archive(spark, input_dir), *PEER_KEY, "amount")
    )
    return listings.filter("direction IS NOT NULL").select(
        "row_id", "amount", "group_median", "direction"
    )


def district_price_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the quartiles of asking prices and rents by district and number of bedrooms."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), *PEER_KEY, "amount"
    ).dropna(subset=["district", "amount"])
    quartiles = {
        f"p{percent}": Quantile("amount", percent / 100) for percent in (25, 50, 75)
    }
    return group_quantiles(listings, PEER_KEY, {"n_listings": "count(*)", **quartiles})


def price_per_square_foot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute median floor area and price per square foot by district and deal, parsing areas from the size text."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir),
        "district",
        "deal",
        "amount",
        sq_ft=parse_square_feet(),
    )
    unit_prices = with_columns(
        listings.dropna(subset=["district", "amount", "sq_ft"]),
        per_sq_ft="amount / sq_ft",
    )
    aggregations = {
        "n_listings": "count(*)",
        "median_sq_ft": median("sq_ft"),
        "median_per_sq_ft": median("per_sq_ft"),
    }
    return group_quantiles(unit_prices, ("district", "deal"), aggregations)


def rental_yields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate gross rental yield (median annual rent / median sale price) by district and number of bedrooms."""
    listings = get_harmonised_listings(
        read_archive(spark, input_dir), *PEER_KEY, "amount"
    ).dropna(subset=[*PEER_KEY, "amount"])
    amounts_by_deal = with_columns(
        listings,
        sale="IF(deal = 'sale', amount, NULL)",
        rent="IF(deal = 'rent', amount, NULL)",
    )
    aggregations = {
        "n_sale": "count(sale)",
        "n_rent": "count(rent)",
        "median_price": median("sale"),
        "median_rent": median("rent"),
    }
    market_stats = group_quantiles(
        amounts_by_deal, ("district", "bedrooms"), aggregations
    ).filter("n_sale > 0 AND n_rent > 0")
    return with_columns(market_stats, gross_yield="12 * median_rent / median_price")


def market_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each deal's supply and prices by portal, segment and bedrooms, with subtotals labelled 'all'."""
    dimensions = ("listing_source", "segment", "bedroom_band")
    listings = get_harmonised_listings(
        read_archive(spark, input_dir),
        "deal",
        "amount",
        segment=case_when(
            ((flag, f"'{flag}'") for flag in SEGMENT_FLAGS), otherwise="'standard'"
        ),
        bedroom_band=case_when(
            [("bedrooms >= 5", "'5+'"), ("bedrooms >= 0", "string(bedrooms)")],
            otherwise="'unknown'",
        ),
    )
    # Pre-aggregate by amount so that counts, rather than individual listings, are exploded into the eight grouping sets.
    amount_counts = (
        listings.filter("deal IS NOT NULL")
        .groupBy("deal", *dimensions, "amount")
        .agg(*aliased_columns(n="count(*)"))
    )
    amount_counts = checkpoint(amount_counts)
    for dimension in dimensions:
        amount_counts = amount_counts.selectExpr(
            f"* EXCEPT ({dimension})",
            f"explode(array({dimension}, 'all')) AS {dimension}",
        )
    aggregations = {
        "n_listings": "sum(n)",
        "n_priced": "sum(IF(amount IS NULL, 0, n))",
        "median_amount": median("amount"),
    }
    return group_quantiles(
        amount_counts, ("deal", *dimensions), aggregations, weight="n"
    )


def amenity_premiums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare amounts, relative to the peer median, for listings that do and do not mention each amenity."""
    listings = compare_to_peers(
        get_harmonised_listings(
            repartition_small_scan(read_archive(spark, input_dir)),
            *PEER_KEY,
            "amount",
            **amenity_flags(),
        )
    )
    ratios = checkpoint(
        listings.selectExpr("deal", "amount / group_median AS ratio", *AMENITIES)
    )
    unpivot_expr = f"""stack({len(AMENITIES)}, {comma_separated(f"'{name}', {name}" for name in AMENITIES)}) AS (amenity, named)"""
    ratios_by_amenity = ratios.selectExpr("deal", "ratio", unpivot_expr).selectExpr(
        "deal",
        "amenity",
        "IF(named, ratio, NULL) AS with_it",
        "IF(named, NULL, ratio) AS without_it",
    )
    aggregations = {
        "n_with": "count(with_it)",
        "n_without": "count(without_it)",
        "ratio_with": median("with_it"),
        "ratio_without": median("without_it"),
    }
    return group_quantiles(ratios_by_amenity, ("deal", "amenity"), aggregations)
