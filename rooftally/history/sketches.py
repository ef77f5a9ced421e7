"""Approximate aggregations over the full archive using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import week_start
from rooftally.functions.sql import comma_separated, aliased_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The rank error of a quantile is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# This many counters keep the error in an agent's count under 0.1% of the portal's rows, so a 0.75% threshold
# includes every agent with at least 1% and none with less than 0.5%.
AGENT_COUNTERS = 5000
MIN_REPORTED_SHARE = 0.0075


def build_daily_listing_sketches(archive: DataFrame) -> DataFrame:
    """Count the rows with a property id and build a HyperLogLog sketch of their listings, per run and portal."""
    sketch_expr = f"hll_sketch_agg(concat(listing_source, ':', property_id), {DISTINCT_SKETCH_BITS})"
    rows_with_id = archive.filter("property_id IS NOT NULL")
    return rows_with_id.groupBy("run_date", "listing_source").agg(
        *aliased_columns(n_rows="count(*)", sketch=sketch_expr)
    )


def estimate_weekly_distinct_listings(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates by week and portal, with totals over weeks (null) and portals ('all')."""
    return (
        sketches.selectExpr(
            f"{week_start('run_date')} AS week_start",
            "listing_source",
            "n_rows",
            "sketch",
        )
        .cube("week_start", "listing_source")
        .agg(
            *aliased_columns(
                n_rows="sum(n_rows)",
                approx_listings="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .fillna({"listing_source": "all"})
    )


def approx_distinct_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per run and portal to ``listing_sketches``, and estimate distinct listings from them."""
    sketches = build_daily_listing_sketches(read_archive(spark, input_dir))
    return estimate_weekly_distinct_listings(
        write_table(
            sketches, resolve_output_folder(spark, output_dir), "listing_sketches"
        )
    )


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate market-wide price percentiles by deal and bedrooms, with a rank error of at most 0.05%."""
    fractions = comma_separated(str(percentile / 100) for percentile in PERCENTILES)
    percentiles_expr = (
        f"percentile_approx(amount, array({fractions}), {QUANTILE_ACCURACY})"
    )
    return (
        get_harmonised_listings(
            read_archive(spark, input_dir), "deal", "amount", "bedrooms"
        )
        .filter("amount IS NOT NULL")
        .groupBy("deal", "bedrooms")
        .agg(
            *aliased_columns(
                n_listings="count(*)",
                bands=f"map_from_arrays(array{PERCENTILES}, {percentiles_expr})",
            )
        )
        .selectExpr(
            "deal", "bedrooms", "n_listings", "explode(bands) AS (pct, approx_amount)"
        )
        .select("deal", "bedrooms", "pct", "n_listings", "approx_amount")
    )


def approx_top_agents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find agents with about 1% or more of a portal's rows, in a single pass using a frequent-items sketch."""
    top_agents_expr = (
        f"approx_top_k(agent, {int(2 / MIN_REPORTED_SHARE)}, {AGENT_COUNTERS})"
    )
    return (
        read_archive(spark, input_dir)
        .filter("agent IS NOT NULL")
        .groupBy("listing_source")
        .agg(*aliased_columns(n_source_rows="count(*)", leaders=top_agents_expr))
        .selectExpr(
            "listing_source", "inline(leaders) AS (agent, approx_rows)", "n_source_rows"
        )
        .filter(f"approx_rows >= {MIN_REPORTED_SHARE} * n_source_rows")
    )
