"""Trends in the supply of new listings."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.sources.tables import read_archive

TREND_DAYS = 7


def count_daily_new_listings(archive: DataFrame) -> DataFrame:
    """Count new listings per district, deal and day over the archive's date range, with a trailing moving average."""
    date_range = archive.selectExpr(
        "struct(min(run_date) AS first_day, max(run_date) AS last_day)"
    ).scalar()
    # Each group's map is bounded: it has at most one entry per calendar day.
    counts_by_market = (
        get_harmonised_listings(archive, "district", "deal")
        .dropna(subset=["district", "deal"])
        .groupBy("district", "deal", "first_seen")
        .count()
        .groupBy("district", "deal")
        .agg(
            *aliased_columns(
                by_day="map_from_entries(collect_list(struct(first_seen, count)))"
            )
        )
        .withColumn("period", date_range)
    )
    date_spine = counts_by_market.selectExpr(
        "*", "explode(sequence(period.first_day, period.last_day)) AS listed_on"
    )
    daily_counts = date_spine.selectExpr(
        "district", "deal", "listed_on", "coalesce(by_day[listed_on], 0) AS n_new"
    )
    trailing_window = f"PARTITION BY district, deal ORDER BY listed_on ROWS {TREND_DAYS - 1} PRECEDING"
    return with_columns(daily_counts, mean_7d=f"avg(n_new) OVER ({trailing_window})")


def new_supply_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return zero-filled daily counts of new listings per district and deal, with a seven-day moving average."""
    return count_daily_new_listings(read_archive(spark, input_dir))
