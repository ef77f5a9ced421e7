"""Price history for each listing.

The archive is first deduplicated to one row per listing and run date, so window partitions are bounded by the
number of run dates, however often a listing was exported.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import comma_separated, aliased_columns, with_columns
from rooftally.functions.vocabulary import is_positive
from rooftally.operators.pick import last_per_key
from rooftally.schema import LISTING_KEY
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive

PRICE_COLUMNS = ("price", "price_currency", "rent_freq")

_LISTING_DATE_WINDOW = f"PARTITION BY {comma_separated(LISTING_KEY)} ORDER BY run_date"


def get_daily_prices(archive_df: DataFrame) -> DataFrame:
    """Return the last loaded price and ``n_rows`` per listing and run date. Null ids are grouped as one listing."""
    prices_df = archive_df.selectExpr(
        *LISTING_KEY, "run_date", "row_id", *PRICE_COLUMNS
    )
    return last_per_key(
        prices_df, (*LISTING_KEY, "run_date"), ["row_id"], n_rows="count(*)"
    )


def _sightings(archive_df: DataFrame) -> DataFrame:
    """Number the ``get_daily_prices`` rows per listing, setting ``is_change`` on the first and on each price change."""
    price_struct = f"struct({comma_separated(PRICE_COLUMNS)})"
    return with_columns(
        get_daily_prices(archive_df),
        sighting=f"row_number() OVER ({_LISTING_DATE_WINDOW})",
        n_sightings=f"count(*) OVER ({_LISTING_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        is_change=f"{price_struct} IS DISTINCT FROM lag({price_struct}) OVER ({_LISTING_DATE_WINDOW})",
    )


def build_price_versions(archive_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and period of unchanged price, currency and frequency."""
    changes_df = _sightings(archive_df.filter("property_id IS NOT NULL")).filter(
        "is_change"
    )
    return changes_df.selectExpr(
        *LISTING_KEY,
        f"row_number() OVER ({_LISTING_DATE_WINDOW}) AS version",
        *PRICE_COLUMNS,
        "run_date AS valid_from",
        f"lead(run_date) OVER ({_LISTING_DATE_WINDOW}) AS valid_to",
        f"coalesce(lead(sighting) OVER ({_LISTING_DATE_WINDOW}), n_sightings + 1) - sighting AS n_runs",
    )


def find_price_cuts(archive_df: DataFrame) -> DataFrame:
    """Return the price versions that are lower than the previous version, with the same currency and frequency."""
    changes_df = _sightings(archive_df.filter("property_id IS NOT NULL")).filter(
        "is_change"
    )
    return (
        with_columns(
            changes_df,
            old=f"lag(struct(run_date, {comma_separated(PRICE_COLUMNS)})) OVER ({_LISTING_DATE_WINDOW})",
        )
        .filter(
            f"price < old.price AND {is_positive('price')} AND {is_positive('old.price')}"
        )
        .filter("price_currency <=> old.price_currency AND rent_freq <=> old.rent_freq")
        .selectExpr(
            *LISTING_KEY,
            "run_date AS cut_date",
            "old.price AS old_price",
            "price AS new_price",
            "(old.price - price) / old.price AS cut_share",
            "datediff(run_date, old.run_date) AS days_before",
        )
    )


def price_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's price versions and their validity periods to ``price_history``."""
    versions_df = build_price_versions(read_archive(spark, input_dir))
    return write_table(
        versions_df, resolve_output_folder(spark, output_dir), "price_history"
    )


def price_reductions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every reduction in asking price or rent, with its size and the number of days at the previous price."""
    return find_price_cuts(read_archive(spark, input_dir))


def run_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new, repriced and unchanged listings, duplicate rows and rows without an id, per run date and source."""
    has_id = "property_id IS NOT NULL"
    aggregations = aliased_columns(
        n_new=f"count_if({has_id} AND sighting = 1)",
        n_repriced=f"count_if({has_id} AND sighting > 1 AND is_change)",
        n_unchanged=f"count_if({has_id} AND NOT is_change)",
        n_repeats=f"sum(IF({has_id}, n_rows - 1, 0))",
        n_without_id=f"sum(IF({has_id}, 0, n_rows))",
    )
    return (
        _sightings(read_archive(spark, input_dir))
        .groupBy("run_date", "listing_source")
        .agg(*aggregations)
    )
