"""The latest record for each listing, with either raw portal values or harmonised fields."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import vocabulary
from rooftally.functions.sql import aliased_columns
from rooftally.operators.pick import last_per_key
from rooftally.schema import LISTING_COLUMNS, LISTING_KEY
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_archive

# Summary schema for a current listing.
SUMMARY_TYPES = {
    "listing_source": "STRING",
    "property_id": "STRING",
    "row_id": "BIGINT",
    "price": "DOUBLE",
    "price_currency": "STRING",
    "rent_freq": "STRING",
    "agent": "STRING",
    "first_seen": "DATE",
    "last_seen": "DATE",
    "n_rows": "BIGINT",
}

HARMONISED_FIELDS = {
    "deal": vocabulary.deal(),
    "amount": vocabulary.amount(),
    "bedrooms": "bedrooms",
    "district": vocabulary.district(),
    "agent_name": vocabulary.agent_name(),
    "latitude": vocabulary.valid_coordinate("latitude"),
    "longitude": vocabulary.valid_coordinate("longitude"),
}


def get_current_listings(archive_df: DataFrame, **columns: str) -> DataFrame:
    """Return one row per listing with its key, ``first_seen``, ``last_seen``, ``n_rows`` and latest ``row_id``.

    ``columns`` are expressions over the latest row. They are evaluated at scan time to avoid shuffling the
    text columns they are derived from.
    """
    projected_df = archive_df.filter("property_id IS NOT NULL").select(
        *LISTING_KEY, "row_id", *aliased_columns(last_seen="run_date", **columns)
    )
    return last_per_key(
        projected_df,
        LISTING_KEY,
        ("last_seen", "row_id"),
        first_seen="min(last_seen)",
        n_rows="count(*)",
    )


def get_harmonised_listings(
    archive_df: DataFrame, *fields: str, **columns: str
) -> DataFrame:
    """Return ``get_current_listings`` with the named ``HARMONISED_FIELDS`` and any additional ``columns``."""
    return get_current_listings(
        archive_df, **{name: HARMONISED_FIELDS[name] for name in fields}, **columns
    )


def current_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's full latest row to ``current_listings`` and return the summary columns."""
    columns = {name: name for name in LISTING_COLUMNS if name not in LISTING_KEY}
    current_df = get_current_listings(read_archive(spark, input_dir), **columns)
    output_df = current_df.selectExpr(
        *LISTING_COLUMNS, "row_id", "first_seen", "last_seen", "n_rows"
    )
    return write_table(
        output_df, resolve_output_folder(spark, output_dir), "current_listings"
    ).selectExpr(*SUMMARY_TYPES)


def listings_harmonised(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return current listings with deal type, amount, district, agent and coordinates harmonised across portals."""
    listings_df = get_harmonised_listings(
        read_archive(spark, input_dir), *HARMONISED_FIELDS
    )
    return listings_df.selectExpr(
        "row_id", *LISTING_KEY, *HARMONISED_FIELDS, "first_seen", "last_seen"
    )
