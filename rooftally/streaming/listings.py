"""Maintain the current listings from exported rows that may arrive out of order.

The job only appends each batch's data, so write cost is proportional to batch size. The appended rows are merged
on read, and during compaction once a monthly partition is fragmented across many batches.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.history.current import SUMMARY_TYPES, get_current_listings
from rooftally.history.prices import PRICE_COLUMNS
from rooftally.operators.pick import last_per_key
from rooftally.schema import LISTING_KEY, ddl
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import SCHEMAS, stream_table
from rooftally.streaming.runner import StreamOptions, run_stream


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries from the ``listings`` table into one row per listing."""
    agg_exprs = {"first_seen": "min(first_seen)", "n_rows": "sum(n_rows)"}
    return last_per_key(
        summaries, LISTING_KEY, ("last_seen", "row_id"), **agg_exprs
    ).selectExpr(*SUMMARY_TYPES)


def upsert_listings_stream(
    stream_df: DataFrame, folder: str, pace: StreamOptions = StreamOptions()
) -> DataFrame:
    """Upsert a stream of archive rows into ``listings``; rows with a null ``property_id`` go to ``without_id``."""
    spark = stream_df.sparkSession
    listings = SnapshotTable(
        spark, f"{folder}/listings", ddl(SUMMARY_TYPES), "trunc(last_seen, 'month')"
    )
    without_id = SnapshotTable(
        spark,
        f"{folder}/without_id",
        SCHEMAS["listing_archive"],
        "trunc(run_date, 'year')",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        without_id.append(batch_id, batch_df.filter("property_id IS NULL"))
        updates = get_current_listings(
            batch_df, **{name: name for name in (*PRICE_COLUMNS, "agent")}
        )
        listings.append(batch_id, updates, combine_summaries)

    run_stream(stream_df, folder, write_batch, pace)
    return combine_summaries(listings.read())


def current_listings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Keep the current listings table up to date. Late rows update the aggregates but never overwrite newer values."""
    stream_df = stream_table(spark, input_dir, "listing_archive", pace.files_per_batch)
    return upsert_listings_stream(
        stream_df,
        f"{resolve_output_folder(spark, output_dir)}/current_listings_stream",
        pace,
    )
