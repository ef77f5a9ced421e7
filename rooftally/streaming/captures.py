"""Streaming jobs that parse and deduplicate captures."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.operators.pick import first_per_key
from rooftally.portals.outcomes import (
    listings_of,
    get_page_outcomes,
    quarantine_of,
    validate_pages,
)
from rooftally.schema import (
    DETAIL_PAGE_KEY,
    LISTING_TYPES,
    QUARANTINE_TYPES,
    LINEAGE_TYPES,
    ddl,
)
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import SCHEMAS
from rooftally.streaming.runner import CaptureFeed, StreamOptions


def listings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Parse every incoming capture, without page selection, into ``listings`` and ``quarantine``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/listings_stream"
    listings = SnapshotTable(
        spark, f"{folder}/listings", ddl(LISTING_TYPES | LINEAGE_TYPES), "run_date"
    )
    quarantine = SnapshotTable(
        spark, f"{folder}/quarantine", ddl(QUARANTINE_TYPES), "run_date"
    )

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        outcomes = get_page_outcomes(pages)
        listings.append(batch_id, listings_of(outcomes))
        quarantine.append(batch_id, quarantine_of(outcomes))

    CaptureFeed(spark, input_dir, pace).follow_distinct(
        folder, validate_pages, write_batch
    )
    return listings.read()


def capture_dedup_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate detail pages per run into ``passed``, keeping the first capture to arrive with a body."""
    folder = f"{resolve_output_folder(spark, output_dir)}/capture_dedup_stream"
    deduplicated = SnapshotTable(
        spark, f"{folder}/passed", SCHEMAS["detail_pages"], "run_date", order=["url"]
    )

    def write_batch(captures: DataFrame, batch_id: int) -> None:
        pages = first_per_key(captures, DETAIL_PAGE_KEY, ("fetched_at", "capture_id"))
        deduplicated.append(batch_id, deduplicated.absent(pages, DETAIL_PAGE_KEY))

    def drop_null_bodies(captures: DataFrame) -> DataFrame:
        return captures.select(deduplicated.read(()).columns).filter("body IS NOT NULL")

    CaptureFeed(spark, input_dir, pace, "detail").follow(
        folder, write_batch, drop_null_bodies
    )
    return deduplicated.read().select(*DETAIL_PAGE_KEY, "capture_id", "fetched_at")
