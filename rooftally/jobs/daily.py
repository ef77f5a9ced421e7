"""Incremental, resumable load of listings, partitioned by run date.

Each date has its own partition in ``listings`` and ``quarantine``, and is complete once it is committed to the
``ledger``. A date that was written but not committed is overwritten on the next run. To reprocess a date, for
example after late-arriving captures, delete its file from the ledger.
"""

import logging
from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import is_date_in
from rooftally.functions.sql import aliased_columns
from rooftally.jobs.extract import Crawl
from rooftally.portals.outcomes import listings_of, quarantine_of, stage_outcomes
from rooftally.schema import LISTING_TYPES, LINEAGE_TYPES, ddl
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, scratch_folder, staging_in
from rooftally.sources.sinks import write_side_table, write_table
from rooftally.sources.tables import empty_table, read_captures

log = logging.getLogger(__name__)

# Captures are stored in arrival order, so one scan covers several dates. An interruption loses at most one scan.
DATES_PER_SCAN = 7


def list_completed_dates(spark: SparkSession, output_dir: str) -> list[date]:
    """Return the dates committed to the ledger, oldest first."""
    return [
        date.fromisoformat(filename.removesuffix(".json"))
        for filename in Folder(spark, output_dir).names("ledger")
    ]


def list_captured_dates(spark: SparkSession, input_dir: str) -> list[date]:
    """Return all run dates that have captures, oldest first."""
    return sorted(
        row.run_date
        for row in read_captures(spark, input_dir)
        .select("run_date")
        .distinct()
        .collect()
    )


def process_run_dates(
    spark: SparkSession, input_dir: str, output_dir: str, run_dates: Iterable[date]
) -> Iterator[date]:
    """Process the pending ``run_dates``, oldest first, yielding each date once its partitions are written.

    A date is committed to the ledger only when the caller advances the iterator. The caller can validate or
    forward the date's output first, or stop iterating to leave it uncommitted.
    """
    ledger = Folder(spark, f"{output_dir}/ledger")
    pending_dates = sorted(
        set(run_dates) - set(list_completed_dates(spark, output_dir))
    )
    for batch_dates in batched(pending_dates, DATES_PER_SCAN):
        with scratch_folder(spark) as staging_folder:
            # Keep the yield outside this block, or data the caller stages between dates would be deleted too.
            with staging_in(staging_folder):
                outcomes = stage_outcomes(
                    Crawl.read(spark, input_dir, run_dates=batch_dates).outcomes(),
                    "run_date",
                )
            for run_date in batch_dates:
                daily_outcomes, partition = (
                    outcomes.filter(is_date_in("run_date", [run_date])),
                    f"run_date={run_date}",
                )
                write_table(
                    listings_of(daily_outcomes).drop("run_date"),
                    output_dir,
                    f"listings/{partition}",
                )
                write_side_table(
                    quarantine_of(daily_outcomes).drop("run_date"),
                    output_dir,
                    f"quarantine/{partition}",
                )
                yield run_date
                ledger.commit_json(
                    f"{run_date}.json",
                    {"run_date": run_date, "finished_at": datetime.now(UTC)},
                )


def read_completed_listings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the listings for the dates committed to the ledger."""
    column_types = LISTING_TYPES | LINEAGE_TYPES
    completed_dates = list_completed_dates(spark, output_dir)
    if not completed_dates:
        return empty_table(spark, ddl(column_types))
    listings = spark.read.schema(ddl(column_types)).parquet(f"{output_dir}/listings")
    return listings.filter(is_date_in("run_date", completed_dates)).selectExpr(
        *column_types
    )


def daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Iterable[date] | None = None,
) -> DataFrame:
    """Load the given dates (default: all captured dates) into the table in ``daily``, skipping completed ones."""
    output_folder = f"{resolve_output_folder(spark, output_dir)}/daily"
    if run_dates is None:
        run_dates = list_captured_dates(spark, input_dir)
    for run_date in process_run_dates(spark, input_dir, output_folder, run_dates):
        log.info("Finished the run of %s", run_date)
    return read_completed_listings(spark, output_folder)


def daily_run_restart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart of the daily run and return the final table's counts by date and portal.

    The first attempt stops halfway in the worst-case state, with a date written but not committed to the ledger.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    run_dates = list_captured_dates(spark, input_dir)
    first_half = run_dates[: len(run_dates) // 2 + 1]
    for run_date in process_run_dates(
        spark, input_dir, f"{output_folder}/daily", first_half
    ):
        if run_date == first_half[-1]:
            break
    return (
        daily_run(spark, input_dir, output_folder, run_dates)
        .groupBy("run_date", "listing_source")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_listings="count(DISTINCT property_id)",
                n_captures="count(DISTINCT capture_id)",
            )
        )
    )
