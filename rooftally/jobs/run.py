"""Batch jobs that turn captured pages into a listings table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import MICROS_PER_DAY
from rooftally.functions.sql import aliased_columns
from rooftally.jobs.extract import Crawl
from rooftally.plans.links import LinkRules
from rooftally.portals.outcomes import listings_of, quarantine_of, stage_outcomes
from rooftally.schema import LISTING_COLUMNS, LISTING_TYPES, ddl
from rooftally.sources.scratch import resolve_output_folder, staging_area
from rooftally.sources.sinks import (
    read_csv,
    write_csv,
    write_report,
    write_side_table,
    write_table,
)


def publish(crawl: Crawl, output_dir: str) -> DataFrame:
    """Write ``listings``, ``quarantine`` and the counts in ``report.json``; return the stored listings."""
    spark = crawl.captures.sparkSession
    portals = crawl.portals
    with staging_area(spark):
        outcomes = stage_outcomes(crawl.outcomes())
        listings = write_table(
            listings_of(outcomes), output_dir, "listings", "listing_source"
        )
        quarantine = write_side_table(quarantine_of(outcomes), output_dir, "quarantine")

    metric_exprs = {
        f"listings_{portal}": f"count_if(listing_source = '{portal}')"
        for portal in portals
    }
    if "c" in portals:
        # Each link produces either a listing or a quarantined detail page.
        metric_exprs["links_c"] = (
            "count_if(listing_source = 'c' OR page_kind = 'detail')"
        )
    output_rows = listings.select("listing_source").unionByName(
        quarantine.select("page_kind"), allowMissingColumns=True
    )
    counts = output_rows.select(
        aliased_columns(**metric_exprs, quarantined="count(page_kind)")
    ).first()
    write_report(spark, output_dir, counts.asDict())
    return listings


def listings_unified(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Process all three portals into one typed listings table.

    Writes ``listings`` (partitioned by portal), ``quarantine`` and ``report.json``, overwriting any previous output.
    Rows are not deduplicated: a listing that was shown twice appears twice.
    """
    return publish(
        Crawl.read(spark, input_dir, link_rules=link_rules),
        resolve_output_folder(spark, output_dir),
    )


def portal_a_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write portal a's listings to ``portal_a``, covering the sheet's outcodes and paginating by result count."""
    return publish(
        Crawl.read(spark, input_dir, ["a"]),
        f"{resolve_output_folder(spark, output_dir)}/portal_a",
    )


def portal_b_listings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write portal b's sale and rental listings for the town to ``portal_b``, paginating until a page is empty."""
    return publish(
        Crawl.read(spark, input_dir, ["b"]),
        f"{resolve_output_folder(spark, output_dir)}/portal_b",
    )


def portal_c_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Write portal c's listings to ``portal_c``, resolving each distinct link to its detail page."""
    return publish(
        Crawl.read(spark, input_dir, ["c"], link_rules),
        f"{resolve_output_folder(spark, output_dir)}/portal_c",
    )


def listings_csv_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the 23 listing columns to ``listings_csv`` and return the rows read back from the files."""
    export_dir = resolve_output_folder(spark, output_dir)
    write_csv(
        Crawl.read(spark, input_dir).listings().selectExpr(*LISTING_COLUMNS),
        export_dir,
        "listings_csv",
    )
    return read_csv(spark, export_dir, "listings_csv", ddl(LISTING_TYPES))


def listings_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate listings within each run. Duplicates come from overlapping areas and promoted slots."""
    return Crawl.read(spark, input_dir).distinct_listings()


def recent_listings_24h(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return listings that first appeared in the 24 hours before their fetch; portals pad results with older ones."""
    columns = ("property_id", "transactionType", "listing_url", "firstVisibleDate")
    listings = Crawl.read(spark, input_dir).listings(
        ("listing_source", *columns), "fetched_at"
    )
    age_micros = "unix_micros(fetched_at) - unix_micros(firstVisibleDate)"
    recent = listings.filter(f"{age_micros} >= 0 AND {age_micros} < {MICROS_PER_DAY}")
    return recent.selectExpr(
        "listing_source", "capture_id", "entry_no", *columns, "fetched_at"
    )


def rows_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, distinct listings and priced rows of each run, by portal and transaction type."""
    listings = Crawl.read(spark, input_dir).listings(
        ("listing_source", "property_id", "transactionType", "price")
    )
    return listings.groupBy("run_date", "listing_source", "transactionType").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_listings="count(DISTINCT property_id)",
            n_priced="count(price)",
        )
    )
