"""Validation of all captures, including those that no run selects."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import let, aliased_columns, named_struct
from rooftally.jobs.extract import Crawl
from rooftally.portals.outcomes import (
    FORMATS,
    get_page_outcomes,
    quarantine_of,
    validate_pages,
)
from rooftally.portals.pages import read_entries
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_captures


def get_rejected_entries(captures: DataFrame, *portals: str) -> DataFrame:
    """Return the given portals' invalid entries with their page, error class, offending key and raw JSON."""
    reject_struct = named_struct(
        error_class="found.error_class",
        offending_key="found.detail",
        raw_json="to_json(entry)",
    )
    readers = {
        entry_format.layout: let(
            "found",
            entry_format.read(entry_format.fault()),
            f"IF(isnull(found), NULL, {reject_struct})",
        )
        for entry_format in map(FORMATS.get, portals)
    }
    entries = read_entries(captures, readers).filter("entry IS NOT NULL")
    return entries.selectExpr(
        "capture_id", "entry_no", "run_date", "portal", "url", "entry.*"
    ).distinct()


def search_entry_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the invalid entries of portals a and b, and write the full records to ``rejected_entries``."""
    rejects = get_rejected_entries(read_captures(spark, input_dir, "search"), "a", "b")
    stored_rejects = write_table(
        rejects, resolve_output_folder(spark, output_dir), "rejected_entries"
    )
    return stored_rejects.select("capture_id", "entry_no", "portal", "error_class")


def detail_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the invalid detail pages of portal c, and write the full records to ``rejected_details``."""
    rejects = get_rejected_entries(read_captures(spark, input_dir, "detail"), "c")
    stored_rejects = write_table(
        rejects, resolve_output_folder(spark, output_dir), "rejected_details"
    )
    return stored_rejects.select("capture_id", "url", "error_class")


def quarantine_by_class(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all capture errors to ``capture_faults`` and count them by run, portal, page kind and error class."""
    outcomes = get_page_outcomes(
        validate_pages(read_captures(spark, input_dir), ["listing_source"])
    )
    faults = write_table(
        quarantine_of(outcomes).distinct(),
        resolve_output_folder(spark, output_dir),
        "capture_faults",
    )
    return faults.groupBy("run_date", "portal", "page_kind", "error_class").agg(
        *aliased_columns(n_faults="count(*)", n_urls="count(DISTINCT url)")
    )


def portal_c_missing_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the portal c links that produced no listing because the page was never fetched, unreadable or invalid."""
    crawl = Crawl.read(spark, input_dir)
    linked_pages = crawl.planned_pages("c", crawl.parsed_pages("c", ["listing_source"]))
    return quarantine_of(get_page_outcomes(linked_pages)).selectExpr(
        "run_date", "url", "error_class AS reason"
    )
