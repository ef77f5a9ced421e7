"""Parsing outcomes: one row per valid listing, rejected entry or unparseable page.

Listings and quarantine are complementary filters on the same outcomes, so each entry appears in exactly one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rooftally.functions.sql import with_columns
from rooftally.portals import portal_a, portal_b, portal_c
from rooftally.portals.pages import LAYOUTS, read_pages
from rooftally.schema import LISTING_COLUMNS, QUARANTINE_TYPES, LINEAGE_COLUMNS
from rooftally.sources.scratch import stage

FORMATS = {"a": portal_a.FORMAT, "b": portal_b.FORMAT, "c": portal_c.FORMAT}

# Page metadata included in every outcome row.
PAGE_COLUMNS = (
    "run_date",
    "portal",
    "page_kind",
    "area",
    "url",
    "capture_id",
    "fetched_at",
)


def validate_pages(
    captures: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Parse every capture; on pages that contain listings, also validate each entry and extract ``columns``."""
    listing_readers = {
        entry_format.layout: entry_format.outcome(columns)
        for entry_format in FORMATS.values()
    }
    return read_pages(captures, dict.fromkeys(LAYOUTS) | listing_readers)


def get_page_outcomes(pages: DataFrame, page_filter: str = "true") -> DataFrame:
    """Return one outcome per page-level error and one per entry on pages matching ``page_filter``."""
    entries = pages.selectExpr(
        *PAGE_COLUMNS,
        "page_fault",
        f"posexplode_outer(IF({page_filter}, entries, NULL)) AS (entry_no, entry)",
    )
    return entries.filter("page_fault IS NOT NULL OR entry_no IS NOT NULL").selectExpr(
        *PAGE_COLUMNS,
        "entry_no",
        "coalesce(page_fault, entry.fault) AS fault",
        "entry.listing",
    )


def stage_outcomes(outcomes: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise outcomes, partitioned so that ``listings_of`` and ``quarantine_of`` scan only their own files."""
    staged = stage(
        outcomes.selectExpr("*", "string(isnull(fault)) AS accepted"),
        *partition_by,
        "accepted",
    )
    listings, errors = (
        staged.filter(f"accepted = '{accepted}'").drop("accepted")
        for accepted in ("true", "false")
    )
    # Rebuilding the struct makes it non-nullable, so the optimiser can prune either side of the union.
    errors = with_columns(errors.drop("listing"), fault="struct(fault.*)")
    return listings.drop("fault").unionByName(errors, allowMissingColumns=True)


def listings_of(outcomes: DataFrame, *page_columns: str) -> DataFrame:
    """Return the valid entries with their listing columns, lineage columns and any requested ``PAGE_COLUMNS``."""
    return outcomes.filter("fault IS NULL").selectExpr(
        "listing.*", *LINEAGE_COLUMNS, *page_columns
    )


def quarantine_of(outcomes: DataFrame) -> DataFrame:
    """Return the error outcomes in the quarantine schema."""
    return (
        outcomes.filter("fault IS NOT NULL")
        .selectExpr("*", "fault.*")
        .selectExpr(*QUARANTINE_TYPES)
    )
