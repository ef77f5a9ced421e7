"""Build the crawl frontier: the lists of requests for the fetcher."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import with_columns
from rooftally.functions.urls import build_search_url
from rooftally.plans.areas import (
    PORTAL_B_TOWN,
    filter_to_sheet_areas,
    get_planned_areas,
)
from rooftally.plans.paging import plan_offsets, result_count, select_until_empty
from rooftally.portals.pages import SEARCH_LAYOUTS, check_pages, get_latest_pages
from rooftally.schema import SEARCH_KEY, SEARCH_PAGE_KEY
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_table
from rooftally.sources.tables import read_captures, read_sheet


def plan_first_pages(sheet: DataFrame) -> DataFrame:
    """Return the first page of every search. Page numbers start at 1 on portal b and at 0 on the others."""
    return get_planned_areas(sheet).selectExpr(
        "portal",
        "explode(array('sale', 'rent')) AS search_type",
        "area",
        "IF(portal = 'b', 1, 0) AS page_no",
    )


def plan_seed_pages(sheet: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows of ``plan_first_pages`` for each run date present in ``pages``."""
    first_pages = plan_first_pages(sheet).withColumn(
        "run_dates", pages.selectExpr("collect_set(run_date)").scalar()
    )
    return first_pages.selectExpr(
        "explode(run_dates) AS run_date", "* EXCEPT (run_dates)"
    )


def find_outstanding_pages(sheet: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the search pages that each run still needs to fetch, with their ``url`` and ``reason``."""
    checked_pages = check_pages(captures, SEARCH_LAYOUTS, result_count=result_count())
    latest_pages = checkpoint(get_latest_pages(checked_pages.drop("url", "page_fault")))
    return find_missing_pages(sheet, latest_pages, plan_seed_pages(sheet, latest_pages))


def find_missing_pages(
    sheet: DataFrame, latest_pages: DataFrame, seed_pages: DataFrame
) -> DataFrame:
    """Return the expected pages that have no parseable capture.

    Expected pages are ``seed_pages`` plus those found by paginating from ``latest_pages``.
    """
    offset_pages = plan_offsets(
        filter_to_sheet_areas(latest_pages.filter("portal = 'a'"), sheet, "a")
    )
    town_pages = select_until_empty(latest_pages.filter("portal = 'b'"), PORTAL_B_TOWN)
    next_pages = town_pages.filter("selected").selectExpr(
        *SEARCH_KEY, "page_no + 1 AS page_no"
    )

    expected_pages = (
        seed_pages.unionByName(offset_pages).unionByName(next_pages).distinct()
    )
    return (
        expected_pages.join(latest_pages, list(SEARCH_PAGE_KEY), "left")
        .selectExpr(
            *SEARCH_PAGE_KEY,
            f"{build_search_url()} AS url",
            "coalesce(status, 'NotFetched') AS reason",
        )
        .filter("reason != 'ok'")
    )


def search_frontier(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the first request of every search, with its URL."""
    return with_columns(
        plan_first_pages(read_sheet(spark, input_dir)), url=build_search_url()
    )


def resume_frontier(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the search pages that an interrupted or partially failed crawl must still fetch to ``requests``."""
    requests = find_outstanding_pages(
        read_sheet(spark, input_dir), read_captures(spark, input_dir, "search")
    )
    return write_table(requests, resolve_output_folder(spark, output_dir), "requests")
