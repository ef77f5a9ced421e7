"""Pagination completeness checks for searches."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.html import extract_text_by_attribute
from rooftally.functions.sql import case_when, aliased_columns, with_columns
from rooftally.functions.text import extract_nth_match
from rooftally.plans.paging import (
    MAX_OFFSET,
    PAGE_SIZE,
    last_offset,
    result_count,
    select_until_empty,
    select_until_error,
)
from rooftally.portals.pages import (
    A_SEARCH,
    B_SEARCH,
    SEARCH_LAYOUTS,
    check_pages,
    get_latest_pages,
)
from rooftally.schema import SEARCH_KEY
from rooftally.sources.tables import read_captures


def pages_by_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the fetches, pages, readable pages and entries of every search, planned or not."""
    captures = check_pages(read_captures(spark, input_dir, "search"), SEARCH_LAYOUTS)
    pages = get_latest_pages(
        captures.drop("url", "page_fault").distinct(), n_captures="count(*)"
    )
    return pages.groupBy(*SEARCH_KEY).agg(
        *aliased_columns(
            n_captures="sum(n_captures)",
            n_pages="count(*)",
            last_page_no="max(page_no)",
            n_ok="count_if(status = 'ok')",
            n_entries="coalesce(sum(n_entries), 0)",
        )
    )


def portal_a_shortfalls(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the portal a searches that returned fewer entries than their first page reported.

    The ``cause`` is 'page_limit' if the total exceeds the portal's pagination limit (the area should be split);
    otherwise 'pages_lost' if a planned page is missing, unreadable or cut off; otherwise 'pages_short'.
    """
    extra_columns = {"result_count": result_count(), "failed": "body IS NULL"}
    captures = check_pages(
        read_captures(spark, input_dir, "search"), [A_SEARCH], **extra_columns
    )
    pages = select_until_error(
        get_latest_pages(captures.drop("url", "page_fault"))
    ).filter("selected")
    searches = pages.groupBy(*SEARCH_KEY).agg(
        *aliased_columns(
            result_count="max(result_count)",
            n_read="count(n_entries)",
            n_entries="coalesce(sum(n_entries), 0)",
        )
    )
    cause = case_when(
        [
            (f"result_count > {MAX_OFFSET + PAGE_SIZE}", "'page_limit'"),
            (f"n_read <= {last_offset()} / {PAGE_SIZE}", "'pages_lost'"),
        ],
        otherwise="'pages_short'",
    )
    return searches.filter("n_entries < result_count").selectExpr(
        "run_date",
        "search_type",
        "area",
        "result_count",
        "n_entries",
        f"{cause} AS cause",
    )


def portal_b_total_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the total that portal b reports on page 1 with the number of entries retrieved by pagination."""
    reported_total = f"IF(page_no = 1, {extract_text_by_attribute('body', 'p', 'data-testid', 'total-results')}, NULL)"
    captures = check_pages(
        read_captures(spark, input_dir, "search"), [B_SEARCH], total_text=reported_total
    )
    searches = (
        select_until_empty(get_latest_pages(captures.drop("url", "page_fault")))
        .groupBy("run_date", "search_type", "area")
        .agg(
            *aliased_columns(
                first_page_no="min(page_no)", total_text="max(total_text)"
            ),
            *aliased_columns(n_entries="sum(IF(selected, n_entries, 0))"),
        )
        .filter("first_page_no = 1")
    )
    first_number = extract_nth_match(
        "replace(total_text, ',', '')", r"\A[^0-9]*+([0-9]{1,18}+)(?![0-9])"
    )
    return with_columns(searches, total=f"bigint({first_number})").selectExpr(
        "run_date",
        "search_type",
        "area",
        "total_text",
        "total",
        "n_entries",
        "total - n_entries AS shortfall",
    )
