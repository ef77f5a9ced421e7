"""Search pagination: portal a reports a result count, while portal b is paginated until a page is empty."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.html import extract_text_by_class
from rooftally.functions.sql import (
    case_when,
    comma_separated,
    literal,
    aliased_columns,
    with_columns,
)
from rooftally.functions.text import extract_nth_match
from rooftally.functions.urls import build_search_url
from rooftally.operators.joins import null_safe_join
from rooftally.portals.pages import A_SEARCH, B_SEARCH, check_pages, get_latest_pages
from rooftally.schema import SEARCH_KEY, SEARCH_PAGE_KEY
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_side_table
from rooftally.sources.tables import read_captures

# Portal a uses offset pagination with 24 results per page and a maximum offset of 1008.
PAGE_SIZE = 24
MAX_OFFSET = 1008

_SEARCH_COLUMNS = ("run_date", "search_type", "area")


def result_count() -> str:
    """Build an expression that parses the result count from the first page of a portal a search.

    Evaluates to null on other pages or if the count is not a plain integer.
    """
    count_text = extract_text_by_class("body", "span", "searchHeader-resultCount")
    digits = extract_nth_match(
        f"replace({count_text}, ',', '')", r"(?U)\A\s*([0-9]{1,18})\s*\z"
    )
    return f"IF({A_SEARCH.applies} AND page_no = 0, CAST({digits} AS BIGINT), NULL)"


def last_offset(count: str = "result_count") -> str:
    """Build an expression for the last offset to request, given a result count."""
    clamped_offset = f"int(least(greatest({count} - {count} % {PAGE_SIZE}, {PAGE_SIZE}), {MAX_OFFSET}))"
    return case_when([(f"{count} = 0", "0"), (f"{count} > 0", clamped_offset)])


def plan_offsets(first_pages: DataFrame) -> DataFrame:
    """Generate the page keys for each search from the ``result_count`` on its first page."""
    offsets = f"explode(sequence(0, {last_offset()}, {PAGE_SIZE})) AS page_no"
    return first_pages.filter("result_count > 0").selectExpr(*SEARCH_KEY, offsets)


def select_until_error(pages: DataFrame) -> DataFrame:
    """Flag portal a's latest pages as ``selected`` if they are planned and precede their search's first failed fetch.

    ``pages`` must have ``result_count`` and ``failed`` columns. Invalid offsets are dropped first, which
    limits each window partition to 43 rows.
    """
    search_window = f"OVER (PARTITION BY {comma_separated(SEARCH_KEY)})"
    is_planned = (
        f"page_no <= max(IF(result_count > 0, {last_offset()}, NULL)) {search_window}"
    )
    at_or_after_failure = f"page_no >= min(IF(failed, page_no, NULL)) {search_window}"
    valid_offset_pages = pages.filter(
        f"page_no >= 0 AND page_no <= {MAX_OFFSET} AND page_no % {PAGE_SIZE} = 0"
    )
    return with_columns(
        valid_offset_pages,
        selected=f"({is_planned}) IS TRUE AND ({at_or_after_failure}) IS NOT TRUE",
    )


def select_until_empty(pages: DataFrame, area: str | None = None) -> DataFrame:
    """Flag portal b's latest pages as ``selected`` if they are parseable and precede their search's first empty page.

    A search can have any number of pages, so the first empty one is found by aggregation rather than a window.
    If ``area`` is given, only that area's pages are kept, and the aggregate (two rows per day) is broadcast
    to avoid shuffling them.
    """
    pages = pages.filter(
        "page_no >= 1" if area is None else f"page_no >= 1 AND area = {literal(area)}"
    )
    first_empty_pages = (
        pages.filter("n_entries = 0")
        .groupBy(*SEARCH_KEY)
        .agg(*aliased_columns(first_empty="min(page_no)"))
    )
    if area is not None:
        first_empty_pages = first_empty_pages.hint("broadcast")
    is_selected = "status = 'ok' AND (first_empty IS NULL OR page_no < first_empty)"
    return with_columns(
        null_safe_join(pages, first_empty_pages, SEARCH_KEY, "left"),
        selected=is_selected,
    ).drop("first_empty")


def _latest_a_pages(captures: DataFrame, *extra_columns: str) -> DataFrame:
    """Return pagination metadata for portal a's latest pages, without parsing the JSON payload."""
    pagination_exprs = (f"{result_count()} AS result_count", "body IS NULL AS failed")
    pages = captures.filter(A_SEARCH.applies)
    return get_latest_pages(
        pages.selectExpr(
            *SEARCH_PAGE_KEY,
            "capture_id",
            "fetched_at",
            *pagination_exprs,
            *extra_columns,
        )
    )


def portal_a_result_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the result count of each portal a search and derive its last offset.

    First pages without a valid count cause the entire search to be skipped, and are written to
    ``pages_without_count``.
    """
    captures = read_captures(spark, input_dir, "search")
    first_pages = checkpoint(_latest_a_pages(captures.filter("page_no = 0"), "url"))
    pages_without_count = first_pages.filter("result_count IS NULL").selectExpr(
        *_SEARCH_COLUMNS, "capture_id", "url", "failed"
    )
    write_side_table(
        pages_without_count,
        resolve_output_folder(spark, output_dir),
        "pages_without_count",
    )
    return first_pages.selectExpr(
        *_SEARCH_COLUMNS, "result_count", f"{last_offset()} AS last_offset"
    )


def portal_a_page_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each portal a search into its planned pages and flag those that were captured."""
    captures = read_captures(spark, input_dir, "search").filter(A_SEARCH.applies)
    planned_pages = plan_offsets(_latest_a_pages(captures.filter("page_no = 0")))
    captured_pages = captures.selectExpr(
        *SEARCH_PAGE_KEY, "true AS captured"
    ).distinct()
    return planned_pages.join(captured_pages, list(SEARCH_PAGE_KEY), "left").selectExpr(
        *_SEARCH_COLUMNS,
        "page_no",
        f"{build_search_url()} AS url",
        "captured IS NOT NULL AS captured",
    )


def portal_a_pages_until_error(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the portal a pages to parse: planned pages before each search's first failed fetch."""
    pages = select_until_error(
        _latest_a_pages(read_captures(spark, input_dir, "search"))
    )
    return pages.filter("selected").selectExpr(
        *_SEARCH_COLUMNS, "page_no", "capture_id"
    )


def portal_b_pages_until_empty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the portal b pages to parse: valid pages before each search's first empty page."""
    checked_pages = check_pages(read_captures(spark, input_dir, "search"), [B_SEARCH])
    pages = select_until_empty(
        get_latest_pages(checked_pages.drop("url", "page_fault"))
    )
    return pages.filter("selected").selectExpr(
        *_SEARCH_COLUMNS, "page_no", "capture_id", "n_entries"
    )
