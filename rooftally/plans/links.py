"""Extract the detail page links to fetch from portal c's search pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.functions.urls import strip_trailing_slashes
from rooftally.plans.areas import filter_to_sheet_areas
from rooftally.portals import portal_c
from rooftally.portals.outcomes import PAGE_COLUMNS, quarantine_of
from rooftally.portals.pages import C_SEARCH, fault, get_latest_pages, read_pages
from rooftally.sources.scratch import checkpoint, resolve_output_folder
from rooftally.sources.sinks import write_report, write_side_table, write_table
from rooftally.sources.tables import read_archive, read_captures, read_sheet


@dataclass(frozen=True)
class LinkRules:
    """Rules for selecting the search pages to extract links from.

    ``portal_c_lost_links`` reports the links that the defaults exclude.

    Attributes:
        first_page_only: read only page 0 of each search.
        skip_single_entry: skip pages with exactly one entry, assumed to be an advert on an empty result page.
    """

    first_page_only: bool = True
    skip_single_entry: bool = True


NO_LINK_RULES = LinkRules(first_page_only=False, skip_single_entry=False)


def read_link_pages(
    sheet: DataFrame, captures: DataFrame, rules: LinkRules = LinkRules()
) -> DataFrame:
    """Return the latest search pages for the sheet's districts, with links in ``entries`` and a ``selected`` flag."""
    return select_link_pages(
        sheet, read_pages(captures, {C_SEARCH: portal_c.LINK}), rules
    )


def select_link_pages(
    sheet: DataFrame, parsed_pages: DataFrame, rules: LinkRules
) -> DataFrame:
    """Apply the ``read_link_pages`` selection to search pages that are already parsed."""
    pages = filter_to_sheet_areas(
        get_latest_pages(
            parsed_pages.filter("page_no = 0" if rules.first_page_only else "true")
        ),
        sheet,
        "c",
    )
    return with_columns(
        pages, selected="n_entries != 1" if rules.skip_single_entry else "true"
    )


def extract_links(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Return ``run_date`` and ``url`` for every link on the selected pages, including duplicates."""
    links = pages.filter("selected").selectExpr(
        "run_date", "explode(entries) AS url", *page_columns
    )
    return links.filter("url IS NOT NULL")


def get_link_errors(pages: DataFrame) -> DataFrame:
    """Return error outcomes for unparseable search pages and for entries without a link on selected pages."""
    entries = pages.selectExpr(
        *PAGE_COLUMNS,
        "page_fault",
        "posexplode_outer(IF(selected, entries, NULL)) AS (entry_no, link)",
    )
    no_link_error = fault("NoLink", "'property-link'")
    return entries.filter(
        "page_fault IS NOT NULL OR (entry_no IS NOT NULL AND link IS NULL)"
    ).selectExpr(
        *PAGE_COLUMNS, "entry_no", f"coalesce(page_fault, {no_link_error}) AS fault"
    )


def portal_c_links(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Extract the distinct detail links for each run.

    Writes three outputs under ``portal_c_links``: ``links``, partitioned by run date and sorted by URL;
    ``quarantine``, with unparseable search pages and entries without a link; and ``report.json``, with the
    link count.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/portal_c_links"
    pages = checkpoint(
        read_link_pages(
            read_sheet(spark, input_dir),
            read_captures(spark, input_dir, "search"),
            link_rules,
        )
    )
    write_side_table(quarantine_of(get_link_errors(pages)), output_path, "quarantine")
    links = write_table(
        extract_links(pages).distinct().orderBy("run_date", "url"),
        output_path,
        "links",
        "run_date",
    )
    write_report(spark, output_path, {"links_c": links.count()})
    return links


def portal_c_new_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find links not previously seen in an earlier run or the archive, for incremental fetching."""
    pages = read_link_pages(
        read_sheet(spark, input_dir), read_captures(spark, input_dir, "search")
    )
    links = with_columns(extract_links(pages), address=strip_trailing_slashes("url"))
    archived_links = (
        read_archive(spark, input_dir)
        .filter("listing_source = 'c' AND listing_url IS NOT NULL")
        .selectExpr("run_date", f"{strip_trailing_slashes('listing_url')} AS address")
    )
    # Deduplicate to one row per day and URL variant, so heavily promoted links do not skew the window.
    all_links = links.unionByName(archived_links, allowMissingColumns=True).distinct()
    return (
        with_columns(all_links, first_seen="min(run_date) OVER (PARTITION BY address)")
        .filter("url IS NOT NULL AND run_date = first_seen")
        .select("run_date", "url")
    )


def find_lost_links(
    sheet: DataFrame, captures: DataFrame, rules: LinkRules = NO_LINK_RULES
) -> DataFrame:
    """Return the links that ``rules`` include but the default rules exclude, with the ``cause`` of exclusion."""
    return (
        extract_links(read_link_pages(sheet, captures, rules), "page_no", "n_entries")
        .groupBy("run_date", "url")
        .agg(
            *aliased_columns(
                followed="any(page_no = 0 AND n_entries != 1)",
                on_first_page="any(page_no = 0)",
            )
        )
        .filter("NOT followed")
        .selectExpr(
            "run_date",
            "url",
            "IF(on_first_page, 'single_entry', 'later_page') AS cause",
        )
    )


def portal_c_lost_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the links missed by reading only first pages and skipping single-entry pages."""
    return find_lost_links(
        read_sheet(spark, input_dir), read_captures(spark, input_dir, "search")
    )
