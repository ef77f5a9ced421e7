"""Extract outcomes from the district sheet and captures by applying the crawl plan to the parsed pages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import is_date_in
from rooftally.functions.sql import with_columns
from rooftally.operators.pick import first_per_key
from rooftally.plans.areas import PORTAL_B_TOWN, filter_to_sheet_areas
from rooftally.plans.links import (
    LinkRules,
    get_link_errors,
    read_link_pages,
    select_link_pages,
    extract_links,
)
from rooftally.plans.paging import result_count, select_until_empty, select_until_error
from rooftally.portals import portal_c
from rooftally.portals.outcomes import FORMATS, listings_of, get_page_outcomes
from rooftally.portals.pages import C_SEARCH, fault, get_latest_pages, read_pages
from rooftally.schema import DETAIL_PAGE_KEY, LISTING_COLUMNS, PORTALS
from rooftally.sources.scratch import stage
from rooftally.sources.tables import read_captures, read_sheet

_NO_RESULT_COUNT_ERROR = fault(
    "NoResultCount", "'the first page shows no usable result count'"
)
_NOT_FETCHED_ERROR = fault("NotFetched", "'the run has no capture of this link'")
_PAGINATION_COLUMNS = {"result_count": result_count(), "failed": "body IS NULL"}


def parse_captures(
    captures: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    only_without_id: Sequence[str] = (),
) -> DataFrame:
    """Parse captures of every page layout in a single pass. Portal c's search pages populate ``links``."""
    parsers = {
        entry_format.layout: entry_format.outcome(columns, only_without_id)
        for entry_format in FORMATS.values()
    }
    return read_pages(
        captures,
        parsers | {C_SEARCH: portal_c.LINK},
        {C_SEARCH: "links"},
        **_PAGINATION_COLUMNS,
    )


def select_planned_search_pages(
    portal: str, parsed_pages: DataFrame, sheet: DataFrame | None
) -> DataFrame:
    """Return one parsed capture per planned page of portal a or b, flagged ``selected`` if its entries are used."""
    if portal == "b":
        return select_until_empty(get_latest_pages(parsed_pages), PORTAL_B_TOWN)
    pages = select_until_error(
        filter_to_sheet_areas(get_latest_pages(parsed_pages), sheet, "a")
    )
    missing_count_error = (
        f"IF(page_no = 0 AND result_count IS NULL, {_NO_RESULT_COUNT_ERROR}, NULL)"
    )
    return with_columns(
        pages, page_fault=f"coalesce(page_fault, {missing_count_error})"
    )


def resolve_links(links: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Left-join portal c's distinct links to their latest parsed detail pages, flagging matches as ``selected``."""
    return with_columns(
        links.join(
            get_latest_pages(detail_pages, DETAIL_PAGE_KEY),
            list(DETAIL_PAGE_KEY),
            "left",
        ),
        portal="'c'",
        page_kind="'detail'",
        page_fault=f"IF(capture_id IS NULL, {_NOT_FETCHED_ERROR}, page_fault)",
        selected="capture_id IS NOT NULL",
    )


@dataclass(frozen=True)
class Crawl:
    """The captures of one or more runs and the crawl plan used to fetch them.

    Attributes:
        sheet: the district sheet; not required for portal b.
        captures: search and detail captures, as returned by ``read_captures``.
        portals: the portals to extract.
        link_rules: rules selecting which of portal c's search pages to extract links from.
        only_without_id: listing columns that are parsed only for entries without a property_id, and otherwise null.
    """

    sheet: DataFrame | None
    captures: DataFrame
    portals: Sequence[str] = PORTALS
    link_rules: LinkRules = LinkRules()
    only_without_id: Sequence[str] = ()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        input_dir: str,
        portals: Sequence[str] = PORTALS,
        link_rules: LinkRules = LinkRules(),
        run_dates: Sequence[date] | None = None,
    ) -> "Crawl":
        """Read a crawl from ``input_dir``, opening only the tables and loads needed for the given portals and runs."""
        sheet = read_sheet(spark, input_dir) if {"a", "c"} & set(portals) else None
        captures = read_captures(
            spark, input_dir, None if "c" in portals else "search", run_dates
        )
        return cls(sheet, captures, portals, link_rules)

    def of_runs(self, run_dates: Sequence[date] | None) -> "Crawl":
        """Return the crawl filtered to ``run_dates``, or unfiltered if it is None."""
        if run_dates is None:
            return self
        return replace(
            self, captures=self.captures.filter(is_date_in("run_date", run_dates))
        )

    def listings(
        self, columns: Sequence[str] = LISTING_COLUMNS, *page_columns: str
    ) -> DataFrame:
        """Return one row per accepted entry, including duplicates. Only the requested ``columns`` are parsed."""
        return listings_of(self._listing_outcomes(*self._parse(columns)), *page_columns)

    def distinct_listings(self, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
        """Deduplicate listings by run, portal and id, keeping the latest fetch. All rows without an id are kept."""
        listings = self.listings(columns, "fetched_at", "url")
        keyed_listings = with_columns(
            listings, _own="IF(property_id IS NULL, struct(capture_id, entry_no), NULL)"
        )
        latest_first = ("-unix_micros(fetched_at)", "url", "~capture_id", "entry_no")
        deduplicated = first_per_key(
            keyed_listings,
            ("property_id", "run_date", "listing_source", "_own"),
            latest_first,
        )
        return deduplicated.selectExpr(*listings.drop("fetched_at", "url").columns)

    def outcomes(self) -> DataFrame:
        """Return all listings and every error that caused a listing, page or link to be dropped."""
        pages_by_portal, search_pages = self._parse(LISTING_COLUMNS)
        outcomes = self._listing_outcomes(pages_by_portal, search_pages)
        return (
            outcomes
            if search_pages is None
            else outcomes.unionByName(
                get_link_errors(search_pages), allowMissingColumns=True
            )
        )

    def parsed_pages(self, portal: str, columns: Sequence[str]) -> DataFrame:
        """Parse every delivered capture that can contain the portal's listings, and validate its entries."""
        entry_format = FORMATS[portal]
        extra_columns = _PAGINATION_COLUMNS if portal == "a" else {}
        parser = entry_format.outcome(columns, self.only_without_id)
        return read_pages(self.captures, {entry_format.layout: parser}, **extra_columns)

    def planned_pages(
        self,
        portal: str,
        parsed_pages: DataFrame,
        search_pages: DataFrame | None = None,
    ) -> DataFrame:
        """Reduce ``parsed_pages`` to one row per planned page, flagged ``selected`` if its entries are used.

        For portal c, pass ``search_pages`` to reuse an existing result of ``read_link_pages``.
        """
        if portal != "c":
            return select_planned_search_pages(portal, parsed_pages, self.sheet)
        if search_pages is None:
            search_pages = read_link_pages(self.sheet, self.captures, self.link_rules)
        return resolve_links(extract_links(search_pages).distinct(), parsed_pages)

    def _parse(
        self, columns: Sequence[str]
    ) -> tuple[dict[str, DataFrame], DataFrame | None]:
        """Return the ``parsed_pages`` by portal, and portal c's search pages (None if it is not included).

        Portals share the files of a page table, so with multiple portals all pages are eagerly parsed and staged
        in a single scan.
        """
        if len(self.portals) == 1:
            (portal,) = self.portals
            search_pages = (
                read_link_pages(self.sheet, self.captures, self.link_rules)
                if portal == "c"
                else None
            )
            return {portal: self.parsed_pages(portal, columns)}, search_pages
        captures = self.captures.filter(self.captures.portal.isin(list(self.portals)))
        pages = stage(
            parse_captures(captures, columns, self.only_without_id),
            "portal",
            "page_kind",
        )
        pages_by_portal = {
            portal: pages.filter(FORMATS[portal].layout.applies).drop("links")
            for portal in self.portals
        }
        link_pages = with_columns(pages.filter(C_SEARCH.applies), entries="links").drop(
            "links"
        )
        return pages_by_portal, (
            select_link_pages(self.sheet, link_pages, self.link_rules)
            if "c" in pages_by_portal
            else None
        )

    def _listing_outcomes(
        self, pages_by_portal: Mapping[str, DataFrame], search_pages: DataFrame | None
    ) -> DataFrame:
        pages = (
            self.planned_pages(portal, pages_by_portal[portal], search_pages)
            for portal in pages_by_portal
        )
        return reduce(
            DataFrame.unionByName,
            (get_page_outcomes(portal_pages, "selected") for portal_pages in pages),
        )
