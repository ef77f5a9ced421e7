"""Extract entries from the JSON payload embedded in captured HTML.

Pages are parsed as they are scanned, and only the extracted fields are passed downstream.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.json_values import parse_json_array
from rooftally.functions.sql import case_when, literal, named_struct, with_columns
from rooftally.functions.text import extract
from rooftally.operators.partitions import repartition_small_scan
from rooftally.operators.pick import last_per_key
from rooftally.schema import DETAIL_PAGE_KEY, SEARCH_PAGE_KEY
from rooftally.session import configure
from rooftally.sources.tables import read_captures


class PageLayout(NamedTuple):
    """The location of the entries in one page type. If ``list_path`` is empty, the payload is the only entry."""

    portal: str
    page_kind: str
    payload_pattern: str
    list_path: tuple[str, ...]

    @property
    def applies(self) -> str:
        """The SQL predicate that matches captures with this layout."""
        return f"(portal = '{self.portal}' AND page_kind = '{self.page_kind}')"


# Each portal's payload regex (group 1 captures the single-line JSON) and the path to its entry array.
A_SEARCH = PageLayout("a", "search", r"window\.jsonModel = (\{.+\})", ("properties",))
B_SEARCH = PageLayout(
    "b",
    "search",
    r'<script id="__NEXT_DATA__" type="application/json">(\{.+?\})</script>',
    ("props", "pageProps", "regularListingsFormatted"),
)
C_SEARCH = PageLayout("c", "search", r"__OTM__\.jsonData = (\{.+\})", ("properties",))
C_DETAIL = PageLayout("c", "detail", r"__OTM__\.jsonData = (\{.+\})", ())
SEARCH_LAYOUTS = (A_SEARCH, B_SEARCH, C_SEARCH)
LAYOUTS = (*SEARCH_LAYOUTS, C_DETAIL)


def fault(error_class: str, detail: str) -> str:
    """Build an error struct from an error class and a SQL expression for the error detail."""
    return named_struct(error_class=literal(error_class), detail=detail)


def check_pages(
    captures: DataFrame, layouts: Iterable[PageLayout] = LAYOUTS, **extra_columns: str
) -> DataFrame:
    """Call ``read_pages`` without entry readers, for callers that only need page status and entry counts."""
    return read_pages(captures, dict.fromkeys(layouts), **extra_columns)


def read_pages(
    captures: DataFrame,
    readers: Mapping[PageLayout, str | None],
    output_columns: Mapping[PageLayout, str] | None = None,
    **extra_columns: str,
) -> DataFrame:
    """Parse the captures that match the given layouts, replacing ``body`` with the extracted columns.

    ``status`` is 'ok', 'FetchError', 'NoPayload' or 'BadJson', with any error details in ``page_fault``.
    For parseable pages, ``n_entries`` is the entry count and ``entries`` holds the result of applying the
    layout's reader, a SQL expression over the VARIANT ``entry``, to each element. ``output_columns`` names
    a separate column for a reader with a different result type. ``extra_columns`` are additional expressions
    over ``body``. Duplicate captures are not removed.
    """
    configure(captures.sparkSession)
    entry_readers = {layout: reader for layout, reader in readers.items() if reader}
    entry_type = "VARIANT" if entry_readers else "STRING"
    payload = case_when(
        (layout.applies, extract("body", "(?d)" + layout.payload_pattern))
        for layout in readers
    )
    entry_list = case_when(
        (layout.applies, parse_json_array("_payload", layout.list_path, entry_type))
        for layout in readers
    )

    pages = repartition_small_scan(
        captures.filter(" OR ".join(layout.applies for layout in readers))
    )
    pages = with_columns(
        with_columns(pages, _payload=payload, **extra_columns), _list=entry_list
    )
    page_error = case_when(
        [
            (
                "_payload IS NULL",
                fault("FetchError", "coalesce(fetch_error, 'the capture has no body')"),
            ),
            (
                "_payload = ''",
                fault("NoPayload", "'the body has no payload on one line'"),
            ),
            (
                "_list IS NULL",
                fault("BadJson", "'the payload is not JSON with a list of entries'"),
            ),
        ]
    )
    parsed_columns = {"page_fault": page_error, "n_entries": "array_size(_list)"}
    branches_by_column = defaultdict(list)
    for layout, reader in entry_readers.items():
        branches_by_column[(output_columns or {}).get(layout, "entries")].append(
            (layout.applies, f"transform(_list, entry -> {reader})")
        )
    parsed_columns |= {
        column: case_when(branches) for column, branches in branches_by_column.items()
    }
    # The inline generator blocks predicate pushdown. Without it, each filter would parse the page again.
    passthrough_columns = [
        column for column in captures.columns if column not in ("body", "fetch_error")
    ]
    pages = pages.selectExpr(
        *passthrough_columns,
        *extra_columns,
        f"inline(array({named_struct(**parsed_columns)}))",
    )
    return with_columns(pages, status="coalesce(page_fault.error_class, 'ok')")


def read_entries(captures: DataFrame, readers: Mapping[PageLayout, str]) -> DataFrame:
    """Explode each parseable capture into one row per entry, with ``entry_no`` and the parsed ``entry``."""
    return read_pages(captures, readers).selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (entry_no, entry)"
    )


def get_latest_pages(
    pages: DataFrame, key: Sequence[str] = SEARCH_PAGE_KEY, **aggregates: str
) -> DataFrame:
    """Return the latest capture of each page, even if that fetch failed."""
    return last_per_key(pages, key, ("fetched_at", "capture_id"), **aggregates)


def page_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the parse status and entry count of every capture."""
    pages = check_pages(read_captures(spark, input_dir))
    return pages.selectExpr(
        "page_kind", "capture_id", "portal", "status", "n_entries"
    ).distinct()


def latest_captures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest capture of each page and the number of times the page was fetched."""
    columns = (
        "page_kind",
        "capture_id",
        "run_date",
        "portal",
        "url",
        "fetched_at",
        "failed",
        "n_captures",
    )

    def read_latest(page_kind: str, key: Sequence[str]) -> DataFrame:
        captures = read_captures(spark, input_dir, page_kind)
        distinct_captures = captures.selectExpr(
            "* EXCEPT (body, fetch_error)", "body IS NULL AS failed"
        ).distinct()
        return get_latest_pages(
            distinct_captures, key, n_captures="count(*)"
        ).selectExpr(*columns)

    return read_latest("search", SEARCH_PAGE_KEY).union(
        read_latest("detail", DETAIL_PAGE_KEY)
    )
