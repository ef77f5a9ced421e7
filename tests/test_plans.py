"""Tests for crawl planning: search areas, pagination rules and link extraction."""

from datetime import timedelta

import pyarrow as pa
import pytest

from rooftally.plans.areas import area_lists, areas_after_exclusions
from rooftally.plans.frontier import resume_frontier
from rooftally.plans.links import (
    portal_c_links,
    portal_c_lost_links,
    portal_c_new_links,
)
from rooftally.plans.paging import (
    portal_a_pages_until_error,
    portal_a_result_counts,
    portal_b_pages_until_empty,
)
from tests.builders import (
    RUN_DATE,
    SITE_C,
    make_archive_row,
    create_input_folder,
    make_link_entry,
    run_timestamp,
    collect_sorted_rows,
    make_search_page,
)


def detail_url(property_id):
    return f"{SITE_C}/details/{property_id}/"


def test_exclusions_match_exactly_before_lowercasing(spark, tmp_path):
    search_areas = [
        ("X^1", "E98"),
        ("X^1", "e98"),
        (None, "W1A"),
        ("X^2 ", "W1A "),
        (None, "AB1"),
        (None, "ab1"),
        (None, None),
    ]
    folder = create_input_folder(
        tmp_path,
        search_areas=search_areas,
        area_exclusions=[("E98",), ("E98",), ("w1a",), (None,)],
    )
    assert collect_sorted_rows(area_lists(spark, folder)) == [
        ("a", "X^1"),
        ("a", "X^2 "),
        ("b", "capital"),
        ("c", "ab1"),
        ("c", "e98"),
        ("c", "w1a "),
    ]
    assert collect_sorted_rows(areas_after_exclusions(spark, folder)) == [
        ("ab1", 2),
        ("e98", 1),
        ("w1a", 1),
        ("w1a ", 1),
    ]


def test_reads_search_areas_from_csv_with_extra_columns(spark, tmp_path):
    (tmp_path / "search_areas.csv").write_text("pincode,kept by,outcode\nAB1,Sam,X^1\n")
    assert collect_sorted_rows(area_lists(spark, str(tmp_path))) == [
        ("a", "X^1"),
        ("b", "capital"),
        ("c", "ab1"),
    ]


def test_rejects_search_areas_with_missing_column(spark, tmp_path):
    folder = create_input_folder(
        tmp_path, search_areas=pa.table({"outcode": ["X^1"], "district": ["AB1"]})
    )
    with pytest.raises(ValueError, match="lacks the column.* pincode"):
        area_lists(spark, folder)


def test_portal_a_stops_at_first_failed_planned_page(spark, tmp_path, output):
    pages = [
        make_search_page(1, "a", [], count=130),
        make_search_page(2, "a", None, page_no=5),
        make_search_page(3, "a", [], page_no=48, body="blocked"),
        make_search_page(4, "a", [], page_no=72),
        make_search_page(5, "a", None, page_no=72, fetched_at=run_timestamp(1)),
        make_search_page(6, "a", [], page_no=96),
        make_search_page(7, "a", [], count=1, search_type="rent"),
        make_search_page(8, "a", [], page_no=48, search_type="rent"),
        make_search_page(9, "a", [], count=0, area="none found"),
        make_search_page(10, "a", [], count="many", area="no count"),
        make_search_page(11, "a", [], page_no=24, area="no first page"),
    ]
    folder = create_input_folder(tmp_path, search_pages=pages)
    assert collect_sorted_rows(
        portal_a_pages_until_error(spark, folder), "capture_id"
    ) == [(1,), (3,), (7,)]
    portal_a_result_counts(spark, folder, output)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/pages_without_count"), "capture_id"
    ) == [(10,)]


def test_portal_b_stops_only_at_first_empty_page(spark, tmp_path):
    entries_by_page = {0: [], 1: [1], 2: None, 4: [1, 2], 5: [], 6: [1]}
    pages = [
        make_search_page(page_no, "b", entries, page_no=page_no)
        for page_no, entries in entries_by_page.items()
    ]
    pages.append(make_search_page(9, "b", [1], page_no=9, search_type="rent"))
    selected_df = portal_b_pages_until_empty(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(selected_df, "page_no", "n_entries") == [
        (1, 1),
        (4, 2),
        (9, 1),
    ]


def test_resumed_crawl_requests_missing_or_unreadable_pages(spark, tmp_path):
    pages = [
        make_search_page(1, "a", [], count=50),
        make_search_page(2, "a", None, page_no=24),
        make_search_page(3, "a", [], count=0, search_type="rent"),
        make_search_page(4, "b", [1]),
        make_search_page(5, "b", [], search_type="rent"),
        make_search_page(6, "c", [], body="blocked"),
        make_search_page(7, "a", [], count=50, area="not in the sheet"),
    ]
    requests_df = resume_frontier(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(
        requests_df, "portal", "search_type", "page_no", "reason"
    ) == [
        ("a", "sale", 24, "FetchError"),
        ("a", "sale", 48, "NotFetched"),
        ("b", "sale", 2, "NotFetched"),
        ("c", "rent", 0, "NotFetched"),
        ("c", "sale", 0, "NoPayload"),
    ]


def test_portal_c_identifies_followed_lost_and_new_links(spark, tmp_path, output):
    next_run = RUN_DATE + timedelta(days=1)
    pages = [
        make_search_page(
            1,
            "c",
            [
                make_link_entry(2),
                make_link_entry(1),
                make_link_entry(1),
                {"advert?": True},
                {"property-link": 7},
            ],
        ),
        make_search_page(2, "c", [make_link_entry(3)], search_type="rent"),
        make_search_page(
            3,
            "c",
            [make_link_entry(1), make_link_entry(3), make_link_entry(4)],
            page_no=1,
        ),
        make_search_page(4, "c", [make_link_entry(5), make_link_entry(6)], area="AB1"),
        make_search_page(
            5, "c", [make_link_entry(1), make_link_entry(7)], run_date=next_run
        ),
        make_search_page(6, "c", None, run_date=next_run, search_type="rent"),
    ]
    archive = [
        make_archive_row(1, listing_source="c", listing_url=detail_url(2)[:-1]),
        make_archive_row(2, listing_url=detail_url(7)),
    ]
    folder = create_input_folder(tmp_path, search_pages=pages, listing_archive=archive)

    expected_links = [
        (RUN_DATE, detail_url(1)),
        (RUN_DATE, detail_url(2)),
        (next_run, detail_url(1)),
        (next_run, detail_url(7)),
    ]
    assert collect_sorted_rows(portal_c_links(spark, folder, output)) == expected_links
    quarantine_df = spark.read.parquet(f"{output}/portal_c_links/quarantine")
    assert collect_sorted_rows(
        quarantine_df, "capture_id", "entry_no", "error_class"
    ) == [
        (1, 3, "NoLink"),
        (1, 4, "NoLink"),
        (6, None, "FetchError"),
    ]
    expected_lost_links = [
        (RUN_DATE, detail_url(3), "single_entry"),
        (RUN_DATE, detail_url(4), "later_page"),
    ]
    assert (
        collect_sorted_rows(portal_c_lost_links(spark, folder)) == expected_lost_links
    )
    assert collect_sorted_rows(portal_c_new_links(spark, folder)) == [
        (RUN_DATE, detail_url(1)),
        (next_run, detail_url(7)),
    ]
