"""Test edge cases of the data quality reports. All pages and log lines are synthetic."""

import math
from datetime import date, timedelta

import pytest

from rooftally.quality.drift import (
    detail_page_changes,
    field_completeness,
    payload_key_drift,
)
from rooftally.quality.fetches import fetch_outages, fetch_retries
from rooftally.quality.logs import log_errors, log_run_durations
from rooftally.quality.reconciliation import assert_reconciled
from rooftally.quality.searches import portal_a_shortfalls, portal_b_total_results
from tests.builders import (
    C_ENTRY,
    RUN_DATE,
    make_archive_row,
    with_overrides,
    make_detail_page,
    make_dataframe,
    create_input_folder,
    run_timestamp,
    collect_sorted_rows,
    make_search_page,
)


def test_reconciliation_fails_on_count_mismatch(spark):
    schema = "run_date DATE, portal STRING, n_entries INT, n_rejected INT, n_listed INT, n_unused INT"
    assert (
        assert_reconciled(
            make_dataframe(spark, [(RUN_DATE, "a", 6, 1, 2, 3)], schema)
        ).count()
        == 1
    )
    with pytest.raises(
        Exception, match="Entries of portal a on 2024-03-25 do not add up"
    ):
        assert_reconciled(
            make_dataframe(spark, [(RUN_DATE, "a", 7, 1, 2, 3)], schema)
        ).count()


def test_outage_ends_at_healthy_or_empty_window(spark, tmp_path):
    fetches = [
        (0, None),
        (9, []),
        (19.9, None),
        (30, None),
        (40, None),
        (41, []),
        (42, []),
        (50, None),
    ]
    pages = [
        make_search_page(n, "c", entries, fetched_at=run_timestamp(minute))
        for n, (minute, entries) in enumerate(fetches)
    ]
    folder = create_input_folder(
        tmp_path,
        search_pages=[*pages, pages[4]],
        detail_pages=[make_detail_page(0, 1, None)],
    )
    assert collect_sorted_rows(fetch_outages(spark, folder)) == [
        ("c", run_timestamp(0), run_timestamp(20), 4, 3),
        ("c", run_timestamp(30), run_timestamp(40), 1, 1),
        ("c", run_timestamp(50), run_timestamp(60), 1, 1),
    ]


def test_retries_are_counted_from_first_failure_per_page(spark, tmp_path):
    attempts = {1: [None], 2: [None, None], 3: [None, None, {}], 4: [{}, None], 5: [{}]}
    details = [
        make_detail_page(10 * page + attempt, page, entry)
        for page, entries in attempts.items()
        for attempt, entry in enumerate(entries)
    ]
    retries = fetch_retries(
        spark, create_input_folder(tmp_path, detail_pages=2 * details)
    )
    assert collect_sorted_rows(retries) == [("c", "detail", "TimeoutError", 4, 2, 1)]


def test_shortfalls_are_classified_by_cause(spark, tmp_path):
    reported_counts = {"complete": 2, "too large": 1033, "overstated": 3}
    pages = [
        make_search_page(
            100 * area_index + page_no, "a", [{}], count, area=area, page_no=page_no
        )
        for area_index, (area, count) in enumerate(reported_counts.items())
        for page_no in (0, 24)
    ]
    pages.append(make_search_page(999, "a", [{}], count=2, area="broken off"))
    shortfalls = portal_a_shortfalls(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(shortfalls, "area", "n_entries", "cause") == [
        ("broken off", 1, "pages_lost"),
        ("overstated", 2, "pages_short"),
        ("too large", 2, "page_limit"),
    ]


def test_parses_reported_result_totals(spark, tmp_path):
    texts = ["\xa01,234+ of 9\n", "No results", "", "1" * 19]
    bodies = [
        f'<pre data-testid="total-results">7</pre><p x data-testid="total-results">{text}</p>'
        for text in texts
    ]
    pages = [
        make_search_page(n, "b", [], area=str(n), body=body)
        for n, body in enumerate([*bodies, "blocked"])
    ]
    totals = portal_b_total_results(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(totals, "area", "total_text", "shortfall") == [
        ("0", "1,234+ of 9", 1234),
        ("1", "No results", None),
        ("2", "", None),
        ("3", "1" * 19, None),
        ("4", None, None),
    ]


def test_key_drift_detects_added_and_removed_keys(spark, tmp_path):
    runs = [[{"old": None}, {"old": 1}, None], ["no object"], [{"New": {}}]]
    pages = [
        make_search_page(n, "a", entries, run_date=RUN_DATE + timedelta(days=n))
        for n, entries in enumerate(runs)
    ]
    drift = payload_key_drift(
        spark, create_input_folder(tmp_path, search_pages=2 * pages)
    )
    assert collect_sorted_rows(
        drift, "json_key", "day(run_date)", "n_entries", "n_present", "n_null", "drift"
    ) == [
        ("New", 25, 2, 0, 0, None),
        ("New", 27, 1, 1, 0, "appeared"),
        ("old", 25, 2, 2, 1, None),
        ("old", 27, 1, 0, 0, "vanished"),
    ]


def test_detail_changes_skip_invalid_fetches_and_markup(spark, tmp_path):
    versions = [
        {},
        {"description": "Snug <b>studio</b>"},
        {"price": None},
        {"property-title": None},
        {"property-title": None, "price": "£9 pw"},
    ]
    details = [
        make_detail_page(n, 1, with_overrides(C_ENTRY, overrides))
        for n, overrides in enumerate(versions)
    ]
    changes = detail_page_changes(
        spark, create_input_folder(tmp_path, detail_pages=details)
    )
    assert collect_sorted_rows(changes.drop("url")) == [
        (3, 1, False, False, True),
        (4, 3, True, False, False),
    ]


def test_completeness_counts_nan_as_null_and_whitespace_as_blank(spark, tmp_path):
    overrides = [{"price": math.nan, "agent": "\xa0\n"}, {"agent": None}, {}, {}]
    archive = [
        make_archive_row(row_id, **columns) for row_id, columns in enumerate(overrides)
    ]
    profile = field_completeness(
        spark, create_input_folder(tmp_path, listing_archive=archive)
    )
    profile = profile.filter("column_name IN ('price', 'agent')")
    assert collect_sorted_rows(
        profile, "column_name", "n_null", "n_blank", "filled_share"
    ) == [
        ("agent", 1, 1, 0.5),
        ("price", 1, 0, 0.75),
    ]


def test_log_parsing_reports_errors_durations_and_malformed_lines(
    spark, tmp_path, output
):
    prefix = "2024-01-04 17:18:01,826 - job"
    malformed_lines = [
        "2024-02-30 17:18:01,826 - job - ERROR - KeyError",
        f"{prefix} - ERROR",
        "  while reading - https://x",
    ]
    lines = [
        f"{prefix} - ERROR - KeyError - no key - https://x",
        f"{prefix} - ERROR - KeyError: https://x",
        f"{prefix} - ERROR - KeyError https://y later",
        f"{prefix} - ERROR - ",
        f"{prefix} - INFO - quoting - ERROR - KeyError",
        f"{prefix} - INFO - main took 1.5 minutes to run.",
        f"{prefix} - DEBUG - main took 30 seconds to run.",
        f"{prefix} - INFO - the main took 5 seconds to run.",
        "",
        *malformed_lines,
    ]
    folder = create_input_folder(
        tmp_path,
        crawl_log=2
        * [(line_no, "run.log", line) for line_no, line in enumerate(lines)],
    )
    errors = log_errors(spark, folder, output)
    assert collect_sorted_rows(errors, "error_class", "n_errors", "n_urls") == [
        ("KeyError", 3, 1),
        ("Unknown", 1, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/stray_log_lines"), "log_line"
    ) == [(line,) for line in sorted(malformed_lines)]
    assert collect_sorted_rows(log_run_durations(spark, folder)) == [
        (date(2024, 1, 4), "main", 2, 60.0, 90.0)
    ]
