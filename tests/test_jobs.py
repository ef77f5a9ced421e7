"""Batch job outputs, failure recovery and idempotency."""

import csv
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rooftally.catalog import JOBS
from rooftally.cli import build_parser, run_job
from rooftally.crosscheck import build_crosscheck_sql
from rooftally.history.current import current_listings
from rooftally.jobs.archive import archive_additions
from rooftally.jobs.daily import (
    daily_run,
    list_completed_dates,
    read_completed_listings,
    process_run_dates,
)
from rooftally.jobs.extract import Crawl
from rooftally.jobs.ingest import captures_ingest
from rooftally.jobs.run import (
    listings_csv_export,
    listings_dedup,
    listings_unified,
    portal_b_listings,
)
from rooftally.jobs.upsert import KnownListings, listings_upsert
from rooftally.plans.links import LinkRules
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.files import Folder
from rooftally.sources.scratch import get_checkpoint_folder
from tests.builders import (
    A_ENTRY,
    B_ENTRY,
    C_ENTRY,
    RUN_DATE,
    make_archive_row,
    with_overrides,
    archive_date,
    deliver,
    make_detail_page,
    create_input_folder,
    write_landing_file,
    make_link_entry,
    run_timestamp,
    collect_sorted_rows,
    make_search_page,
)
from tests.compare import assert_same_rows, run_sql


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_run_quarantines_errors_reports_counts_and_overwrites_output(
    spark, tmp_path, output
):
    search_pages = [
        make_search_page(1, "a", [A_ENTRY, None, A_ENTRY]),
        make_search_page(2, "a", None, page_no=24),
        make_search_page(3, "a", [A_ENTRY], count="many", search_type="rent"),
        make_search_page(4, "b", [B_ENTRY]),
        make_search_page(
            5, "c", [make_link_entry(1), make_link_entry(2), make_link_entry(3), {}]
        ),
    ]
    detail_pages = [
        make_detail_page(1, 1, C_ENTRY),
        make_detail_page(2, 2, C_ENTRY),
        make_detail_page(
            3,
            2,
            with_overrides(C_ENTRY, {"price": "£900"}),
            fetched_at=run_timestamp(1),
        ),
        make_detail_page(4, 9, C_ENTRY),
    ]
    folder = create_input_folder(
        tmp_path, search_pages=2 * search_pages, detail_pages=2 * detail_pages
    )
    listings_df = listings_unified(spark, folder, output)
    assert collect_sorted_rows(
        listings_df, "listing_source", "capture_id", "entry_no"
    ) == [
        ("a", 1, 0),
        ("a", 1, 2),
        ("b", 4, 0),
        ("c", 1, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/quarantine"), "portal", "page_kind", "error_class"
    ) == [
        ("a", "search", "FetchError"),
        ("a", "search", "MissingKey"),
        ("a", "search", "NoResultCount"),
        ("c", "detail", "NotFetched"),
        ("c", "detail", "ShortPrice"),
        ("c", "search", "NoLink"),
    ]
    report = json.loads(Path(output, "report.json").read_text())
    assert report == {
        "listings_a": 2,
        "listings_b": 1,
        "listings_c": 1,
        "links_c": 3,
        "quarantined": 6,
    }

    listings_unified(
        spark, create_input_folder(tmp_path, search_pages=[search_pages[3]]), output
    )
    assert [
        path.name for path in Path(output, "listings").glob("listing_source=*")
    ] == ["listing_source=b"]
    assert spark.read.parquet(f"{output}/quarantine").isEmpty()


def test_relaxed_link_rules_follow_more_links(spark, tmp_path):
    search_pages = [
        make_search_page(1, "c", [make_link_entry(1)]),
        make_search_page(2, "c", [make_link_entry(2), {}], page_no=1),
    ]
    detail_pages = [make_detail_page(n, n, C_ENTRY) for n in (1, 2)]
    crawl = Crawl.read(
        spark,
        create_input_folder(
            tmp_path, search_pages=search_pages, detail_pages=detail_pages
        ),
        ["c"],
    )
    assert crawl.listings().isEmpty()
    relaxed_crawl = replace(
        crawl, link_rules=LinkRules(first_page_only=False, skip_single_entry=False)
    )
    assert collect_sorted_rows(relaxed_crawl.listings(), "capture_id") == [(1,), (2,)]


def test_dedup_keeps_latest_row_and_all_rows_without_id(spark, tmp_path):
    def make_entries(*listing_ids):
        return [
            with_overrides(B_ENTRY, {"listingId": listing_id})
            for listing_id in listing_ids
        ]

    pages = [
        make_search_page(
            1,
            "b",
            make_entries("time", "time", None, None),
            page_no=1,
            url="z",
            fetched_at=run_timestamp(1),
        ),
        make_search_page(
            2, "b", make_entries("time", "url", "capture"), page_no=2, url="a"
        ),
        make_search_page(3, "b", make_entries("capture"), page_no=3, url="a"),
        make_search_page(4, "b", make_entries("url"), page_no=4, url="b"),
    ]
    deduplicated_df = listings_dedup(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(
        deduplicated_df, "property_id", "capture_id", "entry_no"
    ) == [
        (None, 1, 2),
        (None, 1, 3),
        ("capture", 3, 0),
        ("time", 1, 0),
        ("url", 2, 1),
    ]


def test_csv_export_round_trips_special_characters(spark, tmp_path, output):
    tokens = [
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\ufeff",
        "\u2028",
        "🏠",
        "\x00",
        "a",
    ]
    texts = sorted(
        {
            first + second + third
            for first in tokens
            for second in tokens
            for third in ["", *tokens]
        }
        | set(tokens)
    )
    overrides = {
        "firstVisibleDate": "2024-03-25T08:00:00.000001+01:00",
        "price.amount": 0.1 + 0.2,
    }
    entries = [
        with_overrides(
            A_ENTRY, overrides | {"id": text, "propertyTypeFullDescription": text}
        )
        for text in texts
    ]
    exported_df = listings_csv_export(
        spark,
        create_input_folder(tmp_path, search_pages=[make_search_page(1, "a", entries)]),
        output,
    )

    assert collect_sorted_rows(exported_df, "property_id", "short_desc") == [
        (text, text) for text in texts
    ]
    assert collect_sorted_rows(
        exported_df.selectExpr(
            "unix_micros(firstVisibleDate) % 1000", "price"
        ).distinct()
    ) == [(1, 0.1 + 0.2)]
    csv_property_ids = []
    for path in Path(output, "listings_csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert tuple(header) == LISTING_COLUMNS
        csv_property_ids += [record[0] for record in records]
    assert sorted(csv_property_ids) == texts


def test_ingest_validates_deduplicates_and_feeds_portal_jobs(spark, tmp_path, output):
    landing = tmp_path / "landing"
    valid_capture = make_search_page(1, "b", [B_ENTRY])
    captures = [
        valid_capture,
        valid_capture,
        make_search_page(2, "b", None, page_no=0, fetch_error=None),
        make_search_page(3, "a", [], page_no=25),
        make_search_page(4, "c", [], fetch_error="TimeoutError"),
        make_detail_page(1, 1, {}, body=""),
    ]
    # Deliberately corrupted lines.
    write_landing_file(
        landing,
        captures,
        '{"capture_id": 9, "url": "cut',
        "",
        "not json",
        "not json",
        '{"capture_id": 9}',
    )
    expected = [
        ("detail", 1, None),
        ("search", 1, None),
        ("search", 2, "page_no"),
        ("search", 3, "page_no"),
        ("search", 4, "outcome"),
    ]
    assert (
        collect_sorted_rows(
            captures_ingest(spark, str(landing), output),
            "page_kind",
            "capture_id",
            "reject_reason",
        )
        == expected
    )

    write_landing_file(
        landing, [valid_capture, make_search_page(5, "b", [B_ENTRY], page_no=2)]
    )
    ingested_df = captures_ingest(spark, str(landing), output)
    assert collect_sorted_rows(
        ingested_df, "page_kind", "capture_id", "reject_reason"
    ) == [*expected, ("search", 5, None)]
    assert (
        spark.read.parquet(f"{output}/capture_quarantine")
        .filter("reject_reason = 'unparsable'")
        .count()
        == 3
    )
    assert collect_sorted_rows(
        portal_b_listings(spark, output), "capture_id", "property_id"
    ) == [(1, "202"), (5, "202")]


def test_ingest_is_idempotent_for_reruns_and_duplicate_files(spark, tmp_path, output):
    captures = [make_search_page(n, "b", [B_ENTRY], page_no=n) for n in (1, 2, 3)]
    landing = write_landing_file(tmp_path / "landing", captures)
    ingested_rows = collect_sorted_rows(captures_ingest(spark, landing, output))
    mtimes = get_file_mtimes(output)
    assert (
        collect_sorted_rows(captures_ingest(spark, landing, output)) == ingested_rows
        and get_file_mtimes(output) == mtimes
    )
    assert (
        collect_sorted_rows(
            captures_ingest(
                spark, write_landing_file(tmp_path / "copy", captures), output
            )
        )
        == ingested_rows
    )


def test_daily_run_resumes_without_rewriting_completed_partitions(
    spark, small_tables, output
):
    table_path = f"{output}/daily"
    dates = [RUN_DATE + timedelta(days=offset) for offset in range(7)]
    partial_run = process_run_dates(spark, small_tables, table_path, reversed(dates))
    assert [next(partial_run) for _ in range(3)] == dates[:3]
    assert list_completed_dates(spark, table_path) == dates[:2]
    assert collect_sorted_rows(
        read_completed_listings(spark, table_path).select("run_date").distinct()
    ) == [(run_date,) for run_date in dates[:2]]
    partition_mtimes = get_file_mtimes(f"{table_path}/listings/run_date={dates[1]}")

    assert_same_rows(
        daily_run(spark, small_tables, output),
        run_sql(small_tables, build_crosscheck_sql("listings_unified")),
    )
    assert (
        get_file_mtimes(f"{table_path}/listings/run_date={dates[1]}")
        == partition_mtimes
    )

    table_mtimes = get_file_mtimes(table_path)
    daily_run(spark, small_tables, output)
    assert get_file_mtimes(table_path) == table_mtimes


def test_backfill_retains_staging_tables_only_for_current_scan(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("rooftally.jobs.daily.DATES_PER_SCAN", 1)
    folder = create_input_folder(
        tmp_path,
        search_pages=[
            make_search_page(n, "b", [B_ENTRY], run_date=archive_date(n))
            for n in range(2)
        ],
    )
    checkpoint_folder = Folder(spark, get_checkpoint_folder(spark))
    initial_tables = set(checkpoint_folder.names())
    first_scan_tables, second_scan_tables = (
        set(checkpoint_folder.names()) - initial_tables
        for _ in process_run_dates(
            spark, folder, output, [archive_date(0), archive_date(1)]
        )
    )
    assert (
        len(first_scan_tables) == len(second_scan_tables) == 1
        and first_scan_tables != second_scan_tables
    )
    assert set(checkpoint_folder.names()) <= initial_tables


def test_upsert_is_idempotent_and_atomic(spark, tmp_path, output):
    next_day = RUN_DATE + timedelta(days=1)
    archive_keys = [
        ("old", archive_date(0)),
        ("tie", archive_date(3)),
        ("tie", RUN_DATE),
        ("ahead", next_day),
        (None, archive_date(0)),
    ]
    archive = [
        make_archive_row(
            row_id,
            listing_source="b",
            property_id=property_id,
            run_date=run_date,
            price=1.0,
        )
        for row_id, (property_id, run_date) in enumerate(archive_keys)
    ]
    entries = [
        with_overrides(B_ENTRY, {"listingId": property_id, "price": "POA"})
        for property_id in ("tie", "ahead", "new", None)
    ]
    folder = create_input_folder(
        tmp_path,
        search_pages=[make_search_page(1, "b", entries)],
        listing_archive=archive,
    )
    columns = ("property_id", "price", "first_seen", "last_seen", "action")
    expected = [
        ("ahead", 1.0, RUN_DATE, next_day, "kept"),
        ("new", None, RUN_DATE, RUN_DATE, "inserted"),
        ("old", 1.0, archive_date(0), archive_date(0), "kept"),
        ("tie", None, archive_date(3), RUN_DATE, "updated"),
    ]
    assert (
        collect_sorted_rows(listings_upsert(spark, folder, output), *columns)
        == expected
    )
    assert spark.read.parquet(f"{output}/listings_without_id").count() == 2

    known_listings = KnownListings(spark, output)
    captured_df = Crawl.read(spark, folder, ["b"]).listings()
    with pytest.raises(Exception, match="lost"):
        known_listings.merge(
            captured_df.withColumn("agent", F.expr("string(raise_error('lost'))"))
        )
    assert collect_sorted_rows(known_listings.read(), *columns) == expected
    known_listings.merge(captured_df)
    assert collect_sorted_rows(known_listings.read(), *columns) == expected
    assert (
        collect_sorted_rows(listings_upsert(spark, folder, output), *columns)
        == expected
    )
    assert spark.read.parquet(f"{output}/listings_without_id").count() == 2


def test_archive_additions_returns_unarchived_runs_with_new_row_ids(
    spark, medium_tables
):
    additions = archive_additions(spark, medium_tables).toArrow()
    columns = ["run_date", *LISTING_COLUMNS]
    listings = run_sql(medium_tables, build_crosscheck_sql("listings_unified")).select(
        columns
    )
    assert_same_rows(
        additions.drop_columns("row_id"),
        listings.rename_columns([name.lower() for name in columns]),
    )
    row_ids = additions["row_id"].to_pylist()
    assert len(set(row_ids)) == len(row_ids)
    assert (
        min(row_ids)
        > run_sql(medium_tables, "SELECT max(row_id) FROM listing_archive")[0][
            0
        ].as_py()
    )


def test_latest_fetch_becomes_current_listing_after_archiving(spark, tmp_path):
    pages = [
        make_search_page(
            1,
            "b",
            [with_overrides(B_ENTRY, {"price": "£2"})],
            fetched_at=run_timestamp(5),
        ),
        make_search_page(2, "b", [with_overrides(B_ENTRY, {"price": "£1"})], page_no=2),
    ]
    archive = [
        make_archive_row(7, listing_source="b", property_id="202"),
        make_archive_row(8, run_date=RUN_DATE),
    ]
    folder = create_input_folder(tmp_path, search_pages=pages, listing_archive=archive)
    deliver(Path(folder), listing_archive=archive_additions(spark, folder).toArrow())
    current_df = current_listings(spark, folder).filter("listing_source = 'b'")
    assert collect_sorted_rows(current_df, "price", "first_seen", "n_rows") == [
        (2.0, archive_date(0), 3)
    ]
    assert archive_additions(spark, folder).isEmpty()


def test_late_capture_for_archived_run_is_appended_once(spark, tmp_path):
    def append_to_archive():
        additions_df = archive_additions(spark, folder)
        deliver(Path(folder), listing_archive=additions_df.toArrow())
        return collect_sorted_rows(additions_df, "property_id")

    folder = create_input_folder(
        tmp_path, search_pages=[make_search_page(1, "b", [B_ENTRY])]
    )
    assert append_to_archive() == [("202",)]
    late_page = make_search_page(
        2, "b", [B_ENTRY, with_overrides(B_ENTRY, {"listingId": "late"})], page_no=2
    )
    deliver(Path(folder), search_pages=[late_page, late_page])
    assert append_to_archive() == [("202",), ("late",)]
    assert append_to_archive() == []


def test_backfill_relaxes_link_rules_according_to_cli_flags(spark, tmp_path, output):
    search_pages = [
        make_search_page(1, "c", [make_link_entry(1)]),
        make_search_page(2, "c", [make_link_entry(n) for n in (2, 3, 4, 5)], page_no=1),
    ]
    entries = {
        1: C_ENTRY,
        2: C_ENTRY,
        3: None,
        4: with_overrides(C_ENTRY, {"price": "£900"}),
    }
    detail_pages = [make_detail_page(n, n, entry) for n, entry in entries.items()]
    folder = create_input_folder(
        tmp_path, search_pages=search_pages, detail_pages=detail_pages
    )

    def read_output_rows(table_name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{output}/portal_c_backfill/{table_name}"), *columns
        )

    command = ["portal_c_backfill", "--input", folder, "--output", output]
    run_job(spark, build_parser().parse_args(command))
    assert read_output_rows(
        "outcomes", "right(url, 2)", "cause", "outcome", "price"
    ) == [
        ("1/", "single_entry", "recovered", 1000),
        ("2/", "later_page", "recovered", 1000),
        ("3/", "later_page", "FetchError", None),
        ("4/", "later_page", "ShortPrice", None),
        ("5/", "later_page", "NotFetched", None),
    ]
    assert read_output_rows("listings", "capture_id") == [(1,), (2,)]
    assert read_output_rows("requests", "right(url, 2)") == [("3/",), ("5/",)]
    run_job(spark, build_parser().parse_args([*command, "--first-page-only"]))
    assert (
        read_output_rows("listings", "capture_id") == [(1,)]
        and read_output_rows("requests") == []
    )


def test_cli_writes_report_and_passes_job_options(spark, small_tables, output):
    for arguments in (["area_lists"], ["daily_run", "--run-dates", "2024-03-26"]):
        run_job(
            spark,
            build_parser().parse_args(
                [*arguments, "--input", small_tables, "--output", output]
            ),
        )
    assert_same_rows(
        spark.read.parquet(f"{output}/area_lists"),
        run_sql(small_tables, build_crosscheck_sql("area_lists")),
    )
    assert list_completed_dates(spark, f"{output}/daily") == [
        RUN_DATE + timedelta(days=1)
    ]
    assert "listings_unified" in build_parser().format_help()


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
