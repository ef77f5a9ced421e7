"""Landing-to-listings pipeline: each load is processed incrementally and the result matches a full batch run."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.jobs.ingest import (
    write_manifest,
    capture_loads,
    captures_ingest,
    load_landing,
)
from rooftally.jobs.run import listings_unified
from rooftally.sources.files import Folder
from rooftally.sources.tables import read_captures
from rooftally.streaming.landing import (
    LANDING,
    LISTINGS,
    QUARANTINE,
    landing_to_listings_stream,
    listing_changes,
)
from rooftally.streaming.requests import request_changes, resume_frontier_stream
from rooftally.streaming.runner import CaptureFeed
from rooftally.streaming.source_counts import SourceCounts, rows_by_source_stream
from tests.builders import (
    A_ENTRY,
    B_ENTRY,
    C_ENTRY,
    RUN_DATE,
    DEFAULT_SEARCH_AREAS,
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
from tests.stops import run_with_commit_failures

FLOW = "landing_to_listings_stream"


def arrive(folder, captures, sheet=DEFAULT_SEARCH_AREAS):
    write_landing_file(folder / LANDING, captures)
    return deliver(folder, search_areas=sheet)


def is_accepted(capture):
    portal = capture.get("portal")
    page_no = capture.get("page_no", 0)
    is_valid_page_no = page_no >= (portal == "b") and (
        portal != "a" or page_no % 24 == 0
    )
    return is_valid_page_no and (capture["body"] is None) != (
        capture["fetch_error"] is None
    )


def test_late_captures_are_processed_across_restarts(spark, tmp_path, monkeypatch):
    first_load = [
        make_search_page(1, "b", [B_ENTRY, None]),
        make_search_page(2, "b", [B_ENTRY], page_no=3),
    ]
    end_of_results_page = make_search_page(3, "b", [], page_no=2)
    second_load = [
        *first_load,
        end_of_results_page,
        make_detail_page(1, 1, C_ENTRY),
        make_search_page(4, "a", [A_ENTRY], run_date=archive_date(0)),
    ]
    rejected_page = make_search_page(
        7, "b", [], fetch_error="TimeoutError", fetched_at=run_timestamp(2)
    )
    refetched_page = make_search_page(
        6, "b", 2 * [B_ENTRY], fetched_at=run_timestamp(1)
    )
    third_load = [
        make_search_page(5, "c", [make_link_entry(1), make_link_entry(2)]),
        refetched_page,
        rejected_page,
    ]
    loads = [
        {"captures": captures} for captures in (first_load, second_load, third_load)
    ]
    listings_df = run_with_commit_failures(
        spark, landing_to_listings_stream, loads, tmp_path, monkeypatch, arrive
    )
    assert collect_sorted_rows(listings_df, "listing_source", "capture_id") == [
        ("a", 4),
        ("b", 6),
        ("b", 6),
        ("c", 1),
    ]
    folder = f"{tmp_path}/output/{FLOW}"
    assert collect_sorted_rows(QUARANTINE.read(spark, folder), "error_class") == [
        ("NotFetched",)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/capture_quarantine"), "capture_id"
    ) == [(7,)]


def test_incremental_output_matches_full_batch_run_after_every_load(
    spark, small_tables, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("rooftally.sources.snapshots.MAX_FOLDERS_PER_PERIOD", 2)
    table_names = ("search_areas", "search_pages", "detail_pages")
    search_areas, *page_tables = (
        pq.read_table(f"{small_tables}/{name}.parquet") for name in table_names
    )
    captures, accepted_captures = [
        row for table in page_tables for row in table.to_pylist()
    ], []
    random.Random(11).shuffle(captures)
    folder, replica = f"{output}/{FLOW}", Counter()
    for load_id in range(3):
        accepted_captures += filter(is_accepted, captures[load_id::3])
        listings_df = landing_to_listings_stream(
            spark,
            arrive(tmp_path / "input", captures[load_id::3], search_areas),
            output,
        )
        search_pages, detail_pages = (
            [row for row in accepted_captures if ("area" in row) == is_search_page]
            for is_search_page in (True, False)
        )
        batch_input = create_input_folder(
            tmp_path,
            search_areas=search_areas,
            search_pages=search_pages,
            detail_pages=detail_pages,
        )
        assert_same_rows(
            listings_df, run_sql(batch_input, build_crosscheck_sql("listings_unified"))
        )

        for batch_id, weight, *row in collect_sorted_rows(
            listing_changes(spark, folder, after_batch=load_id - 1)
        ):
            replica[tuple(row)] += weight
            assert batch_id == load_id and replica[tuple(row)] in (0, 1)
        assert replica == Counter(collect_sorted_rows(listings_df))
        counts_df = rows_by_source_stream(spark, str(tmp_path / "input"), output)
        assert_same_rows(
            counts_df, run_sql(batch_input, build_crosscheck_sql("rows_by_source"))
        )
        requests_df = resume_frontier_stream(spark, str(tmp_path / "input"), output)
        assert_same_rows(
            requests_df, run_sql(batch_input, build_crosscheck_sql("resume_frontier"))
        )
    listings_unified(spark, batch_input, f"{tmp_path}/whole")
    assert_same_rows(
        QUARANTINE.read(spark, f"{output}/{FLOW}"),
        spark.read.parquet(f"{tmp_path}/whole/quarantine"),
    )


def test_late_page_rewrites_only_affected_search_or_link(spark, tmp_path, output):
    search_areas = [{"outcode": f"AREA^{n}", "pincode": f"AB{n}"} for n in range(30)]

    def load_and_collect_deltas(batch_id, captures, sheet=search_areas):
        landing_to_listings_stream(
            spark, arrive(tmp_path / "input", captures, sheet), output
        )
        deltas_df = spark.read.parquet(f"{output}/{FLOW}/listings/version={batch_id}")
        return collect_sorted_rows(
            deltas_df, "listing_source", "capture_id", "withdrawn"
        )

    initial_load = [
        make_search_page(
            n, "a", 5 * [A_ENTRY], 50, area=f"AREA^{n // 3}", page_no=n % 3 * 24
        )
        for n in range(93)
    ]
    initial_load += [
        make_search_page(
            100 + n, "c", [make_link_entry(0), make_link_entry(n)], area=f"ab{n}"
        )
        for n in range(1, 30)
    ]
    initial_load += [make_detail_page(n, n, C_ENTRY) for n in range(31)]
    assert len(load_and_collect_deltas(0, initial_load)) == 90 * 5 + 30

    failed_refetch = make_search_page(
        200, "a", None, area="AREA^2", page_no=24, fetched_at=run_timestamp(1)
    )
    assert load_and_collect_deltas(1, [failed_refetch]) == [
        ("a", 7, True),
        ("a", 8, True),
    ]
    # Link 0 is retained because other searches reference it. Link 30's detail page is already stored but was unreferenced.
    updated_search_page = make_search_page(
        201,
        "c",
        [make_link_entry(30), make_link_entry(30)],
        area="ab5",
        fetched_at=run_timestamp(1),
    )
    refetched_page = make_detail_page(202, 9, C_ENTRY, fetched_at=run_timestamp(1))
    expected_deltas = [
        ("c", 5, True),
        ("c", 9, True),
        ("c", 30, False),
        ("c", 202, False),
    ]
    assert (
        load_and_collect_deltas(2, [updated_search_page, refetched_page])
        == expected_deltas
    )

    # Stored pages for a newly added search area are backfilled on the next load, regardless of its run date.
    later_run = [make_search_page(203, "b", [], run_date=archive_date(99))]
    assert set(load_and_collect_deltas(3, later_run, [{"outcode": "AREA^30"}])) == {
        ("a", n, False) for n in (90, 91, 92)
    }
    assert LISTINGS.read(spark, f"{output}/{FLOW}").count() == 91 * 5 + 30


def test_change_feed_and_consumer_track_page_retraction_and_reinsertion(
    spark, tmp_path, output, monkeypatch
):
    def run_load(job, *captures):
        return job(spark, arrive(tmp_path / "input", captures), output)

    def collect_counts(counts_df):
        return collect_sorted_rows(
            counts_df, "transactionType", "n_rows", "n_listings", "n_priced"
        )

    unpriced_entry = B_ENTRY | {"listingId": "9", "price": "POA"}
    folder = f"{output}/{FLOW}"
    pages = [
        make_search_page(1, "b", [B_ENTRY]),
        make_search_page(2, "b", [B_ENTRY, unpriced_entry], page_no=3),
    ]
    counts_df = run_load(
        rows_by_source_stream,
        *pages,
        make_search_page(3, "b", [B_ENTRY], search_type="rent"),
    )
    assert collect_counts(counts_df) == [("buy", 3, 2, 2), ("rent", 1, 1, 1)]

    empty_rent_page = make_search_page(
        5, "b", [], search_type="rent", fetched_at=run_timestamp(1)
    )
    run_load(
        landing_to_listings_stream,
        make_search_page(4, "b", [], page_no=2),
        empty_rent_page,
    )
    with monkeypatch.context() as patched, pytest.raises(
        TypeError, match="not callable"
    ):
        patched.setattr("rooftally.streaming.source_counts._added_up", None)
        SourceCounts(spark, folder).catch_up()
    assert Path(folder, "listing_showings", "_manifests", "1.json").exists()

    run_load(
        landing_to_listings_stream,
        make_search_page(
            6, "b", [unpriced_entry], page_no=2, fetched_at=run_timestamp(1)
        ),
    )
    assert collect_counts(
        rows_by_source_stream(spark, str(tmp_path / "input"), output)
    ) == [("buy", 4, 2, 2)]
    assert collect_sorted_rows(
        listing_changes(spark, folder).filter("entry_no = 0"),
        "batch_id",
        "weight",
        "capture_id",
    ) == [
        *[(0, 1, 1), (0, 1, 2), (0, 1, 3)],
        *[(1, -1, 2), (1, -1, 3)],
        *[(2, 1, 2), (2, 1, 6)],
    ]
    assert collect_sorted_rows(listing_changes(spark, folder, after_batch=2)) == []
    assert collect_sorted_rows(
        LISTINGS.read(spark, folder, as_of_batch=1), "capture_id"
    ) == [(1,)]
    with pytest.raises(FileNotFoundError):
        listing_changes(spark, str(tmp_path))


def test_pages_resolve_pending_requests_and_enqueue_new_ones(spark, tmp_path, output):
    def load_and_collect_changes(batch_id, *captures, outcode="AREA^1"):
        write_landing_file(tmp_path / LANDING, captures)
        (tmp_path / "search_areas.csv").write_text(f"outcode,pincode\n{outcode},\n")
        resume_frontier_stream(spark, str(tmp_path), output)
        changes_df = request_changes(spark, f"{output}/{FLOW}", batch_id - 1).filter(
            "search_type = 'sale'"
        )
        return set(
            collect_sorted_rows(
                changes_df, "weight", "run_date", "area", "page_no", "reason"
            )
        )

    initial_changes = load_and_collect_changes(
        0, make_search_page(1, "a", [A_ENTRY], 30)
    )
    assert initial_changes == {
        (1, RUN_DATE, "AREA^1", 24, "NotFetched"),
        (1, RUN_DATE, "capital", 1, "NotFetched"),
    }

    failed_page = make_search_page(2, "a", None, page_no=24)
    new_run_page = make_search_page(3, "b", [], run_date=archive_date(99))
    assert load_and_collect_changes(
        1, failed_page, new_run_page, make_search_page(4, "b", [B_ENTRY])
    ) == {
        *[
            (-1, RUN_DATE, "AREA^1", 24, "NotFetched"),
            (1, RUN_DATE, "AREA^1", 24, "FetchError"),
        ],
        *[
            (-1, RUN_DATE, "capital", 1, "NotFetched"),
            (1, RUN_DATE, "capital", 2, "NotFetched"),
        ],
        (1, archive_date(99), "AREA^1", 0, "NotFetched"),
    }

    # Search area changes apply to all runs on the next load, regardless of its contents.
    assert load_and_collect_changes(
        2, make_detail_page(1, 1, C_ENTRY), outcode="AREA^2"
    ) == {
        *[
            (-1, RUN_DATE, "AREA^1", 24, "FetchError"),
            (1, RUN_DATE, "AREA^2", 0, "NotFetched"),
        ],
        *[
            (-1, archive_date(99), "AREA^1", 0, "NotFetched"),
            (1, archive_date(99), "AREA^2", 0, "NotFetched"),
        ],
    }


def test_ingest_lists_only_manifest_paths_and_ignores_file_age(spark, tmp_path, output):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    landing = str(tmp_path / "landing")
    for n in range(200):
        write_landing_file(
            tmp_path / "landing" / f"delivery-{n}", [make_search_page(n, "b", [])]
        )
    write_manifest(spark, landing, "delivery-0", "delivery-1")
    assert collect_sorted_rows(
        captures_ingest(spark, landing, output), "capture_id"
    ) == [(0,), (1,)]

    (old_file,) = tmp_path.glob("landing/delivery-2/*")
    os.utime(old_file, (0, 0))
    write_manifest(spark, landing, "delivery-1", f"delivery-2/{old_file.name}")
    count_before = files_discovered.getCount()
    load_landing(spark, landing, output)
    assert files_discovered.getCount() - count_before < 50
    assert collect_sorted_rows(read_captures(spark, output), "capture_id") == [
        (0,),
        (1,),
        (2,),
    ]

    Path(f"{landing}_notices", "stray.json").write_text('{"paths": ["../elsewhere"]}')
    with pytest.raises(Exception, match="within the landing folder"):
        load_landing(spark, landing, output)


def test_run_date_filter_prunes_load_partitions(spark, tmp_path, output):
    def make_page(capture_id, **columns):
        return make_search_page(capture_id, "b", [], **columns)

    for captures in (
        [make_page(1), make_page(2, page_no=0)],
        [make_page(3, run_date=archive_date(0))],
        [make_page(1), make_page(4), make_page(5), make_page(6)],
    ):
        load_landing(
            spark, write_landing_file(tmp_path / "landing", captures, "cut off"), output
        )
    # Older ledger entries may have been purged.
    Path(output, "capture_ledger", "0.json").unlink()
    filtered_df = read_captures(spark, output, run_dates=[RUN_DATE, archive_date(5)])
    assert collect_sorted_rows(filtered_df, "capture_id") == [(1,), (4,), (5,), (6,)]
    assert {Path(path).parts[-4] for path in filtered_df.inputFiles()} == {
        "load=0",
        "load=2",
    }
    assert (
        collect_sorted_rows(read_captures(spark, output, "search", [archive_date(5)]))
        == []
    )
    assert collect_sorted_rows(capture_loads(spark, output)) == [
        (None, None, 0, 0, 1, 0, None),
        (archive_date(0), "b", 1, 1, 0, 0, 1.0),
        *[(RUN_DATE, "b", 0, 1, 1, 0, 0.25), (RUN_DATE, "b", 2, 3, 0, 2, 1.0)],
    ]


def test_files_listed_per_load_do_not_grow_with_store_size(spark, tmp_path):
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    store = str(tmp_path / "store")
    consumed_batches = []

    def load_and_count_listed_files(captures):
        count_before = files_discovered.getCount()
        load_landing(
            spark,
            write_landing_file(tmp_path / f"landing {len(consumed_batches)}", captures),
            store,
        )
        CaptureFeed(spark, store).follow(
            store,
            lambda batch_df, _: consumed_batches.append(
                collect_sorted_rows(batch_df, "capture_id")
            ),
        )
        return files_discovered.getCount() - count_before

    load_and_count_listed_files([make_search_page(0, "b", [B_ENTRY])])
    baseline_count = load_and_count_listed_files([make_search_page(1, "b", [B_ENTRY])])
    (parquet_file,) = Path(store).glob("captures/load=0/*/*/*.parquet")
    for n in range(300):
        parquet_file.with_stem(f"more-{n}").write_bytes(parquet_file.read_bytes())
    assert (
        0
        < load_and_count_listed_files(
            [make_search_page(2, "b", [B_ENTRY]), make_search_page(0, "b", [B_ENTRY])]
        )
        <= baseline_count + 5
    )
    load_and_count_listed_files(
        [make_search_page(3, "b", [B_ENTRY], run_date=archive_date(-900))]
    )
    assert consumed_batches == [[(n,)] for n in range(4)]


def test_uncommitted_load_is_not_visible_until_retried(
    spark, tmp_path, output, monkeypatch
):
    captures_ingest(
        spark,
        write_landing_file(tmp_path / "landing", [make_search_page(1, "b", [])]),
        output,
    )
    landing = write_landing_file(tmp_path / "landing", [make_search_page(2, "b", [])])
    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="not callable"
    ):
        patched.setattr(Folder, "commit_json", None)
        captures_ingest(spark, landing, output)
    assert Path(output, "captures", "load=1").exists()
    assert collect_sorted_rows(read_captures(spark, output), "capture_id") == [(1,)]
    assert collect_sorted_rows(
        captures_ingest(spark, landing, output), "capture_id"
    ) == [(1,), (2,)]
