"""Test that streams converge to the batch result regardless of arrival order or where they are interrupted."""

import itertools
import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.jobs.ingest import captures_ingest
from rooftally.sources.snapshots import read_snapshot
from rooftally.streaming.captures import capture_dedup_stream, listings_stream
from rooftally.streaming.landing import landing_to_listings_stream
from rooftally.streaming.links import link_backlog, link_detail_stream
from rooftally.streaming.listings import current_listings_stream
from rooftally.streaming.monitoring import crawl_sessions_stream, fetch_health_stream
from rooftally.streaming.price_alerts import (
    price_alert_log,
    price_alerts_stream,
    read_price_histories,
)
from rooftally.streaming.runner import StreamOptions
from tests.builders import (
    B_ENTRY,
    C_ENTRY,
    NOON,
    make_archive_row,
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

PAGE_TABLES = ("search_pages", "detail_pages")


def make_shuffled_batches(folder, table_names):
    """Split each table's rows into three randomly ordered batches, duplicating some captures."""
    batches = [{}, {}, {}]
    for name in table_names:
        table = pq.read_table(f"{folder}/{name}.parquet")
        rng = random.Random(7)
        row_indices = [
            *range(len(table)),
            *rng.sample(
                range(len(table)), len(table) // 3 if name in PAGE_TABLES else 0
            ),
        ]
        rng.shuffle(row_indices)
        for batch_id, batch in enumerate(batches):
            batch[name] = table.take(row_indices[batch_id::3])
    return batches


@pytest.mark.parametrize(
    ("job", "tables", "statement"),
    [
        (listings_stream, PAGE_TABLES, "valid_listings"),
        (fetch_health_stream, PAGE_TABLES, "hourly_fetch_health"),
        (link_detail_stream, PAGE_TABLES, "link_waits"),
        (crawl_sessions_stream, ["search_pages"], "crawl_sessions"),
        (current_listings_stream, ["listing_archive"], "current_listings"),
    ],
)
def test_stream_converges_to_batch_result(
    spark, small_tables, tmp_path, monkeypatch, job, tables, statement
):
    result = run_with_commit_failures(
        spark, job, make_shuffled_batches(small_tables, tables), tmp_path, monkeypatch
    )
    assert_same_rows(result, run_sql(small_tables, build_crosscheck_sql(statement)))


def test_alert_changes_are_logged_exactly_once_across_restarts(
    spark, small_tables, tmp_path, monkeypatch
):
    batches = make_shuffled_batches(small_tables, ["listing_archive"])
    alerts = run_with_commit_failures(
        spark, price_alerts_stream, batches, tmp_path, monkeypatch
    )
    assert_same_rows(
        alerts, run_sql(small_tables, build_crosscheck_sql("price_alerts"))
    )

    for batch_id, rows in enumerate(batch["listing_archive"] for batch in batches):
        rows_with_batch_id = rows.append_column("batch_id", [[batch_id] * len(rows)])
        input_folder = deliver(tmp_path / "batches", delivered_rows=rows_with_batch_id)
    expected = run_sql(input_folder, build_crosscheck_sql("price_alert_log"))
    folder = f"{tmp_path}/output/price_alerts_stream"
    assert_same_rows(price_alert_log(spark, folder), expected)
    assert set(
        collect_sorted_rows(price_alert_log(spark, folder, after_batch=1), "batch_id")
    ) == {(2,)}


def test_late_rows_raise_correct_and_withdraw_alerts(spark, tmp_path, output):
    row_ids = itertools.count()
    for prices_by_day in (
        {2: 100.0, 5: 95.0, 7: 76.0},
        {3: 80.0},
        {7: 76.0, 9: 73.0},
        {3: None},
    ):
        rows = [
            make_archive_row(
                next(row_ids),
                property_id="x",
                run_date=archive_date(day),
                price=prices_by_day[day],
            )
            for day in prices_by_day
        ]
        alerts = price_alerts_stream(
            spark, deliver(tmp_path / "landing", listing_archive=rows), output
        )
    assert collect_sorted_rows(alerts, "run_date", "price", "previous_low") == [
        (archive_date(5), 95, 100),
        (archive_date(7), 76, 95),
    ]
    alert_log = read_snapshot(spark, f"{output}/price_alerts_stream/alerts")
    assert collect_sorted_rows(
        alert_log, "batch_id", "run_date", "change", "previous_low"
    ) == [
        *[(0, archive_date(5), "raised", 100), (0, archive_date(7), "raised", 95)],
        *[
            (1, archive_date(3), "raised", 100),
            (1, archive_date(5), "withdrawn", 100),
            (1, archive_date(7), "corrected", 80),
        ],
        *[
            (3, archive_date(3), "withdrawn", 100),
            (3, archive_date(5), "raised", 100),
            (3, archive_date(7), "corrected", 95),
        ],
    ]


def test_batch_reads_state_only_for_its_own_listings(spark, tmp_path, output):
    initial_rows = [
        make_archive_row(n, property_id=str(n % 300), run_date=archive_date(n // 300))
        for n in range(900)
    ]
    price_alerts_stream(
        spark, deliver(tmp_path / "landing", listing_archive=initial_rows), output
    )
    late_rows = [
        make_archive_row(
            1000 + n, property_id="7", run_date=archive_date(1), price=float(5000 - n)
        )
        for n in range(4000)
    ]
    alerts = price_alerts_stream(
        spark, deliver(tmp_path / "landing", listing_archive=late_rows), output
    )
    assert collect_sorted_rows(alerts) == [("a", "7", archive_date(1), 1001, 300_000)]

    (batch_metrics,) = json.loads(
        Path(output, "price_alerts_stream", "report.json").read_text()
    )
    assert (
        batch_metrics["n_rows"],
        batch_metrics["n_listings_updated"],
        batch_metrics["n_listings_known"],
    ) == (4000, 1, 300)
    assert batch_metrics["n_state_lookups"] <= 2
    price_history = read_price_histories(spark, f"{output}/price_alerts_stream").filter(
        "property_id = '7'"
    )
    assert collect_sorted_rows(price_history, "run_date", "row_id") == [
        (archive_date(0), 7),
        (archive_date(1), 4999),
        (archive_date(2), 607),
    ]


def test_price_history_state_uses_no_python_operator(spark, tmp_path, output):
    rows = [
        make_archive_row(n, property_id="x", run_date=archive_date(n), price=price)
        for n, price in enumerate([100.0, 90.0])
    ]
    alerts = price_alerts_stream(
        spark, deliver(tmp_path / "landing", listing_archive=rows), output
    )
    assert collect_sorted_rows(alerts, "price", "previous_low") == [(90, 100)]
    operators = spark.read.format("state-metadata").load(
        f"{output}/price_alerts_stream/progress"
    )
    assert collect_sorted_rows(operators, "operatorName") == [("stateStoreSave",)]


def test_restart_logs_and_writes_only_changes_from_new_rows(spark, tmp_path, output):
    folder = f"{output}/price_alerts_stream"
    for n, (price, rent_freq) in enumerate([(100.0, None), (90.0, None), (50.0, "pw")]):
        row = make_archive_row(
            n,
            property_id="x",
            run_date=archive_date(n),
            price=price,
            rent_freq=rent_freq,
        )
        price_alerts_stream(
            spark, deliver(tmp_path / "landing", listing_archive=[row]), output
        )
    assert collect_sorted_rows(
        price_alert_log(spark, folder), "batch_id", "run_date", "change"
    ) == [(1, archive_date(1), "raised")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/prices"), "version", "row_id"
    ) == [(0, 0), (1, 1), (2, 2)]


def test_batch_writes_only_updated_listings(spark, tmp_path, output):
    initial_rows = [make_archive_row(n) for n in range(1000)]
    current_listings_stream(
        spark, deliver(tmp_path / "landing", listing_archive=initial_rows), output
    )
    updated_rows = [
        make_archive_row(1000 + n, property_id=str(n), run_date=archive_date(1))
        for n in range(10)
    ]
    current_listings_stream(
        spark, deliver(tmp_path / "landing", listing_archive=updated_rows), output
    )
    assert (
        spark.read.parquet(
            f"{output}/current_listings_stream/listings/version=1"
        ).count()
        == 10
    )


def test_late_detail_page_writes_only_its_own_link(spark, tmp_path, output):
    search_pages = [make_search_page(1, "c", [make_link_entry(n) for n in range(300)])]
    link_detail_stream(
        spark,
        deliver(tmp_path / "landing", search_pages=search_pages, detail_pages=[]),
        output,
    )
    refetched_pages = [
        make_detail_page(n, 7, {}, fetched_at=run_timestamp(n)) for n in range(5, 50)
    ]
    links = link_detail_stream(
        spark, deliver(tmp_path / "landing", detail_pages=refetched_pages), output
    )
    assert collect_sorted_rows(links, "detail_at") == [
        *[(None,)] * 299,
        (run_timestamp(5),),
    ]
    assert (
        spark.read.parquet(f"{output}/link_detail_stream/links/version=1").count() == 1
    )


def test_link_backlog_survives_restarts_and_compaction(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("rooftally.sources.snapshots.MAX_FOLDERS_PER_PERIOD", 2)
    batches = make_shuffled_batches(small_tables, PAGE_TABLES)
    folder = f"{tmp_path}/output/link_detail_stream"
    links = run_with_commit_failures(
        spark, link_detail_stream, batches, tmp_path, monkeypatch
    )
    assert_same_rows(links, run_sql(small_tables, build_crosscheck_sql("link_waits")))
    stored_keys = collect_sorted_rows(
        read_snapshot(spark, f"{folder}/links"), "run_date", "url"
    )
    assert len(stored_keys) == len(set(stored_keys))

    for (batch_id, batch), kind in itertools.product(
        enumerate(batches), ("search", "detail")
    ):
        ids = batch[f"{kind}_pages"]["capture_id"]
        arrivals = pa.table(
            {
                "capture_id": ids,
                "page_kind": [kind] * len(ids),
                "batch_id": [batch_id] * len(ids),
            }
        )
        input_folder = deliver(tmp_path / "landing", arrivals=arrivals)
    expected = run_sql(input_folder, build_crosscheck_sql("link_backlog"))
    assert set(expected["batch_id"].to_pylist()) == {0, 1, 2}
    assert_same_rows(link_backlog(spark, folder), expected)


def test_compacting_partial_aggregates_preserves_current_listings(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("rooftally.sources.snapshots.MAX_FOLDERS_PER_PERIOD", 2)
    for day in (3, 9, 1):
        row = make_archive_row(day, property_id="x", run_date=archive_date(day))
        current = current_listings_stream(
            spark, deliver(tmp_path / "landing", listing_archive=[row]), output
        )
    assert collect_sorted_rows(current, "row_id", "first_seen", "n_rows") == [
        (9, archive_date(1), 3)
    ]
    assert (
        read_snapshot(spark, f"{output}/current_listings_stream/listings").count() == 1
    )


def test_streams_read_ingested_store_and_fail_on_missing_input(spark, tmp_path, output):
    store = str(tmp_path / "store")
    for capture in (
        make_search_page(1, "b", [B_ENTRY]),
        make_detail_page(2, 1, C_ENTRY),
    ):
        captures_ingest(
            spark, write_landing_file(tmp_path / "landing", [capture]), store
        )
        listings = listings_stream(spark, store, output)
    assert collect_sorted_rows(listings, "listing_source", "property_id") == [
        ("b", "202"),
        ("c", "303"),
    ]
    with pytest.raises(FileNotFoundError, match="search_pages"):
        listings_stream(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing_to_listings_stream(spark, create_input_folder(tmp_path))


def test_dedup_stream_emits_each_detail_page_once(
    spark, small_tables, tmp_path, monkeypatch
):
    batches = make_shuffled_batches(small_tables, ["detail_pages"])
    deduplicated = collect_sorted_rows(
        run_with_commit_failures(
            spark, capture_dedup_stream, batches, tmp_path, monkeypatch
        )
    )
    sql = "SELECT run_date, url, capture_id, fetched_at FROM detail_pages WHERE body IS NOT NULL"
    fetched = set(zip(*run_sql(small_tables, sql).to_pydict().values()))
    assert set(deduplicated) <= fetched
    assert [page[:2] for page in deduplicated] == sorted({page[:2] for page in fetched})


def test_file_with_old_modification_time_is_processed(spark, tmp_path, output):
    landing = deliver(tmp_path / "landing", detail_pages=[make_detail_page(1, 1, {})])
    capture_dedup_stream(spark, landing, output)
    deliver(tmp_path / "landing", detail_pages=[make_detail_page(2, 2, {})])
    for path in tmp_path.glob("landing/*/*.parquet"):
        os.utime(path, (NOON.timestamp(), NOON.timestamp()))
    assert collect_sorted_rows(
        capture_dedup_stream(spark, landing, output), "capture_id"
    ) == [(1,), (2,)]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, output):
    table_path = tmp_path / "output" / "capture_dedup_stream" / "passed"

    def wait_for_version(version):
        deadline = time.monotonic() + 60
        while not (table_path / "_manifests" / f"{version}.json").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    landing = deliver(tmp_path / "landing", detail_pages=[make_detail_page(1, 1, {})])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            capture_dedup_stream,
            spark,
            landing,
            output,
            StreamOptions(interval="1 second"),
        )
        try:
            wait_for_version(0)
            deliver(
                tmp_path / "landing",
                detail_pages=[make_detail_page(2, 1, {}), make_detail_page(3, 2, {})],
            )
            wait_for_version(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(read_snapshot(spark, str(table_path)), "capture_id") == [
        (1,),
        (3,),
    ]


def test_late_fetch_merges_two_sessions_across_midnight(spark, tmp_path, output):
    session_start = run_timestamp(700)
    after_session_gap = run_timestamp(790) + timedelta(microseconds=1)
    for capture_id, fetched_at in enumerate(
        [session_start, run_timestamp(760), after_session_gap]
    ):
        landing = deliver(
            tmp_path / "landing",
            search_pages=[make_search_page(capture_id, "a", [], fetched_at=fetched_at)],
        )
    assert (
        crawl_sessions_stream(
            spark, landing, output, StreamOptions(files_per_batch=2)
        ).count()
        == 3
    )

    deliver(
        tmp_path / "landing",
        search_pages=[make_search_page(9, "a", None, fetched_at=run_timestamp(730))],
    )
    assert collect_sorted_rows(
        crawl_sessions_stream(spark, landing, output).drop("portal", "area")
    ) == [
        (session_start, run_timestamp(760), 3, 1),
        (after_session_gap, after_session_gap, 1, 0),
    ]
