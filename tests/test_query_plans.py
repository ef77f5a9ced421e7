"""Test physical plan properties that affect performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from rooftally.jobs.extract import Crawl, parse_captures
from rooftally.jobs.run import listings_dedup, recent_listings_24h, rows_by_source
from rooftally.market.prices import district_price_stats, price_outliers
from rooftally.market.saved_searches import match_saved_searches
from rooftally.operators.joins import null_safe_join
from rooftally.operators.proximity import as_points, pairs_within
from rooftally.plans.paging import portal_a_page_plan
from rooftally.portals.outcomes import listings_of, quarantine_of, stage_outcomes
from rooftally.sources.scratch import stage
from rooftally.sources.tables import SCHEMAS
from rooftally.streaming.deltas import DeltaTable
from tests.builders import make_archive_row, deliver, make_dataframe, offset_coordinates


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, one operator per line."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .splitlines()
    )


def find_operators(plan, name):
    return [line for line in plan if re.match(rf"[ :+\-]*(\*\(\d+\) )?{name}\b", line)]


@pytest.fixture(autouse=True)
def full_plan_text(set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def many_files(spark, small_tables, tmp_path):
    """Return an input folder with each small page table replicated into one file per core."""
    deliver(
        tmp_path, search_areas=pq.read_table(f"{small_tables}/search_areas.parquet")
    )
    pages = {
        name: pq.read_table(f"{small_tables}/{name}.parquet")
        for name in ("search_pages", "detail_pages")
    }
    for _ in range(spark.sparkContext.defaultParallelism):
        deliver(tmp_path, **pages)
    return str(tmp_path)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
@pytest.mark.parametrize(("portals", "n_layouts"), [("a", 1), ("b", 1), ("c", 2)])
def test_pages_are_parsed_once_before_any_shuffle(
    spark, many_files, set_conf, broadcast_limit, portals, n_layouts
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    plan = executed_plan(Crawl.read(spark, many_files, list(portals)).outcomes())
    page_scans = [
        line_no
        for line_no, line in enumerate(plan)
        if "FileScan" in line and "body" in line
    ]
    assert len(page_scans) == n_layouts
    assert sum(line.count(r"(\{.+") for line in plan) == n_layouts
    for line_no, line in enumerate(plan):
        if "body#" in line:
            next_scan = min(scan for scan in page_scans if scan >= line_no)
            assert not find_operators(plan[line_no:next_scan], "Exchange")
    assert not any(
        re.search("Python|CartesianProduct|NestedLoop|SinglePartition", line)
        for line in plan
    )


def test_full_run_scans_each_page_table_once(spark, many_files):
    crawl = Crawl.read(spark, many_files)
    parse_plan = executed_plan(parse_captures(crawl.captures))
    assert len(find_operators(parse_plan, "FileScan")) == 2 and not find_operators(
        parse_plan, "Exchange"
    )
    outcomes_plan = executed_plan(crawl.outcomes())
    assert not any(re.search("body#|_pages.parquet", line) for line in outcomes_plan)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition",
        "".join(parse_plan + outcomes_plan),
    )


@pytest.mark.parametrize("job", [listings_dedup, rows_by_source, recent_listings_24h])
def test_all_portal_jobs_do_not_rescan_page_tables(spark, many_files, job):
    assert not any(
        re.search("body#|_pages.parquet", line)
        for line in executed_plan(job(spark, many_files))
    )


def test_listings_and_quarantine_prune_staged_partitions(spark, small_tables):
    outcomes = stage_outcomes(Crawl.read(spark, small_tables, ["b"]).outcomes())
    for select_rows, accepted in ((listings_of, "true"), (quarantine_of, "false")):
        (scan,) = find_operators(executed_plan(select_rows(outcomes)), "FileScan")
        assert re.search(rf"PartitionFilters: .*accepted#\d+ = {accepted}", scan)


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    scans = find_operators(
        executed_plan(portal_a_page_plan(spark, small_tables)), "FileScan"
    )
    assert all("EqualTo(portal,a)" in scan for scan in scans)
    assert all("EqualTo(page_no,0)" in scan for scan in scans if "body" in scan)


@pytest.mark.parametrize("report", [district_price_stats, price_outliers])
def test_median_report_scans_archive_once_and_prunes_text_columns(
    spark, small_tables, report
):
    (scan,) = find_operators(executed_plan(report(spark, small_tables)), "FileScan")
    assert "description" not in scan and "agent" not in scan


def test_null_safe_join_to_aggregate_splits_skewed_partition(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        }
    )
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, -1) AS key"
    )
    plan = executed_plan(
        null_safe_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
            "sum(id * count)"
        )
    )
    assert any("skew=true" in line for line in plan)


@pytest.mark.parametrize("per_block", [None, 2, 1000])
def test_grid_cell_join_avoids_broadcast_even_for_small_inputs(spark, per_block):
    points = stage(
        as_points(
            spark.range(20).selectExpr(
                "id", "51.5D AS latitude", "id / 1e4 AS longitude"
            )
        )
    )
    plan = executed_plan(pairs_within(points, points, 50, per_block=per_block))
    assert len(find_operators(plan, "SortMergeJoin")) == 1
    assert not any(
        "Inner" in line for line in find_operators(plan, "BroadcastHashJoin")
    )


def test_saved_search_join_avoids_broadcast(spark):
    # The listing and the search are synthetic.
    listings = make_dataframe(
        spark,
        [make_archive_row(1, **offset_coordinates(0, 0))],
        SCHEMAS["listing_archive"],
    )
    search = {
        "search_id": 1,
        "deal": "sale",
        "radius_m": 500,
        **offset_coordinates(0, 0),
    }
    matches = match_saved_searches(
        listings, make_dataframe(spark, [search], SCHEMAS["saved_searches"])
    )
    assert matches.count() == 1 and not find_operators(
        executed_plan(matches), "BroadcastExchange"
    )


@pytest.fixture
def one_page_withdrawn(spark, output):
    """Return a table where batch 0 inserts 500 pages and batch 1 retracts the first page."""
    table = DeltaTable(
        "pages", {"run_date": "DATE", "capture_id": "BIGINT"}, ["capture_id"]
    )
    pages = spark.range(500).selectExpr(
        "DATE '2024-03-04' AS run_date", "id AS capture_id"
    )
    storage = table.open(spark, output)
    table.append(storage, 0, pages, pages.limit(0))
    table.append(storage, 1, pages.limit(0), pages.filter("capture_id = 0"))
    return table


def test_active_rows_are_read_without_shuffle(spark, output, one_page_withdrawn):
    active_pages = one_page_withdrawn.read(spark, output)
    assert active_pages.count() == 499 and not find_operators(
        executed_plan(active_pages), "Exchange"
    )


def test_change_feed_reads_retracted_rows_without_shuffle(
    spark, output, one_page_withdrawn
):
    change_feed = one_page_withdrawn.changes(spark, output)
    assert change_feed.count() == 501 and change_feed.filter("weight < 0").select(
        "batch_id", "capture_id"
    ).collect() == [(1, 0)]
    assert not find_operators(executed_plan(change_feed), "Exchange")
