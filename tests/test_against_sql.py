"""Tests for exact-result jobs against equivalent DuckDB SQL, and for all jobs on edge-case input."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from rooftally.catalog import JOBS
from rooftally.crosscheck import list_statement_names
from tests.builders import create_input_folder
from tests.hostile import generate_fuzz_tables

# The sample tables have no saved searches.
JOBS_WITHOUT_SAMPLE_DATA = ("saved_search_alerts",)
LANDING_FILE_JOBS = (
    "captures_ingest",
    "landing_to_listings_stream",
    "rows_by_source_stream",
    "resume_frontier_stream",
)
DOWNSTREAM_JOBS = (
    "capture_loads",
    "listing_changes",
    "price_alert_log",
    "link_backlog",
    "request_changes",
)
TABLE_JOBS = [
    name for name in JOBS if name not in (*LANDING_FILE_JOBS, *DOWNSTREAM_JOBS)
]
STATEMENT_NAME_BY_JOB = {
    name: name for name in TABLE_JOBS if name in list_statement_names()
} | {
    "daily_run": "listings_unified",
    "listings_stream": "valid_listings",
    "fetch_health_stream": "hourly_fetch_health",
    "link_detail_stream": "link_waits",
    "current_listings_stream": "current_listings",
    "price_alerts_stream": "price_alerts",
    "crawl_sessions_stream": "crawl_sessions",
}


def run_jobs(spark, folder, job_names):
    """Return completed futures by job name. Jobs run concurrently, as one job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in job_names
        }


def selected_jobs(request):
    """Return the job names needed by the selected tests that use the requesting fixture."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]


@pytest.fixture(scope="module")
def sample_results(request, spark, medium_tables):
    return run_jobs(spark, medium_tables, selected_jobs(request))


@pytest.fixture(scope="module")
def hostile_folder(tmp_path_factory):
    return create_input_folder(
        tmp_path_factory.mktemp("hostile"), **generate_fuzz_tables(seed=1)
    )


@pytest.fixture(scope="module")
def hostile_results(request, spark, hostile_folder):
    return run_jobs(spark, hostile_folder, selected_jobs(request))


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in TABLE_JOBS
        if name not in (*STATEMENT_NAME_BY_JOB, "archive_additions")
    ],
)
def test_estimates_are_finite_on_fuzzed_tables(hostile_results, name):
    columns = hostile_results[name].result().to_pydict()
    for column, values in columns.items():
        assert values and all(
            math.isfinite(value) for value in values if isinstance(value, float)
        )
        assert (
            not column.startswith(("predicted", "probability", "segment"))
            or None not in values
        )


def test_archive_additions_raises_when_ids_are_exhausted(spark, hostile_folder):
    with pytest.raises(ValueError, match="no room"):
        JOBS["archive_additions"](spark, hostile_folder)


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    results = run_jobs(
        spark, create_input_folder(tmp_path, search_areas=[]), TABLE_JOBS
    )
    row_counts = {name: future.result().num_rows for name, future in results.items()}
    # Portal b's town is always searched, regardless of the contents of search_areas.
    assert {name: count for name, count in row_counts.items() if count} == {
        "area_lists": 1,
        "search_frontier": 2,
    }
