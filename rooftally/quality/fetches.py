"""Fetch failure analysis: portal outages and retry effectiveness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import MICROS_PER_MINUTE, floor_timestamp
from rooftally.functions.sql import aliased_columns
from rooftally.schema import CAPTURE_KEY, SEARCH_PAGE_KEY
from rooftally.sources.tables import read_captures

SLOT_MINUTES = 10


def find_outages(captures: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Find intervals of consecutive time slots in which at least half of a portal's fetches returned no body."""
    slot = floor_timestamp("fetched_at", slot_minutes * MICROS_PER_MINUTE)
    outage_slots = (
        captures.selectExpr(
            *CAPTURE_KEY, "portal", f"{slot} AS slot", "body IS NULL AS failed"
        )
        .distinct()
        .groupBy("portal", "slot")
        .agg(*aliased_columns(n_captures="count(*)", n_failed="count_if(failed)"))
        .filter("2 * n_failed >= n_captures")
    )
    return (
        outage_slots.groupBy(
            "portal",
            F.session_window("slot", f"{slot_minutes} minutes").alias("outage"),
        )
        .agg(*aliased_columns(n_captures="sum(n_captures)", n_failed="sum(n_failed)"))
        .selectExpr(
            "portal",
            "outage.start AS outage_start",
            "outage.end AS outage_end",
            "n_captures",
            "n_failed",
        )
    )


def fetch_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each portal's outages: consecutive ten-minute slots in which at least half of the fetches failed."""
    return find_outages(read_captures(spark, input_dir))


def fetch_retries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure retry effectiveness by fetch error.

    Pages with a failed fetch are grouped by the error of their first failure. ``n_retried`` counts those
    fetched again afterwards, and ``n_recovered`` those whose latest capture has a body.
    """
    fetches = read_captures(spark, input_dir).selectExpr(
        *SEARCH_PAGE_KEY,
        "IF(page_kind = 'detail', url, NULL) AS detail_url",
        "page_kind",
        "struct(fetched_at, capture_id, fetch_error, body IS NULL AS failed) AS attempt",
    )
    return (
        fetches.groupBy(*SEARCH_PAGE_KEY, "detail_url", "page_kind")
        .agg(
            *aliased_columns(
                first_failure="min(attempt) FILTER (WHERE attempt.failed)",
                latest="max(attempt)",
            )
        )
        .filter("first_failure IS NOT NULL")
        .groupBy(
            "portal",
            "page_kind",
            *aliased_columns(fetch_error="first_failure.fetch_error"),
        )
        .agg(
            *aliased_columns(
                n_pages="count(*)", n_retried="count_if(latest > first_failure)"
            ),
            *aliased_columns(n_recovered="count_if(NOT latest.failed)"),
        )
    )
