"""Streaming jobs that monitor a running crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_timestamp,
    to_utc_date,
)
from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.portals.pages import check_pages
from rooftally.schema import CAPTURE_KEY
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.snapshots import SnapshotTable
from rooftally.streaming.runner import CaptureFeed, StreamOptions

SESSION_GAP = 30 * MICROS_PER_MINUTE

_HEALTH_SCHEMA = (
    "portal STRING, page_kind STRING, hour_start TIMESTAMP, "
    "n_captures BIGINT, n_failed BIGINT, n_unreadable BIGINT, bad_share DOUBLE"
)
_SESSION_SCHEMA = "portal STRING, area STRING, session_start TIMESTAMP, session_end TIMESTAMP, n_captures BIGINT, n_failed BIGINT"


def add_up_hours(figures: DataFrame) -> DataFrame:
    """Sum partial counts of captures per portal, page kind and hour."""
    sum_exprs = {
        name: f"sum({name})" for name in ("n_captures", "n_failed", "n_unreadable")
    }
    hourly_counts = figures.groupBy("portal", "page_kind", "hour_start").agg(
        *aliased_columns(**sum_exprs)
    )
    return with_columns(
        hourly_counts, bad_share="(n_failed + n_unreadable) / n_captures"
    )


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Merge an area's sessions that are at most ``SESSION_GAP`` apart."""
    aggs = aliased_columns(
        session_start="min(session_start)",
        session_end="max(session_end)",
        n_captures="sum(n_captures)",
        n_failed="sum(n_failed)",
    )
    # Sessions starting in the same gap-sized bucket always merge, so pre-aggregate to shrink the sort for busy areas.
    buckets = sessions.groupBy(
        "portal",
        "area",
        *aliased_columns(slot=floor_timestamp("session_start", SESSION_GAP)),
    ).agg(*aggs)
    window_micros = (
        f"unix_micros(session_end) - unix_micros(session_start) + {SESSION_GAP}"
    )
    window_duration = F.expr(
        f"make_interval(0, 0, 0, 0, 0, 0, ({window_micros}) * 0.000001)"
    )
    session_window = F.session_window("session_start", window_duration).alias("visit")
    return buckets.groupBy("portal", "area", session_window).agg(*aggs).drop("visit")


def fetch_health_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the hourly rate of failed and unreadable fetches per portal in ``hours``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/fetch_health_stream"
    metrics = SnapshotTable(
        spark,
        f"{folder}/hours",
        _HEALTH_SCHEMA,
        f"trunc({to_utc_date('hour_start')}, 'month')",
    )

    def get_page_statuses(captures: DataFrame) -> DataFrame:
        return check_pages(captures).select(
            *CAPTURE_KEY, "run_date", "portal", "fetched_at", "status"
        )

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        partial_counts = with_columns(
            pages,
            hour_start=floor_timestamp("fetched_at", MICROS_PER_HOUR),
            n_captures="1",
            n_failed="int(status = 'FetchError')",
            n_unreadable="int(status IN ('NoPayload', 'BadJson'))",
        )
        metrics.merge(
            batch_id, partial_counts, metrics.periods_of(partial_counts), add_up_hours
        )

    CaptureFeed(spark, input_dir, pace).follow_distinct(
        folder, get_page_statuses, write_batch
    )
    return metrics.read()


def crawl_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain crawl sessions per area in ``sessions``. A session ends after more than 30 minutes of inactivity."""
    folder = f"{resolve_output_folder(spark, output_dir)}/crawl_sessions_stream"
    sessions = SnapshotTable(
        spark, f"{folder}/sessions", _SESSION_SCHEMA, to_utc_date("session_end")
    )

    def to_partial_sessions(captures: DataFrame) -> DataFrame:
        bounds = aliased_columns(session_start="fetched_at", session_end="fetched_at")
        counts = aliased_columns(n_captures="1", n_failed="int(body IS NULL)")
        return captures.select(
            *CAPTURE_KEY, "run_date", "portal", "area", *bounds, *counts
        )

    def write_batch(fetches: DataFrame, batch_id: int) -> None:
        days = sessions.periods()
        if days:
            # Sessions that ended more than SESSION_GAP before the batch's earliest fetch cannot change.
            cutoff_expr = to_utc_date(
                f"timestamp_micros(unix_micros(min(session_start)) - {SESSION_GAP})"
            )
            cutoff_date = fetches.selectExpr(cutoff_expr).first()[0]
            days = {day for day in days if cutoff_date and day >= str(cutoff_date)}
        sessions.merge(batch_id, fetches, days, join_sessions)

    CaptureFeed(spark, input_dir, pace, "search").follow_distinct(
        folder, to_partial_sessions, write_batch
    )
    return sessions.read()
