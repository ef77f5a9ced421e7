"""Schema and content drift detection for portal payloads."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import json_values
from rooftally.functions.sql import (
    case_when,
    comma_separated,
    aliased_columns,
    named_struct,
    with_columns,
)
from rooftally.functions.text import is_blank
from rooftally.operators.joins import null_safe_join
from rooftally.operators.sequence import with_previous
from rooftally.portals import portal_c
from rooftally.portals.entries import field
from rooftally.portals.outcomes import FORMATS
from rooftally.portals.pages import C_DETAIL, read_entries, read_pages
from rooftally.schema import LISTING_TYPES
from rooftally.sources.scratch import checkpoint
from rooftally.sources.tables import read_archive, read_captures


def count_entry_shapes(captures: DataFrame) -> DataFrame:
    """Count entries by portal, run and ``shape``, a map from each JSON key to whether its value is null."""
    entry_map = json_values.get_path("entry", sql_type="MAP<STRING, VARIANT>")
    shape = f"to_json(transform_values({entry_map}, (key, value) -> is_variant_null(value)))"
    pages = read_pages(
        captures, {entry_format.layout: shape for entry_format in FORMATS.values()}
    )
    return (
        pages.select("capture_id", "portal", "run_date", "entries")
        .distinct()
        .selectExpr("portal", "run_date", "explode(array_compact(entries)) AS shape")
        .groupBy("portal", "run_date", "shape")
        .count()
        .selectExpr(
            "portal",
            "run_date",
            "from_json(shape, 'MAP<STRING, BOOLEAN>') AS shape",
            "count AS n",
        )
    )


def payload_key_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track the top-level keys of each portal's entries across runs, flagging added and removed keys."""
    shapes = checkpoint(count_entry_shapes(read_captures(spark, input_dir)))
    # Both collect_list results below are bounded to one element per run date.
    runs = (
        shapes.groupBy("portal", "run_date")
        .agg(*aliased_columns(n_entries="sum(n)"))
        .groupBy("portal")
        .agg(*aliased_columns(runs="collect_list(struct(run_date, n_entries))"))
    )
    key_counts = (
        shapes.selectExpr(
            "portal", "run_date", "n", "explode(shape) AS (json_key, is_null)"
        )
        .groupBy("portal", "json_key", "run_date")
        .agg(*aliased_columns(n_present="sum(n)", n_null="sum(IF(is_null, n, 0))"))
        .groupBy("portal", "json_key")
        .agg(
            *aliased_columns(
                seen="map_from_entries(collect_list(struct(run_date, struct(n_present, n_null))))"
            )
        )
    )
    daily_counts = with_columns(
        null_safe_join(key_counts, runs, ["portal"]).selectExpr(
            "portal", "json_key", "seen", "inline(runs)"
        ),
        n_present="coalesce(seen[run_date].n_present, 0)",
        n_null="coalesce(seen[run_date].n_null, 0)",
    )
    prev_count = "lag(n_present) OVER (PARTITION BY portal, json_key ORDER BY run_date)"
    drift = case_when(
        [
            (f"{prev_count} = 0 AND n_present > 0", "'appeared'"),
            (f"{prev_count} > 0 AND n_present = 0", "'vanished'"),
        ]
    )
    return daily_counts.selectExpr(
        "portal",
        "run_date",
        "json_key",
        "n_entries",
        "n_present",
        "n_null",
        f"{drift} AS drift",
    )


def field_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the completeness of each listing column by portal and run, in a single pass over the archive."""
    profiles = []
    for name, sql_type in LISTING_TYPES.items():
        is_missing = (
            f"isnull({name}) OR isnan({name})"
            if sql_type == "DOUBLE"
            else f"isnull({name})"
        )
        n_blank = f"count_if({is_blank(name)})" if sql_type == "STRING" else "0L"
        profiles.append(
            named_struct(
                column_name=f"'{name.lower()}'",
                n_null=f"count_if({is_missing})",
                n_blank=n_blank,
            )
        )
    return (
        read_archive(spark, input_dir)
        .groupBy("run_date", "listing_source")
        .agg(
            *aliased_columns(
                n_rows="count(*)", profiles=f"array({comma_separated(profiles)})"
            )
        )
        .selectExpr("run_date", "listing_source", "n_rows", "inline(profiles)")
        .selectExpr(
            "run_date",
            "listing_source",
            "column_name",
            "n_rows",
            "n_null",
            "n_blank",
            "(n_rows - n_null - n_blank) / n_rows AS filled_share",
        )
    )


def detail_page_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect price, description or title changes between consecutive valid fetches of each detail page."""
    detail_format = portal_c.FORMAT
    tracked_fields = {
        "price": field("price").unpacked,
        "description": f"unhex(sha2({detail_format.columns['description']}, 256))",
        "title": detail_format.columns["short_desc"],
    }
    reader = detail_format.read(
        f"IF(isnull({detail_format.fault()}), {named_struct(**tracked_fields)}, NULL)"
    )
    fetches = (
        read_entries(read_captures(spark, input_dir, "detail"), {C_DETAIL: reader})
        .filter("entry IS NOT NULL")
        .selectExpr("capture_id", "url", "fetched_at", "entry.*")
        .distinct()
    )
    fetch_pairs = with_previous(
        fetches,
        ["url"],
        ["fetched_at", "capture_id"],
        f"struct(capture_id, {comma_separated(tracked_fields)})",
    )
    change_flags = {
        f"{name}_changed": f"{name} IS DISTINCT FROM previous.{name}"
        for name in tracked_fields
    }
    return (
        fetch_pairs.filter("previous IS NOT NULL")
        .select(
            "capture_id",
            *aliased_columns(previous_capture_id="previous.capture_id"),
            "url",
            *aliased_columns(**change_flags),
        )
        .filter(" OR ".join(change_flags))
    )
