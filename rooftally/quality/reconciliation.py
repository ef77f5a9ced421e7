"""Row count reconciliation between captured entries and pipeline output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns
from rooftally.jobs.extract import Crawl
from rooftally.portals.outcomes import get_page_outcomes
from rooftally.sources.scratch import checkpoint

_CAPTURE_JOIN_KEY = ["capture_id", "portal"]


def reconcile(crawl: Crawl) -> DataFrame:
    """Count captures and their total, rejected, listed and unused entries per run and portal.

    Listed rows are counted at the end of the run's own code path and unused rows from its page selection,
    so any rows the run drops or duplicates cause a count mismatch.
    """
    parsed = (
        crawl.parsed_pages(portal, ["listing_source"]) for portal in crawl.portals
    )
    pages = checkpoint(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parsed)
    )
    entry_counts = pages.selectExpr(
        *_CAPTURE_JOIN_KEY,
        "run_date",
        "status",
        "n_entries",
        "array_size(filter(entries, entry -> entry.fault IS NOT NULL)) AS n_rejected",
        "array_size(filter(entries, entry -> entry.fault IS NULL)) AS n_valid",
    ).distinct()

    planned = (
        crawl.planned_pages(portal, pages.filter(f"portal = '{portal}'"))
        for portal in crawl.portals
    )
    outcomes = get_page_outcomes(
        reduce(DataFrame.unionByName, planned).filter("selected")
    )
    listed_counts = outcomes.groupBy(_CAPTURE_JOIN_KEY).agg(
        *aliased_columns(n_listed="count_if(fault IS NULL)")
    )
    return (
        entry_counts.join(listed_counts, _CAPTURE_JOIN_KEY, "left")
        .groupBy("run_date", "portal")
        .agg(
            *aliased_columns(
                n_captures="count(*)",
                n_unreadable="count_if(status != 'ok')",
                n_entries="coalesce(sum(n_entries), 0)",
                n_rejected="coalesce(sum(n_rejected), 0)",
                n_listed="coalesce(sum(n_listed), 0)",
                n_unused="coalesce(sum(n_valid) FILTER (WHERE n_listed IS NULL), 0)",
            )
        )
    )


def assert_reconciled(counts: DataFrame) -> DataFrame:
    """Return ``counts`` with a lazy assertion that rejected, listed and unused entries sum to the total."""
    message = "concat('Entries of portal ', portal, ' on ', run_date, ' do not add up')"
    return counts.filter(
        f"isnull(assert_true(n_entries = n_rejected + n_listed + n_unused, {message}))"
    )


def run_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each run's rejected, listed and unused entries, and fail if they don't sum to the total."""
    return assert_reconciled(reconcile(Crawl.read(spark, input_dir)))
