"""Backfill the listings whose links were dropped by portal c's link rules."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.jobs.extract import Crawl, resolve_links
from rooftally.plans.links import NO_LINK_RULES, LinkRules, find_lost_links
from rooftally.schema import LISTING_COLUMNS
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.sinks import write_side_table, write_table


def portal_c_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    link_rules: LinkRules = NO_LINK_RULES,
) -> DataFrame:
    """Recover listings for portal c's dropped links from stored detail pages, and list the pages still to fetch.

    ``link_rules`` are the rules that still apply. Each link's ``outcome`` is 'recovered' or its error class.
    Writes all ``outcomes``, the recovered ``listings``, and ``requests`` for missing or unreadable pages.
    """
    output_folder = f"{resolve_output_folder(spark, output_dir)}/portal_c_backfill"
    crawl = Crawl.read(spark, input_dir, ["c"])
    pages = resolve_links(
        find_lost_links(crawl.sheet, crawl.captures, link_rules),
        crawl.parsed_pages("c", LISTING_COLUMNS),
    )
    classified_links = pages.selectExpr(
        "run_date",
        "url",
        "cause",
        "capture_id",
        "coalesce(page_fault.error_class, entries[0].fault.error_class, 'recovered') AS outcome",
        "page_fault IS NOT NULL AS to_fetch",
        "IF(outcome = 'recovered', entries[0].listing, NULL) AS listing",
    )
    outcomes = write_table(
        classified_links.selectExpr("* EXCEPT (listing)", "listing.*"),
        output_folder,
        "outcomes",
    )
    recovered = outcomes.filter("outcome = 'recovered'")
    write_table(
        recovered.selectExpr(
            *LISTING_COLUMNS, "run_date", "capture_id", "0 AS entry_no"
        ),
        output_folder,
        "listings",
    )
    write_side_table(
        outcomes.filter("to_fetch").select("run_date", "url"), output_folder, "requests"
    )
    return outcomes
