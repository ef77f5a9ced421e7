"""End-to-end streaming pipeline: ingest landing files into the capture store and update the listings from it.

``listings`` and ``quarantine`` are merge-on-read tables (see ``deltas``): a load writes only the changes to the
searches and links it affects, regardless of the size of its run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, named_struct, with_columns
from rooftally.jobs.extract import parse_captures
from rooftally.jobs.ingest import load_landing
from rooftally.operators.partitions import small_scan_splits
from rooftally.plans.links import LinkRules, get_link_errors
from rooftally.portals.outcomes import listings_of, get_page_outcomes, quarantine_of
from rooftally.schema import CAPTURE_KEY, LISTING_TYPES, QUARANTINE_TYPES, LINEAGE_TYPES
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.sinks import unsorted_writes, write_table
from rooftally.sources.tables import CAPTURE_STORE, read_sheet
from rooftally.streaming.deltas import DeltaTable
from rooftally.streaming.page_choice import PageSelection
from rooftally.streaming.runner import CaptureFeed, StreamOptions

LANDING = "landing"

_PARSED_PAGES_TABLE = "parsed_pages"

LISTINGS = DeltaTable(
    "listings", LISTING_TYPES | LINEAGE_TYPES, ("capture_id", "listing_source")
)
QUARANTINE = DeltaTable(
    "quarantine", QUARANTINE_TYPES, (*CAPTURE_KEY, "run_date", "url")
)


def landing_to_listings_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Ingest files arriving in ``landing``, next to the sheet, and keep ``listings`` consistent with a full batch run.

    Each capture is parsed once. A late capture may insert, replace or delete the listings of its search or link.
    Rejected captures go to ``capture_quarantine``, and invalid pages and entries to ``quarantine``.
    """
    return run_listings_pipeline(
        spark, input_dir, get_pipeline_folder(spark, output_dir), pace, link_rules
    )


def listing_changes(
    spark: SparkSession, input_dir: str, after_batch: int = -1
) -> DataFrame:
    """Read the listings change feed from the pipeline's folder: inserts have weight 1 and deletes have weight -1.

    A search index or other downstream replica stays in sync by requesting the changes after its last batch.
    """
    return LISTINGS.changes(spark, input_dir, after_batch)


def get_pipeline_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the output subfolder that holds the pipeline's capture store and tables."""
    return f"{resolve_output_folder(spark, output_dir)}/landing_to_listings_stream"


def run_listings_pipeline(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    pace: StreamOptions,
    link_rules: LinkRules,
    after_load: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Run the pipeline in ``folder``. Calls ``after_load`` once a load is applied to the listings, and on restart."""
    selection = PageSelection(folder, stage(read_sheet(spark, input_dir)), link_rules)
    listings = LISTINGS.open(spark, folder)
    quarantine = QUARANTINE.open(spark, folder)

    def apply_load(captures: DataFrame, batch_id: int) -> None:
        with small_scan_splits(captures.sparkSession), unsorted_writes(captures):
            parsed = with_columns(parse_captures(captures), parsed_in=f"{batch_id}L")
            parsed = write_table(
                parsed, folder, f"{_PARSED_PAGES_TABLE}/batch={batch_id}", "run_date"
            )
        changes = selection.update(parsed, batch_id)
        added = changes.filter("weight > 0")
        retracted = changes.filter("weight < 0")
        selected_pages = added.filter(
            "selected AND page_fault IS NULL AND links IS NULL"
        )
        candidates = _read_candidate_pages(selected_pages, folder, parsed)
        entries, entry_errors = (
            get_page_outcomes(
                pages.join(selected_pages, [*CAPTURE_KEY, "parsed_in"], "left_semi")
            )
            for pages in (candidates, _get_pages_with_entry_errors(candidates))
        )
        other_errors = get_link_errors(added.withColumnRenamed("links", "entries"))
        QUARANTINE.append(
            quarantine,
            batch_id,
            quarantine_of(entry_errors).union(quarantine_of(other_errors)),
            retracted,
        )
        to_delete = retracted.filter(
            "selected AND page_fault IS NULL AND links IS NULL"
        )
        LISTINGS.append(
            listings,
            batch_id,
            listings_of(entries),
            with_columns(to_delete, listing_source="portal"),
        )

    def process_new_loads() -> None:
        if Folder(spark, folder).has(CAPTURE_STORE):
            CaptureFeed(spark, folder).follow(folder, apply_load)
            after_load()

    load_landing(
        spark, f"{input_dir}/{LANDING}", folder, pace, after_load=process_new_loads
    )
    return LISTINGS.standing(listings.read()).select(*LISTINGS.types)


def _read_candidate_pages(
    selected_pages: DataFrame, folder: str, parsed: DataFrame
) -> DataFrame:
    """Read a superset of ``selected_pages`` as parsed in this or earlier batches, pruned by partition and id range."""
    id_range = aliased_columns(low="min(capture_id)", high="max(capture_id)")
    partitions = (
        selected_pages.groupBy("parsed_in", "run_date").agg(*id_range).collect()
    )
    if not partitions:
        return parsed.limit(0)
    folders = (
        f"{folder}/{_PARSED_PAGES_TABLE}/batch={row.parsed_in}/run_date={row.run_date}"
        for row in partitions
    )
    stored = (
        parsed.sparkSession.read.schema(parsed.schema)
        .option("basePath", f"{folder}/{_PARSED_PAGES_TABLE}")
        .parquet(*folders)
    )
    # Captures are stored roughly in id order, so the range filter lets the scan skip most of a large batch.
    in_range = stored.capture_id.between(
        min(row.low for row in partitions), max(row.high for row in partitions)
    )
    return stored.filter(in_range)


def _get_pages_with_entry_errors(pages: DataFrame) -> DataFrame:
    """Return the parsed pages that have a rejected entry, with listings nulled out so that the scan prunes them."""
    error_pages = pages.filter("exists(entries.fault, fault -> fault IS NOT NULL)")
    return with_columns(
        error_pages,
        entries=f"transform(entries.fault, fault -> {named_struct(fault='fault', listing='NULL')})",
    )
