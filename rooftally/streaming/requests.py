"""The crawl frontier (search pages still to fetch), updated incrementally as captures arrive.

A captured page fulfils its own request and may generate more: the first page of portal a requests all its offsets, a
full page of portal b requests the next one, and the first page of a run requests the first pages of all its searches.
A search's pending requests depend only on its own pages, so a load recomputes only the affected searches. It appends
the delta: ``weight`` 1 adds a request, and -1 retracts one that is fulfilled or no longer needed.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.dates import is_date_in
from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.operators.joins import semi_join_with_pushdown
from rooftally.plans.frontier import (
    plan_first_pages,
    find_missing_pages,
    plan_seed_pages,
)
from rooftally.plans.links import LinkRules
from rooftally.portals.pages import get_latest_pages
from rooftally.schema import CAPTURE_TYPES, SEARCH_KEY, SEARCH_PAGE_KEY, ddl
from rooftally.sources.scratch import stage, staging_area
from rooftally.sources.snapshots import SnapshotTable, read_snapshot
from rooftally.sources.tables import read_sheet
from rooftally.streaming.landing import get_pipeline_folder, run_listings_pipeline
from rooftally.streaming.page_choice import get_last_replan_batch, open_page_facts
from rooftally.streaming.runner import StreamOptions

_TABLE = "request_changes"
_REQUEST_TYPES = {name: CAPTURE_TYPES[name] for name in (*SEARCH_PAGE_KEY, "url")} | {
    "reason": "STRING"
}
_PAGING_FACTS = (
    *SEARCH_PAGE_KEY,
    "capture_id",
    "fetched_at",
    "status",
    "n_entries",
    "result_count",
)


class LiveRequests:
    """Incremental consumer of a pipeline's page facts. It may start late or lag, and never reads page bodies."""

    def __init__(self, folder: str, search_areas: DataFrame):
        self._spark = search_areas.sparkSession
        self._folder = folder
        self._sheet = search_areas
        schema = ddl(_REQUEST_TYPES | {"weight": "BIGINT", "batch_id": "BIGINT"})
        self._changes = SnapshotTable(
            self._spark, f"{folder}/{_TABLE}", schema, "run_date", order=["area"]
        )

    def catch_up(self) -> None:
        """Process all pending batches of pages in one step."""
        page_facts = open_page_facts(self._spark, self._folder)
        if page_facts.version <= self._changes.version:
            return
        needs_full_refresh = self._changes.version < max(
            get_last_replan_batch(self._spark, self._folder), 0
        )
        with staging_area(self._spark):
            pages, seed_pages, prior_changes = (
                self._all_searches(page_facts)
                if needs_full_refresh
                else self._touched_searches(page_facts)
            )
            pending_requests = find_missing_pages(
                self._sheet,
                stage(get_latest_pages(pages.select(*_PAGING_FACTS))),
                seed_pages,
            )
            retractions = prior_changes.selectExpr(*_REQUEST_TYPES, "-weight")
            changes = _added_up(
                pending_requests.selectExpr(*_REQUEST_TYPES, "1L AS weight").union(
                    retractions
                )
            )
            self._changes.append(
                page_facts.version,
                with_columns(changes, batch_id=f"{page_facts.version}L"),
            )

    def read(self) -> DataFrame:
        """Return the pending requests, each with its ``url`` and ``reason``."""
        return _added_up(self._changes.read()).drop("weight")

    def _all_searches(
        self, page_facts: SnapshotTable
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the captured pages, seed pages and prior request changes for every search."""
        pages = page_facts.read().filter("page_kind = 'search'")
        return pages, plan_seed_pages(self._sheet, pages), self._changes.read()

    def _touched_searches(
        self, page_facts: SnapshotTable
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Like ``_all_searches``, but only for searches with a new page or in runs that have no requests yet."""
        last_batch_id = self._changes.version
        new_pages = page_facts.read_written_after(last_batch_id).filter(
            f"page_kind = 'search' AND parsed_in > {last_batch_id}"
        )
        run_dates = page_facts.periods_of(new_pages)
        new_run_pages = new_pages.filter(
            is_date_in("run_date", sorted(run_dates - self._changes.periods()))
        )
        seed_pages = plan_seed_pages(self._sheet, new_run_pages)
        searches = stage(
            new_pages.select(*SEARCH_KEY)
            .union(seed_pages.select(*SEARCH_KEY))
            .distinct()
        )
        pages, prior_changes = (
            semi_join_with_pushdown(table.read(run_dates), searches, SEARCH_KEY, "area")
            for table in (page_facts, self._changes)
        )
        return (
            pages,
            searches.join(
                plan_first_pages(self._sheet), ["portal", "search_type", "area"]
            ),
            prior_changes,
        )


def _added_up(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_REQUEST_TYPES)
        .agg(*aliased_columns(weight="sum(weight)"))
        .filter("weight != 0")
    )


def resume_frontier_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Run the streaming pipeline and maintain the list of search pages that the crawler must still fetch.

    Writes the output of ``landing_to_listings_stream`` plus the ``request_changes`` table, so either job can resume
    from the other. After every load, the list matches the result of ``resume_frontier`` on the whole store.
    """
    folder = get_pipeline_folder(spark, output_dir)
    requests = LiveRequests(folder, stage(read_sheet(spark, input_dir)))
    requests.catch_up()
    run_listings_pipeline(
        spark, input_dir, folder, pace, link_rules, after_load=requests.catch_up
    )
    return requests.read()


def request_changes(
    spark: SparkSession, input_dir: str, after_batch: int = -1
) -> DataFrame:
    """List the requests added (weight 1) or retracted (weight -1) by each batch in the streaming pipeline's folder.

    A crawler keeps its queue in sync by reading the changes since its last batch and applying -1 before 1: the request
    for an unreadable page is retracted and added again, with the error as the new ``reason``.
    """
    changes = read_snapshot(spark, f"{input_dir}/{_TABLE}").filter(
        f"batch_id > {after_batch}"
    )
    return changes.selectExpr("batch_id", "int(weight) AS weight", *_REQUEST_TYPES)
