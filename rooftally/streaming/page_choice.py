"""Incremental page selection for captures that may arrive out of order.

A search page's selection depends only on the other pages of its search, and a detail page's only on its other
captures and on the pages that link to it. A batch therefore recomputes the selection for just the affected searches
and links, using narrow page metadata and never the entries. It records the diff against the previous
selection: ``weight`` 1 adds a page and -1 retracts it. The weights of a page sum to 1 or 0.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.jobs.extract import select_planned_search_pages, resolve_links
from rooftally.operators.joins import semi_join_with_pushdown
from rooftally.plans.areas import get_planned_areas
from rooftally.plans.links import LinkRules, select_link_pages
from rooftally.schema import CAPTURE_TYPES, DETAIL_PAGE_KEY, SEARCH_KEY, ddl
from rooftally.sources.files import Folder
from rooftally.sources.scratch import stage
from rooftally.sources.snapshots import SnapshotTable

# ``parsed_in`` is the batch that stores the page's entries. ``links`` is set for portal c search pages.
_PAGE_TYPES = {
    name: sql_type
    for name, sql_type in CAPTURE_TYPES.items()
    if name not in ("body", "fetch_error")
} | {
    "page_fault": "STRUCT<error_class: STRING, detail: STRING>",
    "links": "ARRAY<STRING>",
    "parsed_in": "BIGINT",
}
_FACT_TYPES = _PAGE_TYPES | {
    "status": "STRING",
    "n_entries": "INT",
    "result_count": "BIGINT",
    "failed": "BOOLEAN",
}
# A page contributes its error, or its entries if it is ``selected``. An unmatched link has a null capture_id.
_SELECTION_TYPES = _PAGE_TYPES | {"selected": "BOOLEAN"}
_LINK_OCCURRENCE_SCHEMA = "run_date DATE, url STRING, weight BIGINT"

_PLANS = "plans"
# Search pages are looked up by area. Detail pages have a null area, so they are clustered together and sorted by URL.
_SORT_COLUMNS = ("area", "url")


def open_page_facts(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open a pipeline's page metadata table, with one row per capture. Its versions are the pipeline's batch ids."""
    return SnapshotTable(
        spark, f"{folder}/page_facts", ddl(_FACT_TYPES), "run_date", order=_SORT_COLUMNS
    )


def get_last_replan_batch(spark: SparkSession, folder: str) -> int:
    """Return the last batch that detected a change to the sheet or link rules, or -1 before the first batch."""
    return max(
        (
            int(name.removesuffix(".json"))
            for name in Folder(spark, folder).names(_PLANS)
        ),
        default=-1,
    )


class PageSelection:
    """Maintains ``page_facts`` (one row per capture) and ``page_choices`` (one row per selection change).

    ``link_showings`` indexes the selection by link: its weights sum to a URL's occurrence count on selected pages.
    """

    def __init__(self, folder: str, sheet: DataFrame, link_rules: LinkRules):
        spark = sheet.sparkSession
        schema = ddl(_SELECTION_TYPES | {"weight": "BIGINT", "batch_id": "BIGINT"})
        self._sheet = sheet
        self._link_rules = link_rules
        self._root = Folder(spark, folder)
        self._facts = open_page_facts(spark, folder)
        self._choices = SnapshotTable(
            spark, f"{folder}/page_choices", schema, "run_date", order=_SORT_COLUMNS
        )
        self._showings = SnapshotTable(
            spark,
            f"{folder}/link_showings",
            _LINK_OCCURRENCE_SCHEMA,
            "run_date",
            order=["url"],
        )
        if self._showings.version < 0 <= self._choices.version:
            self._showings.append(
                self._choices.version, _showings(self._choices.read())
            )
        (areas_hash,) = (
            get_planned_areas(sheet)
            .selectExpr("bit_xor(xxhash64(portal, area))")
            .first()
        )
        self._plan = {"areas": areas_hash, "link_rules": vars(link_rules)}

    def update(self, pages: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch's parsed pages and return the selection changes. A replay returns the same changes.

        The first batch after a change to the sheet or link rules recomputes the selection for all searches.
        """
        self._facts.append(batch_id, pages.select(*_FACT_TYPES))
        if self._choices.version < batch_id:
            plan_changed = self._last_plan() != self._plan
            runs = None if plan_changed else self._facts.periods_of(pages)
            facts = self._facts.read(runs)
            changelog = self._choices.read(runs)
            search_diff = stage(
                self._search_changes(facts if plan_changed else pages, facts, changelog)
            )
            changes = search_diff.union(
                _compute_link_changes(
                    pages, search_diff, facts, changelog, self._showings.read(runs)
                )
            )
            self._choices.append(
                batch_id, with_columns(changes, batch_id=f"{batch_id}L")
            )
            if plan_changed:
                self._root.commit_json(f"{_PLANS}/{batch_id:012}.json", self._plan)
        committed = self._choices.read_last_written().filter(f"batch_id = {batch_id}")
        # Derive the index from committed rows so it stays consistent with the selection after a failure at any point.
        self._showings.append(batch_id, _showings(committed), _sum_weights_by_link)
        return committed

    def _last_plan(self) -> dict | None:
        names = self._root.names(_PLANS)
        return self._root.read_json(f"{_PLANS}/{names[-1]}") if names else None

    def _search_changes(
        self, pages: DataFrame, facts: DataFrame, changelog: DataFrame
    ) -> DataFrame:
        """Compute selection changes for the searches that ``pages`` belong to. Detail pages belong to no search."""
        search_keys = pages.select(*SEARCH_KEY).distinct()
        facts, before = (
            semi_join_with_pushdown(df, search_keys, SEARCH_KEY, "area")
            for df in (facts, changelog)
        )
        after = [
            select_planned_search_pages(
                portal, facts.filter(f"portal = '{portal}'"), self._sheet
            )
            for portal in "ab"
        ]
        after.append(
            select_link_pages(
                self._sheet, facts.filter("portal = 'c'"), self._link_rules
            )
        )
        return _diff_selection(before, reduce(DataFrame.unionByName, after))


def _compute_link_changes(
    new_pages: DataFrame,
    search_diff: DataFrame,
    facts: DataFrame,
    changelog: DataFrame,
    link_counts: DataFrame,
) -> DataFrame:
    """Compute selection changes for links that have a new capture or a changed occurrence count."""
    join_keys = list(DETAIL_PAGE_KEY)
    is_detail = "page_kind = 'detail'"
    affected = stage(
        _showings(search_diff).union(
            new_pages.filter(is_detail).selectExpr(*join_keys, "0L")
        )
    )

    def filter_affected_details(pages: DataFrame) -> DataFrame:
        return semi_join_with_pushdown(
            pages.filter(is_detail), affected, join_keys, "url"
        )

    # A link stays active as long as it appears on any selected page.
    active = _sum_weights_by_link(
        semi_join_with_pushdown(link_counts, affected, join_keys, "url").unionByName(
            affected
        )
    )
    after = resolve_links(active.select(join_keys), filter_affected_details(facts))
    return _diff_selection(filter_affected_details(changelog), after)


def _showings(changes: DataFrame) -> DataFrame:
    """Return the net change in each link's occurrence count for the given selection changes."""
    links = changes.filter("selected").selectExpr(
        "run_date", "explode(links) AS url", "weight"
    )
    return _sum_weights_by_link(links.filter("url IS NOT NULL"))


def _sum_weights_by_link(showings: DataFrame) -> DataFrame:
    return (
        showings.groupBy(*DETAIL_PAGE_KEY)
        .agg(*aliased_columns(weight="sum(weight)"))
        .filter("weight != 0")
    )


def _diff_selection(changelog: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the weighted diff from the net state of ``changelog`` to the selection among the planned ``pages``."""
    selection = with_columns(pages, selected="selected IS TRUE").filter(
        "selected OR page_fault IS NOT NULL"
    )
    negated = changelog.selectExpr(*_SELECTION_TYPES, "-weight")
    combined = selection.selectExpr(*_SELECTION_TYPES, "1L AS weight").union(negated)
    return (
        combined.groupBy(*_SELECTION_TYPES)
        .agg(*aliased_columns(weight="sum(weight)"))
        .filter("weight != 0")
    )
