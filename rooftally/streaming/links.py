"""Match portal c's links to their detail pages as both arrive, in any order.

A link's state consists only of minima: the time and batch in which it was first discovered and first fetched. A batch
therefore appends one row per incoming link and reads no stored state, regardless of the size of the run. A link's rows
are aggregated on read, and during compaction once a run is fragmented across many batches.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.portals import portal_c
from rooftally.portals.pages import C_SEARCH, read_entries
from rooftally.schema import DETAIL_PAGE_KEY, ddl
from rooftally.sources.scratch import resolve_output_folder
from rooftally.sources.snapshots import SnapshotTable, read_snapshot
from rooftally.streaming.runner import CaptureFeed, StreamOptions

_FIRST_SEEN_TYPES = {
    "linked_at": "TIMESTAMP",
    "detail_at": "TIMESTAMP",
    "linked_in": "BIGINT",
    "detail_in": "BIGINT",
}


def link_events(captures: DataFrame) -> DataFrame:
    """Return a row with ``linked_at`` per link on a search page, and a row with ``detail_at`` per detail page."""
    entries = read_entries(captures, {C_SEARCH: portal_c.LINK}).filter(
        "entry IS NOT NULL"
    )
    details = captures.filter("page_kind = 'detail' AND body IS NOT NULL")
    discovered = entries.selectExpr(
        "run_date", "entry AS url", "fetched_at AS linked_at"
    )
    fetched = details.selectExpr("run_date", "url", "fetched_at AS detail_at")
    return discovered.unionByName(fetched, allowMissingColumns=True)


def combine_links(rows: DataFrame) -> DataFrame:
    """Aggregate ``links`` to one row per run and URL. ``linked_at`` is null until a page's link has arrived."""
    return rows.groupBy(*DETAIL_PAGE_KEY).agg(
        *aliased_columns(**{name: f"min({name})" for name in _FIRST_SEEN_TYPES})
    )


def link_detail_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Match portal c's links to their detail pages in ``links``, reporting wait times and outstanding links."""
    folder = f"{resolve_output_folder(spark, output_dir)}/link_detail_stream"
    links = SnapshotTable(
        spark,
        f"{folder}/links",
        f"run_date DATE, url STRING, {ddl(_FIRST_SEEN_TYPES)}",
        "run_date",
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        batch_id_exprs = {
            f"{side}_in": f"nvl2({side}_at, {batch_id}L, NULL)"
            for side in ("linked", "detail")
        }
        links.append(
            batch_id,
            combine_links(with_columns(events, **batch_id_exprs)),
            combine_links,
        )

    CaptureFeed(spark, input_dir, pace).follow(folder, write_batch, link_events)
    wait_expr = (
        "(unix_micros(detail_at) - unix_micros(linked_at)) / 1e6 AS wait_seconds"
    )
    discovered = combine_links(links.read()).filter("linked_at IS NOT NULL")
    return discovered.selectExpr(*DETAIL_PAGE_KEY, "linked_at", "detail_at", wait_expr)


def link_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the backlog of unfetched detail pages per run and batch from the link stream's folder.

    A batch has a row for each run in which it discovered new links or matched some to their pages. ``n_outstanding``
    counts the run's links that were still unmatched after the batch.
    """
    links = combine_links(read_snapshot(spark, f"{input_dir}/links")).filter(
        "linked_in IS NOT NULL"
    )
    match_batch = "nvl2(detail_in, greatest(linked_in, detail_in), NULL)"
    events = links.selectExpr(
        "run_date",
        f"stack(2, linked_in, true, {match_batch}, false) AS (batch_id, is_new)",
    )
    counts = aliased_columns(
        n_announced="count_if(is_new)", n_paired="count_if(NOT is_new)"
    )
    batch_counts = (
        events.filter("batch_id IS NOT NULL")
        .groupBy("run_date", "batch_id")
        .agg(*counts)
    )
    backlog_expr = (
        "sum(n_announced - n_paired) OVER (PARTITION BY run_date ORDER BY batch_id)"
    )
    return with_columns(batch_counts, n_outstanding=backlog_expr)
