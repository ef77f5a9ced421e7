"""Running counts per crawl run, updated incrementally from the listings change feed.

Row counts and priced row counts are sums of the feed's weights. Distinct listing counts are not additive, since a
listing counts as long as it has at least one row. ``listing_showings`` therefore stores each listing's row count
deltas, and the distinct count changes only when their sum moves from or to zero. Listing rows are never recounted.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import aliased_columns, with_columns
from rooftally.operators.joins import semi_join_with_pushdown, null_safe_join
from rooftally.plans.links import LinkRules
from rooftally.schema import LISTING_KEY, ddl
from rooftally.sources.scratch import stage, staging_area
from rooftally.sources.snapshots import SnapshotTable
from rooftally.streaming.landing import (
    LISTINGS,
    get_pipeline_folder,
    run_listings_pipeline,
)
from rooftally.streaming.runner import StreamOptions

_GROUP_TYPES = {
    "run_date": "DATE",
    "listing_source": "STRING",
    "transactionType": "STRING",
}
_COUNT_TYPES = {"n_rows": "BIGINT", "n_listings": "BIGINT", "n_priced": "BIGINT"}
_OCCURRENCE_TYPES = _GROUP_TYPES | {
    "property_id": "STRING",
    "n_rows": "BIGINT",
    "batch_id": "BIGINT",
}
_GROUP_LISTING_KEY = (*_GROUP_TYPES, "property_id")


class SourceCounts:
    """Incremental consumer of a pipeline's listings. It may start late, lag, or run as a separate job."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        occurrence_schema = ddl(_OCCURRENCE_TYPES)
        self._showings = SnapshotTable(
            spark,
            f"{folder}/listing_showings",
            occurrence_schema,
            "run_date",
            order=["property_id"],
        )
        self._counts = SnapshotTable(
            spark,
            f"{folder}/rows_by_source",
            ddl(_GROUP_TYPES | _COUNT_TYPES),
            "run_date",
        )

    def catch_up(self) -> None:
        """Process all pending batches of listings in one step."""
        # First complete any step that was interrupted between its two commits.
        for batch_id in (
            self._showings.version,
            LISTINGS.open(self._spark, self._folder).version,
        ):
            if batch_id > self._counts.version:
                with staging_area(self._spark):
                    self._advance_to(batch_id)

    def read(self) -> DataFrame:
        """Return the counts by run, portal and transaction type."""
        return self._counts.read()

    def _advance_to(self, batch_id: int) -> None:
        last_batch_id = self._counts.version
        if last_batch_id < 0:
            changes = with_columns(
                LISTINGS.read(self._spark, self._folder, batch_id), weight="1"
            )
        else:
            changes = LISTINGS.changes(self._spark, self._folder, last_batch_id).filter(
                f"batch_id <= {batch_id}"
            )
        sums = aliased_columns(
            n_rows="sum(weight)", n_priced="sum(IF(price IS NULL, 0, weight))"
        )
        listing_deltas = stage(changes.groupBy(*_GROUP_LISTING_KEY).agg(*sums))
        changed_listings = listing_deltas.filter(
            "property_id IS NOT NULL AND n_rows != 0"
        )

        occurrences = self._showings.read(
            self._showings.periods_of(changed_listings)
        ).filter(f"batch_id <= {last_batch_id}")
        matched_occurrences = semi_join_with_pushdown(
            occurrences, changed_listings, ("run_date", *LISTING_KEY), "property_id"
        )
        prior_counts = matched_occurrences.groupBy(*_GROUP_LISTING_KEY).agg(
            *aliased_columns(n_before="sum(n_rows)")
        )
        distinct_delta = "IF(property_id IS NULL, 0, bigint(n_before + n_rows > 0) - bigint(n_before > 0))"
        with_prior_counts = null_safe_join(
            listing_deltas, prior_counts, _GROUP_LISTING_KEY, "left"
        ).fillna(0, "n_before")
        count_deltas = with_columns(with_prior_counts, n_listings=distinct_delta)

        self._showings.append(
            batch_id,
            with_columns(changed_listings, batch_id=f"{batch_id}L").select(
                *_OCCURRENCE_TYPES
            ),
        )
        self._counts.merge(
            batch_id, count_deltas, self._counts.periods_of(listing_deltas), _added_up
        )


def _added_up(counts: DataFrame) -> DataFrame:
    """Sum the counts per group, dropping groups whose rows have all been retracted."""
    sums = aliased_columns(**{name: f"sum({name})" for name in _COUNT_TYPES})
    return counts.groupBy(*_GROUP_TYPES).agg(*sums).filter("n_rows > 0")


def rows_by_source_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = StreamOptions(),
    link_rules: LinkRules = LinkRules(),
) -> DataFrame:
    """Run the streaming pipeline and maintain each run's row, distinct listing and priced row counts.

    Writes the output of ``landing_to_listings_stream`` plus two more tables, so either job can resume from the other.
    The counts are stored in ``rows_by_source``.
    """
    folder = get_pipeline_folder(spark, output_dir)
    counts = SourceCounts(spark, folder)
    counts.catch_up()
    run_listings_pipeline(
        spark, input_dir, folder, pace, link_rules, after_load=counts.catch_up
    )
    return counts.read()
