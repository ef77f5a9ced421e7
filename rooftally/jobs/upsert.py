"""Maintain the known listings table: one row per listing, bootstrapped from the archive and updated by upserts."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import case_when
from rooftally.jobs.extract import Crawl
from rooftally.operators.pick import last_per_key
from rooftally.schema import (
    LISTING_COLUMNS,
    LISTING_KEY,
    LISTING_TYPES,
    LINEAGE_COLUMNS,
    LINEAGE_TYPES,
    ddl,
)
from rooftally.sources.scratch import resolve_output_folder, stage
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import read_archive

# merge_no identifies the merge that supplied the row's values; 0 means the archive.
_KNOWN_LISTING_TYPES = LISTING_TYPES | {
    "first_seen": "DATE",
    "last_seen": "DATE",
    "archived": "BOOLEAN",
    "merge_no": "INT",
}
# Alias the columns to restore their casing; the archive's column names are lowercase.
_LISTING_EXPRS = [f"{column} AS {column}" for column in LISTING_COLUMNS]


class KnownListings:
    """``known_listings`` in an output folder, with the rows that lack an id in ``listings_without_id``.

    Listings are filed by the month they were first seen, so a merge leaves alone the months whose listings
    have all left the market.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        without_id_schema = ddl(LISTING_TYPES | LINEAGE_TYPES)
        partition_expr = "trunc(run_date, 'month')"
        self._without_id = SnapshotTable(
            spark,
            f"{output_dir}/listings_without_id",
            without_id_schema,
            partition_expr,
        )
        self._table = SnapshotTable(
            spark,
            f"{output_dir}/known_listings",
            ddl(_KNOWN_LISTING_TYPES),
            "trunc(first_seen, 'month')",
        )

    def start(self, archive: DataFrame) -> None:
        """Bootstrap the table with each archived listing's latest row. No-op if it is already initialised."""
        if self._table.version < 0:
            self._without_id.append(
                0,
                archive.filter("property_id IS NULL").selectExpr(
                    *_LISTING_EXPRS, "run_date"
                ),
            )
            self._table.append(
                0, _merge_listings(self._sightings(archive, 0, "row_id"), "row_id")
            )

    def merge(self, listings: DataFrame) -> None:
        """Upsert captured rows, which must be unique per listing and run. The latest run takes precedence."""
        merge_no = max(self._table.version, 0) + 1
        listings = stage(listings)
        without_id = listings.filter("property_id IS NULL").selectExpr(
            *_LISTING_EXPRS, *LINEAGE_COLUMNS
        )
        # Skip rows that an earlier merge already wrote to listings_without_id.
        new_without_id = self._without_id.absent(
            without_id, ("listing_source", "capture_id", "entry_no")
        )
        self._without_id.append(max(self._without_id.version, 0) + 1, new_without_id)
        updates = self._sightings(listings, merge_no)
        self._table.merge(
            merge_no,
            updates,
            self._table.periods_holding(updates, LISTING_KEY),
            _merge_listings,
        )

    def read(self) -> DataFrame:
        """Return the listings with an ``action`` column giving each one's net change relative to the archive."""
        action_expr = case_when(
            [("NOT archived", "'inserted'"), ("merge_no > 0", "'updated'")],
            otherwise="'kept'",
        )
        return self._table.read().selectExpr(
            "* EXCEPT (archived, merge_no)", f"{action_expr} AS action"
        )

    def _sightings(
        self, rows: DataFrame, merge_no: int, *extra_columns: str
    ) -> DataFrame:
        return rows.filter("property_id IS NOT NULL").selectExpr(
            *_LISTING_EXPRS,
            "run_date AS first_seen",
            "run_date AS last_seen",
            f"{merge_no} = 0 AS archived",
            f"{merge_no} AS merge_no",
            *extra_columns,
        )


def _merge_listings(rows: DataFrame, tie_break: str = "merge_no") -> DataFrame:
    agg_exprs = {"first_seen": "min(first_seen)", "archived": "any(archived)"}
    return last_per_key(
        rows, LISTING_KEY, ("last_seen", tie_break), **agg_exprs
    ).selectExpr(*_KNOWN_LISTING_TYPES)


def listings_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert captured listings into the known listings table, bootstrapping it from the archive if needed."""
    known_listings = KnownListings(spark, resolve_output_folder(spark, output_dir))
    known_listings.start(read_archive(spark, input_dir))
    known_listings.merge(Crawl.read(spark, input_dir).distinct_listings())
    output_columns = (
        "transactionType",
        "price",
        "price_currency",
        "rent_freq",
        "displayAddress",
        "agent",
    )
    return known_listings.read().selectExpr(
        *LISTING_KEY, *output_columns, "first_seen", "last_seen", "action"
    )
