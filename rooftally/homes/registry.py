"""The home registry: maps each listing to a home id that is stable across runs.

Each id is *held* by one listing of its home, initially the listing with that archived row_id, and stays with that
listing. When a home splits, one part therefore keeps the id and the others get new ones. When homes merge, the
smallest id is kept and the others are permanently retired.

Output folder layout::

    registry                         snapshot table; version 0 is the initial load, version N follows refresh N
    new_homes/refresh=N              listings of the homes first seen in refresh N
    retired_ids/refresh=N            ids retired by refresh N, each with its successor
    listings_without_id/refresh=N    rows skipped because they have no property_id

A refresh is committed once its registry version exists. If it fails earlier, the registry is unchanged and the
next refresh overwrites the partial output.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.sql import case_when, aliased_columns, with_columns
from rooftally.history.current import get_harmonised_listings
from rooftally.homes.clusters import (
    MATCHING_FIELDS,
    get_listings_with_home_id,
    assign_home_ids,
)
from rooftally.homes.matching import SAME_HOME_RADIUS_M
from rooftally.jobs.extract import Crawl
from rooftally.operators.joins import null_safe_join
from rooftally.operators.numbering import with_row_number
from rooftally.operators.pick import last_per_key
from rooftally.operators.proximity import as_points, filter_to_nearby_cells
from rooftally.schema import LISTING_COLUMNS, LISTING_KEY, LINEAGE_COLUMNS, ddl
from rooftally.sources.files import Folder
from rooftally.sources.scratch import resolve_output_folder, stage, staging_area
from rooftally.sources.sinks import write_side_table
from rooftally.sources.snapshots import SnapshotTable
from rooftally.sources.tables import empty_table, read_archive

# ``row_id`` numbers the listings' latest rows in load order. The registry assigns these ids itself, without gaps.
_LISTING_TYPES = {
    "listing_source": "STRING",
    "property_id": "STRING",
    "row_id": "BIGINT",
    "first_seen": "DATE",
    "last_seen": "DATE",
    "deal": "STRING",
    "amount": "DOUBLE",
    "bedrooms": "INT",
    "agent_name": "STRING",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}
_REGISTRY_TYPES = _LISTING_TYPES | {
    "home_id": "BIGINT",
    "holds_id": "BOOLEAN",
    "n_listings": "BIGINT",
}
_RETIRED_SCHEMA = "home_id BIGINT, successor_id BIGINT, refresh INT"
_LOAD_ORDER = ("run_date", "listing_source", "capture_id", "entry_no")
# Listing columns used for clustering. The others are only needed for the rows in ``listings_without_id``.
_INPUT_COLUMNS = (
    *LISTING_KEY,
    *(
        "transactionType",
        "bedrooms",
        "price",
        "price_currency",
        "rent_freq",
        "latitude",
        "longitude",
        "agent",
    ),
)

# An updated listing can change a neighbour's relisting predecessor, which may be up to twice the radius away.
_AFFECTED_RADIUS_M = 2 * SAME_HOME_RADIUS_M + 1
# New ids increment from the highest id below this limit, so very high archive ids do not exhaust the id range.
_NEW_ID_LIMIT = 2**62


class HomeRegistry:
    """Writer-side interface to the home registry."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._table = SnapshotTable(
            spark,
            f"{folder}/registry",
            ddl(_REGISTRY_TYPES),
            "trunc(first_seen, 'month')",
        )

    @property
    def is_started(self) -> bool:
        """Whether the registry has been initialised."""
        return self._table.version >= 0

    def start(self, archive: DataFrame) -> None:
        """Initialise the registry from the archived listings. Later refreshes do not need the archive."""
        with staging_area(self._spark):
            with_null_lineage = with_columns(
                archive, capture_id="bigint(NULL)", entry_no="int(NULL)"
            )
            self._set_aside(with_null_lineage, 0)
            clustered = with_columns(
                get_listings_with_home_id(archive),
                holds_id="row_id = home_id",
                archived_id="row_id",
            )
            listings = stage(with_row_number(clustered, [], ["archived_id"], "row_id"))
            listing_counts = listings.groupBy("home_id").agg(
                *aliased_columns(n_listings="count(*)")
            )
            self._table.append(
                0,
                null_safe_join(listings, listing_counts, ["home_id"]).select(
                    *_REGISTRY_TYPES
                ),
            )

    def refresh(self, incoming: DataFrame) -> DataFrame:
        """Upsert listing rows, at most one per listing and run, and return every known listing's change type.

        For an existing listing, ``change`` is 'kept' if its home id is unchanged and 'moved' otherwise. For a new
        listing, it is 'known_home' if it shares a home with an existing listing and 'new_home' otherwise. Only
        homes near an incoming listing are reclustered. Reprocessing the same rows does not change any home id.
        """
        if not self.is_started:
            raise FileNotFoundError(f"{self._folder} has no registry to refresh")
        refresh_no = self._table.version + 1
        existing = self._table.read()
        incoming = stage(incoming)
        self._set_aside(incoming, refresh_no)
        affected = stage(
            _find_affected_listings(
                existing, stage(_get_updated_listings(existing, incoming))
            )
        )
        listings = stage(assign_home_ids(affected, "home"))
        listings = stage(null_safe_join(listings, self._name_homes(listings), ["home"]))

        new_homes = (
            listings.filter("NOT is_known")
            .select("home_id", "n_listings", *_LISTING_TYPES)
            .drop("row_id")
        )
        write_side_table(new_homes, self._folder, f"new_homes/refresh={refresh_no}")
        retired = listings.filter("held_id != home_id").selectExpr(
            "held_id AS home_id", "home_id AS successor_id"
        )
        write_side_table(retired, self._folder, f"retired_ids/refresh={refresh_no}")

        upserts = with_columns(
            listings, holds_id="IF(is_fresh, row_id = home, held_id <=> home_id)"
        )
        affected_months = self._table.periods_holding(listings, LISTING_KEY)
        unaffected = self._table.read(affected_months).join(
            listings, list(LISTING_KEY), "left_anti"
        )
        self._table.replace(
            refresh_no,
            unaffected.unionByName(upserts.select(*_REGISTRY_TYPES)),
            affected_months,
        )
        return _changes(existing, listings)

    def read(self) -> DataFrame:
        """Return every known listing with its ``home_id``."""
        return self._table.read().drop("row_id", "holds_id")

    def retired_ids(self) -> DataFrame:
        """Return each retired ``home_id``, the ``successor_id`` it merged into and the ``refresh`` that retired it."""
        if not Folder(self._spark, self._folder).has("retired_ids"):
            return empty_table(self._spark, _RETIRED_SCHEMA)
        retired = self._spark.read.schema(_RETIRED_SCHEMA).parquet(
            f"{self._folder}/retired_ids"
        )
        return retired.filter(f"refresh <= {self._table.version}")

    def _name_homes(self, listings: DataFrame) -> DataFrame:
        """Assign each ``home`` the smallest id held by its listings, or a never-used id if they hold none."""
        aggregations = aliased_columns(
            inherited="min(held_id)",
            n_listings="count(*)",
            is_known="count(previous_home_id) > 0",
        )
        homes = stage(listings.groupBy("home").agg(*aggregations))
        used_ids = (
            self._table.read()
            .select("home_id")
            .union(self.retired_ids().select("home_id"))
        )
        (max_id,) = (
            used_ids.filter(f"home_id < {_NEW_ID_LIMIT}")
            .selectExpr("greatest(max(home_id), 0)")
            .first()
        )
        homes_without_id = with_row_number(
            homes.filter("inherited IS NULL"), [], ["home"], "fresh_no"
        )
        new_id_expr = f"{max_id} + 1 + fresh_no"
        checked_id_expr = f"IF({new_id_expr} < {_NEW_ID_LIMIT}, {new_id_expr}, raise_error('No fresh home id is left'))"
        all_homes = homes.filter("inherited IS NOT NULL").unionByName(
            homes_without_id, allowMissingColumns=True
        )
        return with_columns(
            all_homes,
            home_id=f"coalesce(inherited, {checked_id_expr})",
            is_fresh="inherited IS NULL",
        )

    def _set_aside(self, listings: DataFrame, refresh_no: int) -> None:
        columns = [
            f"{column} AS {column}" for column in (*LISTING_COLUMNS, *LINEAGE_COLUMNS)
        ]
        rows_without_id = listings.filter("property_id IS NULL").selectExpr(*columns)
        write_side_table(
            rows_without_id, self._folder, f"listings_without_id/refresh={refresh_no}"
        )


def _with_previous_ids(existing: DataFrame) -> DataFrame:
    return existing.selectExpr(
        *_LISTING_TYPES,
        "home_id AS previous_home_id",
        "IF(holds_id, home_id, NULL) AS held_id",
    )


def _get_updated_listings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest record of each incoming listing across the batch and the registry.

    Each record keeps the listing's earliest ``first_seen``, its ``previous_home_id`` and its ``held_id``.
    """
    (next_row_id,) = existing.selectExpr("coalesce(max(row_id) + 1, 0)").first()
    # Use the load order as a temporary row id until the rows are numbered.
    latest = get_harmonised_listings(
        with_columns(incoming, row_id=f"struct({', '.join(_LOAD_ORDER)})"),
        *MATCHING_FIELDS,
    )
    numbered = with_row_number(
        latest.withColumnRenamed("row_id", "place"), [], ["place"], "row_id"
    )
    updates = with_columns(numbered, row_id=f"row_id + {next_row_id}").select(
        *_LISTING_TYPES
    )
    combined = (
        _with_previous_ids(existing)
        .join(updates, list(LISTING_KEY), "left_semi")
        .unionByName(updates, allowMissingColumns=True)
    )
    carry_forward_exprs = {
        "first_seen": "min(first_seen)",
        "previous_home_id": "max(previous_home_id)",
        "held_id": "max(held_id)",
    }
    return last_per_key(
        combined, LISTING_KEY, ("last_seen", "row_id"), **carry_forward_exprs
    )


def _find_affected_listings(existing: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the ``updated`` listings and all listings of the homes they may affect.

    A home is affected if it contains an updated listing, or one with the same blocking keys near an updated
    listing's old or new location. No other listing can gain or lose an edge, and its edges stay within its home.
    """
    join_keys = list(LISTING_KEY)
    blocking_keys = ("deal", "bedrooms")
    existing = _with_previous_ids(existing)
    locations = updated.unionByName(existing.join(updated, join_keys, "left_semi"))
    nearby = filter_to_nearby_cells(
        as_points(existing), as_points(locations), _AFFECTED_RADIUS_M, blocking_keys
    )
    home_ids = (
        nearby.select("previous_home_id")
        .union(updated.select("previous_home_id"))
        .distinct()
    )
    return updated.unionByName(
        null_safe_join(existing, home_ids, ["previous_home_id"], "left_semi").join(
            updated, join_keys, "left_anti"
        )
    )


def _changes(existing: DataFrame, affected: DataFrame) -> DataFrame:
    change_expr = case_when(
        [
            ("home_id = previous_home_id", "'kept'"),
            ("home_id != previous_home_id", "'moved'"),
            ("is_known", "'known_home'"),
        ],
        otherwise="'new_home'",
    )
    unaffected = with_columns(
        existing.join(affected, list(LISTING_KEY), "left_anti"),
        previous_home_id="home_id",
    )
    listings = affected.unionByName(unaffected, allowMissingColumns=True)
    return listings.selectExpr(
        *LISTING_KEY,
        "home_id",
        "previous_home_id",
        "n_listings",
        f"{change_expr} AS change",
    )


def homes_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Upsert the captured runs into the home registry, keeping ids stable, and publish the new homes.

    The registry is initialised from the archive if the output folder does not contain one.
    """
    registry = HomeRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/homes_refresh"
    )
    if not registry.is_started:
        registry.start(read_archive(spark, input_dir))
    unused_columns = [
        column for column in LISTING_COLUMNS if column not in _INPUT_COLUMNS
    ]
    crawl = replace(
        Crawl.read(spark, input_dir, run_dates=run_dates),
        only_without_id=unused_columns,
    )
    return registry.refresh(crawl.distinct_listings())
