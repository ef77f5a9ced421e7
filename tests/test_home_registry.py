"""Home ID assignment across refreshes: stable IDs, merges, splits, new homes and failure recovery."""

import pytest

from rooftally.homes.registry import HomeRegistry, homes_refresh
from rooftally.schema import LISTING_TYPES, LINEAGE_TYPES, ddl
from rooftally.sources.files import Folder
from rooftally.sources.tables import SCHEMAS
from tests.builders import (
    B_ENTRY,
    make_archive_row,
    archive_date,
    make_dataframe,
    create_input_folder,
    offset_coordinates,
    collect_sorted_rows,
    make_search_page,
)


def make_listing(row_id, property_id, north_m, on=0, **columns):
    """Build an archive row, using the first character of the property ID as its portal."""
    coordinates = offset_coordinates(north_m, 0)
    return make_archive_row(
        row_id,
        listing_source=property_id[0],
        property_id=property_id,
        run_date=archive_date(on),
        **coordinates,
        **columns,
    )


def make_captured_listings_df(spark, *rows):
    rows_with_lineage = [
        row | {"capture_id": row["row_id"], "entry_no": 0} for row in rows
    ]
    return make_dataframe(
        spark, rows_with_lineage, ddl(LISTING_TYPES | LINEAGE_TYPES).lower()
    )


def init_registry(spark, folder, *rows):
    HomeRegistry(spark, folder).start(
        make_dataframe(spark, rows, SCHEMAS["listing_archive"])
    )
    return HomeRegistry(spark, folder)


def test_refresh_tracks_home_ids_through_merges_and_splits(spark, output):
    distant_listings = [make_listing(1, "a left", 0), make_listing(9, "a right", 80)]
    nearby_listings = [
        make_listing(3, "a holder", 5000),
        make_listing(4, "b stayer", 5010),
    ]
    registry = init_registry(
        spark,
        output,
        *distant_listings,
        *nearby_listings,
        make_listing(5, "a alone", 9000),
        make_archive_row(6, property_id=None),
    )
    updates_df = make_captured_listings_df(
        spark,
        make_listing(1, "b bridge", 40, on=7),
        make_listing(2, "a holder", 7000, on=7),
        *(
            make_listing(3, property_id, 20_000, on=7)
            for property_id in ("a new", "c new")
        ),
        make_archive_row(4, property_id=None),
    )
    assert collect_sorted_rows(registry.refresh(updates_df).drop("listing_source")) == [
        ("a alone", 5, 5, 1, "kept"),
        ("a holder", 3, 3, 1, "kept"),
        ("a left", 1, 1, 3, "kept"),
        ("a new", 11, None, 2, "new_home"),
        ("a right", 1, 9, 3, "moved"),
        ("b bridge", 1, None, 3, "known_home"),
        ("b stayer", 10, 3, 1, "moved"),
        ("c new", 11, None, 2, "new_home"),
    ]
    assert collect_sorted_rows(registry.retired_ids()) == [(9, 1, 1)]
    new_homes_df = spark.read.parquet(f"{output}/new_homes")
    assert collect_sorted_rows(new_homes_df, "home_id", "property_id") == [
        (11, "a new"),
        (11, "c new"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/listings_without_id"), "refresh"
    ) == [(0,), (1,)]

    homes = collect_sorted_rows(registry.read())
    reopened_registry = HomeRegistry(spark, output)
    assert collect_sorted_rows(
        reopened_registry.refresh(updates_df).select("change").distinct()
    ) == [("kept",)]
    assert collect_sorted_rows(reopened_registry.read()) == homes


def test_refresh_propagates_changes_to_listings_outside_batch(spark, output):
    # A relisting is matched to the most recently ended listing. If that listing reappears, it is rematched to the other.
    rows = [
        make_listing(1, "a ended first", 90),
        make_listing(2, "a ended last", 0, on=3),
        make_listing(3, "a relisted", 45, on=9),
    ]
    changes_df = init_registry(spark, output, *rows).refresh(
        make_captured_listings_df(spark, make_listing(1, "a ended last", 0, on=20))
    )
    assert collect_sorted_rows(
        changes_df, "property_id", "previous_home_id", "home_id"
    ) == [
        ("a ended first", 1, 1),
        ("a ended last", 2, 2),
        ("a relisted", 2, 1),
    ]


def test_failed_refresh_leaves_registry_unchanged_and_ids_are_not_reused(
    spark, output, monkeypatch
):
    registry = init_registry(
        spark, output, make_listing(1, "a left", 0), make_listing(2, "a right", 80)
    )
    bridge_df = make_captured_listings_df(spark, make_listing(1, "b bridge", 40, on=7))
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(Folder, "commit_json", None)
        registry.refresh(bridge_df)
    registry = HomeRegistry(spark, output)
    assert (
        collect_sorted_rows(registry.read(), "home_id") == [(1,), (2,)]
        and collect_sorted_rows(registry.retired_ids()) == []
    )

    registry.refresh(bridge_df)
    changes_df = registry.refresh(
        make_captured_listings_df(spark, make_listing(2, "c new", 9000, on=8))
    )
    assert collect_sorted_rows(changes_df, "home_id") == [(1,), (1,), (1,), (3,)]
    with pytest.raises(FileNotFoundError):
        HomeRegistry(spark, f"{output}/elsewhere").refresh(bridge_df)


def test_text_columns_are_retained_only_for_listings_without_id(
    spark, tmp_path, output, monkeypatch
):
    page = make_search_page(1, "b", [B_ENTRY, B_ENTRY | {"listingId": None}])
    folder = create_input_folder(
        tmp_path, search_pages=[page], listing_archive=[make_listing(1, "a alone", 0)]
    )
    original_refresh = HomeRegistry.refresh
    received_rows = []

    def spy_refresh(registry, listings_df):
        received_rows.extend(
            collect_sorted_rows(listings_df, "property_id", "description")
        )
        return original_refresh(registry, listings_df)

    monkeypatch.setattr(HomeRegistry, "refresh", spy_refresh)
    changes_df = homes_refresh(spark, folder, output)
    assert collect_sorted_rows(changes_df, "property_id", "change") == [
        ("202", "new_home"),
        ("a alone", "kept"),
    ]
    missing_id_df = spark.read.parquet(f"{output}/homes_refresh/listings_without_id")
    ((description, title),) = collect_sorted_rows(
        missing_id_df, "description", "short_desc"
    )
    assert (description, title) == (B_ENTRY["summaryDescription"], B_ENTRY["title"])
    assert set(received_rows) == {("202", None), (None, description)}
