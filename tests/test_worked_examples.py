"""Test reports against small, hand-calculated examples that cover both sides of each boundary and tie."""

from datetime import timedelta

import pytest

from rooftally.jobs.run import recent_listings_24h, rows_by_source
from rooftally.market.agents import agent_scorecard
from rooftally.market.districts import inferred_districts
from rooftally.market.maps import map_grid
from rooftally.market.prices import (
    amenity_premiums,
    district_price_stats,
    market_cube,
    price_outliers,
    price_per_square_foot,
    rental_yields,
)
from rooftally.market.supply import new_supply_trend
from rooftally.plans.areas import sheet_faults
from rooftally.plans.paging import portal_a_page_plan
from rooftally.quality.coverage import area_groups, area_yield, search_overlap
from rooftally.quality.gate import run_quality_gate
from rooftally.quality.reconciliation import run_reconciliation
from rooftally.quality.rejects import portal_c_missing_details
from rooftally.quality.searches import pages_by_search
from tests.builders import (
    A_ENTRY,
    B_ENTRY,
    C_ENTRY,
    RUN_DATE,
    make_archive_row,
    with_overrides,
    archive_date,
    make_detail_page,
    create_input_folder,
    make_link_entry,
    run_timestamp,
    offset_coordinates,
    collect_sorted_rows,
    make_search_page,
)

RENT = {"transactiontype": "rent", "rent_freq": "pcm"}


def make_portal_a_entries(*ids):
    return [with_overrides(A_ENTRY, {"id": listing_id}) for listing_id in ids]


@pytest.fixture
def archive_of(tmp_path):
    """Return a factory that creates an input folder with one archive row per overrides dict, numbered from 0."""

    def create_archive(*row_overrides):
        return create_input_folder(
            tmp_path,
            listing_archive=[
                make_archive_row(n, **overrides)
                for n, overrides in enumerate(row_overrides)
            ],
        )

    return create_archive


def test_24h_window_excludes_start_and_includes_end(spark, tmp_path):
    dates = [
        "2024-03-24T12:00:00Z",
        "2024-03-24T12:00:00.001Z",
        "2024-03-25T12:00:00Z",
        "2024-03-25T12:00:01Z",
        None,
    ]
    page = make_search_page(
        1, "a", [with_overrides(A_ENTRY, {"firstVisibleDate": date}) for date in dates]
    )
    assert collect_sorted_rows(
        recent_listings_24h(spark, create_input_folder(tmp_path, search_pages=[page])),
        "entry_no",
    ) == [(1,), (2,)]


def test_rows_by_source_groups_by_exact_transaction_type_including_null(
    spark, tmp_path
):
    typed_entries = [
        with_overrides(A_ENTRY, {"transactionType": transaction_type})
        for transaction_type in ("buy", "sale", None, None)
    ]
    unpriced_entry = with_overrides(B_ENTRY, {"price": "POA", "listingId": None})
    pages = [
        make_search_page(1, "a", typed_entries),
        make_search_page(2, "b", [B_ENTRY, B_ENTRY, unpriced_entry]),
    ]
    assert collect_sorted_rows(
        rows_by_source(spark, create_input_folder(tmp_path, search_pages=pages))
    ) == [
        (RUN_DATE, "a", None, 2, 1, 2),
        (RUN_DATE, "a", "buy", 1, 1, 1),
        (RUN_DATE, "a", "sale", 1, 1, 1),
        (RUN_DATE, "b", "buy", 3, 1, 2),
    ]


def test_pages_by_search_uses_latest_capture_per_page(spark, tmp_path):
    pages = [
        *2 * [make_search_page(1, "b", [1, 2, 3])],
        make_search_page(2, "b", None, fetched_at=run_timestamp(1)),
        make_search_page(3, "b", [], page_no=2),
        make_search_page(4, "b", [1, 2], page_no=7),
        make_search_page(5, "c", None, area="unplanned"),
    ]
    assert collect_sorted_rows(
        pages_by_search(spark, create_input_folder(tmp_path, search_pages=pages))
    ) == [
        (RUN_DATE, "b", "sale", "capital", 4, 3, 7, 2, 2),
        (RUN_DATE, "c", "sale", "unplanned", 1, 1, 0, 0, 0),
    ]


def test_page_plan_includes_last_offset(spark, tmp_path):
    pages = [
        make_search_page(count, "a", [], count=count, area=f"{count}")
        for count in (0, 1, 47, 48, 5000)
    ]
    pages.append(make_search_page(9, "a", None, area="48", page_no=48))
    plan_df = portal_a_page_plan(
        spark, create_input_folder(tmp_path, search_pages=pages)
    )
    assert collect_sorted_rows(plan_df, "area", "page_no", "captured") == [
        *[("1", 0, True), ("1", 24, False), ("47", 0, True), ("47", 24, False)],
        *[("48", 0, True), ("48", 24, False), ("48", 48, True)],
        *(("5000", offset, offset == 0) for offset in range(0, 1009, 24)),
    ]


def test_missing_details_reports_reason_per_link(spark, tmp_path):
    detail_pages = [
        make_detail_page(1, 1, C_ENTRY),
        make_detail_page(2, 2, C_ENTRY, run_date=RUN_DATE + timedelta(days=1)),
        make_detail_page(3, 3, C_ENTRY),
        make_detail_page(4, 3, None),
        make_detail_page(5, 4, with_overrides(C_ENTRY, {"agent": None})),
    ]
    search_pages = [
        make_search_page(1, "c", [make_link_entry(number) for number in (1, 2, 3, 4)])
    ]
    missing_df = portal_c_missing_details(
        spark,
        create_input_folder(
            tmp_path, search_pages=search_pages, detail_pages=detail_pages
        ),
    )
    reasons = dict(collect_sorted_rows(missing_df, "right(url, 2)", "reason"))
    assert reasons == {"2/": "NotFetched", "3/": "FetchError", "4/": "NullValue"}


def test_reconciliation_counts_rejected_listed_and_unused_entries(spark, tmp_path):
    search_pages = [
        make_search_page(1, "b", [B_ENTRY, B_ENTRY, None]),
        *2 * [make_search_page(2, "b", [B_ENTRY, None])],
        make_search_page(3, "b", [], page_no=2),
        make_search_page(4, "b", [B_ENTRY], page_no=3),
        make_search_page(5, "b", None, page_no=4),
    ]
    folder = create_input_folder(
        tmp_path,
        search_pages=search_pages,
        detail_pages=[make_detail_page(1, 1, C_ENTRY)],
    )
    assert collect_sorted_rows(run_reconciliation(spark, folder)) == [
        (RUN_DATE, "b", 5, 1, 6, 2, 1, 3),
        (RUN_DATE, "c", 1, 0, 1, 0, 0, 1),
    ]


def test_sheet_faults_flags_invalid_and_duplicate_rows(spark, tmp_path):
    search_areas = [
        ("A^1", "AB1"),
        ("A^2", "ab2 "),
        (None, "AB3"),
        ("A^4", ""),
        ("A^5", "AB5"),
        ("A^5", "AB5"),
    ]
    assert collect_sorted_rows(
        sheet_faults(spark, create_input_folder(tmp_path, search_areas=search_areas))
    ) == [
        (None, "AB3", "no_outcode", 1),
        ("A^2", "ab2 ", "lower_case", 1),
        ("A^2", "ab2 ", "outer_space", 1),
        ("A^4", "", "no_pincode", 1),
        ("A^5", "AB5", "repeated", 2),
    ]


def test_area_coverage_reports_overlap_groups_and_yield(spark, tmp_path):
    entries_by_area = {
        "A": make_portal_a_entries(1, 1, 2, None),
        "B": make_portal_a_entries(2, 3, 4),
        "C": make_portal_a_entries(4),
        "D": make_portal_a_entries(5, None),
    }
    pages = [
        make_search_page(n, "a", entries, area=area)
        for n, (area, entries) in enumerate(entries_by_area.items())
    ]
    pages += [
        pages[0],
        make_search_page(8, "a", None, area="A", page_no=24),
        make_search_page(9, "c", [make_link_entry(1), make_link_entry(1), {}]),
    ]
    folder = create_input_folder(
        tmp_path, search_pages=pages, search_areas=[(area, "AB1") for area in "ABCDE"]
    )
    assert collect_sorted_rows(search_overlap(spark, folder)) == [
        ("A", "B", 1, 1 / 4),
        ("B", "C", 1, 1 / 3),
    ]
    assert collect_sorted_rows(area_groups(spark, folder)) == [
        *((area, "A", 3) for area in "ABC"),
        ("D", "D", 1),
        ("E", "E", 1),
    ]
    assert collect_sorted_rows(area_yield(spark, folder)) == [
        ("a", "A", 2, 2, 1),
        ("a", "B", 1, 3, 1),
        ("a", "C", 1, 1, 0),
        ("a", "D", 1, 1, 1),
        ("a", "E", 0, 0, 0),
        ("c", "ab1", 1, 1, 1),
    ]


def test_price_outliers_exceed_factor_of_three_in_groups_of_at_least_five(
    spark, archive_of
):
    eligible_group = [{"price": price} for price in (99, 100, 300, 900, 901)]
    undersized_group = [
        {"price": price, "bedrooms": 3} for price in (1, 300, 300, 9000)
    ]
    assert collect_sorted_rows(
        price_outliers(spark, archive_of(*eligible_group, *undersized_group))
    ) == [(0, 99, 300, "low"), (4, 901, 300, "high")]


def test_quartiles_are_interpolated(spark, archive_of):
    excluded_rows = [{"price": 0}, {"displayaddress": "Nowhere"}]
    folder = archive_of(
        *({"price": price} for price in (10, 20, 40, 80)),
        {"price": 7, "bedrooms": None},
        *excluded_rows,
    )
    assert collect_sorted_rows(district_price_stats(spark, folder)) == [
        ("AB1", "sale", None, 1, 7, 7, 7),
        ("AB1", "sale", 2, 4, 17.5, 30, 50),
    ]


def test_floor_area_is_parsed_from_square_feet_or_metres(spark, archive_of):
    prices_by_size = {
        "1,000 sq. ft.": 200_000,
        "100 SQ M / 9 sq ft": 107_639,
        "0 sq ft": 1,
        "2 acres": 1,
        None: 1,
    }
    folder = archive_of(
        *(
            {"displaysize": size, "price": price}
            for size, price in prices_by_size.items()
        )
    )
    assert collect_sorted_rows(price_per_square_foot(spark, folder)) == [
        pytest.approx(("AB1", "sale", 2, 1038.195, 150))
    ]


def test_rental_yield_requires_both_sale_and_rental_listings(spark, archive_of):
    rental_rows = [
        RENT | {"price": 700},
        RENT | {"price": 300, "rent_freq": "pw"},
        RENT | {"price": 500, "bedrooms": 1},
    ]
    folder = archive_of(
        {"price": 100_000}, {"price": 300_000}, {"bedrooms": 3}, *rental_rows
    )
    assert collect_sorted_rows(rental_yields(spark, folder)) == [
        ("AB1", 2, 2, 2, 200_000, 1000, 0.06)
    ]


def test_market_cube_uses_first_matching_flag_and_never_aggregates_across_deal_types(
    spark, archive_of
):
    folder = archive_of(
        {"price": 100, "bedrooms": 5, "students": True, "development": True},
        {"price": 300, "bedrooms": 4, "commercial": False, "listing_source": "b"},
        RENT | {"price": None, "bedrooms": -1},
    )
    cube = {row[:4]: row[4:] for row in collect_sorted_rows(market_cube(spark, folder))}
    assert len(cube) == 15 + 8
    assert (
        cube["sale", "a", "students", "5+"]
        == cube["sale", "all", "students", "all"]
        == (1, 1, 100)
    )
    assert cube["sale", "b", "standard", "4"] == (1, 1, 300)
    assert cube["sale", "all", "all", "all"] == (2, 2, 200)
    assert cube["rent", "all", "all", "unknown"] == (1, 0, None)


def test_agent_scorecard_attributes_listing_to_current_agent(spark, archive_of):
    folder = archive_of(
        {"property_id": "x", "price": 500, "agent": "Former"},
        {"property_id": "x", "price": 400, "run_date": archive_date(1)},
        {
            "price": 100,
            "agent": " OAK  &  ELM",
            "listing_source": "b",
            "displayaddress": "AB2",
        },
        {"price": None, "displayaddress": None},
        {"agent": None},
    )
    assert collect_sorted_rows(agent_scorecard(spark, folder)) == [
        ("oak & elm", "sale", 3, 2, 2, 250, 1 / 3)
    ]


def test_new_supply_uses_seven_day_rolling_mean_within_date_range(spark, archive_of):
    folder = archive_of(
        {"property_id": "x"},
        {},
        {"run_date": archive_date(2)},
        {"property_id": "x", "run_date": archive_date(7)},
    )
    counts = [2, 0, 1, 0, 0, 0, 0, 0]
    means = [2, 1, 1, 3 / 4, 3 / 5, 3 / 6, 3 / 7, 1 / 7]
    expected = [
        ("AB1", "sale", archive_date(day_offset), *metrics)
        for day_offset, metrics in enumerate(zip(counts, means))
    ]
    assert collect_sorted_rows(new_supply_trend(spark, folder)) == expected


def test_map_grid_floors_cell_indices_including_negative_longitudes(spark, archive_of):
    points = [(0.125, -0.001, 100), (0.14, -0.001, 200), (0.124, 0.0, None)]
    folder = archive_of(
        *(
            {"latitude": lat, "longitude": lon, "price": price}
            for lat, lon, price in points
        ),
        {},
    )
    assert collect_sorted_rows(map_grid(spark, folder).drop("deal")) == [
        *[(8, 0, 0, 1, None), (8, 1, -1, 2, 150)],
        *[(64, 7, 0, 1, None), (64, 8, -1, 2, 150)],
        *[(512, 63, 0, 1, None), (512, 64, -1, 1, 100), (512, 71, -1, 1, 200)],
    ]


def test_amenities_match_whole_words_only(spark, archive_of):
    prices_by_description = {
        "GARDEN-flat, unfurnished": 300,
        "Shared gardens, furnished": 200,
        None: 100,
    }
    folder = archive_of(
        *(
            {"description": text, "price": price}
            for text, price in prices_by_description.items()
        )
    )
    premiums = {
        row[1]: row[2:] for row in collect_sorted_rows(amenity_premiums(spark, folder))
    }
    assert len(premiums) == 7
    assert premiums["garden"] == (1, 2, 1.5, 0.75) and premiums["furnished"] == (
        1,
        2,
        1,
        1,
    )
    assert premiums["lift"] == (0, 3, None, 1)


def test_district_inference_uses_five_nearest_neighbours_and_breaks_ties_by_distance(
    spark, archive_of
):
    unlabelled_rows = [
        {"displayaddress": None} | coordinates
        for coordinates in (
            offset_coordinates(0, 0),
            offset_coordinates(1060, 0),
            offset_coordinates(1061, 0),
            {},
        )
    ]
    districts = ["AB3", "AB2", "AB1", "AB1", "AB2", "AB1"]
    labelled_rows = [
        {"displayaddress": district} | offset_coordinates(10 * n, 0)
        for n, district in enumerate(districts, start=1)
    ]
    assert collect_sorted_rows(
        inferred_districts(spark, archive_of(*unlabelled_rows, *labelled_rows))
    ) == [
        (0, "AB2", 5, 2),
        (1, "AB1", 1, 1),
        (2, None, 0, 0),
        (3, None, 0, 0),
    ]


def test_quality_gate_quarantines_exports_below_half_of_weekday_baseline(
    spark, archive_of, output
):
    valid_counts_by_day = {0: 6, 7: 3, 21: 2, 35: 2}
    invalid_rows = [
        {"run_date": archive_date(7), "price": 0},
        {"run_date": archive_date(1), "property_id": None},
    ]
    folder = archive_of(
        *(
            {"run_date": archive_date(day_offset)}
            for day_offset, count in valid_counts_by_day.items()
            for _ in range(count)
        ),
        *invalid_rows,
    )
    results_df = run_quality_gate(spark, folder, output)
    assert results_df.count() == 3 * 36
    assert collect_sorted_rows(
        results_df.filter(
            f"n_rows > 0 OR (listing_source = 'a' AND run_date = '{archive_date(14)}')"
        )
    ) == [
        ("a", archive_date(0), 6, 6, None, "published", 6),
        ("a", archive_date(1), 1, 0, None, "held", 0),
        ("a", archive_date(7), 4, 3, 6, "published", 4),
        ("a", archive_date(14), 0, 0, 4.5, "missing", 0),
        ("a", archive_date(21), 2, 2, 4.5, "held", 0),
        ("a", archive_date(35), 2, 2, 2.5, "published", 2),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/run_quality_gate/held"), "row_id"
    ) == [(9,), (10,), (14,)]
