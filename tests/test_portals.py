"""Tests for parsing and validating pages and entries. The malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from rooftally.jobs.run import listings_unified
from rooftally.portals.outcomes import get_page_outcomes, validate_pages
from rooftally.portals.pages import latest_captures, page_status
from rooftally.quality.rejects import search_entry_rejects
from rooftally.sources.tables import read_captures
from tests.builders import (
    A_ENTRY,
    MISSING,
    B_ENTRY,
    C_ENTRY,
    with_overrides,
    make_detail_page,
    build_html_page,
    create_input_folder,
    make_link_entry,
    run_timestamp,
    collect_sorted_rows,
    make_search_page,
)

VALIDATION_CASES = {
    "a": [
        ({}, None),
        ({"summary": None, "id": None, "location.latitude": None, "extra": 1}, None),
        ({"price.amount": "1500.50", "firstVisibleDate": ""}, None),
        ({"transactionType": "buy", "price.frequency": MISSING}, None),
        ({"price.frequency": MISSING}, ("MissingKey", "price.frequency")),
        ({"students": MISSING, "price": None}, ("MissingKey", "students")),
        ({"customer": {}}, ("MissingKey", "customer.brandTradingName")),
        ({"price": None}, ("NullValue", "price")),
        ({"price.amount": "POA", "customer": None}, ("NullValue", "customer")),
        ({"price.amount": "POA"}, ("BadValue", "price.amount")),
        ({"price.amount": "NaN"}, ("BadValue", "price.amount")),
        ({"price.amount": "1e999"}, ("BadValue", "price.amount")),
        ({"price.amount": True}, ("BadValue", "price.amount")),
        ({"location": '{"latitude": 1, "longitude": 2}'}, ("BadValue", "location")),
        ({"price": []}, ("BadValue", "price")),
        ({"firstVisibleDate": 20240325}, ("BadValue", "firstVisibleDate")),
    ],
    "b": [
        ({}, None),
        ({"features": [None, 5, {}], "branch.name": None}, None),
        ({"featuredType": MISSING}, ("MissingKey", "featuredType")),
        (
            {"location.coordinates.longitude": MISSING},
            ("MissingKey", "location.coordinates.longitude"),
        ),
        ({"location.coordinates": None}, ("NullValue", "location.coordinates")),
        ({"listingUris.detail": None}, ("NullValue", "listingUris.detail")),
        ({"features": None}, ("NullValue", "features")),
        ({"features": {}}, ("BadValue", "features")),
        ({"price": 500000}, ("BadValue", "price")),
        ({"publishedOn": "30th Feb 2024"}, ("BadValue", "publishedOn")),
    ],
    "c": [
        ({}, None),
        ({"features": [], "property-title": None, "price": "POA"}, None),
        ({"student?": MISSING}, ("MissingKey", "student?")),
        (
            {"features": [{"feature": None}, {"id": 1}]},
            ("MissingKey", "features.feature"),
        ),
        ({"features": [None]}, ("MissingKey", "features.feature")),
        (
            {"features": [{"feature": None}], "price": 5},
            ("NullValue", "features.feature"),
        ),
        ({"agent": None}, ("NullValue", "agent")),
        ({"features": [{"feature": 5}]}, ("BadValue", "features.feature")),
        ({"description": ["text"], "price": "£900"}, ("BadValue", "description")),
        ({"price": "£900", "for-sale?": None}, ("ShortPrice", "price")),
        ({"price": "£900", "for-sale?": "true"}, ("ShortPrice", "price")),
        ({"price": "£900", "for-sale?": True}, None),
    ],
}
VALID_ENTRIES = {"a": A_ENTRY, "b": B_ENTRY, "c": C_ENTRY}


def read_variants(spark, tmp_path, portal, variants, *columns):
    """Apply each set of overrides to a valid entry, parse it, and return the selected outcome columns in input order."""
    entries = [
        with_overrides(VALID_ENTRIES[portal], overrides) for overrides in variants
    ]
    if portal == "c":
        folder = create_input_folder(
            tmp_path,
            detail_pages=[
                make_detail_page(n, n, entry) for n, entry in enumerate(entries)
            ],
        )
    else:
        folder = create_input_folder(
            tmp_path, search_pages=[make_search_page(0, portal, entries)]
        )
    outcomes_df = get_page_outcomes(validate_pages(read_captures(spark, folder)))
    return [
        row[1:]
        for row in collect_sorted_rows(outcomes_df, "capture_id + entry_no", *columns)
    ]


@pytest.mark.parametrize("portal", VALIDATION_CASES)
def test_reports_first_validation_error_and_offending_key(spark, tmp_path, portal):
    variants, expected_errors = zip(*VALIDATION_CASES[portal])
    assert read_variants(spark, tmp_path, portal, variants, "fault.*") == [
        error or (None, None) for error in expected_errors
    ]


def test_uncastable_values_become_null(spark, tmp_path):
    variants = [
        {
            "bedrooms": "3",
            "location.latitude": "51.25",
            "summary": "{braces}",
            "students": True,
        },
        {"bedrooms": 4.0, "location.latitude": 5e-7, "summary": 12, "students": None},
        {
            "bedrooms": "Studio",
            "location.latitude": "NaN",
            "summary": {"text": "x"},
            "students": "yes",
        },
        {"bedrooms": 2.5, "location.latitude": True, "summary": ["x"], "students": 1},
        {"bedrooms": 2**40, "location.latitude": "1d", "summary": "", "students": {}},
    ]
    columns = (
        "listing.bedrooms",
        "listing.latitude",
        "listing.description",
        "listing.students",
    )
    assert read_variants(spark, tmp_path, "a", variants, *columns) == [
        (3, 51.25, "{braces}", True),
        (4, 5e-7, "12", None),
        (None, None, None, None),
        (None, None, None, None),
        (None, None, "", None),
    ]


def test_booleans_are_not_coerced_and_non_finite_numbers_become_null(spark, tmp_path):
    variants = [
        {"displaySize": False, "commercial": "true", "location.latitude": "1e999"},
        {"displaySize": "false", "commercial": True, "location.latitude": "1e1"},
    ]
    columns = ("listing.displaySize", "listing.commercial", "listing.latitude")
    assert read_variants(spark, tmp_path, "a", variants, *columns) == [
        (None, None, None),
        ("false", True, 10),
    ]


def test_numeric_ids_are_formatted_as_plain_decimals(spark, tmp_path):
    expected_ids = {
        1.5e20: "150000000000000000000",
        10**30: "1" + 30 * "0",
        7.0: "7",
        2.5e-7: "0.00000025",
        "1.5E20": "1.5E20",
    }
    actual = read_variants(
        spark,
        tmp_path,
        "a",
        [{"id": raw_id} for raw_id in expected_ids],
        "listing.property_id",
    )
    assert actual == [(property_id,) for property_id in expected_ids.values()]


def test_portal_b_parses_room_counts_from_numbers_or_digit_strings(spark, tmp_path):
    expected_counts = {
        "-2": None,
        "+2": None,
        " 2 ": None,
        "2.0": None,
        "٢": None,
        "02": 2,
        3.0: 3,
        -1: -1,
        2.5: None,
    }
    variants = [
        {"features": [{"iconId": "bath"}, {"iconId": "bed", "content": content}]}
        for content in expected_counts
    ]
    assert read_variants(spark, tmp_path, "b", variants, "listing.bedrooms") == [
        (count,) for count in expected_counts.values()
    ]


def test_portal_b_room_counts_require_both_bed_and_bath_features(spark, tmp_path):
    def make_features(*icons):
        return {
            "features": [
                {"iconId": icon, "content": content} for icon, content in icons
            ]
        }

    variants = [
        make_features(("chair", 9), ("bath", 1), ("bed", "2"), ("bed", 7)),
        make_features(("bed", 2)),
        make_features(("bed", "Studio"), ("bath", 1)),
        make_features(("bed", 2), ("bath", None)),
    ]
    room_counts = read_variants(
        spark, tmp_path, "b", variants, "listing.bedrooms", "listing.bathrooms"
    )
    assert room_counts == [(2, 1), (None, None), (None, 1), (2, None)]


def test_portal_entries_map_to_unified_listing_schema(spark, tmp_path):
    search_pages = [
        make_search_page(1, "a", [A_ENTRY]),
        make_search_page(2, "b", [B_ENTRY]),
        make_search_page(3, "c", [make_link_entry(303), {}]),
    ]
    folder = create_input_folder(
        tmp_path,
        search_pages=search_pages,
        detail_pages=[make_detail_page(4, 303, C_ENTRY)],
    )
    listings_df = (
        listings_unified(spark, folder).drop("run_date").orderBy("listing_source")
    )
    midnight = datetime(2024, 3, 25, tzinfo=UTC)
    assert listings_df.toArrow().to_pydict() == {
        "property_id": ["101", "202", "303"],
        "transactionType": ["rent", "buy", "rent"],
        "bedrooms": [2, 3, 1],
        "bathrooms": [1, 2, 1],
        "description": ["Bright flat", "Quiet house", "Snug studio Lift, Porter"],
        "propertySubType": ["Flat", "terraced", "Studio"],
        "featuredProperty": [False, False, None],
        "price": [1500.0, 500000.0, 1000.0],
        "price_currency": ["GBP", "£", "£"],
        "rent_freq": ["monthly", None, "pcm"],
        "displayAddress": ["Mill Lane, AB1", "Kiln Road, AB2", "Weir Walk, AB1"],
        "latitude": [51.5, 51.6, 51.7],
        "longitude": [-0.1, -0.2, -0.3],
        "agent": ["Oak & Elm", "Birch Homes", "Alder Lettings"],
        "listing_url": [
            "https://www.portal-a.example/properties/101",
            "https://www.portal-b.example//details/202/",
            "https://www.portal-c.example/details/303/",
        ],
        "listing_source": ["a", "b", "c"],
        "firstVisibleDate": [midnight.replace(hour=8), midnight, midnight],
        "commercial": [False, None, False],
        "development": [False, None, True],
        "residential": [True, None, None],
        "students": [False, None, False],
        "displaySize": ["700 sq. ft.", None, None],
        "short_desc": ["2 bedroom flat", "3 bed house", "Studio to rent"],
        "capture_id": [1, 2, 4],
        "entry_no": [0, 0, 0],
    }


def test_classifies_page_status(spark, tmp_path):
    b_payload = '{"props": {"pageProps": {"regularListingsFormatted": [1]}}}'
    cases = [
        ("a", None, "FetchError", None),
        ("a", "", "NoPayload", None),
        ("a", build_html_page("a", '{\n"properties": []\n}'), "NoPayload", None),
        ("a", build_html_page("b", b_payload), "NoPayload", None),
        ("a", build_html_page("a", '{"properties": [{}'), "BadJson", None),
        ("a", build_html_page("a", '{"properties": []}; other = {}'), "BadJson", None),
        ("c", build_html_page("c", '{"properties": null}'), "BadJson", None),
        (
            "a",
            build_html_page("a", '{"properties": [null, "a\u2028b\x85"]}').replace(
                "\n", "\r\n"
            ),
            "ok",
            2,
        ),
        (
            "c",
            build_html_page("c", '{"properties": []}')
            + build_html_page("c", '{"properties": [1]}'),
            "ok",
            0,
        ),
        ("b", build_html_page("b", b_payload + "</script><script>{}"), "ok", 1),
    ]
    pages = [
        make_search_page(capture_id, portal, [], body=body)
        for capture_id, (portal, body, *_) in enumerate(cases)
    ]
    status_df = page_status(
        spark, create_input_folder(tmp_path, search_pages=pages + pages)
    )
    assert collect_sorted_rows(status_df, "capture_id", "status", "n_entries") == [
        (n, *case[2:]) for n, case in enumerate(cases)
    ]


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    payload = '{"price": null, ' + json.dumps(C_ENTRY)[1:-1] + ', "bedrooms": 9}'
    folder = create_input_folder(
        tmp_path,
        detail_pages=[make_detail_page(1, 1, {}, body=build_html_page("c", payload))],
    )
    outcomes_df = get_page_outcomes(validate_pages(read_captures(spark, folder)))
    assert collect_sorted_rows(
        outcomes_df, "fault.error_class", "listing.price", "listing.bedrooms"
    ) == [(None, 1000.0, 9)]


def test_deduplication_keeps_latest_capture_even_if_failed(spark, tmp_path):
    search_pages = [
        make_search_page(9, "a", []),
        make_search_page(9, "a", []),
        make_search_page(1, "a", None, fetched_at=run_timestamp(1)),
    ]
    detail_pages = [make_detail_page(1, 7, C_ENTRY), make_detail_page(2, 7, C_ENTRY)]
    latest_df = latest_captures(
        spark,
        create_input_folder(
            tmp_path, search_pages=search_pages, detail_pages=detail_pages
        ),
    )
    assert collect_sorted_rows(
        latest_df, "page_kind", "capture_id", "failed", "n_captures"
    ) == [
        ("detail", 2, False, 2),
        ("search", 1, True, 2),
    ]


def test_rejected_entries_are_written_with_error_context_and_raw_json(
    spark, tmp_path, output
):
    invalid_entry = with_overrides(A_ENTRY, {"location": None})
    page = make_search_page(1, "a", [None, A_ENTRY, invalid_entry, "text"])
    search_entry_rejects(
        spark, create_input_folder(tmp_path, search_pages=[page]), output
    )
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/rejected_entries"),
        "entry_no",
        "url",
        "offending_key",
        "raw_json",
    )
    assert [(*row[:3], json.loads(row[3])) for row in rejected_rows] == [
        (0, page["url"], "(the entry is no object)", None),
        (2, page["url"], "location", invalid_entry),
        (3, page["url"], "(the entry is no object)", "text"),
    ]
