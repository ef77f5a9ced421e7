"""Test saved search matching against brute force, and that each alert is emitted once. All searches are synthetic."""

import random

from rooftally.market.saved_searches import match_saved_searches, saved_search_alerts
from rooftally.sources.tables import SCHEMAS
from tests.builders import (
    B_ENTRY,
    make_archive_row,
    with_overrides,
    archive_date,
    make_dataframe,
    create_input_folder,
    haversine_metres,
    offset_coordinates,
    collect_sorted_rows,
    make_search_page,
)


def matches_search(row, search):
    return (
        search["deal"] == {"buy": "sale", "rent": "rent"}[row["transactiontype"]]
        and row["bedrooms"] >= (search["min_bedrooms"] or 0)
        and (search["min_amount"] or 0)
        <= row["price"]
        <= (search["max_amount"] or row["price"])
        and haversine_metres(row, search) <= search["radius_m"]
    )


def test_matches_agree_with_brute_force_across_scales_and_skewed_locations(spark):
    rng = random.Random(21)

    def random_location():
        origin = rng.choice([(51.5, 0.0), (60.0, 179.999)])
        return offset_coordinates(
            *(rng.choice([0, rng.uniform(-3000, 3000)]) for _ in "xy"), origin
        )

    def random_amount():
        return float(rng.choice([800, 1000, round(10 ** rng.uniform(0, 7))]))

    rows = [
        make_archive_row(
            n,
            property_id=str(n // 2),
            run_date=archive_date(n % 2),
            price=random_amount(),
            rent_freq="pcm",
            **random_location(),
        )
        | {"transactiontype": rng.choice(["buy", "rent"]), "bedrooms": rng.randrange(4)}
        for n in range(300)
    ]
    searches = [
        {
            "search_id": n,
            "deal": rng.choice(["sale", "rent"]),
            "min_bedrooms": rng.choice([None, 1, 3]),
            **random_location(),
        }
        | {
            limit: rng.choice([None, random_amount(), random_amount(), random_amount()])
            for limit in ("min_amount", "max_amount")
        }
        | {"radius_m": rng.choice([0, 64, 500, 1025, 3000, 30_000_000])}
        for n in range(300)
    ]
    expected = {
        (search["search_id"], row["property_id"]): (
            row["run_date"],
            row["price"],
            haversine_metres(row, search),
        )
        for row in reversed(rows)
        for search in searches
        if matches_search(row, search)
    }
    listings = make_dataframe(spark, rows, SCHEMAS["listing_archive"])
    saved_searches = make_dataframe(spark, searches, SCHEMAS["saved_searches"])
    matches = match_saved_searches(listings, saved_searches, searches_per_block=2).drop(
        "listing_source", "listing_url"
    )
    assert len(expected) > 1000 and collect_sorted_rows(matches) == sorted(
        (*key, *values) for key, values in expected.items()
    )


def test_full_incremental_and_repeated_runs_emit_each_alert_once(spark, tmp_path):
    prices = ["£510,000", "£500,000", "£400,000"]
    pages = [
        make_search_page(
            n, "b", [with_overrides(B_ENTRY, {"price": text})], run_date=archive_date(n)
        )
        for n, text in enumerate(prices)
    ]
    base_search = {
        "deal": "sale",
        "min_bedrooms": 3,
        "radius_m": 700,
        **offset_coordinates(700, 0, (51.6, -0.2)),
    }
    searches = [
        base_search | {"search_id": 1, "max_amount": 500_000.0},
        base_search
        | {"search_id": 2, "min_amount": 400_000.0, "max_amount": 499_999.0},
        base_search | {"search_id": 3, "radius_m": 699},
    ]
    folder = create_input_folder(tmp_path, search_pages=pages, saved_searches=searches)
    full_run_alerts = saved_search_alerts(spark, folder, f"{tmp_path}/together")
    assert collect_sorted_rows(
        full_run_alerts, "search_id", "run_date", "amount", "distance_m"
    ) == [
        (1, archive_date(1), 500_000, 700),
        (2, archive_date(2), 400_000, 700),
    ]
    for run_dates in ([archive_date(0), archive_date(1)], [archive_date(2)], None):
        incremental_alerts = saved_search_alerts(
            spark, folder, f"{tmp_path}/singly", run_dates
        )
    assert collect_sorted_rows(incremental_alerts) == collect_sorted_rows(
        full_run_alerts
    )
