"""Random input tables for fuzz tests. Only key constraints hold; the data is synthetic and deliberately corrupted."""

import json
import math
import random
from datetime import timedelta

from tests.builders import (
    A_ENTRY,
    MISSING,
    B_ENTRY,
    C_ENTRY,
    RUN_DATE,
    SITE_C,
    make_archive_row,
    with_overrides,
    archive_date,
    make_detail_page,
    make_link_entry,
    run_timestamp,
    offset_coordinates,
    make_search_page,
)

TEXTS = [
    None,
    "",
    " ",
    "\xa0\u2028",
    'a "b", \\c\r\n',
    "ÉLM  & oak",
    "élm & Oak",
    "🏠",
    "null",
    "{}",
    "all",
]
PRICE_TEXTS = [
    "£1,000 pcm",
    "£900",
    "POA",
    "",
    " £7\xa0pw ",
    "£1.2.3 pw",
    "Offers over £5,000",
    "€.5 per week",
]
DATE_TEXTS = [
    None,
    "",
    "2024-03-25",
    "2024-03-24T12:00:00Z",
    "2024-03-25 11:59:59.5",
    "31st Apr 2024",
    "soon",
]
AREAS = {
    "a": ["A^1", "A^2", "a^2", "", "É^"],
    "b": ["capital", "capital", "Capital"],
    "c": ["ab1", "e98", "ab2 ", ""],
}


def _dotted_paths(entry: dict) -> list[str]:
    nested_paths = (
        f"{key}.{path}"
        for key, value in entry.items()
        if isinstance(value, dict)
        for path in _dotted_paths(value)
    )
    return [*entry, *nested_paths]


def _entry(rng: random.Random, portal: str) -> dict:
    listing_id = rng.choice([None, *range(25)])
    text = rng.choice(TEXTS)
    price = rng.choice(PRICE_TEXTS)
    entry = {
        "a": with_overrides(
            A_ENTRY,
            {
                "id": listing_id,
                "summary": text,
                "firstVisibleDate": rng.choice(DATE_TEXTS),
            },
        ),
        "b": with_overrides(
            B_ENTRY,
            {
                "listingId": listing_id,
                "price": price,
                "publishedOn": rng.choice(DATE_TEXTS),
            },
        ),
        "c": with_overrides(
            C_ENTRY,
            {
                "id": listing_id,
                "price": price,
                "description": text,
                "for-sale?": rng.random() < 0.5,
            },
        ),
    }[portal]
    if rng.random() < 0.3:
        return with_overrides(
            entry, {rng.choice(_dotted_paths(entry)): rng.choice([None, MISSING])}
        )
    if rng.random() < 0.1:
        return entry | {
            rng.choice(["price", "location", "features", "Price"]): rng.choice(
                [7, [], {}, True]
            )
        }
    return entry


def _corrupt_capture(rng: random.Random, capture: dict) -> dict:
    body = capture["body"]
    return capture | {
        "run_date": RUN_DATE + timedelta(days=rng.choice([0, 1, 20])),
        "fetched_at": run_timestamp(
            rng.choice([0, 10, 30, 60, 720]) * rng.randrange(3)
            + rng.choice([0, 0, 1e-7])
        ),
        "body": rng.choices(
            [body, None, "", body.replace(json.dumps("price"), "price")], [20, 2, 1, 1]
        )[0],
        "fetch_error": rng.choice([None, None, "TimeoutError"]),
    }


def _random_search_page(rng: random.Random, capture_id: int) -> dict:
    portal = rng.choice("aabcc")
    n_entries = rng.choice([0, 1, 2, 3, 4, 5, 6, 7])
    if portal == "c":
        entries = [
            rng.choice(
                [
                    make_link_entry(rng.randrange(60)),
                    make_link_entry(0),
                    {"property-link": None},
                    None,
                ]
            )
            for _ in range(n_entries)
        ]
    else:
        entries = [
            _entry(rng, portal) if rng.random() < 0.95 else rng.choice([None, 7, []])
            for _ in range(n_entries)
        ]
    page_numbers = {
        "a": [0, 0, 0, 24, 48, 1008, 1032, 5, -24],
        "b": range(-1, 9),
        "c": [0, 0, 0, 1, -1],
    }
    search_columns = {
        "area": rng.choice(AREAS[portal]),
        "search_type": rng.choice(["sale", "rent"]),
        "page_no": rng.choice(page_numbers[portal]),
    }
    return _corrupt_capture(
        rng,
        make_search_page(
            capture_id,
            portal,
            entries,
            rng.choice([0, 1, 48, "5,000", "9+"]),
            **search_columns,
        ),
    )


def _random_archive_row(rng: random.Random, row_id: int) -> dict:
    def fuzz(typical_value: object, *edge_cases: object) -> object:
        return typical_value if rng.random() < 0.85 else rng.choice([None, *edge_cases])

    coordinates = offset_coordinates(rng.choice([0, 40, 90, rng.uniform(0, 3000)]), 0)
    return make_archive_row(
        row_id,
        run_date=archive_date(rng.randrange(0, 95, rng.choice([1, 7]))),
        property_id=fuzz(str(rng.randrange(500)), "", "0", "0 "),
        listing_source=rng.choice("abc"),
        transactiontype=fuzz(rng.choice(["buy", "rent"]), "sale", "Buy"),
        bedrooms=fuzz(rng.choice([1, 2]), -1, 0, 7, 2**31 - 1),
        bathrooms=fuzz(1, -(2**31)),
        price=fuzz(
            rng.choice([95.0, 100.0, 105.0, 301.0]),
            0.0,
            -0.0,
            -1.0,
            0.49,
            1e18,
            1e300,
            math.inf,
            math.nan,
        ),
        price_currency=fuzz("£", "GBP", "O", ""),
        rent_freq=fuzz("pcm", "pw", "yearly", "quarterly", "pw)"),
        displayaddress=fuzz(f"Mill Lane, AB{rng.randrange(9)}", "ab1 2cd", *TEXTS),
        latitude=fuzz(coordinates["latitude"], 0.0, 90.0, -90.0, 91.0, math.nan),
        longitude=fuzz(coordinates["longitude"], -0.0, 180.0, -180.0, math.inf),
        agent=fuzz("Oak", *TEXTS),
        description=fuzz(
            rng.choice(["Two bed flat. Garden; lift.", "GARAGE, gardens"]), *TEXTS
        ),
        propertysubtype=fuzz(rng.choice(["Flat", "semi_detached"]), *TEXTS),
        displaysize=fuzz(
            f"{rng.randrange(3)},000 sq ft", "5.5sq. m", "9" * 30 + " sq m", *TEXTS
        ),
        listing_url=fuzz(f"{SITE_C}/details/{rng.randrange(3000)}//"),
        commercial=fuzz(False, True),
        students=fuzz(False, True),
    )


def _random_saved_search(rng: random.Random, search_id: int | None) -> dict:
    def fuzz(typical_value: object, *edge_cases: object) -> object:
        return typical_value if rng.random() < 0.8 else rng.choice([None, *edge_cases])

    coordinates = offset_coordinates(rng.uniform(0, 30_000), -7_000)
    return {
        "search_id": search_id,
        "deal": fuzz(rng.choice(["sale", "rent"]), "buy", ""),
        "min_bedrooms": fuzz(rng.randrange(4), -(2**31), 2**31 - 1),
        "min_amount": fuzz(
            rng.choice([0.0, 1000.0, 1500.0]), -math.inf, math.inf, math.nan
        ),
        "max_amount": fuzz(
            rng.choice([1000.0, 1500.0, 5e5]), -1.0, 1e308, math.inf, math.nan
        ),
        "latitude": fuzz(coordinates["latitude"], 0.0, -90.0, 91.0, math.nan),
        "longitude": fuzz(coordinates["longitude"], 0.0, 180.0, math.inf),
        "radius_m": fuzz(rng.choice([500, 5_000, 40_000]), 0, -1, 2**31 - 1),
    }


def _random_log_line(rng: random.Random) -> str:
    timestamp = (
        f"2024-02-{rng.choice(['28', '29', '30'])} {rng.choice(['23', '25'])}:59:59,999"
    )
    message = rng.choice(
        [
            "KeyError: https://x",
            "9 - https://y",
            "job took 1.5 minutes to run.",
            "",
            "é\nhttps://z",
        ]
    )
    line = f"{timestamp} - {rng.choice(['log', '-', ''])} - {rng.choice(['ERROR', 'INFO'])} - {message}"
    return line if rng.random() < 0.8 else line[: rng.randrange(len(line))]


def generate_fuzz_tables(seed: int) -> dict[str, list]:
    """Generate all input tables, as keyword arguments for ``create_input_folder``."""
    rng = random.Random(seed)

    def sample_ids(count: int) -> list[int]:
        return rng.sample([-(2**63), 2**63 - 1, *range(-5, count - 7)], count)

    def with_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 3)

    row_ids = sample_ids(1200)
    detail_pages = [
        _corrupt_capture(
            rng, make_detail_page(capture_id, rng.randrange(50), _entry(rng, "c"))
        )
        for capture_id in sample_ids(200)
    ]
    return {
        "search_areas": with_duplicates(
            list(zip([*AREAS["a"], None], ["AB1", "E98", "AB2 ", "", None, "ab1"]))
        ),
        "area_exclusions": [("AB1",), (None,), ("AB2",)],
        "search_pages": with_duplicates(
            [_random_search_page(rng, capture_id) for capture_id in sample_ids(500)]
        ),
        "detail_pages": with_duplicates(detail_pages),
        "listing_archive": [_random_archive_row(rng, row_id) for row_id in row_ids],
        "crawl_log": with_duplicates(
            [(line_id, "run.log", _random_log_line(rng)) for line_id in sample_ids(300)]
        ),
        "match_labels": [
            (
                label_id,
                *rng.choices([*row_ids, 10**9], k=2),
                rng.choice([True, False, None]),
            )
            for label_id in sample_ids(200)
        ],
        "saved_searches": with_duplicates(
            [
                _random_saved_search(rng, search_id)
                for search_id in [None, *sample_ids(200), *range(20)]
            ]
        ),
    }
