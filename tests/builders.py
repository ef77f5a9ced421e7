"""Builders for small test input tables. All pages, listings and agents are synthetic."""

import copy
import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rooftally.functions.geo import EARTH_RADIUS_M
from rooftally.sources.tables import SCHEMAS

RUN_DATE = date(2024, 3, 25)
NOON = datetime(2024, 3, 25, 12, tzinfo=UTC)
SITE_C = "https://www.portal-c.example"
DEFAULT_SEARCH_AREAS = [{"outcode": "AREA^1", "pincode": "AB1"}]

# Sentinel value that tells ``with_overrides`` to remove the key.
MISSING = object()

_ALL_SCHEMAS = SCHEMAS | {
    "search_areas": "outcode STRING, pincode STRING",
    "area_exclusions": "pincode STRING",
}
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

A_ENTRY = {
    "id": 101,
    "transactionType": "rent",
    "bedrooms": 2,
    "bathrooms": 1,
    "summary": "Bright flat",
    "propertySubType": "Flat",
    "featuredProperty": False,
    "price": {"amount": 1500, "currencyCode": "GBP", "frequency": "monthly"},
    "displayAddress": "Mill Lane, AB1",
    "location": {"latitude": 51.5, "longitude": -0.1},
    "customer": {"brandTradingName": "Oak & Elm"},
    "propertyUrl": "/properties/101",
    "firstVisibleDate": "2024-03-25T08:00:00Z",
    "commercial": False,
    "development": False,
    "residential": True,
    "students": False,
    "displaySize": "700 sq. ft.",
    "propertyTypeFullDescription": "2 bedroom flat",
}
B_ENTRY = {
    "listingId": "202",
    "features": [{"iconId": "bed", "content": 3}, {"iconId": "bath", "content": "2"}],
    "summaryDescription": "Quiet house",
    "propertyType": "terraced",
    "featuredType": None,
    "price": "£500,000",
    "address": "Kiln Road, AB2",
    "location": {"coordinates": {"latitude": 51.6, "longitude": -0.2}},
    "branch": {"name": "Birch Homes"},
    "listingUris": {"detail": "/details/202/"},
    "publishedOn": "25th Mar 2024",
    "title": "3 bed house",
}
C_ENTRY = {
    "id": "303",
    "for-sale?": False,
    "bedrooms": 1,
    "bathrooms": 1,
    "description": "<p>Snug studio</p>",
    "features": [{"feature": "Lift"}, {"feature": "Porter"}],
    "humanised-property-type": "Studio",
    "price": "£1,000 pcm (£231 pw)",
    "display_address": "Weir Walk, AB1",
    "location": {"lat": 51.7, "lon": -0.3},
    "agent": {"company_name": "Alder Lettings"},
    "canonical-url": f"{SITE_C}/details/303/",
    "commercial?": False,
    "development-property?": True,
    "student?": False,
    "property-title": "Studio to rent",
}


def with_overrides(entry: dict, overrides: dict[str, object]) -> dict:
    """Return a deep copy of an entry with the values at the given dotted paths overridden."""
    entry = copy.deepcopy(entry)
    for path, value in overrides.items():
        *parent_keys, key = path.split(".")
        node = entry
        for parent_key in parent_keys:
            node = node[parent_key]
        if value is MISSING:
            del node[key]
        else:
            node[key] = value
    return entry


def build_html_page(portal: str, payload: str, prefix_html: str = "") -> str:
    """Embed a payload in an HTML page in the portal's format."""
    scripts = {
        "a": f"<script>window.jsonModel = {payload}</script>",
        "b": f'<script id="__NEXT_DATA__" type="application/json">{payload}</script>',
        "c": f"<script>\n__OTM__.jsonData = {payload};\n</script>",
    }
    return f"<html>\n{prefix_html}\n{scripts[portal]}\n</html>"


def make_search_page(
    capture_id: int,
    portal: str,
    entries: list | None,
    count: object = 1,
    **columns: object,
) -> dict:
    """Build a search_pages row, by default a planned first page. ``entries=None`` simulates a failed fetch."""
    if portal == "b":
        payload = {"props": {"pageProps": {"regularListingsFormatted": entries}}}
        prefix_html = ""
    else:
        payload = {"properties": entries}
        prefix_html = f'<span class="searchHeader-resultCount">{count}</span>'
    return {
        "capture_id": capture_id,
        "run_date": RUN_DATE,
        "portal": portal,
        "search_type": "sale",
        "area": {"a": "AREA^1", "b": "capital", "c": "ab1"}[portal],
        "page_no": int(portal == "b"),
        "url": f"https://www.portal-{portal}.example/search/{capture_id}",
        "body": (
            None
            if entries is None
            else build_html_page(portal, json.dumps(payload), prefix_html)
        ),
        "fetch_error": "TimeoutError" if entries is None else None,
        "fetched_at": NOON,
    } | columns


def make_link_entry(listing_id: int) -> dict:
    """Build a portal c search result entry that links to a detail page."""
    return {"property-link": f"/details/{listing_id}/"}


def make_detail_page(
    capture_id: int, listing_id: int, entry: dict | None, **columns: object
) -> dict:
    """Build a detail_pages row for ``make_link_entry(listing_id)``. ``entry=None`` simulates a failed fetch."""
    return {
        "capture_id": capture_id,
        "run_date": RUN_DATE,
        "url": f"{SITE_C}/details/{listing_id}/",
        "body": None if entry is None else build_html_page("c", json.dumps(entry)),
        "fetch_error": "TimeoutError" if entry is None else None,
        "fetched_at": NOON,
    } | columns


def archive_date(offset_days: int) -> date:
    """Return the archive date ``offset_days`` after Monday 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=offset_days)


def run_timestamp(offset_minutes: float) -> datetime:
    """Return the timestamp ``offset_minutes`` after noon on the run date."""
    return NOON + timedelta(minutes=offset_minutes)


def make_archive_row(row_id: int, **columns: object) -> dict:
    """Build a listing_archive row. By default each row ID is a distinct listing."""
    return {
        "row_id": row_id,
        "run_date": archive_date(0),
        "property_id": str(row_id),
        "listing_source": "a",
        "transactiontype": "buy",
        "bedrooms": 2,
        "price": 300_000.0,
        "price_currency": "GBP",
        "displayaddress": "Mill Lane, AB1",
        "agent": "Oak & Elm",
    } | columns


def offset_coordinates(
    north_m: float, east_m: float, origin: tuple[float, float] = (51.5, 0.0)
) -> dict:
    """Return the latitude and longitude at the given offset in metres from ``origin``."""
    latitude = origin[0] + math.degrees(north_m / EARTH_RADIUS_M)
    longitude = origin[1] + math.degrees(east_m / EARTH_RADIUS_M) / math.cos(
        math.radians(origin[0])
    )
    return {"latitude": min(latitude, 90.0), "longitude": (longitude + 180) % 360 - 180}


def haversine_metres(point_a: dict, point_b: dict) -> int:
    """Return the haversine distance between two points, rounded to the nearest metre."""
    delta_lat, delta_lon = (
        math.radians(point_a[name] - point_b[name])
        for name in ("latitude", "longitude")
    )
    cos_lat_product = math.cos(math.radians(point_a["latitude"])) * math.cos(
        math.radians(point_b["latitude"])
    )
    half_chord = math.sqrt(
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return math.floor(2 * EARTH_RADIUS_M * math.asin(half_chord) + 0.5)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples and a DDL schema of primitive types."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_types = {
        name: _ARROW_TYPES[sql_type.upper()] for name, sql_type in columns.items()
    }
    return pa.Table.from_pylist(records, pa.schema(arrow_types))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def deliver(folder: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Append one Parquet file to each named table in an input folder, and return the folder."""
    for name, rows in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, _ALL_SCHEMAS[name])
        )
        # Write to a hidden file and then rename it, so that a running stream never reads a partial file.
        temp_file = folder / f"{name}.parquet" / ".draft"
        pq.write_table(table, temp_file)
        temp_file.rename(temp_file.with_name(f"{uuid4().hex}.parquet"))
    return str(folder)


def create_input_folder(tmp_path: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Create an input folder with the given tables.

    ``search_areas`` defaults to ``DEFAULT_SEARCH_AREAS``; the other tables default to empty.
    """
    return deliver(
        tmp_path / uuid4().hex,
        **dict.fromkeys(_ALL_SCHEMAS, ())
        | {"search_areas": DEFAULT_SEARCH_AREAS}
        | tables,
    )


def write_landing_file(
    landing_dir: Path, captures: Iterable[dict], *extra_lines: str
) -> str:
    """Add a JSON Lines file to a landing folder, and return the folder."""
    records = (
        {"page_kind": "search" if "area" in row else "detail"} | row for row in captures
    )
    lines = [*(json.dumps(record, default=str) for record in records), *extra_lines]
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / f"{uuid4().hex}.jsonl").write_text("\n".join(lines))
    return str(landing_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with nulls first and timezone-aware timestamps."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
