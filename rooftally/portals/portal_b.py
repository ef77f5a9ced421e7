"""Entry format for portal b: display strings from search pages. The search type determines sale or rent."""

from rooftally.functions import prices
from rooftally.functions.dates import is_valid_date, parse_published_at
from rooftally.functions.json_values import (
    JsonValue,
    get_path,
    as_identifier,
    is_text,
    as_double,
    as_count,
    text,
)
from rooftally.functions.urls import build_portal_url
from rooftally.portals.entries import EntryCheck, EntryFormat, field
from rooftally.portals.pages import B_SEARCH

DATE_TEXT = field("publishedOn").unpacked
IS_RENT = "search_type != 'sale'"
_FEATURE_VARIANTS = get_path(
    "entry", ".features", "ARRAY<STRUCT<iconId: STRING, content: VARIANT>>"
)
_FEATURES = JsonValue(field("features").unpacked, _FEATURE_VARIANTS)


def _first_feature(icon: str, accessor: str = "") -> JsonValue:
    has_icon = f"feature -> feature.iconId = '{icon}'"
    return JsonValue(
        *(f"get(filter({features}, {has_icon}), 0){accessor}" for features in _FEATURES)
    )


def _room_count(icon: str, required_icon: str) -> str:
    """Return SQL for the count in the first feature with ``icon``; null if no feature has ``required_icon``."""
    return f"IF(isnotnull({_first_feature(required_icon).unpacked}), {as_count(_first_feature(icon, '.content'))}, NULL)"


FORMAT = EntryFormat(
    layout=B_SEARCH,
    required=(
        "listingId",
        "features",
        "summaryDescription",
        "propertyType",
        "featuredType",
        "price",
        "address",
        "location.coordinates.latitude",
        "location.coordinates.longitude",
        "branch.name",
        "listingUris.detail",
        "publishedOn",
        "title",
    ),
    lists={"features": ("iconId", "content")},
    typed={"price": is_text, "listingUris.detail": is_text},
    checks=(EntryCheck("BadValue", "publishedOn", f"NOT {is_valid_date(DATE_TEXT)}"),),
    # Map each listing column to its source JSON field.
    columns={
        "property_id": as_identifier(field("listingId")),
        "transactionType": f"IF({IS_RENT}, 'rent', 'buy')",
        "bedrooms": _room_count("bed", "bath"),
        "bathrooms": _room_count("bath", "bed"),
        "description": text(field("summaryDescription")),
        "propertySubType": text(field("propertyType")),
        "featuredProperty": f"isnotnull({field('featuredType').unpacked})",
        **prices.parse_price_from_text(field("price").unpacked, IS_RENT)._asdict(),
        "displayAddress": text(field("address")),
        "latitude": as_double(field("location.coordinates.latitude")),
        "longitude": as_double(field("location.coordinates.longitude")),
        "agent": text(field("branch.name")),
        # The resulting double slash is intentional: it matches portal b's URLs in the archive.
        "listing_url": build_portal_url(
            "b", f"concat('/', {field('listingUris.detail').unpacked})"
        ),
        "firstVisibleDate": parse_published_at(DATE_TEXT),
        "short_desc": text(field("title")),
    },
)
