"""Entry format for portal c: search pages contain links, and each detail page contains one listing."""

from rooftally.functions import prices
from rooftally.functions.dates import MICROS_PER_DAY, floor_timestamp
from rooftally.functions.html import flatten_description
from rooftally.functions.json_values import (
    JsonValue,
    get_path,
    as_boolean,
    as_identifier,
    is_text,
    is_true,
    as_double,
    as_strict_string,
    text,
    as_int,
)
from rooftally.functions.urls import build_portal_url
from rooftally.portals.entries import EntryCheck, EntryFormat, field
from rooftally.portals.pages import C_DETAIL

# Extracts the detail page URL from a search entry; null for an advert.
LINK = build_portal_url(
    "c",
    as_strict_string(
        JsonValue(
            get_path("entry", ".property-link", "STRING"),
            get_path("entry", ".property-link"),
        )
    ),
)

IS_RENT = f"(NOT {is_true(field('for-sale?'))})"
_PRICE_TEXT = field("price").unpacked
_FEATURE_TEXTS = field("features").unpacked + ".feature"
_FEATURE_VARIANTS = (
    get_path("entry", ".features", "ARRAY<STRUCT<feature: VARIANT>>") + ".feature"
)
_LACKS_FEATURE_TEXT = f"exists({_FEATURE_TEXTS}, feature -> feature IS NULL)"


def _any_feature(condition: str) -> str:
    return f"exists({_FEATURE_VARIANTS}, feature -> {condition})"


FORMAT = EntryFormat(
    layout=C_DETAIL,
    required=(
        "id",
        "for-sale?",
        "bedrooms",
        "bathrooms",
        "description",
        "features",
        "humanised-property-type",
        "price",
        "display_address",
        "location.lat",
        "location.lon",
        "agent.company_name",
        "canonical-url",
        "commercial?",
        "development-property?",
        "student?",
        "property-title",
    ),
    optional=("minimum-area",),
    lists={"features": ("feature",)},
    typed={"price": is_text, "description": is_text},
    checks=(
        EntryCheck(
            "MissingKey",
            "features.feature",
            f"{_LACKS_FEATURE_TEXT} AND {_any_feature('feature IS NULL')}",
        ),
        EntryCheck("NullValue", "features.feature", _LACKS_FEATURE_TEXT),
        EntryCheck(
            "BadValue",
            "features.feature",
            _any_feature("schema_of_variant(feature) != 'STRING'"),
        ),
        EntryCheck(
            "ShortPrice", "price", prices.is_missing_rent_token(_PRICE_TEXT, IS_RENT)
        ),
    ),
    # Map each listing column to its source JSON field.
    columns={
        "property_id": as_identifier(field("id")),
        "transactionType": f"IF({IS_RENT}, 'rent', 'buy')",
        "bedrooms": as_int(field("bedrooms")),
        "bathrooms": as_int(field("bathrooms")),
        "description": flatten_description(
            field("description").unpacked, _FEATURE_TEXTS
        ),
        "propertySubType": text(field("humanised-property-type")),
        **prices.parse_price_from_tokens(_PRICE_TEXT, IS_RENT)._asdict(),
        "displayAddress": text(field("display_address")),
        "latitude": as_double(field("location.lat")),
        "longitude": as_double(field("location.lon")),
        "agent": text(field("agent.company_name")),
        "listing_url": text(field("canonical-url")),
        # Use the fetch date: portal c provides no date, but its searches cover only the last 24 hours.
        "firstVisibleDate": floor_timestamp("fetched_at", MICROS_PER_DAY),
        "commercial": as_boolean(field("commercial?")),
        "development": as_boolean(field("development-property?")),
        "students": as_boolean(field("student?")),
        "displaySize": text(field("minimum-area")),
        "short_desc": text(field("property-title")),
    },
)
