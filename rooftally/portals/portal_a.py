"""Entry schema for portal a, which embeds typed JSON in its search pages."""

from rooftally.functions.dates import is_valid_date, parse_published_at
from rooftally.functions.json_values import (
    as_boolean,
    as_identifier,
    is_absent,
    is_number,
    is_unpacked,
    as_double,
    text,
    as_int,
)
from rooftally.functions.urls import build_portal_url
from rooftally.portals.entries import EntryCheck, EntryFormat, field
from rooftally.portals.pages import A_SEARCH

DATE_TEXT = field("firstVisibleDate").unpacked
_IS_RENT = f"{field('transactionType').unpacked} = 'rent'"
_LACKS_FREQUENCY = f"{_IS_RENT} AND {is_unpacked(field('price'))} AND {is_absent(field('price.frequency'))}"

FORMAT = EntryFormat(
    layout=A_SEARCH,
    required=(
        "id",
        "transactionType",
        "bedrooms",
        "bathrooms",
        "summary",
        "propertySubType",
        "featuredProperty",
        "price.amount",
        "price.currencyCode",
        "displayAddress",
        "location.latitude",
        "location.longitude",
        "customer.brandTradingName",
        "propertyUrl",
        "firstVisibleDate",
        "commercial",
        "development",
        "residential",
        "students",
        "displaySize",
        "propertyTypeFullDescription",
    ),
    optional=("price.frequency",),
    typed={"price.amount": is_number},
    checks=(
        EntryCheck("MissingKey", "price.frequency", _LACKS_FREQUENCY),
        EntryCheck("BadValue", "firstVisibleDate", f"NOT {is_valid_date(DATE_TEXT)}"),
    ),
    # Map each listing column to its source JSON field.
    columns={
        "property_id": as_identifier(field("id")),
        "transactionType": text(field("transactionType")),
        "bedrooms": as_int(field("bedrooms")),
        "bathrooms": as_int(field("bathrooms")),
        "description": text(field("summary")),
        "propertySubType": text(field("propertySubType")),
        "featuredProperty": as_boolean(field("featuredProperty")),
        "price": as_double(field("price.amount")),
        "price_currency": text(field("price.currencyCode")),
        "rent_freq": f"IF({_IS_RENT}, {text(field('price.frequency'))}, NULL)",
        "displayAddress": text(field("displayAddress")),
        "latitude": as_double(field("location.latitude")),
        "longitude": as_double(field("location.longitude")),
        "agent": text(field("customer.brandTradingName")),
        "listing_url": build_portal_url("a", text(field("propertyUrl"))),
        "firstVisibleDate": parse_published_at(DATE_TEXT),
        "commercial": as_boolean(field("commercial")),
        "development": as_boolean(field("development")),
        "residential": as_boolean(field("residential")),
        "students": as_boolean(field("students")),
        "displaySize": text(field("displaySize")),
        "short_desc": text(field("propertyTypeFullDescription")),
    },
)
