"""Audit the parsing rules by comparing parsed fields with their raw values across all captures."""

from pyspark.sql import DataFrame, SparkSession

from rooftally.functions import prices
from rooftally.functions.dates import is_valid_date, parse_published_at
from rooftally.functions.json_values import is_unpacked, as_strict_string
from rooftally.functions.sql import named_struct, with_columns
from rooftally.portals import portal_a, portal_b, portal_c
from rooftally.portals.entries import field
from rooftally.portals.pages import A_SEARCH, B_SEARCH, C_DETAIL, read_entries
from rooftally.sources.tables import read_captures


def portal_b_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each portal b price string with its parsed amount, currency and rent frequency."""
    reader = portal_b.FORMAT.read(as_strict_string(field("price")))
    raw_prices = (
        read_entries(read_captures(spark, input_dir, "search"), {B_SEARCH: reader})
        .filter("entry IS NOT NULL")
        .selectExpr(
            "capture_id",
            "entry_no",
            "entry AS price_text",
            f"{portal_b.IS_RENT} AS is_rent",
        )
        .distinct()
    )
    return with_columns(
        raw_prices, **prices.parse_price_from_text("price_text", "is_rent")._asdict()
    ).drop("is_rent")


def portal_c_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each portal c price string with its parsed fields, flagging rents that lack a frequency."""
    reader = portal_c.FORMAT.read(
        named_struct(
            price_text=as_strict_string(field("price")), is_rent=portal_c.IS_RENT
        )
    )
    raw_prices = (
        read_entries(read_captures(spark, input_dir, "detail"), {C_DETAIL: reader})
        .selectExpr("capture_id", "entry.*")
        .filter("price_text IS NOT NULL")
        .distinct()
    )
    price_exprs = prices.parse_price_from_tokens("price_text", "is_rent")._asdict()
    return with_columns(
        raw_prices,
        **price_exprs,
        too_short=prices.is_missing_rent_token("price_text", "is_rent"),
    ).drop("is_rent")


def portal_b_rooms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the bedroom and bathroom counts parsed from each portal b feature list (both set or both null)."""
    columns = portal_b.FORMAT.columns
    rooms = named_struct(bedrooms=columns["bedrooms"], bathrooms=columns["bathrooms"])
    reader = portal_b.FORMAT.read(
        f"IF({is_unpacked(field('features'))}, {rooms}, NULL)"
    )
    entries = read_entries(
        read_captures(spark, input_dir, "search"), {B_SEARCH: reader}
    )
    return (
        entries.filter("entry IS NOT NULL")
        .selectExpr("capture_id", "entry_no", "entry.*")
        .distinct()
    )


def portal_c_descriptions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the description and features of each valid detail page as one line of plain text."""
    reader = portal_c.FORMAT.outcome(["description"])
    entries = read_entries(
        read_captures(spark, input_dir, "detail"), {C_DETAIL: reader}
    )
    return (
        entries.filter("entry.fault IS NULL")
        .selectExpr("capture_id", "entry.listing.description")
        .distinct()
    )


def first_visible_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each publication date string on portals a and b with its parsed timestamp and a validity flag."""
    readers = {
        A_SEARCH: portal_a.FORMAT.read(portal_a.DATE_TEXT),
        B_SEARCH: portal_b.FORMAT.read(portal_b.DATE_TEXT),
    }
    entries = read_entries(read_captures(spark, input_dir, "search"), readers)
    raw_dates = entries.selectExpr(
        "capture_id", "entry_no", "entry AS date_text"
    ).distinct()
    return with_columns(
        raw_dates,
        first_visible=parse_published_at("date_text"),
        is_valid=is_valid_date("date_text"),
    )
