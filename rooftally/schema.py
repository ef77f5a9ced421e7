"""Column names, types and keys shared by all jobs."""

from collections.abc import Mapping

PORTALS = ("a", "b", "c")

# The 23 listing columns, in published order.
LISTING_TYPES = {
    "property_id": "STRING",
    "transactionType": "STRING",
    "bedrooms": "INT",
    "bathrooms": "INT",
    "description": "STRING",
    "propertySubType": "STRING",
    "featuredProperty": "BOOLEAN",
    "price": "DOUBLE",
    "price_currency": "STRING",
    "rent_freq": "STRING",
    "displayAddress": "STRING",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
    "agent": "STRING",
    "listing_url": "STRING",
    "listing_source": "STRING",
    "firstVisibleDate": "TIMESTAMP",
    "commercial": "BOOLEAN",
    "development": "BOOLEAN",
    "residential": "BOOLEAN",
    "students": "BOOLEAN",
    "displaySize": "STRING",
    "short_desc": "STRING",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)

# Lineage columns that trace a listing row back to its source entry.
LINEAGE_TYPES = {"run_date": "DATE", "capture_id": "BIGINT", "entry_no": "INT"}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)

# One row per fetch of a search or detail page. Detail pages have no search_type, area or page_no.
CAPTURE_TYPES = {
    "page_kind": "STRING",
    "capture_id": "BIGINT",
    "run_date": "DATE",
    "portal": "STRING",
    "search_type": "STRING",
    "area": "STRING",
    "page_no": "INT",
    "url": "STRING",
    "body": "STRING",
    "fetch_error": "STRING",
    "fetched_at": "TIMESTAMP",
}

# One row per rejected page or entry. entry_no is null for page-level errors.
QUARANTINE_TYPES = {
    "run_date": "DATE",
    "portal": "STRING",
    "url": "STRING",
    "page_kind": "STRING",
    "error_class": "STRING",
    "detail": "STRING",
    "capture_id": "BIGINT",
    "entry_no": "INT",
}

CAPTURE_KEY = ("capture_id", "page_kind")
SEARCH_KEY = ("run_date", "portal", "search_type", "area")
SEARCH_PAGE_KEY = (*SEARCH_KEY, "page_no")
DETAIL_PAGE_KEY = ("run_date", "url")
LISTING_KEY = ("listing_source", "property_id")


def ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
