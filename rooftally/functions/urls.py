"""Expressions for building and normalizing portal URLs."""

from rooftally.functions.sql import case_when, literal

BASE_URLS = {
    "a": "https://www.portal-a.example",
    "b": "https://www.portal-b.example",
    "c": "https://www.portal-c.example",
}

# Search paths, limited to the last 24 hours: %1$s is 'for-sale' or 'to-rent', %2$s the area, %3$s the page.
SEARCH_PATHS = {
    "a": "/property-%1$s/find.html?locationIdentifier=%2$s&index=%3$s"
    "&propertyTypes=&maxDaysSinceAdded=1&mustHave=&dontShow=&furnishTypes=&keywords=",
    "b": "/%1$s/property/capital/?q=Capital&search_source=home&chain_free=&added=24_hours&pn=%3$s",
    "c": "/%1$s/property/%2$s/?page=%3$s&recently-added=24-hours&view=grid",
}


def build_search_url(
    portal: str = "portal",
    search_type: str = "search_type",
    area: str = "area",
    page_no: str = "page_no",
) -> str:
    """Build the URL of a search page. Only the '^' in portal a's area ids is percent-encoded."""
    template = case_when(
        (f"{portal} = '{name}'", literal(BASE_URLS[name] + SEARCH_PATHS[name]))
        for name in BASE_URLS
    )
    search_type_slug = f"IF({search_type} = 'sale', 'for-sale', 'to-rent')"
    escaped_area = f"IF({portal} = 'a', replace({area}, '^', '%5E'), {area})"
    return f"format_string({template}, {search_type_slug}, {escaped_area}, {page_no})"


def build_portal_url(portal: str, path: str) -> str:
    """Append ``path`` unchanged to the portal's base URL; null if the path is null."""
    return f"concat({literal(BASE_URLS[portal])}, {path})"


def strip_trailing_slashes(url: str) -> str:
    """Strip trailing slashes so that equivalent detail URLs compare equal."""
    return f"trim(TRAILING '/' FROM {url})"
