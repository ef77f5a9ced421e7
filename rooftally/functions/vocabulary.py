"""Normalize portal-specific values to a common vocabulary. The expressions reference listing columns by name."""

from rooftally.functions.sql import case_when, let, literal
from rooftally.functions.text import (
    extract,
    extract_nth_match,
    contains_word,
    normalize_whitespace,
)

SQUARE_FEET_PER_SQUARE_METRE = 10.7639

AMENITIES = (
    "garden",
    "parking",
    "balcony",
    "garage",
    "lift",
    "furnished",
    "refurbished",
)

# Lowercase phrases that agents use for a home in poor repair.
_NEEDS_WORK_PHRASES = (
    "needs work",
    "in need of",
    "renovator",
    "modernisation",
    "requires updating",
    "needs updating",
)

_DISTRICT_PATTERN = (
    r"(?s)\A.*(?<![A-Za-z0-9])([A-Za-z]{1,3}[0-9]{1,2}[A-Za-z]?)(?![A-Za-z0-9])"
)
_FLOOR_AREA_PATTERN = r"(?i)([0-9]+(?:\.[0-9]+)?) *sq\.? (ft|m)"
_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"


def is_positive(number: str) -> str:
    """Check whether a double is finite and greater than zero."""
    return f"({number} > 0 AND {number} < double('Infinity'))"


def deal() -> str:
    """Normalize the transaction type to 'sale' or 'rent'; null for any other type."""
    return case_when(
        [
            ("transactiontype IN ('buy', 'sale')", "'sale'"),
            ("transactiontype = 'rent'", "'rent'"),
        ]
    )


def amount() -> str:
    """Return the sale price or monthly rent, rounded to whole pounds; null if the price fails validation."""
    monthly_rent = case_when(
        [
            ("rent_freq IN ('monthly', 'pcm')", "price"),
            ("rent_freq IN ('weekly', 'pw')", "price * 52 / 12"),
            ("rent_freq = 'quarterly'", "price / 3"),
            ("rent_freq = 'yearly'", "price / 12"),
        ]
    )
    amount_gbp = (
        f"CASE {deal()} WHEN 'sale' THEN price WHEN 'rent' THEN {monthly_rent} END"
    )
    is_valid = f"price_currency IN ('GBP', '£') AND {amount_gbp} >= 0.5 AND {amount_gbp} < double('Infinity')"
    return f"IF({is_valid}, round({amount_gbp}), NULL)"


def district() -> str:
    """Extract the last word of the address that looks like a postcode district, uppercased."""
    return f"upper({extract_nth_match('displayaddress', _DISTRICT_PATTERN)})"


def agent_name() -> str:
    """Lowercase the agent name and normalize its whitespace; null if blank."""
    return f"nullif({normalize_whitespace('lower(agent)')}, '')"


def extract_subtype() -> str:
    """Extract the first word of the property subtype, lowercased, so that 'Semi-Detached' and 'semi_detached' match."""
    return f"lower({extract_nth_match('propertysubtype', '([A-Za-z]+)')})"


def amenity_flags() -> dict[str, str]:
    """Return a flag for each of the ``AMENITIES``, true if the description mentions it."""
    return {amenity: contains_word("description", amenity) for amenity in AMENITIES}


def needs_work() -> str:
    """Check whether the description indicates that the home is in poor repair."""
    conditions = (
        f"contains(lowered, {literal(phrase)})" for phrase in _NEEDS_WORK_PHRASES
    )
    return let("lowered", "lower(coalesce(description, ''))", " OR ".join(conditions))


def valid_coordinate(column: str) -> str:
    """Return ``latitude`` or ``longitude`` if the pair is in range and not (0, 0); otherwise null."""
    return f"IF({_HAS_VALID_COORDINATES}, {column}, NULL)"


def parse_square_feet() -> str:
    """Parse the first floor area in ``displaysize`` and convert it to square feet; null if missing or zero."""
    size_text = "replace(displaysize, ',', '')"
    unit_factor = f"IF({extract(size_text, _FLOOR_AREA_PATTERN, 2)} IN ('m', 'M'), {SQUARE_FEET_PER_SQUARE_METRE}D, 1)"
    return f"nullif(CAST({extract_nth_match(size_text, _FLOOR_AREA_PATTERN)} AS DOUBLE) * {unit_factor}, 0)"
