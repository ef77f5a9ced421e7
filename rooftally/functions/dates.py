"""Date and timestamp expressions, always in UTC."""

from collections.abc import Sequence
from datetime import date

from rooftally.functions.sql import case_when, comma_separated
from rooftally.functions.text import matches, substitute

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TEXT_DATE_PATTERN = rf"[0-9]{{1,2}}(?:st|nd|rd|th) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) {_YEAR_PATTERN}"


def parse_published_at(text: str) -> str:
    """Parse an ISO date or one like '4th Mar 2024' to a timestamp; null for other formats or invalid dates.

    The time zone defaults to UTC and the time to midnight.
    """
    day_month_year = substitute(text, r"(?<=[0-9])[a-z]{2}", "")
    parse_exprs = {
        _DATE_PATTERN
        + _TIME_PATTERN
        + _TIMEZONE_PATTERN: f"try_cast({text} AS TIMESTAMP)",
        _DATE_PATTERN + _TIME_PATTERN: f"try_cast(concat({text}, 'Z') AS TIMESTAMP)",
        _DATE_PATTERN: f"try_cast(concat({text}, 'T00:00:00Z') AS TIMESTAMP)",
        _TEXT_DATE_PATTERN: f"try_to_timestamp(concat({day_month_year}, ' Z'), 'd MMM yyyy X')",
    }
    return case_when(
        (matches(text, rf"\A{pattern}\z"), expr)
        for pattern, expr in parse_exprs.items()
    )


def is_valid_date(text: str) -> str:
    """Check whether the text is null, empty or parseable by ``parse_published_at``."""
    return f"(coalesce({text}, '') = '' OR isnotnull({parse_published_at(text)}))"


def floor_timestamp(timestamp: str, interval_micros: int) -> str:
    """Round a timestamp down to a multiple of ``interval_micros`` microseconds."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {interval_micros}))"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(unix_micros({floor_timestamp(timestamp, MICROS_PER_DAY)}) DIV {MICROS_PER_DAY} AS INT))"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before a date."""
    return f"date_sub({date_expr}, weekday({date_expr}))"


def is_date_in(date_expr: str, dates: Sequence[date]) -> str:
    """Check whether a date is in ``dates``; always false if ``dates`` is empty."""
    return (
        f"""{date_expr} IN ({comma_separated(f"DATE '{value}'" for value in dates)})"""
        if dates
        else "false"
    )
