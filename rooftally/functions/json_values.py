"""Expressions for reading JSON values stored as VARIANT.

VARIANT preserves distinctions that validation needs and a typed struct loses: a missing key versus a null, and the
string "5" versus the number 5. However, unpacking an object into a struct in one pass is much cheaper than looking up
each field, so these functions use the unpacked value and fall back to the VARIANT only when it is ambiguous.

Conversions return null for incompatible values. Numbers and strings can be coerced to each other, but never to or
from booleans.
"""

from collections.abc import Sequence
from typing import NamedTuple

from rooftally.functions.sql import case_when, let, literal
from rooftally.functions.text import matches

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"
_PLAIN_DECIMAL_FORMAT = "0." + 30 * "#"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


class JsonValue(NamedTuple):
    """A pair of SQL expressions representing the same JSON value.

    Attributes:
        unpacked: the value as a struct, array or string; null if it is missing, JSON null or of an incompatible type.
        variant: the value as a VARIANT; null only if it is missing.
    """

    unpacked: str
    variant: str


def parse_json_array(
    json_text: str, path: Sequence[str], element_type: str = "VARIANT"
) -> str:
    """Parse the array at ``path`` in a JSON string. An empty path returns the whole value as a one-element array.

    Returns null unless the string is exactly one valid JSON value with an array at that path. ``element_type`` is
    VARIANT or STRING, both of which accept any JSON value.
    """
    if not path:
        return _parse(json_text, element_type, "")

    def parse_as(leaf_type: str) -> str:
        root_type = (
            "".join(f"STRUCT<`{key}`: " for key in path) + leaf_type + ">" * len(path)
        )
        return _parse(
            json_text, root_type, "[0]" + "".join(f".`{key}`" for key in path)
        )

    # The slower VARIANT fallback handles a duplicate key whose earlier value has a different type.
    array_type = f"ARRAY<{element_type}>"
    return f"coalesce({parse_as(array_type)}, {get_path(parse_as('VARIANT'), sql_type=array_type)})"


def _parse(json_text: str, sql_type: str, accessor: str) -> str:
    # from_json ignores trailing content after a complete value. The envelope forces it to parse the entire input.
    envelope = f"""concat('{{"content":[', {json_text}, '],"closed":true}}')"""
    schema = literal(f"content ARRAY<{sql_type}>, closed BOOLEAN, corrupt STRING")
    is_single_value = (
        "parsed.closed AND parsed.corrupt IS NULL AND size(parsed.content) = 1"
    )
    content = f"IF({is_single_value}, parsed.content{accessor}, NULL)"
    return let(
        "parsed", f"from_json({envelope}, {schema}, {_STRICT_JSON_OPTIONS})", content
    )


def get_path(variant: str, path: str = "", sql_type: str = "VARIANT") -> str:
    """What lies at a path such as ``.price.amount``; null if nothing does or it is not of ``sql_type``."""
    return f"try_variant_get({variant}, {literal('$' + path)}, {literal(sql_type)})"


def is_absent(value: JsonValue) -> str:
    """Check whether the value is missing, as opposed to an explicit JSON null."""
    return f"(isnull({value.unpacked}) AND isnull({value.variant}))"


def is_null(value: JsonValue) -> str:
    """Check whether the value is an explicit JSON null."""
    return f"(isnull({value.unpacked}) AND is_variant_null({value.variant}))"


def is_unpacked(value: JsonValue) -> str:
    """Check whether the value was successfully unpacked as the expected object or array."""
    return f"isnotnull({value.unpacked})"


def is_text(value: JsonValue) -> str:
    """Check whether the value is a JSON string."""
    return f"(schema_of_variant({value.variant}) <=> 'STRING')"


def is_number(value: JsonValue) -> str:
    """Check whether the value is a finite number or a string representing one."""
    return f"({matches(value.unpacked, _NUMBER_PATTERN)} AND abs(try_cast({value.unpacked} AS DOUBLE)) < double('Infinity'))"


def is_true(value: JsonValue) -> str:
    """Check whether the value is the JSON boolean true, as opposed to the string "true"."""
    return f"({value.unpacked} <=> 'true' AND NOT {is_text(value)})"


def text(value: JsonValue) -> str:
    """Convert a JSON string or number to a string."""
    is_ambiguous = f"(ascii({value.unpacked}) IN ({ord('{')}, {ord('[')}) OR {value.unpacked} IN ('true', 'false'))"
    return f"IF({is_ambiguous} AND NOT {is_text(value)}, NULL, {value.unpacked})"


def as_identifier(value: JsonValue) -> str:
    """Convert to a string like ``text``, but always format numbers in plain decimal notation."""
    is_float = f"{matches(value.unpacked, '[.EI]')} AND NOT {is_text(value)}"
    return f"IF({is_float}, format_number({as_double(value)}, '{_PLAIN_DECIMAL_FORMAT}'), {text(value)})"


def as_strict_string(value: JsonValue) -> str:
    """Return the value if it is a JSON string; null for any other type, including numbers."""
    return f"IF({is_text(value)}, {value.unpacked}, NULL)"


def as_double(value: JsonValue) -> str:
    """Cast a number or numeric string to a double. The result is never NaN or infinite."""
    return f"IF({is_number(value)}, CAST({value.unpacked} AS DOUBLE), NULL)"


def as_int(value: JsonValue) -> str:
    """Cast an integer or integer string to an int."""
    return f"try_cast({value.unpacked} AS INT)"


def as_count(value: JsonValue) -> str:
    """Cast an integer to an int. Strings are accepted only if they consist entirely of ASCII digits."""
    return f"IF({matches(value.unpacked, _DIGITS_PATTERN)} OR NOT {is_text(value)}, {as_int(value)}, NULL)"


def as_boolean(value: JsonValue) -> str:
    """Convert JSON true or false to a boolean."""
    is_boolean = f"{value.unpacked} IN ('true', 'false') AND NOT {is_text(value)}"
    return case_when([(is_boolean, f"{value.unpacked} = 'true'")])
