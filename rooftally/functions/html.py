"""Minimal HTML helpers for extracting element text and stripping tags."""

import re

from rooftally.functions.text import extract, normalize_whitespace, strip, substitute

# One token of a start tag: a quoted value, a run of whitespace, or a run of other characters.
_TAG_TOKEN_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|\s++|[^\s"'>]++)"""


def _extract_element_text(
    html: str, tag: str, attribute: str, value_pattern: str
) -> str:
    # Use possessive quantifiers, because backtracking through a long unclosed tag would stall the job.
    attr_prefix = rf"(?<=\s)(?i:{attribute})\s*+=\s*+"
    start_tag = rf"<(?i:{tag})(?=\s)(?:(?!{attr_prefix}){_TAG_TOKEN_PATTERN})*+{attr_prefix}{value_pattern}{_TAG_TOKEN_PATTERN}*+>"
    element = extract(html, rf"(?s){start_tag}.*?</(?i:{tag})\s*>", 0)
    return strip(
        substitute(
            f"nullif({element}, '')", rf"</?[A-Za-z!]{_TAG_TOKEN_PATTERN}*+>", ""
        )
    )


def extract_text_by_class(html: str, tag: str, class_name: str) -> str:
    """Extract the trimmed text of the first ``tag`` element with the given class, or null."""
    escaped_class = re.escape(class_name)
    quoted_patterns = (
        rf"{quote}(?:[^{quote}]*\s)?{escaped_class}(?:\s[^{quote}]*)?{quote}"
        for quote in "\"'"
    )
    return _extract_element_text(
        html, tag, "class", rf"(?:{'|'.join(quoted_patterns)}|{escaped_class}(?=[\s>]))"
    )


def extract_text_by_attribute(html: str, tag: str, attribute: str, value: str) -> str:
    """Extract the trimmed text of the first ``tag`` element whose attribute equals ``value``, or null."""
    value = re.escape(value)
    return _extract_element_text(
        html, tag, attribute, rf"""(?:"{value}"|'{value}'|{value}(?=[\s>]))"""
    )


def flatten_description(html: str, features: str) -> str:
    """Combine an HTML description and an array of feature strings into one line of plain text.

    Tags are replaced with spaces unless they span multiple lines. Entities are not decoded.
    """
    without_tags = substitute(html, r"<[^>\n]*+>", " ")
    return normalize_whitespace(
        f"concat({without_tags}, ' ', array_join({features}, ', '))"
    )


def decode_entities(text: str) -> str:
    """Decode HTML entities, including double-encoded ones. Unknown entities are replaced with a space."""
    single_encoded = substitute(text, "&(?:amp;)++", "&")
    # StringEscapeUtils ships with Spark. It fails on invalid code points, in which case entities are just removed.
    decoded = f"coalesce(try_reflect('org.apache.commons.text.StringEscapeUtils', 'unescapeHtml4', {single_encoded}), {single_encoded})"
    return f"IF(contains({text}, '&'), {substitute(decoded, '&#?[A-Za-z0-9]++;', ' ')}, {text})"
