"""String expressions. Whitespace always means Unicode whitespace, including no-break spaces and line separators."""

from rooftally.functions.sql import let, literal


def matches(text: str, pattern: str) -> str:
    """Check whether ``pattern`` matches anywhere in the text."""
    return f"rlike({text}, {literal(pattern)})"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match; an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def extract_nth_match(text: str, pattern: str, index: int = 0) -> str:
    """Extract group 1 of the match at the zero-based ``index``; null if out of range."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, 1), {index})"


def substitute(text: str, pattern: str, replacement: str) -> str:
    """Replace every match of ``pattern``."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    return substitute(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def normalize_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space and trim the result."""
    # The pattern skips single spaces, by far the most common case, to avoid needless replacements.
    single_spaced = substitute(text, r"(?U)\s(?:\s++|(?<! ))", " ")
    return f"trim({single_spaced})"


def is_blank(text: str) -> str:
    """Check whether the text is empty or only whitespace."""
    return matches(text, r"(?U)\A\s*+\z")


def token_at(text: str, index: int) -> str:
    """Return the whitespace-delimited token at the zero-based ``index``; null if out of range."""
    return extract_nth_match(text, r"(?U)(\S+)", index)


def last_token(text: str) -> str:
    """Return the last whitespace-delimited token; null for blank text."""
    return extract_nth_match(text, r"(?U)(?<!\S)(\S++)\s*+\z")


def contains_word(text: str, word: str) -> str:
    """Check whether the text contains ``word`` with no adjacent ASCII letters, ignoring ASCII case."""
    matches_whole_word = matches(text, rf"(?i){word}(?<![a-z]{word})(?![a-z])")
    # The substring prefilter rules out most rows at a fraction of the cost of the regex.
    return f"coalesce(contains(lower({text}), {literal(word.lower())}) AND {matches_whole_word}, false)"


def extract_words(text: str) -> str:
    """Extract all alphanumeric tokens in order, lowercased; an empty array for null."""
    pattern = literal(r"[\p{L}\p{N}]+")
    return f"regexp_extract_all(lower(coalesce({text}, '')), {pattern}, 0)"


def extract_unigrams_and_bigrams(text: str) -> str:
    """Return the tokens from ``extract_words``, followed by their space-separated bigrams."""
    bigrams = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat_ws(' ', word, next))"
    return let("words", extract_words(text), f"concat(words, {bigrams})")
