"""Credential detection and redaction, with all rules compiled into one deterministic finite automaton (DFA).

A single pass over the bytes finds the match end offsets for every rule. Two small per-rule DFAs then run only around
those few offsets: a reverse scan finds the match starts, and a forward scan from the leftmost start finds the
longest match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    as_bytes,
    to_list_array,
    byte_lengths,
    list_lengths,
    lengths_to_offsets,
    chunk_texts,
)
from rooftally.llm.automata import SEPARATOR, START_STATE, Automaton, compile_patterns
from rooftally.llm.tables import with_struct_fields

_SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, secret_start: BIGINT>>"


@dataclass(frozen=True)
class SecretRule:
    """A credential detection rule. Matches ``context`` then ``secret``, leftmost-longest and without overlaps.

    Attributes:
        context: pattern for the prefix that precedes the secret and is not redacted. Matched greedily.
        min_length: minimum secret length in characters. Unlike a ``{n,}`` quantifier, it adds no DFA states.
    """

    kind: str
    context: str
    secret: str
    min_length: int = 1


# Assignments to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        6,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", 20),
    SecretRule("hex", "", "[0-9a-f]{8,}", 24),
)
# The base rules plus credential formats documented by standards or providers.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+",
        r"[A-Za-z0-9+/=]+(\r?\n[A-Za-z0-9+/=]+)*",
        32,
    ),
    SecretRule("web_token", "", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    SecretRule("bearer", "Bearer +", r"[\w.~+/=-]+", 24),
    SecretRule("url_password", r"://[\w.%+-]+:", r"[^\s/@]+@", 4),
    SecretRule(
        "service_token", "", r"(gh[opsu]_|xox[abp]-|[rs]k_live_|AIza)[\w-]+", 30
    ),
)


class SecretScanner:
    """Scans text for credentials using a compiled set of rules."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = rules
        self.combined = compile_patterns(patterns, anywhere=True)
        if not rules or self.combined.accepts[START_STATE].any():
            raise ValueError("There must be a rule, and none may match an empty text")
        self._backward = [
            compile_patterns([pattern], anywhere=True, backwards=True)
            for pattern in patterns
        ]
        self._forward = [
            compile_patterns([pattern, rule.context])
            for pattern, rule in zip(patterns, rules)
        ]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the matches in each text, sorted by start offset and then by rule order."""
        data = SEPARATOR.join(as_bytes(texts.fill_null(""))) + SEPARATOR
        matches = []
        for rule_idx, ends in enumerate(self.combined.match_ends(data)):
            rule_matches = _find_longest_matches(
                self._forward[rule_idx],
                data,
                _find_match_starts(self._backward[rule_idx], data, ends),
            )
            matches += [
                (start, rule_idx, end, secret_start)
                for start, secret_start, end in rule_matches
            ]
        start, rule_idx, end, secret_start = (
            np.array(sorted(matches), np.int64).reshape(-1, 4).T
        )

        text_starts = lengths_to_offsets(byte_lengths(texts) + 1)
        text_idx = np.searchsorted(text_starts, start, "right") - 1
        continuation_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8) >> 6 == 0b10
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            base = text_starts[text_idx]
            return (
                byte_offsets
                - base
                - (
                    np.searchsorted(continuation_offsets, byte_offsets)
                    - np.searchsorted(continuation_offsets, base)
                )
            )

        spans = {
            "start": to_char_offsets(start),
            "end": to_char_offsets(end),
            "secret_start": to_char_offsets(secret_start),
        }
        meets_min_length = (
            spans["end"] - spans["secret_start"]
            >= np.array([rule.min_length for rule in self._rules])[rule_idx]
        )
        kinds = pa.array([rule.kind for rule in self._rules]).take(rule_idx)
        secrets = (
            pa.record_batch({"kind": kinds} | spans)
            .filter(meets_min_length)
            .to_struct_array()
        )
        return to_list_array(
            secrets, np.bincount(text_idx[meets_min_length], minlength=len(texts))
        )


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a ``secrets`` column listing all rule matches in ``text``, without a shuffle.

    Each match has its rule's ``kind``, ``start`` and ``end`` character offsets (zero-based, end-exclusive), and
    ``secret_start``, the offset where its context ends. Matches from different rules may overlap, and ties on start
    follow rule order. Null or empty text has no matches, and long texts are not truncated. Rows are scanned
    independently, including duplicates, so empty input gives empty output. Other columns pass through unchanged,
    including nulls, unless an output column has the same name.
    """
    return with_struct_fields(docs, _build_scan_column(rules, redact=False))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Like ``find_secrets``, but also replace each secret in ``text`` with its kind, e.g. ``token = "<assign>"``.

    Overlapping secrets are merged under the first one's placeholder. Offsets in ``secrets`` refer to the original
    text. Null text and text without secrets are unchanged.
    """
    return with_struct_fields(docs, _build_scan_column(rules, redact=True))


def _build_scan_column(rules: Sequence[SecretRule], redact: bool) -> Column:
    # The transition tables are serialised with the task closure. Their size depends only on the rules.
    scanner = _get_cached_scanner(tuple(rules))

    def scan_batch(texts: pa.Array) -> pa.Array:
        columns = {
            "secrets": pa.concat_arrays(
                [scanner.scan(chunk) for chunk in chunk_texts(texts)]
            )
        }
        if redact:
            has_secrets = pa.array(list_lengths(columns["secrets"]) > 0)
            redacted = map(
                _redact_text,
                texts.filter(has_secrets).to_pylist(),
                columns["secrets"].filter(has_secrets).to_pylist(),
            )
            columns["text"] = pc.replace_with_mask(
                texts, has_secrets, pa.array(redacted, texts.type)
            )
        return pa.record_batch(columns).to_struct_array()

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
    return F.arrow_udf(
        scan_batch, f"{_SECRETS_SCHEMA}, text STRING" if redact else _SECRETS_SCHEMA
    ).asNondeterministic()("text")


_get_cached_scanner = cache(SecretScanner)


def _find_match_starts(
    backward_dfa: Automaton, data: bytes, ends: np.ndarray
) -> list[int]:
    """Return all match start offsets in ascending order. Reads only bytes near ``ends``, each at most once."""
    transitions = backward_dfa.steps
    accepts = backward_dfa.accepts[:, 0].tolist()
    starts = []
    pos = len(data)
    for end in reversed(ends.tolist()):
        if end <= pos:
            pos = end - 1
            state = transitions[START_STATE][data[end - 1]]
            # Index -1 wraps around to the trailing separator, which always terminates the scan.
            while state != START_STATE:
                if accepts[state]:
                    starts.append(pos)
                pos, state = pos - 1, transitions[state][data[pos - 1]]
    return starts[::-1]


def _find_longest_matches(
    forward_dfa: Automaton, data: bytes, starts: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, secret_start, end)`` byte offsets for each leftmost-longest match."""
    transitions = forward_dfa.steps
    accepts = forward_dfa.accepts.tolist()
    dead_state = forward_dfa.dead_state
    end = 0
    for start in starts:
        if start < end:
            continue
        pos = start
        context_end = start
        state = START_STATE
        while state != dead_state:
            pos, state = pos + 1, transitions[state][data[pos]]
            is_match, is_context = accepts[state]
            if is_match:
                secret_start, end = context_end, pos
            if is_context:
                context_end = pos
        yield start, secret_start, end


def _redact_text(text: str, secrets: list[dict]) -> str:
    parts, pos = [], 0
    for secret in sorted(secrets, key=lambda secret: secret["secret_start"]):
        if secret["secret_start"] >= pos:
            parts += [text[pos : secret["secret_start"]], f"<{secret['kind']}>"]
        pos = max(pos, secret["end"])
    return "".join(parts) + text[pos:]
