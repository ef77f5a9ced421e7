"""Repetition quality filters for text, computed with a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array and form an interval in the longest common prefix
(LCP) array. The deepest interval containing a suffix gives the longest repeat starting at that position. A repeat is
maximal if no earlier repeat contains it, and the union of the maximal repeat spans is the repeated part of the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_words,
    sums,
    chunk_texts,
)
from rooftally.llm.tables import WORD_CHARACTER, with_struct_fields

# Characters typical of markup and spam.
SYMBOL_PATTERN = "[#*$%&|<>]"

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, repeat_chars BIGINT, longest_repeat BIGINT, "
    "repeat_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for detecting repeats and filtering repetitive text."""

    min_repeat_words: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_character_percent: int = 20
    max_repeat_words: int = 200


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``: counts of words, characters in words,
      ``SYMBOL_PATTERN`` matches, and lines that contain a word and duplicate an earlier line.
    - ``repeat_spans``: word ranges (zero-based, end-exclusive) covered by repeats, including first occurrences.
      They total ``n_repeat_words`` words and ``repeat_chars`` characters. Occurrences may overlap.
    - ``longest_repeat``: length of the longest repeat in words, or 0 if there is none.
    - ``base_failed``: the text has too few words, or too many of them are covered by repeats.
    - ``kept``: the text passes the base rules and the limits on repeated characters and on the longest repeat.

    Null or empty text has no words and fails. Long texts are not truncated, and thresholds are inclusive. Rows
    are evaluated independently, including duplicates, so empty input gives empty output. Other columns pass
    through unchanged, including nulls, unless an output column has the same name.
    """

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_metrics(chunk, rules.min_repeat_words)
                for chunk in chunk_texts(texts)
            ]
        )

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
    metrics_df = with_struct_fields(
        docs,
        F.arrow_udf(compute_batch_metrics, _METRICS_SCHEMA).asNondeterministic()(
            "text"
        ),
    )
    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_word_percent * F.col("n_words")
    )
    exceeds_char_limit = 100 * F.col(
        "repeat_chars"
    ) > rules.max_character_percent * F.col("word_chars")
    text = F.coalesce("text", F.lit(""))
    return metrics_df.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": _count_duplicate_lines(text).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed
            & ~exceeds_char_limit
            & (F.col("longest_repeat") <= rules.max_repeat_words),
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass ``check_repetition``, with only their original columns."""
    return (
        check_repetition(docs.select("text", F.struct("*").alias("row")), rules)
        .filter("kept")
        .select("row.*")
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied after each pass.
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    indices = np.arange(len(symbols))
    prefix_length = 1
    rank = np.empty(len(symbols), np.int64)
    while len(indices):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[indices]] = np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        indices = indices[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffix_array[indices]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        suffix_array[indices], keys, prefix_length = (
            tied_suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``suffix_array`` and its predecessor."""
    starts = np.arange(len(symbols))
    previous = np.empty_like(suffix_array)
    previous[suffix_array] = np.roll(suffix_array, 1)
    matches = (symbols == symbols[previous]) & (previous != starts)
    # A match that continues the match at the previous position has the same end, so skip the comparison.
    is_continuation = np.append(
        False, matches[:-1] & (previous[1:] == previous[:-1] + 1)
    )
    ends = starts.copy()
    active = np.flatnonzero(matches & ~is_continuation)
    width = 2
    while len(active):
        window = ends[active, None] + np.arange(width)
        previous_window = window + (previous[active] - active)[:, None]
        equal = symbols.take(window, mode="clip") == symbols.take(
            previous_window, mode="clip"
        )
        all_equal = equal.all(axis=1)
        ends[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    return (np.maximum.accumulate(ends) - starts)[suffix_array]


def find_maximal_repeats(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return the length of the maximal repeat starting at each position, or 0 if none reaches ``min_length``."""
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    # The deepest LCP interval containing a suffix also contains one of its two neighbours.
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    extends_left = np.append(False, repeat_lengths[:-1] > repeat_lengths[1:])
    return np.where(extends_left | (repeat_lengths < min_length), 0, repeat_lengths)


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    vocabulary, word_ids, n_words = split_words(texts)
    # All texts share one suffix array: each ends with a sentinel and uses a disjoint range of symbols.
    word_ids = np.insert(word_ids, lengths_to_offsets(n_words)[1:], len(vocabulary))
    lengths = n_words + 1
    text_idx = lengths_to_segment_ids(lengths)
    text_starts = lengths_to_offsets(lengths)[:-1]
    positions = np.arange(len(word_ids))
    repeat_lengths = find_maximal_repeats(
        text_idx * (len(vocabulary) + 1) + word_ids, min_repeat_words
    )

    in_repeat = np.maximum.accumulate(positions + repeat_lengths) > positions
    boundaries = np.flatnonzero(np.diff(in_repeat, prepend=False))
    relative_boundaries = boundaries - text_starts[text_idx[boundaries]]
    spans = pa.StructArray.from_arrays(
        [relative_boundaries[::2], relative_boundaries[1::2]], ["start", "end"]
    )
    word_lengths = np.append(pc.utf8_length(vocabulary).to_numpy(), 0)[word_ids]
    metrics = {
        "n_words": n_words,
        "word_chars": sums(word_lengths, lengths),
        "n_repeat_words": sums(in_repeat, lengths),
        "repeat_chars": sums(word_lengths * in_repeat, lengths),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, text_starts),
        "repeat_spans": to_list_array(
            spans, np.bincount(text_idx[boundaries[::2]], minlength=len(texts))
        ),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return F.size(lines) - F.size(F.array_distinct(lines))
