"""Tests for the suffix-array repetition filters against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftally.llm.jobs import repetition_report
from rooftally.llm.repetition import (
    RepetitionRules,
    check_repetition,
    build_lcp_array,
    drop_repetitive,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)


def find_repeated_ngram_starts(words, ngram_size):
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]


def reference_repetition_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    repeated_positions = {
        pos
        for start in find_repeated_ngram_starts(words, 5)
        for pos in range(start, start + 5)
    }
    longest_repeat = 5 if repeated_positions else 0
    while longest_repeat and find_repeated_ngram_starts(words, longest_repeat + 1):
        longest_repeat += 1
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        sum(len(words[pos]) for pos in repeated_positions),
        longest_repeat,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 3]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    lcp_lengths = [
        next(
            i for i, (a, b) in enumerate(zip(symbols[left:], symbols[right:])) if a != b
        )
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == suffix_array
    assert build_lcp_array(np.array(symbols), np.array(suffix_array)).tolist() == [
        0,
        *lcp_lengths,
    ]


def test_nested_repeat_is_not_maximal():
    symbols = np.frombuffer(b"abcd-abcd+bc*d$", np.uint8)
    assert find_maximal_repeats(symbols, 2).tolist() == [
        4,
        0,
        0,
        0,
        0,
        4,
        0,
        0,
        0,
        0,
        2,
        0,
        0,
        0,
        0,
    ]


def test_counts_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "bb ", "é😀\t", "a\n", "#|\r\n", "\n", "x y\x0b", "\x1c "]
    texts = [None, "", " \n\n ", "one", "a " * 6, "a b c d e", "a b c d e"]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(2, 8)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    rows = [(None, texts[9]), *enumerate(texts), (len(texts) - 1, texts[-1])]
    actual = collect_sorted_rows(
        check_repetition(make_documents_df(spark, rows)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_repetition_counts(text)) for doc_id, text in rows
    ]


def test_thresholds_are_inclusive(spark):
    def make_text(repeated_words, n_filler_words):
        filler_words = [f"w{i:04}" for i in range(n_filler_words)]
        return " ".join(
            [*repeated_words, *filler_words[:1], *repeated_words, *filler_words[1:]]
        )

    passage = [f"p{i:04}" for i in range(201)]
    cases = [
        (make_text([], 10), False, True),
        (make_text([], 9), True, False),
        (make_text(passage[:5], 40), False, True),
        (make_text(passage[:5], 39), True, False),
        (make_text([*passage[:4], "longer"], 40), False, False),
        (make_text(passage[:200], 2000), False, True),
        (make_text(passage, 2000), False, False),
    ]
    checked_df = check_repetition(
        make_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        )
    )
    actual = collect_sorted_rows(
        checked_df, "doc_id", "base_failed", "kept", "repeat_spans"
    )
    assert [row[1:3] for row in actual] == [case[1:] for case in cases]
    assert actual[2][3] == [{"start": 0, "end": 5}, {"start": 6, "end": 11}]


def test_long_texts_are_not_truncated(spark):
    words = random_words(random.Random(2), 300_000)
    docs_df = make_documents_df(
        spark, [(1, " ".join(words + words[:7])), (2, "again " * 300_000)]
    )
    assert collect_sorted_rows(
        check_repetition(docs_df), "n_repeat_words", "longest_repeat"
    ) == [(14, 7), (300_000, 299_999)]


def test_handles_extra_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b"), (2, "a")]), "kept", "N_WORDS"
    )
    assert preserves_conflicting_columns(check_repetition(docs_df))
    filtered_df = drop_repetitive(docs_df, RepetitionRules(min_words=2))
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id", "kept"
    ) == [(1, "kept")]
    assert collect_sorted_rows(check_repetition(make_documents_df(spark, []))) == []


def test_repetition_report_on_sample_documents(spark, small_tables, sample_texts):
    actual = collect_sorted_rows(
        repetition_report(spark, small_tables), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_repetition_counts(text))
        for doc_id, text in sample_texts.items()
    ]
