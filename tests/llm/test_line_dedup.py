"""Test winnowing-based line deduplication against a brute-force search of all runs of lines."""

import random
import re
from itertools import pairwise

import pytest

from rooftally.llm.jobs import deduplicated_lines
from rooftally.llm.line_dedup import compute_fingerprints, remove_repeated_runs
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)

WHITESPACE = " \t\r\x0b\x0c"


def reference_dedup_lines(texts, min_lines, min_words):
    """Return each deduplicated text and its number of removed lines, in input order."""
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip(WHITESPACE))
            for line_no, line in enumerate(lines)
            if line.strip(WHITESPACE)
        ]
        removed = set()
        for start in range(len(non_blank)):
            run, n_words = (), 0
            for line_no, line in non_blank[start:]:
                run = (*run, line)
                n_words = n_words + len(re.findall(f"[^{WHITESPACE}]+", line))
                if run in seen and (len(run) >= min_lines or n_words >= min_words):
                    removed.update(range(non_blank[start][0], line_no + 1))
                seen.add(run)
        for (prev_line_no, _), (next_line_no, _) in pairwise(non_blank):
            removed.update(
                range(prev_line_no, next_line_no)
                if {prev_line_no, next_line_no} <= removed
                else ()
            )
        results.append(
            (
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                len(removed),
            )
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 6), (5, 1000)])
def test_removes_repeated_runs_and_keeps_first_occurrence(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    common = ["", " ", "a", " a\r", "b b", "c c c", "long " * 6]
    rare = [f"line {line_no}" for line_no in range(400)]
    texts = []
    for _ in range(120):
        start = rng.randrange(len(rare))
        copied_lines = rare[start : start + rng.randint(0, 8)]
        texts.append(
            "\n".join(
                [
                    *rng.choices(common, k=rng.randint(0, 7)),
                    *copied_lines,
                    *rng.choices(common + rare, k=3),
                ]
            )
        )
    deduplicated_df = remove_repeated_runs(
        make_documents_df(spark, enumerate(texts)), min_lines, min_words
    )
    expected = reference_dedup_lines(texts, min_lines, min_words)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            deduplicated_df, "doc_id", "text", "n_removed_lines"
        )
    ] == expected
    assert any(n_removed for _, n_removed in expected)


def test_detects_repeated_run_whose_lines_first_occur_separately(spark):
    rows = [(1, "a\nx\nb\ny\nc"), (2, "a\nb\nc"), (3, "top\n\na\nb\n\nc\n\nend")]
    actual = collect_sorted_rows(
        remove_repeated_runs(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed_runs",
    )
    assert actual == [
        (*rows[0], []),
        (*rows[1], []),
        (3, "top\n\n\nend", [{"start": 2, "end": 6}]),
    ]


def test_handles_edge_case_rows(spark):
    passage = " ".join(random_words(random.Random(6), 50))
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (4, f"own\n{passage}"),
        (5, "z\n" * 9),
    ]
    deduplicated_df = remove_repeated_runs(
        with_conflicting_columns(make_documents_df(spark, rows), "n_removed_lines")
    )
    assert preserves_conflicting_columns(deduplicated_df)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_removed_lines"
    ) == [
        (None, "", 1),
        (1, None, 0),
        (2, "", 0),
        *[(3, passage, 0)] * 2,
        (4, "own", 1),
        (5, "z\n", 8),
    ]
    assert collect_sorted_rows(remove_repeated_runs(make_documents_df(spark, []))) == []


def test_removes_entire_duplicate_of_very_long_text(spark):
    text = "\n".join(f"line {line_no}" for line_no in range(40_000))
    deduplicated_df = remove_repeated_runs(
        make_documents_df(spark, [(1, text), (2, f"{text}\nlast")])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (2, "last"),
    ]


def test_winnowing_subsamples_lines_and_covers_every_window(spark):
    text = "\n".join(f"line {line_no}" for line_no in range(3000))
    fingerprints_df = compute_fingerprints(
        make_documents_df(spark, [(1, text)]).toDF("doc", "text"),
        min_lines=9,
        min_words=1000,
    )
    positions = [pos for (pos,) in collect_sorted_rows(fingerprints_df, "at")]
    assert len(positions) == pytest.approx(3000 * 2 / 10, rel=0.1)
    assert (
        max(
            next_pos - prev_pos
            for prev_pos, next_pos in zip([-1, *positions], [*positions, 3000])
        )
        <= 9
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_sample_documents_match_reference(spark, small_tables, sample_texts):
    actual = collect_sorted_rows(
        deduplicated_lines(spark, small_tables), "doc_id", "text", "n_removed_lines"
    )
    assert [row[1:] for row in actual] == reference_dedup_lines(
        sample_texts.values(), 3, 50
    )
