"""Tests for the corpus pipeline, using synthetic defects that each target one stage."""

import random

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from rooftally.llm.tables import SCHEMAS
from rooftally.sources.scratch import stage
from tests.builders import (
    make_arrow_table,
    deliver,
    make_dataframe,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)

N_CLEAN = 20


@pytest.fixture(scope="module")
def texts():
    """Return synthetic texts by document ID: clean ones first, then deliberately corrupted ones."""
    rng = random.Random(17)

    def make_text(n_lines, n_words=20, alphabet="aaabcdeeefghi"):
        return "\n".join(
            " ".join(random_words(rng, n_words, alphabet)) for _ in range(n_lines)
        )

    clean_texts = [make_text(1, 200), *(make_text(6) for _ in range(N_CLEAN - 1))]
    multiline_text = make_text(30)
    return dict(enumerate([*clean_texts, multiline_text])) | {
        100: None,
        101: "",
        102: "cabbage " * 300,
        200: make_text(3, alphabet="абвгдежз"),
        201: " ".join(map(str, range(50))),
        300: clean_texts[1],
        301: f"{make_text(2)}\n{clean_texts[2]}",
        400: clean_texts[0] + " bead",
        # Only the two edited lines remain after line deduplication.
        401: "\n".join(
            f"{line} bead" if i in (9, 21) else line
            for i, line in enumerate(multiline_text.split("\n"))
        ),
        500: make_text(1500),
    }


def make_document_rows(texts):
    return [
        (doc_id, text, "xx" if doc_id < 10 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]


def test_each_stage_drops_expected_documents(
    spark, texts, tmp_path, output, word_tokenizer
):
    rows = make_document_rows(texts)
    packed_df = run(
        spark,
        deliver(
            tmp_path, documents=make_arrow_table([*rows, rows[5]], SCHEMAS["documents"])
        ),
        output,
    )

    ids_before = {*texts}
    for (name, _), dropped_ids in zip(
        STAGES, [{100, 101, 102}, {200, 201}, {300}, {400, 401}]
    ):
        docs_df = spark.read.parquet(f"{output}/{name}")
        ids_after = {doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")}
        assert ids_before - ids_after == dropped_ids
        assert (
            ", ".join(f"{column} {dtype.upper()}" for column, dtype in docs_df.dtypes)
            == SCHEMAS["documents"]
        )
        ids_before = ids_after

    expected = {doc_id: texts[doc_id] for doc_id in ids_after} | {
        301: texts[301].removesuffix(f"\n{texts[2]}")
    }
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in sorted(expected.items())
    ]
    tokenizer = Tokenizer.from_file(word_tokenizer)
    restored = {doc_id: [] for doc_id in expected}
    for doc_id, _, ids in collect_sorted_rows(packed_df, "doc_id", "piece", "ids"):
        restored[doc_id] += ids
    assert restored == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected.items()
    }


def test_stages_preserve_extra_columns_and_null_ids(spark, texts):
    rows = [*make_document_rows(texts)[:3], (None, texts[3], None, None, None)]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, rows, SCHEMAS["documents"]),
        "kept",
        "score",
        "n_removed_lines",
        "ids",
    )
    columns = docs_df.columns
    for _, stage_fn in STAGES[:-1]:
        docs_df = stage(stage_fn(spark, docs_df, ""))
        assert docs_df.columns == columns and preserves_conflicting_columns(docs_df)
    assert collect_sorted_rows(STAGES[-1][1](spark, docs_df, ""), "doc_id") == [
        (None,),
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    ("stage_no", "kept_ids"),
    [(1, [3, 3]), (2, [1, 2, 3, 3]), (3, [1, 2, 3]), (4, [1, 2, 3, 3])],
)
def test_later_stages_handle_null_and_empty_texts_and_duplicate_rows(
    spark, texts, tmp_path, stage_no, kept_ids
):
    # The on-disk documents with these IDs are duplicates of each other, but are not the source of the stage's input.
    duplicate_rows = make_document_rows(dict.fromkeys([1, 2, 3], texts[4]))
    unrelated_folder = deliver(
        tmp_path, documents=make_arrow_table(duplicate_rows, SCHEMAS["documents"])
    )
    rows = make_document_rows({1: None, 2: "", 3: texts[3]})
    docs_df = make_dataframe(spark, [*rows, rows[-1]], SCHEMAS["documents"])
    assert [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            STAGES[stage_no][1](spark, docs_df, unrelated_folder), "doc_id"
        )
    ] == kept_ids


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_rows(
            run(
                spark,
                deliver(tmp_path, documents=make_arrow_table([], SCHEMAS["documents"])),
            )
        )
        == []
    )
