"""Test word-table encoding and decoding against the tokenizers library run on whole texts."""

import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from rooftally.llm.bpe import decode, encode, load_tokenizer
from rooftally.llm.jobs import token_round_trip
from tests.builders import collect_sorted_rows
from tests.compare import max_task_row_fraction
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    with_conflicting_columns,
)

# Synthetic fragments, including every whitespace character and characters easily mistaken for whitespace.
FRAGMENTS = [
    *(chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()),
    *"᠎​﻿́\x00İΣß😀日À.,'",
    *5 * [" ", "\n"],
    *[
        "word",
        "Word",
        "'s",
        "'ll",
        "123",
        "<|endoftext|>",
        "<|startoftext|>",
        "é",
        "\U00011f04",
    ],
]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(600)]
    long_texts = ["The end is far. " * 20_000, "x" * 20_000, " " * 5_000]
    return [
        (None, "no id"),
        (-2, None),
        *[(-1, "twice over")] * 2,
        *enumerate(["", *texts, *long_texts]),
    ]


@pytest.mark.parametrize("which", ["byte_tokenizer", "word_tokenizer"])
def test_encode_matches_whole_text_tokenization(spark, request, odd_rows, which):
    path = request.getfixturevalue(which)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = encode(
        with_conflicting_columns(make_documents_df(spark, odd_rows), "ids", "block"),
        path,
        bytes_per_block=2000,
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in odd_rows
    ]
    assert collect_sorted_rows(encoded_df) == expected


def test_encode_handles_duplicate_and_empty_blocks(spark, byte_tokenizer):
    docs_df = make_documents_df(
        spark, [(1, "a b"), (1, "a b"), (1, "a b"), (2, None), (2, "")]
    )
    assert (
        collect_sorted_rows(encode(docs_df, byte_tokenizer, bytes_per_block=1))
        == [(1, [64, 275])] * 3 + [(2, [])] * 2
    )


def test_decode_handles_arbitrary_ids_across_batches(
    spark, byte_tokenizer, set_conf, monkeypatch
):
    monkeypatch.setattr("rooftally.llm.bpe._PIECES_PER_BATCH", 20)
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(8)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    id_lists = [
        None,
        [],
        [50256],
        [99_999, 64],
        *(rng.choices(range(400), k=rng.randint(0, 30)) for _ in range(100)),
    ]
    encoded_df = spark.createDataFrame(
        [(None, [64]), (None, [64]), *enumerate(id_lists)],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    expected = [
        (n, tokenizer.decode(ids or [], skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    decoded_df = decode(
        with_conflicting_columns(encoded_df.coalesce(2), "piece", "text"),
        byte_tokenizer,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (None, "a")
    ] * 2 + expected and preserves_conflicting_columns(decoded_df)


def test_encode_scans_and_splits_texts_once(spark, small_tables, byte_tokenizer):
    encoded_df = encode(
        spark.read.parquet(f"{small_tables}/documents.parquet"), byte_tokenizer
    )
    encoded_df.collect()
    plan = encoded_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("- Exchange") == 3


def test_blocks_are_evenly_partitioned(spark, byte_tokenizer):
    docs_df = spark.range(1600, numPartitions=8).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    assert (
        max_task_row_fraction(encode(docs_df, byte_tokenizer, bytes_per_block=4200))
        == 1 / 8
    )


def test_handles_empty_input(spark, byte_tokenizer):
    assert (
        collect_sorted_rows(
            decode(encode(make_documents_df(spark, []), byte_tokenizer), byte_tokenizer)
        )
        == []
    )


def test_rejects_unsupported_tokenizers(
    spark, byte_tokenizer, word_tokenizer, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="wherever it stands"):
        load_tokenizer(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="no byte-level decoder"):
        decode(spark.sql("SELECT 1 AS doc_id, array(1) AS ids"), word_tokenizer)


def test_round_trips_sample_documents(
    spark, small_tables, sample_texts, byte_tokenizer
):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(token_round_trip(spark, small_tables)) == expected
