"""Tests for sequence packing: layout validity, round trips, and the genetic algorithm versus best-fit decreasing."""

import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rooftally.llm.bpe import IDS_FINALIZER, encode
from rooftally.llm.jobs import sequence_layout
from rooftally.llm.packing import (
    EvolutionConfig,
    Island,
    assemble_sequences,
    compress_ids,
    make_chunking_finalizer,
    decompress_ids,
    pack,
)
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"
# These fill 18 bins of capacity 100 exactly, but best-fit decreasing needs 22.
WORST_CASE_LENGTHS = 12 * [51] + 12 * [27] + 12 * [26] + 24 * [23]


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_evolution_beats_best_fit_decreasing(spark):
    island = Island(np.array(WORST_CASE_LENGTHS), 100, EvolutionConfig())
    assert island.cost(island.founders()[0])[0] == 22
    pieces_df = make_dataframe(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(WORST_CASE_LENGTHS)],
        PIECES_SCHEMA,
    )
    assert count_sequences(pack(pieces_df, 100), 100) == 18


def fewest_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins, found by exhaustive search."""
    if not lengths:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        fewest_bins(lengths[1:], capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def test_small_random_cases_match_brute_force_optimum(spark):
    rng, hard_cases = random.Random(24), []
    while len(hard_cases) < 3:
        lengths = sorted(rng.choices(range(15, 60), k=rng.randint(6, 10)), reverse=True)
        island = Island(np.array(lengths), 100, EvolutionConfig())
        optimum = fewest_bins(lengths, 100)
        # Skip cases where best-fit decreasing is already optimal, since evolution has nothing to improve.
        if island.cost(island.founders()[0])[0] > optimum:
            hard_cases.append((lengths, optimum))
    for lengths, optimum in hard_cases:
        pieces_df = make_dataframe(
            spark,
            [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
            PIECES_SCHEMA,
        )
        assert count_sequences(pack(pieces_df, 100), 100) == optimum


def test_crossover_inherits_well_filled_bins_and_assigns_each_piece_once():
    island = Island(np.array([7, 6, 5, 4, 3]), 10, EvolutionConfig())
    child = island.crossover(receiver=np.arange(5), donor=np.array([0, 1, 2, 1, 0]))
    assert sorted(
        island.lengths[child == bin_id].tolist() for bin_id in set(child)
    ) == [[5], [6, 4], [7, 3]]


def test_multi_pool_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(9)
    config = EvolutionConfig(pool_size=500, children_per_epoch=10)
    rows = [
        (doc_id, 0, min(256, int(rng.lognormvariate(4, 1)) + 1))
        for doc_id in range(3000)
    ]
    packed_df = pack(make_dataframe(spark, rows, PIECES_SCHEMA), 256, config)
    assert count_sequences(packed_df, 256) <= 1.01 * sum(row[2] for row in rows) / 256
    assert collect_sorted_rows(
        pack(
            make_dataframe(spark, rows[::-1], PIECES_SCHEMA).repartition(3), 256, config
        )
    ) == collect_sorted_rows(packed_df)


def test_pack_handles_edge_cases(spark):
    rows = [
        (None, None, 3),
        *[(1, 0, 5)] * 40,
        (2, 0, 10),
        (3, 0, None),
        (4, 0, 0),
        (5, 0, 11),
    ]
    packed_df = pack(
        with_conflicting_columns(make_dataframe(spark, rows, PIECES_SCHEMA), "offset"),
        10,
    )
    assert packed_df.count() == len(rows) and preserves_conflicting_columns(packed_df)
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "doc_id", "offset"
    ) == [(3, None), (4, None), (5, None)]
    assert count_sequences(packed_df.filter("sequence_id IS NOT NULL"), 10) == 22
    assert collect_sorted_rows(pack(make_dataframe(spark, [], PIECES_SCHEMA))) == []


def test_assemble_sequences_handles_edge_cases(spark):
    rows = [(None, [1, 2], 7, 0), (3, None, 7, 2), (3, [5], 7, 3), (4, [9], None, None)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id BIGINT, ids ARRAY<INT>, sequence_id BIGINT, offset BIGINT"
    ).coalesce(1)
    sequences_df = assemble_sequences(
        with_conflicting_columns(pieces_df, "pieces", "input_ids")
    )
    assert collect_sorted_rows(sequences_df) == [
        (7, [1, 2, 5], [None, 3, 3], [0, 2, 3])
    ]
    assert collect_sorted_rows(assemble_sequences(pieces_df.limit(0))) == []


def test_id_compression_round_trip(spark):
    token_ids = [[], [0], [0], [2**31 - 1, 65_536, 255], list(range(100_000))]
    batch = pa.record_batch(
        {"doc_id": range(5), "ids": pa.array(token_ids, pa.list_(pa.int32()))}
    )
    finalizer = compress_ids(IDS_FINALIZER)
    rows = [
        *(tuple(row.values()) for row in finalizer.function(batch).to_pylist()),
        (None, None),
    ]
    compressed_df = spark.createDataFrame(rows, finalizer.schema).coalesce(1)
    decompressed_df = decompress_ids(with_conflicting_columns(compressed_df, "offset"))
    assert collect_sorted_rows(decompressed_df, "doc_id", "ids") == [
        (None, None),
        *enumerate(token_ids),
    ]
    assert preserves_conflicting_columns(decompressed_df)
    assert collect_sorted_rows(decompress_ids(compressed_df.limit(0))) == []


def test_documents_round_trip_through_packed_sequences(spark, byte_tokenizer):
    texts = [
        None,
        *(
            " ".join(map(str, range(n_tokens)))
            for n_tokens in (0, 1, 2, 7, 8, 15, 16, 99)
        ),
    ]
    packed_df = pack(
        encode(
            make_documents_df(spark, enumerate(texts)),
            byte_tokenizer,
            make_chunking_finalizer(50256, 8),
        ),
        8,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "input_ids")
    )
    restored = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("ids", "ids_crc32")
    ):
        assert start == len(restored[doc_id]) == 8 * piece
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    assert restored == [[*tokenizer.encode(text or "").ids, 50256] for text in texts]


def test_sequence_layout_on_sample_documents(
    spark, small_tables, sample_texts, word_tokenizer
):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(chunk),
                    zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
                )
            )
    layout_df = sequence_layout(spark, small_tables)
    assert collect_sorted_rows(layout_df.drop("sequence_id", "offset")) == expected
    assert (
        count_sequences(layout_df, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
