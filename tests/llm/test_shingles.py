"""Tests for corpus-wide shingle counts against a Counter reference, with direct and multi-level aggregation."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rooftally.llm.arrays import BatchFinalizer, lengths_to_offsets
from rooftally.llm.cell_counts import (
    MAX_LISTS,
    Routing,
    hashes_to_cells,
    merge_count_lists,
)
from rooftally.llm.shingles import BYTES_PER_BLOCK, compute_shingles, hash_shingles
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, random_words

SELECT_SHARED_SHINGLES = BatchFinalizer(
    lambda batch: batch.select(["doc", "shared", "levels"]),
    "doc BIGINT, shared ARRAY<BIGINT>, levels ARRAY<TINYINT>",
)


@pytest.mark.parametrize(("max_lists", "n_layers"), [(MAX_LISTS, 0), (8, 1), (4, 2)])
def test_frequency_levels_match_corpus_wide_counts(spark, max_lists, n_layers):
    rng = random.Random(21)
    words = random_words(rng, 60)
    texts = [
        " ".join(rng.choices(words, range(1, 61), k=rng.randint(0, 40)))
        for _ in range(400)
    ] + [None, ""] * 70
    docs_df = make_documents_df(spark, enumerate(texts)).withColumnRenamed(
        "doc_id", "doc"
    )
    result_df = compute_shingles(docs_df, 2, SELECT_SHARED_SHINGLES, 2000, max_lists)

    hashes, sizes = hash_shingles(pa.array(texts), 2)
    shingle_sets = [
        shingles.tolist()
        for shingles in np.split(hashes.view(np.int64), lengths_to_offsets(sizes)[1:-1])
    ]
    counts = Counter(shingle for shingles in shingle_sets for shingle in shingles)
    shared_shingles = [
        [shingle for shingle in shingles if counts[shingle] > 1]
        for shingles in shingle_sets
    ]
    assert collect_sorted_rows(result_df) == [
        (doc_id, shingles, [counts[s].bit_length() - 1 for s in shingles])
        for doc_id, shingles in enumerate(shared_shingles)
    ]
    plan = result_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert (
        plan.count("FlatMapCoGroupsInArrow") == 1 + n_layers
        and plan.count("count_in_blocks") == 1
    )


@pytest.mark.parametrize(
    "corpus_bytes", [1 << 23, 1 << 35, 1 << 40, 100 << 40, 1 << 52]
)
def test_block_fan_out_is_bounded_at_any_corpus_size(corpus_bytes):
    n_buckets = corpus_bytes // BYTES_PER_BLOCK
    cells = np.unique(
        hashes_to_cells(
            np.random.default_rng(22).integers(2**64, size=200_000, dtype=np.uint64),
            n_buckets,
        )
    )
    counts = np.random.default_rng(23).zipf(2, len(cells)).clip(max=2**30)
    count_lists = Routing.to(n_buckets, MAX_LISTS).lists(pa.scalar(0), cells, counts)
    merged_cells, totals, inverse_indices = merge_count_lists(pa.table(count_lists))
    assert len(count_lists) <= MAX_LISTS and len(inverse_indices) == len(cells)
    assert np.array_equal(merged_cells, cells) and np.array_equal(totals, counts)


def test_encoded_cells_and_counts_are_smaller_than_raw_cells():
    cells = np.unique(
        hashes_to_cells(
            np.random.default_rng(24).integers(2**64, size=1_000_000, dtype=np.uint64),
            64,
        )
    )
    routing = Routing.to(64, MAX_LISTS)
    assert routing.lists(pa.scalar(0), cells, np.ones(len(cells))).nbytes < 3.2 * len(
        cells
    )
    assert len(routing.lists(pa.scalar(0), cells[:0], np.ones(0))) == 0
