"""Tests for sharding: jump consistent hash properties, slot assignment, and output files."""

import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from rooftally.llm.jobs import shard_layout
from rooftally.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    with_conflicting_columns,
)


def reference_shard_for_key(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("n_shards", [1, 2, 16, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    rng = random.Random(5)
    keys = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
        reference_shard_for_key(key, n_shards) for key in keys
    ]


def test_adding_shards_moves_minimal_fraction_to_new_shards_only(spark):
    move_counts = Counter(
        collect_sorted_rows(
            find_rows_to_move(spark.range(50_000), 16, 20, key="id"),
            "shard",
            "grown_shard",
        )
    )
    assert set(move_counts) == {
        (old, new) for old in range(16) for new in range(16, 20)
    }
    assert move_counts.total() == pytest.approx(50_000 * 4 / 20, rel=0.03)


def test_slots_are_contiguous_with_null_duplicate_and_hot_keys(spark):
    rows = [
        (None, "a"),
        (None, None),
        (-1, ""),
        *[(7, "same")] * 500,
        *((doc_id, "x") for doc_id in range(1000)),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows), "shard", "slot"), 4
    )
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    assert (
        sharded_df.count() == len(rows)
        and sharded_df.select("doc_id", "shard").distinct().count() == 1002
    )
    assert preserves_conflicting_columns(sharded_df)


def test_assignments_are_independent_of_partitioning_and_key_type_and_match_files(
    spark, output
):
    keys_df = spark.range(3000)
    assignments = collect_sorted_rows(
        assign_shards(keys_df, 3, key="id"), "shard", "slot", "id"
    )
    int_keys_df = keys_df.repartition(5).selectExpr("int(id)")
    assert (
        collect_sorted_rows(
            assign_shards(int_keys_df, 3, key="id"), "shard", "slot", "id"
        )
        == assignments
    )
    write_shards(keys_df, 3, output, key="id")
    written_keys = [
        key
        for path in sorted(Path(output).glob("*/*.parquet"))
        for key in pq.read_table(path)["id"].to_pylist()
    ]
    assert written_keys == [key for _, _, key in assignments]


def test_resharding_and_writing_handle_edge_cases(spark, tmp_path):
    rows = [
        (None, None),
        (None, ""),
        (None, ""),
        *((doc_id % 20, "x") for doc_id in range(40)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "grown_shard"
    )
    moved_df = find_rows_to_move(docs_df, 1, 2)
    assert preserves_conflicting_columns(moved_df) and set(
        collect_sorted_rows(moved_df, "shard", "grown_shard")
    ) == {(0, 1)}
    assert set(collect_sorted_rows(moved_df.groupBy("doc_id").count())) < set(
        Counter(row[0] for row in rows).items()
    )
    write_shards(docs_df, 3, f"{tmp_path}/all")
    written_df = spark.read.parquet(f"{tmp_path}/all")
    assert preserves_conflicting_columns(written_df) and Counter(
        collect_sorted_rows(written_df, "doc_id", "text")
    ) == Counter(rows)
    write_shards(docs_df.limit(0), 3, f"{tmp_path}/none")
    assert (
        collect_sorted_rows(find_rows_to_move(docs_df.limit(0), 1, 2))
        == list(tmp_path.glob("none/**/*.parquet"))
        == []
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_sorted_rows(assign_shards(make_documents_df(spark, []), 4)) == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents_df(spark, []), 0)


def test_shard_layout_on_sample_documents(spark, small_tables, sample_texts):
    layout_df = shard_layout(spark, small_tables)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in sample_texts.items()
    ]
    assert (
        collect_sorted_rows(layout_df, "doc_id", "size", "text_crc32", "law")
        == expected
    )
    assert_contiguous_slots(collect_sorted_rows(layout_df, "shard", "slot"))
    assert all(
        0 <= shard < 16 and new_shard in (shard, 16)
        for shard, new_shard in collect_sorted_rows(layout_df, "shard", "grown_shard")
    )
