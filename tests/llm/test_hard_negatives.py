"""Test hard negative mining against a brute-force reference implementation."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.llm.hard_negatives import mine_hard_negatives
from rooftally.llm.jobs import training_triples
from rooftally.llm.shared_lists import (
    SearchBlock,
    Items,
    SearchSizes,
    cluster_by_direction,
    select_top_k_candidates,
)
from tests.builders import collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns


def reference_triples(rows, is_anchor):
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (row for row in rows if is_anchor(row[0])):
        candidates = [
            row for row in rows if row[0] != anchor_id and len(row[1]) == len(anchor)
        ]
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label == anchor_label)
            for vec_id, vector, label in candidates
        )
        for positive_score, positive_id in [
            (-negated_score, vec_id)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ][:5]:
            negatives = [
                (vec_id, -negated_score)
                for negated_score, vec_id, same_label in ranked
                if not same_label
            ]
            in_band = [
                (vec_id, score)
                for vec_id, score in negatives
                if 50 * positive_score <= 100 * score <= 95 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, n, i, positive_score, score)
                for n, (i, score) in enumerate(in_band[:3], 1)
            ]
    return sorted(triples)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(0, 5),
    st.sampled_from([2, 300, 2**29]),
    st.booleans(),
)
def test_search_returns_top_k_per_score_range(
    seed, dimension, max_magnitude, same_label
):
    rng = np.random.default_rng(seed)
    items = Items(
        rng.integers(-max_magnitude, max_magnitude, (200, dimension)),
        np.arange(200),
        rng.integers(2, size=200),
    )
    anchors = items.take(
        np.flatnonzero(cluster_by_direction(items.vectors, 10) == 0)[:8].tolist() or [0]
    )
    scores = anchors.vectors @ items.vectors.T
    min_scores, max_scores = (rng.permuted(scores, axis=1)[:, :3] for _ in "lh")
    _, indices = SearchBlock(items, same_label, 4).search(
        anchors, min_scores, max_scores
    )
    for (anchor_idx, range_idx), min_score in np.ndenumerate(min_scores):
        is_eligible = ((items.labels == anchors.labels[anchor_idx]) == same_label) & (
            items.ids != anchors.ids[anchor_idx]
        )
        in_range = np.flatnonzero(
            is_eligible
            & (min_score <= scores[anchor_idx])
            & (scores[anchor_idx] <= max_scores[anchor_idx, range_idx])
        )
        expected = sorted(in_range, key=lambda idx: -scores[anchor_idx, idx])[:4]
        assert [idx for idx in indices[anchor_idx, range_idx] if idx >= 0] == expected


def test_search_terminates_early_for_tight_cluster():
    rng = np.random.default_rng(31)
    topics = np.arange(20_000) % 100
    vectors = np.floor(
        32 * (rng.normal(size=(100, 64))[topics] + 0.2 * rng.normal(size=(20_000, 64)))
    ).astype(int)
    items = Items(vectors, np.arange(20_000), np.zeros(20_000))
    anchors = items.take(np.flatnonzero(topics == 7)[:20])
    block = SearchBlock(items, True, 5)
    _, indices = block.search(
        anchors, np.full((20, 1), -(2**40)), np.full((20, 1), 2**40)
    )
    assert (topics[indices] == 7).all() and block.n_scored < 0.02 * 20 * 20_000


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(0, 2),
    st.sampled_from([3, 30, 3000]),
    st.booleans(),
)
def test_candidate_pruning_preserves_results_even_with_duplicate_ids(
    seed, dimension, n_ids, same_label
):
    rng = np.random.default_rng(seed)
    ids = np.sort(rng.integers(n_ids, size=300))
    labels = rng.integers(2, size=300)
    items = Items(rng.integers(-1, 2, (300, dimension)), ids, labels)

    def search_top_k(candidates):
        scores, indices = SearchBlock(candidates, same_label, 3).search(
            items, np.full((300, 1), -9), np.full((300, 1), 9)
        )
        return (
            scores.tolist(),
            np.where(indices >= 0, candidates.ids[indices], -1).tolist(),
        )

    assert search_top_k(select_top_k_candidates(items, 3)) == search_top_k(items)


def test_duplicate_vectors_are_pruned_to_few_candidates_per_label():
    duplicates = Items(
        np.ones((50_000, 8), int), np.arange(50_000), np.arange(50_000) % 2
    )
    assert select_top_k_candidates(duplicates, 3).ids.tolist() == list(range(8))


def test_triples_match_reference_across_tiles_and_blocks_with_many_duplicates(spark):
    rng = np.random.default_rng(32)
    vectors = rng.normal(size=(600, 6)) * rng.choice([0.01, 0.3, 1], (600, 1))
    vectors[rng.random(600) < 1 / 3] = vectors[0]
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            vectors.tolist(),
            rng.choice([0, 0, 1, 2], 600).tolist(),
        )
    )
    sizes = SearchSizes(values_per_block=16 * 40, anchors_per_cluster=4)
    triples_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), F.col("vec_id") % 5 == 0, sizes=sizes
    )
    assert collect_sorted_rows(triples_df) == reference_triples(
        rows, lambda vec_id: vec_id % 5 == 0
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [1.0, 5.0], 1),
        (2, [0.5, 0.0], 2),
        (2, [0.5, 0.0], 2),
    ]
    valid_rows += [
        (3, [0.96, 0.0], 2),
        (4, [0.0, 0.0], 1),
        (5, [-1.0, 0.0], 3),
        (6, [0.7, 0.0, 0.0], 2),
    ]
    valid_rows += [
        (7, [1e6, 1.0], 1),
        (8, [9e5, 1.0], 2),
        (9, [], 1),
        (10, [], 1),
        (11, [], 2),
    ]
    invalid_vectors = [
        None,
        [0.9, None],
        [0.9, math.nan],
        [0.9, math.inf],
        [0.9, 1e300],
    ]
    invalid_rows = [
        (None, [0.9, 0.0], 2),
        (20, [0.9, 0.0], None),
        *((21, vector, 2) for vector in invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, valid_rows + invalid_rows),
        "vector",
        "score",
        "row_no",
        "is_anchor",
        "pool",
    )
    assert collect_sorted_rows(
        mine_hard_negatives(embeddings_df, F.lit(True))
    ) == reference_triples(valid_rows, lambda _: True)
    assert (
        collect_sorted_rows(mine_hard_negatives(embeddings_df.limit(0), F.lit(True)))
        == []
    )
    with pytest.raises(ValueError):
        mine_hard_negatives(embeddings_df, F.lit(True), n_negatives=0)


def test_sample_embeddings_match_sql(spark, medium_tables):
    expected = run_sql(medium_tables, build_crosscheck_sql("training_triples"))
    assert expected.num_rows > 100
    assert_same_rows(training_triples(spark, medium_tables), expected)
