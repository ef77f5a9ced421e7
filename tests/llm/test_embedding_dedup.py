"""Test cross-polytope LSH near-duplicate detection against a brute-force all-pairs comparison."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rooftally.crosscheck import build_crosscheck_sql
from rooftally.llm import embedding_dedup
from rooftally.llm.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    max_hamming_distance,
    compute_sign_sketches,
)
from rooftally.llm.embedding_dedup import find_embedding_duplicates
from rooftally.llm.jobs import near_duplicate_vectors
from tests.builders import deliver, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    count_comparisons,
    make_embeddings_df,
    connected_component_labels,
    with_conflicting_columns,
)

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * l2_normalise(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )


def estimate_lsh_recall(lsh, dimension, cosine=0.98, n_pairs=4000):
    rng = np.random.default_rng(12)
    left = l2_normalise(rng.normal(size=(n_pairs, dimension)))
    right = rotate_to_cosine(rng, left, cosine)
    a, b = (
        lsh.buckets(vectors, np.zeros(n_pairs, np.int64)) for vectors in (left, right)
    )
    return ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).mean()


def test_hadamard_transform_matches_matrix_product():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4) / 4
    values = np.random.default_rng(13).normal(size=(16, 5))
    assert np.allclose(hadamard_transform(values), matrix @ values)


def test_pairs_at_threshold_collide_and_dissimilar_pairs_do_not():
    assert (
        min(
            estimate_lsh_recall(CrossPolytope(), dimension)
            for dimension in (3, 64, 100)
        )
        >= 0.999
    )
    assert estimate_lsh_recall(CrossPolytope(), 64, cosine=0.3) < 0.005
    assert estimate_lsh_recall(
        CrossPolytope(n_tables=1), 64
    ) > 1.5 * estimate_lsh_recall(CrossPolytope(n_tables=1, n_probes=0), 64)


def test_refined_lsh_and_sketches_preserve_recall_and_prune_false_positives():
    refined_lsh = CrossPolytope().refined()
    assert estimate_lsh_recall(refined_lsh, 64) >= 0.999
    assert (
        estimate_lsh_recall(refined_lsh, 64, cosine=0.75)
        < estimate_lsh_recall(CrossPolytope(), 64, cosine=0.75) / 10
    )
    rng = np.random.default_rng(18)
    vectors = l2_normalise(rng.normal(size=(4000, 64)))
    match_xor, non_match_xor = (
        compute_sign_sketches(vectors)
        ^ compute_sign_sketches(rotate_to_cosine(rng, vectors, cosine))
        for cosine in (0.98, 0.75)
    )
    match_distances, non_match_distances = (
        np.bitwise_count(bits.astype(np.uint64)).sum(axis=1)
        for bits in (match_xor, non_match_xor)
    )
    assert (
        match_distances.max() <= max_hamming_distance(0.98) < non_match_distances.min()
    )


def test_anisotropic_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = count_comparisons(monkeypatch, embedding_dedup)
    hash_calls = []
    original_hashed = embedding_dedup._hashed
    monkeypatch.setattr(
        embedding_dedup,
        "_hashed",
        lambda *args: hash_calls.append(1) or original_hashed(*args),
    )
    monkeypatch.setattr(embedding_dedup, "_PAIRS_PER_VISIT", 1)
    rng, n = np.random.default_rng(19), 10_000
    distinct_vectors = l2_normalise(
        math.sqrt(0.75) * l2_normalise(np.ones((1, 64)))
        + 0.5 * l2_normalise(rng.normal(size=(n, 64)))
    )
    dense_cluster = distinct_vectors[-1] + 0.002 * rng.normal(size=(300, 64))
    vectors = np.concatenate(
        [
            distinct_vectors,
            rotate_to_cosine(rng, distinct_vectors[:1000], 0.9801),
            dense_cluster,
        ]
    )
    result_df = find_embedding_duplicates(
        make_embeddings_df(
            spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
        )
    )
    _, n_links, component_ids, _ = np.array(collect_sorted_rows(result_df)).T
    assert (
        np.mean(component_ids[n : n + 1000] == np.arange(1000)) >= 0.995
        and not n_links[1000 : n - 1].any()
    )
    assert (n_links[-300:] == 300).all()
    assert len(hash_calls) > 1 and comparison_counts.pop() < 0.001 * n * n / 2


def test_link_counts_and_components_match_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(14)
    centres = l2_normalise(rng.normal(size=(40, 64)))[
        np.append(np.zeros(150, int), rng.integers(40, size=250))
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.002, 0.005, 0.01, 0.017, 0.03], (400, 1)
    )
    labels = rng.integers(2, size=400)
    adjacency = (
        (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(400, dtype=bool)
    )
    component_ids = connected_component_labels(400, np.argwhere(adjacency))

    embeddings_df = spark.createDataFrame(
        list(zip(range(400), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = collect_sorted_rows(
        find_embedding_duplicates(
            embeddings_df, hashing=CrossPolytope(n_tables=12), vectors_per_tile=16
        )
    )
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(400)
    ]


def test_counts_large_near_duplicate_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    comparison_counts = count_comparisons(monkeypatch, embedding_dedup)
    near_duplicate_expr = (
        "transform(sequence(1, 64), i -> sin(i) + hash(id, i) / 1e11) AS embedding"
    )
    result_df = find_embedding_duplicates(
        spark.range(5000).selectExpr("id AS vec_id", near_duplicate_expr, "1 AS label")
    )
    assert collect_sorted_rows(
        result_df.groupBy("component_id", "n_links").count()
    ) == [(0, 4999, 5000)]
    assert comparison_counts.pop() < 20 * 5000


def test_verifies_batches_with_mixed_dimensions(spark):
    vectors = [
        [1.0, 2.0],
        [1.0, 2.01],
        [1.0, 2.01],
        [3.0, 1.0, 4.0],
        [3.0, 1.0, 4.01],
        [3.0, 2.3, 4.0],
        [5.0],
        [7.0],
    ]
    rows = [
        (8 * label + n, vector, label)
        for label in range(9)
        for n, vector in enumerate(vectors)
    ]
    result_df = find_embedding_duplicates(spark.createDataFrame(rows, SCHEMA))
    result_df = result_df.selectExpr(
        "vec_id % 8", "n_links", "vec_id - component_id"
    ).distinct()
    assert collect_sorted_rows(result_df) == [
        (0, 2, 0),
        (1, 2, 1),
        (2, 2, 2),
        (3, 1, 0),
        (4, 1, 1),
        (5, 0, 0),
        (6, 1, 0),
        (7, 1, 1),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        *((vector, 1) for vector in 2 * invalid_vectors),
        ([1.0, 2.0], None),
        ([1.0, 2.0], None),
        ([1.0, 2.0], 2),
    ]
    singletons += [([1.0, 2.0, 0.0], 1), ([-1.0, -2.0], 1)]
    duplicates = [
        (None, [1.0, 2.0], 1),
        (-2, [1e300, 2e300], 1),
        (-2, [1e300, 2e300], 1),
        (-1, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame(
        [*duplicates, *((n, *row) for n, row in enumerate(singletons))], SCHEMA
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(
            with_conflicting_columns(embeddings_df, "vector", "kept")
        )
    ) == [
        *[
            (None, 3, -2, False),
            (-2, 3, -2, True),
            (-2, 3, -2, True),
            (-1, 3, -2, False),
        ],
        *((n, 0, n, True) for n in range(len(singletons))),
    ]
    assert collect_sorted_rows(find_embedding_duplicates(embeddings_df.limit(0))) == []


def test_sample_embeddings_with_injected_near_duplicates_match_sql(
    spark, medium_tables, tmp_path
):
    sample = pq.read_table(f"{medium_tables}/embeddings.parquet")
    vectors = np.array(sample["embedding"].to_pylist())
    perturbed = vectors + np.random.default_rng(20).normal(size=vectors.shape) / 40
    near_duplicates = pa.table(
        [sample["vec_id"].to_numpy() + 10**6, perturbed.tolist(), sample["label"]],
        sample.schema,
    )
    input_dir = deliver(
        tmp_path, embeddings=pa.concat_tables([sample, near_duplicates])
    )
    expected = run_sql(input_dir, build_crosscheck_sql("near_duplicate_vectors"))
    assert 200 < sum(expected["n_links"].to_pylist()) < 800
    assert_same_rows(near_duplicate_vectors(spark, input_dir), expected)
