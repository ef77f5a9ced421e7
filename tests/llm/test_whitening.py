"""Tests for block-matrix whitening against an in-memory NumPy reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from rooftally.llm import row_blocks
from rooftally.llm.jobs import whitened_components, whitened_embeddings
from rooftally.llm.row_blocks import BlockSizes
from rooftally.llm.whitening import Whitening, fit_whitening, whiten
from tests.builders import deliver, collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_embeddings_df,
    with_conflicting_columns,
)


def reference_whitening(vectors, n_components):
    """Return the whitened vectors and each component's explained variance ratio."""
    distinct = np.unique(vectors, axis=0)
    _, singular_values, components = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    components = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components
    ]
    whitened = (
        (vectors - distinct.mean(axis=0))
        @ np.transpose(components)
        / singular_values
        * math.sqrt(len(distinct))
    )
    return (
        whitened[:, :n_components],
        (singular_values**2 / (singular_values**2).sum())[:n_components],
    )


def test_matches_reference_with_multiple_block_matrices_and_duplicates(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nonempty_partition_counts = []
    original_blocks_of = row_blocks._blocks_of

    def spy_blocks_of(product):
        blocks_df = original_blocks_of(product)
        nonempty_partition_counts.append(
            blocks_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return blocks_df

    monkeypatch.setattr(row_blocks, "_blocks_of", spy_blocks_of)
    rng = np.random.default_rng(41)
    # Use a large offset, so that multiplying before centring would cause catastrophic cancellation.
    vectors = 1e6 + rng.normal(size=(900, 7)) @ rng.normal(size=(7, 7))
    vectors[600:] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    ).repartition(6)
    block_sizes = BlockSizes(
        values_per_block=16 * 10, blocks_per_task=4, blocks_per_matrix=50
    )
    model = fit_whitening(embeddings_df, 5, block_sizes)
    expected, variance_ratios = reference_whitening(vectors, 5)
    assert (model.n_vectors, model.explained) == (
        600,
        pytest.approx(variance_ratios),
    ) and model.identity_error < 1e-9
    whitened = [
        vector
        for _, vector in collect_sorted_rows(
            whiten(embeddings_df, model, block_sizes), "vec_id", "embedding"
        )
    ]
    assert np.allclose(whitened, expected, atol=1e-6)
    assert len(nonempty_partition_counts) >= 6 and min(nonempty_partition_counts) >= 4


def test_whitening_handles_edge_cases(spark):
    collinear_rows = [
        (None, [0.0, 5.0]),
        (1, [2.0, 5.0]),
        (1, [2.0, 5.0]),
        (2, [-0.0, 5.0]),
    ]
    invalid_rows = list(
        enumerate(
            [
                None,
                [],
                [1.0],
                [1.0, None],
                [1.0, math.nan],
                [math.inf, 1.0],
                [1e300, 1.0],
            ],
            3,
        )
    )
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [(*row, None) for row in collinear_rows + invalid_rows]
        ),
        "vector",
        "index",
    )
    model = fit_whitening(embeddings_df, 4)
    assert (model.n_vectors, model.explained.tolist(), model.identity_error) == (
        2,
        [1, 0],
        1,
    )
    whitened_df = whiten(embeddings_df, model)
    assert preserves_conflicting_columns(whitened_df)
    expected = [
        (None, [-1, 0]),
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-1, 0]),
        *((vec_id, None) for vec_id, _ in invalid_rows),
    ]
    assert collect_sorted_rows(whitened_df, "vec_id", "embedding") == expected
    assert collect_sorted_rows(whiten(embeddings_df.limit(0), model)) == []
    assert set(
        collect_sorted_rows(
            whiten(embeddings_df, fit_whitening(embeddings_df.limit(0))), "embedding"
        )
    ) == {(None,)}


def test_whitened_components_on_sample_and_empty_input(spark, medium_tables, tmp_path):
    table = pq.read_table(f"{medium_tables}/embeddings.parquet").sort_by("vec_id")
    vectors = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(int)
    whitened, variance_ratios = reference_whitening(vectors, 4)
    report = np.array(
        collect_sorted_rows(whitened_components(spark, medium_tables))
    ).reshape(len(vectors), 4, 7)
    assert (report[..., 1] == [1, 2, 3, 4]).all() and (
        report[..., 2] == len(vectors)
    ).all()
    assert (
        report[..., 3].T
        == ((len(vectors) * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(report[..., 4], whitened, atol=1e-9) and np.allclose(
        report[..., 5], variance_ratios, rtol=1e-9
    )
    assert report[..., 6].max() < 1e-12
    assert (
        collect_sorted_rows(
            whitened_components(spark, deliver(tmp_path, embeddings=table[:0]))
        )
        == []
    )


def test_saved_model_projects_new_vectors_into_same_space(spark, medium_tables, output):
    whitened_by_id = dict(
        collect_sorted_rows(
            whitened_embeddings(spark, medium_tables, output), "vec_id", "embedding"
        )
    )
    covariance = np.cov(list(whitened_by_id.values()), rowvar=False, bias=True)
    assert np.allclose(covariance, np.eye(len(covariance)), atol=1e-9)

    loaded_model = Whitening.load(spark, f"{output}/whitened_embeddings")
    first_row = (
        pq.read_table(f"{medium_tables}/embeddings.parquet").slice(0, 1).to_pylist()[0]
    )
    ((actual,),) = collect_sorted_rows(
        whiten(
            make_embeddings_df(spark, [(0, first_row["embedding"], None)]), loaded_model
        ),
        "embedding",
    )
    assert np.allclose(actual, whitened_by_id[first_row["vec_id"]], atol=1e-12)
    with pytest.raises(FileExistsError):
        loaded_model.save(spark, f"{output}/whitened_embeddings")

    fit_whitening(make_embeddings_df(spark, [])).save(spark, f"{output}/empty")
    assert Whitening.load(spark, f"{output}/empty").matrix.shape == (0, 0)
