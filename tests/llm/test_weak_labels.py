"""Tests that the weakly supervised quality classifier recovers known accuracies and agrees with held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rooftally.llm.jobs import quality_scores
from rooftally.llm.logistic import GRADIENT_TOLERANCE, fit_logistic, minimise
from rooftally.llm.tables import read_corpus
from rooftally.llm.text_features import TokenizedTexts
from rooftally.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    fit_label_model,
    score_quality,
    train_quality_model,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_documents_df,
    with_conflicting_columns,
)


def recall_per_label(scored_df, folder):
    predictions = dict(collect_sorted_rows(scored_df, "doc_id", "kept"))
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    return [
        np.mean(
            [
                predictions[row["doc_id"]] == label
                for row in labels
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    ]


@pytest.fixture(scope="module")
def model(spark, medium_tables):
    return train_quality_model(read_corpus(spark, medium_tables), training_rows=500)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(15)
    accuracies = [0.95, 0.85, 0.7, 0.6, 0.5]
    coverages = [0.3, 0.6, 0.9, 0.5, 0.8]
    y_true = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((100_000, 5)) < accuracies, y_true, -y_true) * (
        rng.random((100_000, 5)) < coverages
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.prior == pytest.approx(
        0.7, abs=0.02
    ) and label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    model_preds = label_model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (y_true[:, 0] > 0))
        > np.mean(majority_preds == (y_true[:, 0] > 0)) + 0.03
    )


def reference_label_model(votes):
    """Return each text's posterior probability of being good, computed with non-vectorized EM."""
    posteriors = [float(-1 not in doc_votes) for doc_votes in votes]
    for _ in range(150):
        vote_counts = [[{-1: 1, 0: 1, 1: 0.1}, {-1: 0.1, 0: 1, 1: 1}] for _ in votes[0]]
        for doc_votes, posterior in zip(votes, posteriors):
            for (bad_counts, good_counts), vote in zip(vote_counts, doc_votes):
                bad_counts[vote] += 1 - posterior
                good_counts[vote] += posterior
        prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        for i, doc_votes in enumerate(votes):
            rates = [
                [counts[vote] / sum(counts.values()) for counts in class_counts]
                for class_counts, vote in zip(vote_counts, doc_votes)
            ]
            likelihood_bad, likelihood_good = map(math.prod, zip(*rates))
            posteriors[i] = (
                prior
                * likelihood_good
                / (prior * likelihood_good + (1 - prior) * likelihood_bad)
            )
    return posteriors


def test_label_model_matches_reference_with_one_sided_labelling_functions():
    rng = np.random.default_rng(22)
    # P(negative, abstain, positive) by labelling function and class. Two vote only negative, one only positive.
    rates = [
        [[0.6, 0.4, 0], [0.02, 0.98, 0]],
        [[0.2, 0.8, 0], [0.05, 0.95, 0]],
        [[0, 0.9, 0.1], [0, 0.3, 0.7]],
    ]
    rates += [[[0.7, 0.2, 0.1], [0.05, 0.15, 0.8]]]
    y_true = (rng.random(20_000) < 0.85).astype(int)
    votes = (rng.random((4, 20_000, 1)) > np.cumsum(rates, axis=-1)[:, y_true]).sum(
        axis=-1
    ).T - 1
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.allclose(label_model.rates, rates, atol=0.04)
    # Most of the second function's negative votes are on good texts, but each one still lowers the posterior.
    posterior_if_negative, posterior_if_abstain = label_model.posterior(
        np.array([[0, -1, 0, 0], [0, 0, 0, 0]])
    )
    assert (
        label_model.accuracies[1] < 0.5 and posterior_if_negative < posterior_if_abstain
    )

    sample_votes = votes[:300]
    posterior = fit_label_model(
        *np.unique(sample_votes, axis=0, return_counts=True)
    ).posterior(sample_votes)
    assert posterior == pytest.approx(
        reference_label_model(sample_votes.tolist()), abs=1e-3
    )


def test_logistic_fit_converges_to_zero_reference_gradient(spark):
    rng = np.random.default_rng(23)
    examples = [
        (rng.beta(0.2, 0.1), rng.permutation(30)[: n % 9], rng.random(n % 9))
        for n in range(90)
    ]
    table = pa.table(list(zip(*examples)), ["good", "indices", "values"])
    fit = fit_logistic(spark.createDataFrame(table).coalesce(2), 32, 0.01)
    gradient = [0.01 * weight for weight in fit.weights] + [0.0]
    for soft_label, indices, values in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -fit.intercept
                    - sum(fit.weights[i] * v for i, v in zip(indices, values))
                )
            )
            - soft_label
        )
        for index, value in zip([*indices, -1], [*values, 1]):
            gradient[index] += error * value / len(examples)
    assert fit.converged and math.hypot(*gradient) < 2 * GRADIENT_TOLERANCE


def test_minimise_reports_non_convergence_when_stalled():
    assert not minimise(lambda point: (1.0, np.ones(2)), np.zeros(2))[2]


def test_training_converges_and_scores_match_reference(spark, model, sample_texts):
    assert model.scorer.converged and model.scorer.n_passes < 40
    expected = {}
    for doc_id, text in sample_texts.items():
        indices, values, _ = TokenizedTexts(pa.array([text])).features()
        margin = model.scorer.intercept + sum(
            model.scorer.weights[i] * value for i, value in zip(indices, values)
        )
        expected[doc_id] = 1 / (1 + math.exp(-margin))
    scored_df = score_quality(make_documents_df(spark, sample_texts.items()), model)
    assert dict(collect_sorted_rows(scored_df, "doc_id", "score")) == pytest.approx(
        expected
    )


def test_text_metrics_and_features_are_independent_of_batch():
    text = "We go go. Then STOP ## ## 42"
    single = TokenizedTexts(pa.array([text]))
    batch = TokenizedTexts(pa.array(["We", text, None, "42 42"]))
    metrics = {name: values[0] for name, values in single.measures().items()}
    assert metrics == {name: values[1] for name, values in batch.measures().items()}
    assert metrics == {
        "n_words": 8,
        "symbol_word_share": 2 / 8,
        "shouted_word_share": 1 / 8,
        "plain_word_share": 4 / 8,
        "stutter_share": 1 / 8,
        "prose_pair_share": 3 / 7,
        "sentence_start_share": 1 / 7,
        "distinct_pair_share": 1,
        "top_word_share": 2 / 8,
        "letter_share": 14 / 21,
    }
    (indices, values, _), (batch_indices, batch_values, lengths) = (
        single.features(),
        batch.features(),
    )
    text_slice = slice(lengths[0], lengths[0] + lengths[1])
    assert (batch_indices[text_slice] == indices).all() and (
        batch_values[text_slice] == values
    ).all()
    assert values @ values == pytest.approx(1)


def test_model_trained_on_sample_generalizes_to_another_corpus(spark, model, data_root):
    folder = str(data_root / "sf0.1")
    assert (
        min(recall_per_label(score_quality(read_corpus(spark, folder), model), folder))
        >= 0.95
    )


def test_score_quality_handles_edge_cases(spark, model, sample_texts):
    # A clean prefix followed by deliberately corrupted text.
    spam_text = " ".join(sample_texts.values())[:20_000] + " BUY$$$ NOW!!" * 200_000
    clean_text = "The road runs by the river. It is quiet there, and the trees are old. We walk along it in the evening."
    rows = [
        (None, clean_text),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, clean_text),
        (4, clean_text),
        (5, spam_text),
    ]
    scored_df = score_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "score"), model
    )
    assert preserves_conflicting_columns(scored_df)
    assert collect_sorted_rows(scored_df, "doc_id", "score > 0", "kept") == [
        (None, True, True),
        *[(doc_id, False, False) for doc_id in (1, 2, 3)],
        *[(4, True, True)] * 2,
        (5, True, False),
    ]


def test_training_on_empty_input_or_single_duplicated_text(spark):
    single_text_df = make_documents_df(
        spark, [(None, None), (1, "Some words."), (1, "Some words.")]
    )
    untrained_model = train_quality_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        score_quality(single_text_df, untrained_model), "score"
    ) == [(0.0,), (0.5,), (0.5,)]
    assert (
        collect_sorted_rows(
            score_quality(make_documents_df(spark, []), untrained_model)
        )
        == []
    )
    assert np.isfinite(
        train_quality_model(
            with_conflicting_columns(single_text_df, "votes", "label")
        ).scorer.weights
    ).all()
    with pytest.raises(ValueError, match="labellers"):
        train_quality_model(single_text_df, 2 * LABELLING_FUNCTIONS)


def test_quality_scores_match_labels_on_sample_documents(spark, medium_tables):
    scored_df = quality_scores(spark, medium_tables)
    assert (
        min(recall_per_label(scored_df, medium_tables)) >= 0.97
        and scored_df.select("converged").first().converged
    )
