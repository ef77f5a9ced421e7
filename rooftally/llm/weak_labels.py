"""A weakly supervised quality classifier that needs no manual labels (after Ratner et al., 2016).

Heuristic *labelling functions* vote good or bad on each text, or abstain. Expectation-maximisation uses their agreement
across the whole corpus to estimate each function's class-conditional vote rates. A function that only ever votes bad
is therefore modelled as well as any other, and its abstentions also count as evidence. The resulting probability that
a text is good is used as a soft label to train a logistic regression on hashed words and word shapes, which can score
any text, including those on which every labelling function abstains.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.arrays import to_list_array, lengths_to_segment_ids, chunk_texts
from rooftally.llm.logistic import LogisticFit, fit_logistic, sigmoid
from rooftally.llm.tables import with_struct_fields
from rooftally.llm.text_features import N_FEATURES, TokenizedTexts
from rooftally.sources.scratch import stage

log = logging.getLogger(__name__)

VOTES = BAD, ABSTAIN, GOOD = -1, 0, 1
# Kept small because the label model is fitted to the counts of up to 3**n vote patterns.
MAX_LABELLING_FUNCTIONS = 12
# L2 regularisation strength for the scorer.
REG_PARAM = 1e-4

# Smoothing counts for each labelling function on bad and good texts, in ``VOTES`` order. They keep all rates above 0.
_VOTE_PSEUDOCOUNTS = np.array([[1.0, 1.0, 0.1], [0.1, 1.0, 1.0]])


@dataclass(frozen=True)
class LabellingFunction:
    """Votes when a ``TokenizedTexts.measures`` metric reaches the ``bad`` or ``good`` threshold, and abstains in between.

    The order of the thresholds determines whether higher or lower is better; an infinite threshold is never reached.
    """

    measure: str
    bad: float
    good: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        """Return the vote for each metric value."""
        sign = 1 if self.good > self.bad else -1
        return np.select(
            [sign * values <= sign * self.bad, sign * values >= sign * self.good],
            [BAD, GOOD],
            ABSTAIN,
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("n_words", bad=4, good=np.inf),
    LabellingFunction("letter_share", bad=0.75, good=np.inf),
    LabellingFunction("symbol_word_share", bad=0.2, good=-np.inf),
    LabellingFunction("shouted_word_share", bad=0.4, good=-np.inf),
    LabellingFunction("plain_word_share", bad=0.55, good=np.inf),
    LabellingFunction("stutter_share", bad=0.3, good=-np.inf),
    LabellingFunction("distinct_pair_share", bad=0.4, good=0.9),
    LabellingFunction("top_word_share", bad=0.3, good=0.1),
    LabellingFunction("prose_pair_share", bad=0.4, good=0.7),
    LabellingFunction("sentence_start_share", bad=-np.inf, good=0.04),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and vote ``rates`` indexed by labelling function, class (bad, good) and vote."""

    prior: float
    rates: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        (true_neg_rate, _, false_pos_rate), (false_neg_rate, _, true_pos_rate) = (
            np.moveaxis(self.rates, 0, -1)
        )
        p_correct = (1 - self.prior) * true_neg_rate + self.prior * true_pos_rate
        return p_correct / (
            p_correct + (1 - self.prior) * false_pos_rate + self.prior * false_neg_rate
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good, for each row of votes."""
        log_likelihood_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        return sigmoid(
            _logit(self.prior)
            + np.einsum("tlv,lv->t", _one_hot(votes), log_likelihood_ratios)
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the linear scorer trained on its soft labels."""

    labels: LabelModel
    scorer: LogisticFit


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Run expectation-maximisation on the distinct rows of ``votes``, weighted by ``counts`` (Dawid and Skene, 1979).

    Texts with any bad vote are initialised as bad, which breaks the symmetry between the two classes.
    """
    one_hot_votes = _one_hot(votes)
    p_good = (votes != BAD).all(axis=1)
    previous_rates = np.inf
    while True:
        n_texts = np.stack([counts * (1 - p_good), counts * p_good])
        n_votes = np.einsum("ct,tlv->lcv", n_texts, one_hot_votes) + _VOTE_PSEUDOCOUNTS
        model = LabelModel(
            (n_texts[1].sum() + 1) / (counts.sum() + 2),
            n_votes / n_votes.sum(axis=-1, keepdims=True),
        )
        if np.abs(model.rates - previous_rates).max() < tolerance:
            return model
        p_good = model.posterior(votes)
        previous_rates = model.rates


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    training_rows: int = 30_000,
) -> QualityModel:
    """Fit the label model to the votes on all texts, and the scorer to a sample of about ``training_rows`` texts.

    The sample is selected by text hash, so it is independent of partitioning, and is deduplicated.
    Texts with no words are excluded. If no texts remain, the model predicts 0.5. Both fits run to
    convergence; the scorer's convergence status is logged and included in the result.
    """
    if not 1 <= len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"There must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")

    def compute_votes(tokenized: TokenizedTexts) -> np.ndarray:
        metrics = tokenized.measures()
        return np.stack(
            [lf.vote(metrics[lf.measure]) for lf in labelling_functions], axis=1
        ).astype(np.int8)

    @F.arrow_udf("ARRAY<TINYINT>")
    def vote_on_texts(texts: pa.Array) -> pa.Array:
        votes = np.concatenate(
            [compute_votes(TokenizedTexts(chunk)) for chunk in chunk_texts(texts)]
        )
        return to_list_array(
            votes.ravel(), np.full(len(texts), len(labelling_functions))
        )

    texts = docs.select("text").filter(F.col("text").rlike(r"\S"))
    vote_patterns = sorted(
        texts.select(vote_on_texts("text").alias("votes"))
        .groupBy("votes")
        .count()
        .collect()
    )
    counts = np.array([count for _, count in vote_patterns], float)
    label_model = fit_label_model(
        np.array([votes for votes, _ in vote_patterns]).reshape(
            -1, len(labelling_functions)
        ),
        counts,
    )
    log.info(
        "The labellers' accuracies are estimated at %s", label_model.accuracies.round(3)
    )

    @F.arrow_udf("good DOUBLE, indices ARRAY<INT>, values ARRAY<FLOAT>")
    def build_examples(texts: pa.Array) -> pa.Array:
        chunks = []
        for tokenized in map(TokenizedTexts, chunk_texts(texts)):
            indices, values, lengths = tokenized.features()
            features = {
                "indices": to_list_array(indices, lengths),
                "values": to_list_array(values, lengths),
            }
            chunks.append(
                pa.record_batch(
                    {"good": label_model.posterior(compute_votes(tokenized))} | features
                ).to_struct_array()
            )
        return pa.concat_arrays(chunks)

    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(max(1, int(counts.sum())))) < training_rows
    )
    examples = stage(
        texts.filter(is_sampled)
        .distinct()
        .select(build_examples("text").alias("example"))
        .select("example.*")
    )
    if examples.isEmpty():
        return QualityModel(
            label_model,
            LogisticFit(np.zeros(N_FEATURES), float(_logit(label_model.prior))),
        )
    scorer = fit_logistic(examples, N_FEATURES, REG_PARAM)
    level, outcome = (
        (logging.INFO, "converged")
        if scorer.converged
        else (logging.WARNING, "stalled")
    )
    log.log(level, "The scorer %s after %d passes", outcome, scorer.n_passes)
    return QualityModel(label_model, scorer)


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``score`` (the probability that the whole text is good) and the ``kept`` flag, without a shuffle.

    Null texts and texts with no words score 0, and ``min_score`` is inclusive. Every row, including duplicates,
    is scored on its text alone, so empty input gives empty output. Other columns pass through unchanged, nulls
    included, unless they share a name with an output column.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.scorer.weights)
    intercept = model.scorer.intercept

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        for tokenized in map(TokenizedTexts, chunk_texts(texts)):
            indices, values, lengths = tokenized.features()
            margins = np.bincount(
                lengths_to_segment_ids(lengths),
                weights.value[indices] * values,
                len(lengths),
            )
            chunks.append(
                np.where(tokenized.n_words > 0, sigmoid(intercept + margins), 0.0)
            )
        scores = np.concatenate(chunks)
        return pa.record_batch(
            {"score": scores, "kept": scores >= min_score}
        ).to_struct_array()

    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
    return with_struct_fields(
        docs,
        F.arrow_udf(score_texts, "score DOUBLE, kept BOOLEAN").asNondeterministic()(
            "text"
        ),
    )


def _logit(probability: float | np.ndarray) -> float | np.ndarray:
    return np.log(probability / (1 - probability))


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[..., None] == np.array(VOTES)).astype(float)
