"""A positive-unlabelled (PU) quality classifier trained on trusted documents and unlabelled text.

The corpus is modelled as a mixture of positives, which resemble the trusted documents, and
negatives. The positive fraction, or class *prior*, is found by best-bin estimation (Garg et al.,
2021). A logistic model then minimizes the non-negative unbiased risk (Kiryo et al., 2017): the loss
on negatives is the corpus loss minus the positives' contribution, constrained to be non-negative.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from giftwright.llm.arrays import to_list_array
from giftwright.llm.tasks import prepare_workers
from giftwright.llm.text_features import FEATURES, extract_text_features
from giftwright.operators.grouping import aggregate
from giftwright.operators.joins import lookup
from giftwright.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 20_000

_NUM_BINS = 1000
# Probability that the fractions in the best bin fall outside the confidence bound.
_BIN_ERROR_PROBABILITY = 0.1
# L2 regularization strength. It is divided by the number of trusted examples when applied.
_WEIGHT_DECAY = 0.1
_NUM_STEPS = 1000
_INITIAL_LEARNING_RATE = 0.2
# Full-corpus passes stop once the risk changes by less than this tolerance, or at the pass limit.
_RISK_TOLERANCE = 1e-6
_MAX_PASSES = 30
# Sums use fixed-point integers with this resolution, so they do not depend on row order.
_SUM_UNIT = 2.0**-24

# A mean loss and its gradient.
_LossAndGradient = tuple[float, np.ndarray]
# Training objective, given positives, weights, and the loss of unlabelled rows as negatives.
_RiskFunction = Callable[[np.ndarray, np.ndarray, _LossAndGradient], _LossAndGradient]


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights for ``FEATURES`` plus a bias, and the class prior used to fit them."""

    weights: tuple[float, ...]
    prior: float

    def score(self, features_column: str = "features") -> Column:
        """Return the probability that a text with these features is high quality."""
        *coefs, bias = self.weights
        margin = sum(
            (col(features_column)[i] * coef for i, coef in enumerate(coefs)), lit(bias)
        )
        return 1 / (1 + exp(-margin))


def with_features(docs: DataFrame, output_column: str = "features") -> DataFrame:
    """Add or replace a column with the features of each full ``text``, treating null as empty."""
    prepare_workers(docs.sparkSession)
    return docs.withColumn(
        output_column, arrow_udf(_compute_feature_column, "array<double>")("text")
    )


def fit_quality_model(
    features_df: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality classifier from trusted documents and an unlabelled corpus.

    The model does not depend on row order or partitioning. If there are too few trusted documents
    to split into two folds, as in an empty corpus, it scores every text 0.5.

    Args:
        features_df: The corpus with ``doc_id`` and ``features``. Every row is treated as
            unlabelled, including duplicate rows and rows with null ids.
        trusted_ids: The ``doc_id`` of known high-quality documents. Null and unknown ids are
            ignored.
        max_examples: Maximum number of trusted rows, sampled by hash. The same limit applies to
            the unlabelled sample for the initial weights. The prior and final weights use the
            full corpus.
    """
    trusted_flags = (
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    with scratch_scope():
        corpus = materialize(
            lookup(features_df.select("doc_id", "features"), trusted_flags, "doc_id")
        )
        fold = pmod(xxhash64("features"), lit(2))
        positive_folds, unlabelled_folds = (
            [
                _sample_feature_matrix(df.filter(fold == fold_id), max_examples // 2)
                for fold_id in (0, 1)
            ]
            for df in (corpus.filter("is_trusted"), corpus)
        )
        if not all(map(len, positive_folds)):
            return QualityModel((0.0,) * (len(FEATURES) + 1), math.nan)
        # Score each fold with the other fold's weights, so overfitting cannot favour trusted rows.
        rankers = [
            _refit_on_corpus(
                _ranking_risk,
                positives,
                unlabelled,
                corpus.filter(fold == i),
                _fit(_ranking_risk, positives, unlabelled),
            )
            for i, (positives, unlabelled) in enumerate(
                zip(positive_folds, unlabelled_folds)
            )
        ]
        ranker0_score, ranker1_score = (
            QualityModel(weights, math.nan).score() for weights in rankers
        )
        bins = aggregate(
            corpus.withColumn(
                "bin",
                floor(
                    when(fold == 1, ranker0_score).otherwise(ranker1_score) * _NUM_BINS
                ),
            ),
            ["bin"],
            trusted=count_if("is_trusted"),
            rows=count("*"),
        )
        bin_indices, trusted_by_bin, rows_by_bin = np.array(
            sorted(bins.collect(), reverse=True)
        ).T
        prior = estimate_best_bin_prior(trusted_by_bin, rows_by_bin)
        # Sampling noise shifts the sample's positive fraction, so rescale the prior by mean score.
        # With too high a prior, the loss on negatives would reach zero before any are separated.
        margins = np.concatenate(
            [
                features @ ranker
                for features, ranker in zip(unlabelled_folds, rankers[::-1])
            ]
        )
        sample_score = np.exp(-np.logaddexp(0, -margins)).mean()
        corpus_score = np.average(bin_indices + 0.5, weights=rows_by_bin) / _NUM_BINS
        sample_prior = min(prior * sample_score / corpus_score, 1)
        positives = np.vstack(positive_folds)
        sample = np.vstack(unlabelled_folds)
        initial_weights = minimize_risk(positives, sample, sample_prior)
        weights = _refit_on_corpus(
            partial(_unbiased_risk, prior), positives, sample, corpus, initial_weights
        )
    return QualityModel(weights, prior)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return rows whose ``text`` scores at least ``threshold``, unchanged and without a shuffle."""
    wrapped = with_features(docs.select("text", struct("*").alias("given")))
    return wrapped.filter(model.score() >= threshold).select("given.*")


def estimate_best_bin_prior(
    trusted_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the class prior from per-bin row counts, ordered by descending score.

    Above a high threshold nearly all rows are positive, so the corpus's tail fraction is the prior
    times the trusted tail fraction. The threshold with the lowest upper confidence bound is used.
    """
    trusted_tail, unlabelled_tail = (
        np.cumsum(n) / n.sum() for n in (trusted_counts, unlabelled_counts)
    )
    error_scale = trusted_counts.sum() ** -0.5 + unlabelled_counts.sum() ** -0.5
    error_bound = error_scale * math.sqrt(math.log(4 / _BIN_ERROR_PROBABILITY) / 2)
    best_bin = np.argmax(trusted_tail / (unlabelled_tail + error_bound))
    return float(unlabelled_tail[best_bin] / trusted_tail[best_bin])


def minimize_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, ...]:
    """Fit logistic weights that minimize the non-negative unbiased risk.

    Each input row must end in a 1 for the bias term.
    """
    return _fit(partial(_unbiased_risk, prior), positives, unlabelled)


def _fit(
    risk_fn: _RiskFunction, positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[float, ...]:
    return _minimize_with_adam(
        lambda w: risk_fn(positives, w, _logistic_loss(unlabelled, w, -1))[1],
        *positives.shape,
    )


def _refit_on_corpus(
    risk_fn: _RiskFunction,
    positives: np.ndarray,
    sample: np.ndarray,
    corpus: DataFrame,
    initial_weights: tuple[float, ...],
) -> tuple[float, ...]:
    """Minimize the risk on the full corpus, starting from weights fitted on a sample.

    Each pass aggregates the loss and gradient over all rows. The sample loss, corrected by its
    difference from those values, serves as a local surrogate. An update is accepted only if the
    next pass confirms that it lowers the risk.
    """
    if len(sample) == corpus.count():
        return initial_weights

    def regularized_risk(w: np.ndarray, corpus_loss: _LossAndGradient) -> float:
        return (
            risk_fn(positives, w, corpus_loss)[0]
            + _WEIGHT_DECAY / len(positives) * (w[:-1] @ w[:-1]) / 2
        )

    def minimize_surrogate(
        anchor: np.ndarray, corpus_loss: _LossAndGradient, learning_rate: float
    ) -> np.ndarray:
        loss_delta, grad_delta = map(
            np.subtract, corpus_loss, _logistic_loss(sample, anchor, -1)
        )

        def compute_gradient(w: np.ndarray) -> np.ndarray:
            loss, grad = _logistic_loss(sample, w, -1)
            return risk_fn(
                positives,
                w,
                (loss + loss_delta + grad_delta @ (w - anchor), grad + grad_delta),
            )[1]

        return np.array(
            _minimize_with_adam(
                compute_gradient,
                *positives.shape,
                anchor,
                learning_rate,
                _NUM_STEPS // 5,
            )
        )

    weights, learning_rate = np.array(initial_weights), _INITIAL_LEARNING_RATE / 4
    current_loss = _corpus_loss(corpus, weights)
    for _ in range(_MAX_PASSES):
        candidate_weights = minimize_surrogate(weights, current_loss, learning_rate)
        candidate_loss = _corpus_loss(corpus, candidate_weights)
        improvement = regularized_risk(weights, current_loss) - regularized_risk(
            candidate_weights, candidate_loss
        )
        if improvement > 0:
            weights = candidate_weights
            current_loss = candidate_loss
        else:
            learning_rate /= 4
        if abs(improvement) < _RISK_TOLERANCE:
            break
    return tuple(weights.tolist())


def _corpus_loss(corpus: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every corpus row as negative."""
    *coefs, bias = weights.tolist()
    feature_exprs = [f"features[{i}]" for i in range(len(coefs))]
    margin_expr = " + ".join(
        f"{feature} * {coef!r}D" for feature, coef in zip(feature_exprs, coefs)
    )
    scored = corpus.selectExpr(
        "features", f"{margin_expr} + {bias!r}D AS margin"
    ).selectExpr(
        "features",
        "greatest(margin, 0) + log1p(exp(-abs(margin))) AS loss",
        "1 / (1 + exp(-margin)) AS score",
    )
    terms = ["loss", *(f"score * {feature}" for feature in feature_exprs), "score"]
    mean_exprs = (
        f"sum(bigint(rint({term} / {_SUM_UNIT!r}D))) / count(*)" for term in terms
    )
    loss, *gradient = np.array(scored.selectExpr(*mean_exprs).first()) * _SUM_UNIT
    return loss, np.array(gradient)


def _unbiased_risk(
    prior: float,
    positives: np.ndarray,
    weights: np.ndarray,
    all_as_bad: _LossAndGradient,
) -> _LossAndGradient:
    positive_loss, positive_grad = _logistic_loss(positives, weights, 1)
    flipped_label_loss, flipped_label_grad = _logistic_loss(positives, weights, -1)
    corpus_loss, corpus_grad = all_as_bad
    risk = prior * positive_loss + abs(corpus_loss - prior * flipped_label_loss)
    negative_grad = corpus_grad - prior * flipped_label_grad
    if corpus_loss < prior * flipped_label_loss:
        # A loss below zero can only come from overfitting, so take a gradient ascent step on it.
        return risk, -negative_grad
    return risk, prior * positive_grad + negative_grad


def _ranking_risk(
    positives: np.ndarray, weights: np.ndarray, all_as_bad: _LossAndGradient
) -> _LossAndGradient:
    """Compute a risk that needs no prior. Its scores rank texts correctly but are uncalibrated."""
    loss, gradient = _logistic_loss(positives, weights, 1)
    return loss + all_as_bad[0], gradient + all_as_bad[1]


def _logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row has ``label`` (+1 or -1)."""
    losses = np.logaddexp(0, -label * (features @ weights))
    return losses.mean(), label * np.expm1(-losses) @ features / len(features)


def _minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_examples: int,
    num_weights: int,
    initial_weights: np.ndarray | float = 0.0,
    learning_rate: float = _INITIAL_LEARNING_RATE,
    num_steps: int = _NUM_STEPS,
) -> tuple[float, ...]:
    """Run full-batch Adam, decaying the learning rate to zero. The bias has no weight decay."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    weights += initial_weights
    for step in range(1, num_steps + 1):
        grad = gradient_fn(weights) + _WEIGHT_DECAY / num_examples * np.append(
            weights[:-1], 0
        )
        first_moment += (grad - first_moment) / min(step, 10)
        second_moment += (grad**2 - second_moment) / step
        weights -= (
            learning_rate
            * (1 - step / num_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
    return tuple(weights.tolist())


def _sample_feature_matrix(df: DataFrame, max_rows: int) -> np.ndarray:
    """Sample the features of at most ``max_rows`` rows, appending a 1 to each for the bias.

    Rows are prefiltered by hash; otherwise every task would send ``max_rows`` rows to the driver.
    """
    sample_key = xxhash64("doc_id", "features") / 2.0**64 + 0.5
    prefiltered = df.filter(sample_key * df.count() <= max_rows)
    sampled_rows = (
        prefiltered.orderBy(sample_key, "features").select("features").take(max_rows)
    )
    return np.array([[*row.features, 1.0] for row in sampled_rows])


def _compute_feature_column(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_text_features(texts).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
    )
