"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives.

Unlabelled data is a mixture of positives, weighted by the class prior, and negatives. The negative-class risk can
therefore be estimated as the risk on the unlabelled data minus the positives' contribution. A flexible model would
overfit and drive that estimate below zero, so it is kept non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_HIDDEN_UNITS = 16
_STEPS = 400
_BATCH = 2048
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 1e-3
_RANKER_DECAY = 2

LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
# Takes a function that maps examples to bin indices, and the number of bins. Returns the example count per bin.
HistogramFn = Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with one hidden layer and standardised inputs."""

    centre: np.ndarray
    spread: np.ndarray
    inner: np.ndarray
    outer: np.ndarray

    def layers(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = _with_bias((examples - self.centre) / self.spread)
        hidden = _with_bias(np.tanh(inputs @ self.inner))
        return inputs, hidden, 0.5 + 0.5 * np.tanh(hidden @ self.outer / 2)

    def probability(self, examples: np.ndarray) -> np.ndarray:
        return self.layers(examples)[-1]


def fit_classifier(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    rng: np.random.Generator,
) -> Network:
    """Fit a model of the positive-class probability by minimising the non-negative PU risk with logistic loss."""
    return _fit(positives, unlabelled, partial(risk_slopes, prior), rng, _WEIGHT_DECAY)


def risk_slopes(
    prior: float, positive_probs: np.ndarray, unlabelled_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the risk with respect to each example's logit, given the predicted probabilities.

    If the estimated negative-class risk is below zero, return gradients for a step that increases it instead.
    """

    def negative_class_loss(probs: np.ndarray) -> float:
        return -np.log1p(1e-12 - probs).mean()

    positive_weight = prior / len(positive_probs)
    unlabelled_weight = 1 / len(unlabelled_probs)
    if negative_class_loss(unlabelled_probs) < prior * negative_class_loss(
        positive_probs
    ):
        return positive_probs * positive_weight, -unlabelled_probs * unlabelled_weight
    return (
        np.full_like(positive_probs, -positive_weight),
        unlabelled_probs * unlabelled_weight,
    )


def estimate_prior(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    rng: np.random.Generator,
    histogram_fn: HistogramFn | None = None,
) -> float:
    """Estimate the fraction of positives in the unlabelled data by best-bin estimation (Garg et al., 2021).

    A classifier ranks held-out examples by their similarity to the positives. The top bin is assumed to contain no
    negatives, so the fraction of unlabelled examples in it equals the fraction of positives in it times the prior.
    The threshold that minimises the upper confidence bound on that ratio is used. Returns 0.5 if there are too few
    examples to split into two folds.
    If `unlabelled` is a sample, pass a `histogram_fn` over the full dataset; the sample is then used only for training.
    """
    # Split by content hash: a positive may also appear in the unlabelled data and must not leak across folds.
    folds = [
        [
            examples[_assign_folds(examples) == fold_id]
            for examples in (positives, unlabelled)
        ]
        for fold_id in (0, 1)
    ]
    if not all(len(examples) for fold in folds for examples in fold):
        return 0.5

    def log_loss_gradients(
        positive_probs: np.ndarray, unlabelled_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (positive_probs - 1) / len(positive_probs), unlabelled_probs / len(
            unlabelled_probs
        )

    # The two sets overlap heavily, so small folds need stronger weight decay to avoid fitting noise.
    rankers = [
        _fit(
            *fold, log_loss_gradients, rng, _WEIGHT_DECAY + _RANKER_DECAY / len(fold[0])
        )
        for fold in folds
    ]

    def score_out_of_fold(examples: np.ndarray) -> np.ndarray:
        # Cast to float32 so that duplicates tie despite rounding differences between batches.
        ranker_scores = [
            ranker.probability(examples).astype(np.float32) for ranker in rankers
        ]
        return np.where(_assign_folds(examples), *ranker_scores)

    def assign_bins(examples: np.ndarray) -> np.ndarray:
        return np.searchsorted(thresholds, score_out_of_fold(examples), side="right")

    thresholds = np.unique(score_out_of_fold(positives))
    n_bins = len(thresholds) + 1
    histograms = (
        np.bincount(assign_bins(positives), minlength=n_bins),
        (
            histogram_fn(assign_bins, n_bins)
            if histogram_fn
            else np.bincount(assign_bins(unlabelled), minlength=n_bins)
        ),
    )
    positive_tail, unlabelled_tail = (
        1 - np.cumsum(counts)[:-1] / counts.sum() for counts in histograms
    )
    uncertainty = sum(np.sqrt(np.log(40) / (2 * counts.sum())) for counts in histograms)
    best_idx = np.argmin((unlabelled_tail + uncertainty) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_idx] / positive_tail[best_idx], 0.01, 0.99)
    )


def _assign_folds(examples: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(example.tobytes()) % 2 for example in examples])


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _fit(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    grad_fn: LossGradientFn,
    rng: np.random.Generator,
    weight_decay: float,
) -> Network:
    """Train with Adam on mini-batches of positive and unlabelled examples, decaying the learning rate to zero."""
    features = np.concatenate([positives, unlabelled])
    weights = rng.normal(
        0, 0.5 / np.sqrt(features.shape[1]), (features.shape[1] + 1, _HIDDEN_UNITS)
    )
    network = Network(
        features.mean(axis=0),
        features.std(axis=0) + 0.01,
        weights,
        rng.normal(0, 0.1, _HIDDEN_UNITS + 1),
    )
    params = (network.inner, network.outer)
    means, mean_sqs = ([np.zeros_like(param) for param in params] for _ in range(2))

    def sample_batch(examples: np.ndarray) -> np.ndarray:
        return (
            examples
            if len(examples) <= _BATCH
            else examples[rng.integers(len(examples), size=_BATCH)]
        )

    for step in range(1, _STEPS + 1):
        batches = sample_batch(positives), sample_batch(unlabelled)
        inputs, hidden, probs = network.layers(np.concatenate(batches))
        logit_grad = np.concatenate(grad_fn(*np.split(probs, [len(batches[0])])))
        hidden_grad = np.outer(logit_grad, network.outer[:-1]) * (
            1 - hidden[:, :-1] ** 2
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, mean, mean_sq in zip(
            params, (inputs.T @ hidden_grad, logit_grad @ hidden), means, mean_sqs
        ):
            grad = grad + weight_decay * param
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
    return network
