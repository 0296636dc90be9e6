"""Inference and gradients for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one batch: `scores[label, position]` is the emission score, `is_start[position]` marks
the start of a sequence, and `transitions[a, b]` is the score for label `b` following label `a`.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

# Clip each log score to within this distance of its position's maximum to prevent underflow in products.
_MAX_SCORE_MAGNITUDE = 40.0


def marginals(
    scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its whole sequence."""
    forward, emissions, backward = _forward_backward(
        scores, is_start, np.exp(transitions)
    )
    return _normalise(forward * emissions * backward)


def gradients(
    scores: np.ndarray,
    is_start: np.ndarray,
    transitions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of `labels` with respect to the scores and transitions."""
    transition_weights = np.exp(transitions)
    forward, emissions, backward = _forward_backward(
        scores, is_start, transition_weights
    )
    score_grad = _normalise(forward * emissions * backward)
    score_grad[labels, np.arange(len(labels))] -= 1

    non_starts = np.flatnonzero(~is_start)
    left = (forward * emissions)[:, non_starts - 1]
    right = (emissions * backward)[:, non_starts]
    transition_grad = transition_weights * (
        left / (left * (transition_weights @ right)).sum(axis=0) @ right.T
    )
    np.subtract.at(transition_grad, (labels[non_starts - 1], labels[non_starts]), 1)
    return score_grad, transition_grad


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=0)


def _forward_backward(
    scores: np.ndarray, is_start: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    emissions = np.exp(np.maximum(scores - scores.max(axis=0), -_MAX_SCORE_MAGNITUDE))
    is_end = np.roll(is_start, -1)
    return (
        _compute_messages(emissions, is_end, transition_weights),
        emissions,
        _compute_messages(emissions[:, ::-1], is_start[::-1], transition_weights.T)[
            :, ::-1
        ],
    )


def _compute_messages(
    emissions: np.ndarray, is_end: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the preceding positions of its sequence.

    Looping over every position would be slow, so the chain is split into vectorised lanes. The first pass computes
    per-lane transfer matrices, which give each lane's exact incoming message. The second pass fills in the rest.
    """
    num_labels, num_positions = emissions.shape
    lane_length = isqrt(num_positions // 4) + 1
    num_lanes = num_positions // lane_length + 1
    padding = num_lanes * lane_length - num_positions
    emissions = np.pad(emissions, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, num_lanes, lane_length
    )
    emissions, is_end = (
        emissions.transpose(2, 0, 1).copy(),
        np.pad(is_end, (0, padding)).reshape(num_lanes, lane_length).T.copy(),
    )

    def propagate(messages: np.ndarray, pos: int) -> np.ndarray:
        next_messages = transition_weights.T @ (messages * emissions[pos])
        next_messages[..., is_end[pos]] = 1
        return next_messages / next_messages.reshape(-1, num_lanes).sum(axis=0)

    transfer = np.eye(num_labels)[:, :, None]
    for pos in range(lane_length):
        transfer = propagate(transfer, pos)

    messages = np.empty((lane_length, num_labels, num_lanes))
    incoming = np.ones(num_labels)
    for lane in range(num_lanes):
        messages[0, :, lane] = incoming = _normalise(incoming)
        incoming = incoming @ transfer[:, :, lane]
    for pos in range(1, lane_length):
        messages[pos] = propagate(messages[pos - 1], pos - 1)
    return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_positions]
