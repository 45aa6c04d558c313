"""Batched inference for a linear-chain conditional random field.

``scores`` has one row per position of the concatenated sequences, and ``transitions[a, b]`` scores ``b`` after ``a``.
"""

from __future__ import annotations

import numpy as np

from featloom.llm.batches import positions_in_runs

PIECE_POSITIONS = 256
# A transfer matrix costs O(labels^3) per position, so chunking gives no speedup above this many labels.
MAX_LABELS_IN_PIECES = 32


def label_probabilities(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal label probabilities at each position, given its whole sequence."""
    emissions, transition_weights = _potentials(scores, transitions)
    forward, backward = _compute_messages(emissions, lengths, transition_weights)
    return _normalize(forward * emissions * backward)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``label_probabilities`` and the expected transition counts."""
    emissions, transition_weights = _potentials(scores, transitions)
    forward, backward = _compute_messages(emissions, lengths, transition_weights)
    successors = np.flatnonzero(positions_in_runs(lengths))
    alpha = _normalize(forward * emissions)[successors - 1]
    beta = _normalize(emissions * backward)[successors]
    alpha /= (alpha @ transition_weights * beta).sum(axis=1, keepdims=True)
    return _normalize(forward * emissions * backward), transition_weights * (
        alpha.T @ beta
    )


def _potentials(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emissions = np.exp(scores - np.asfortranarray(scores).max(axis=1, keepdims=True))
    return emissions, np.exp(transitions - transitions.max()).astype(scores.dtype)


def _compute_messages(
    emissions: np.ndarray, lengths: np.ndarray, transition_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages at each position, up to a scale factor."""
    return (
        _forward_pass(emissions, lengths, transition_weights),
        _forward_pass(emissions[::-1].copy(), lengths[::-1], transition_weights.T)[
            ::-1
        ],
    )


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position.

    Sequences are split into chunks, sorted longest first to avoid padding, and one matrix product advances all
    chunks by a step. Each chunk's initial message is propagated through the transfer matrices of earlier chunks,
    so the result matches the unchunked computation and a very long sequence is as fast as many short ones.
    """
    chunk_size = (
        PIECE_POSITIONS
        if len(transition_weights) <= MAX_LABELS_IN_PIECES
        else max(len(emissions), 1)
    )
    positions = positions_in_runs(lengths)
    steps = positions % chunk_size
    starts = np.flatnonzero(steps == 0)
    initial_messages = np.ones((len(starts), len(transition_weights)), emissions.dtype)
    if len(continuations := np.flatnonzero(positions[starts])):
        for idx, transfer in zip(
            continuations,
            _transfer_matrices(
                emissions, starts[continuations - 1], chunk_size, transition_weights
            ),
        ):
            initial_messages[idx] = _normalize(initial_messages[idx - 1] @ transfer)

    order = np.argsort(-np.diff(starts, append=len(positions)), kind="stable")
    starts = starts[order]
    message = initial_messages[order]
    forward = np.empty_like(emissions)
    for step, num_active in enumerate(np.bincount(steps)):
        rows = starts[:num_active] + step
        message = message[:num_active]
        forward[rows] = message
        message = (
            _normalize(message * emissions.take(rows, axis=0)) @ transition_weights
        )
    return forward


def _transfer_matrices(
    emissions: np.ndarray,
    starts: np.ndarray,
    length: int,
    transition_weights: np.ndarray,
) -> np.ndarray:
    """For each chunk of ``length`` positions, return the matrix mapping its incoming message to its outgoing one."""
    num_labels = len(transition_weights)
    matrices = np.tile(np.eye(num_labels, dtype=emissions.dtype), (len(starts), 1, 1))
    for step in range(length):
        weighted = (matrices * emissions.take(starts + step, axis=0)[:, None]).reshape(
            len(starts), -1
        )
        matrices = (
            _normalize(weighted).reshape(-1, num_labels) @ transition_weights
        ).reshape(matrices.shape)
    return matrices


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[-1], 1), weights.dtype))
