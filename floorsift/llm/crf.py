"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on NumPy batches.

Scores are indexed as ``[label, token]``. The tokens of a batch are packed in time-major order, so
one array operation advances all sequences by one step.
"""

from collections.abc import Sequence

import numpy as np

from floorsift.llm.words import lengths_to_offsets, concat_ranges


class SequenceBatch:
    """A time-major packed layout for sequences of the given lengths, sorted longest first."""

    def __init__(self, lengths: np.ndarray):
        sort_order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[sort_order], -np.arange(lengths.max(initial=0))
        )
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        # The index of each packed token in the concatenated input sequences.
        self.tokens = (
            lengths_to_offsets(lengths)[
                sort_order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
            ]
            + time_steps
        )
        offsets = lengths_to_offsets(batch_sizes).tolist()
        # For each time step after the first: slices of its tokens and of their predecessors.
        self.steps = [
            (slice(start, end), slice(prev_start, prev_start + end - start))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, batch: SequenceBatch
) -> np.ndarray:
    """Decode the highest-scoring label sequences, returning one label per token.

    ``transitions[a, b]`` is the score of label ``b`` following label ``a``.
    """
    path_scores = scores.copy()
    for curr, prev in batch.steps:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    labels = path_scores.argmax(axis=0)
    for curr, prev in reversed(batch.steps):
        labels[prev] = (path_scores[:, prev] + transitions[:, labels[curr]]).argmax(
            axis=0
        )
    return labels


def marginals(
    scores: np.ndarray, transitions: np.ndarray, batch: SequenceBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts using forward-backward."""
    emissions = np.exp(scores - scores.max(axis=0))
    exp_transitions = np.exp(transitions)
    forward = emissions / emissions.sum(axis=0)
    backward = np.ones_like(emissions)
    for curr, prev in batch.steps:
        alpha = exp_transitions.T @ forward[:, prev] * emissions[:, curr]
        forward[:, curr] = alpha / alpha.sum(axis=0)
    expected_counts = np.zeros_like(exp_transitions)
    for curr, prev in reversed(batch.steps):
        weighted_beta = emissions[:, curr] * backward[:, curr]
        beta = exp_transitions @ weighted_beta
        normalizer = (forward[:, prev] * beta).sum(axis=0)
        backward[:, prev] = beta / normalizer
        expected_counts += exp_transitions * (
            forward[:, prev] / normalizer @ weighted_beta.T
        )
    return forward * backward, expected_counts


def token_scores(
    weights: np.ndarray, features: np.ndarray, type_ids: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the emission score of each label at each token.

    Tokens map to a small set of *types* with binary ``features[feature, type]``. ``type_ids[n]``
    holds the type of each token's ``n``-th neighbour, weighted by ``weights[n, label, feature]``.
    """
    return sum(np.take(w @ features, ids, axis=1) for w, ids in zip(weights, type_ids))


def fit(
    features: np.ndarray,
    type_ids: Sequence[np.ndarray],
    labels: np.ndarray,
    label_count: int,
    batch: SequenceBatch,
    epochs: int = 80,
    l2_penalty: float = 0.1,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and transitions to ``labels`` by L2-regularised maximum likelihood (AdaGrad)."""
    weights = np.zeros((len(type_ids), label_count, len(features)))
    transitions = np.zeros((label_count, label_count))
    one_hot_labels = np.eye(label_count)[:, labels]
    observed_counts = np.zeros_like(transitions)
    for curr, prev in batch.steps:
        observed_counts += one_hot_labels[:, prev] @ one_hot_labels[:, curr].T
    squared_grad_sums = [np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)]
    for _ in range(epochs):
        probs, expected_counts = marginals(
            token_scores(weights, features, type_ids), transitions, batch
        )
        errors = probs - one_hot_labels
        type_errors = [
            [np.bincount(ids, row, features.shape[1]) for row in errors]
            for ids in type_ids
        ]
        grads = (np.array(type_errors) @ features.T, expected_counts - observed_counts)
        for params, grad, squared_grad_sum in zip(
            (weights, transitions), grads, squared_grad_sums
        ):
            grad += l2_penalty * params
            squared_grad_sum += grad**2
            params -= 0.5 * grad / np.sqrt(squared_grad_sum)
    return weights, transitions
