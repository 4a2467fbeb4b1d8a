"""Tree-structured conditional random field (CRF) with exact sum-product inference and gradient-based training.

A node's unary score for each state is the sum of its feature weights, and each (parent, child) state
pair has a pairwise potential. Message passing is vectorized over all trees in a batch, level by level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NUM_STATES = 3
# Score added to mask out states that conflict with a node's label.
MASKED_SCORE = -1e4
# Adam's initial learning rate and the decay rates of its first and second moment estimates.
STEP, MEAN_DECAY, SQUARE_DECAY = 0.4, 0.9, 0.99
# Adam's epsilon. It damps updates from smaller gradients, so rare features learn more slowly than common ones.
SMALL_GRADIENT = 0.02
# L2 regularization strength, per tree.
WEIGHT_DECAY = 1e-3


class Trees:
    """A batch of trees with nodes numbered in pre-order, defined by each node's parent (-1 for a root) and depth."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray) -> None:
        self.parent = parent
        self.roots, *levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        # Siblings are contiguous within a level, so store each level with the start offsets of its sibling groups.
        self._levels = [
            (nodes, np.flatnonzero(np.diff(parent[nodes], prepend=-1)))
            for nodes in levels
        ]

    def marginals(
        self, scores: np.ndarray, pair_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected count of each (parent, child) state pair."""
        potentials = np.exp(pair_scores)
        inside_scores, upward_messages = scores.copy(), []
        for nodes, sibling_starts in reversed(self._levels):
            belief = _softmax(inside_scores[nodes])
            message = belief @ potentials.T
            inside_scores[self.parent[nodes[sibling_starts]]] += np.add.reduceat(
                np.log(message), sibling_starts
            )
            upward_messages.append((nodes, belief, message))
        marginals = np.empty_like(inside_scores)
        pair_counts = np.zeros_like(potentials)
        marginals[self.roots] = _softmax(inside_scores[self.roots])
        for nodes, belief, message in reversed(upward_messages):
            # Divide this child's message out of the parent's marginal, leaving the evidence from the rest of the tree.
            downward_message = marginals[self.parent[nodes]] / message
            marginals[nodes] = belief * (downward_message @ potentials)
            pair_counts += potentials * (downward_message.T @ belief)
        return marginals, pair_counts


@dataclass(frozen=True)
class TreeModel:
    """CRF parameters: a weight per feature and state, and a score per (parent, child) state pair."""

    weights: np.ndarray
    pair_scores: np.ndarray

    def marginals(self, trees: Trees, features: np.ndarray) -> np.ndarray:
        return trees.marginals(self.scores(features), self.pair_scores)[0]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(self.weights.take(column, axis=0) for column in features.T)


@dataclass(frozen=True)
class TrainingBatch:
    """A batch of trees with each node's features and label (-1 if unlabelled)."""

    trees: Trees
    features: np.ndarray
    labels: np.ndarray


def fit(
    batches: Sequence[TrainingBatch], num_features: int, epochs: int = 16
) -> TreeModel:
    """Maximize the likelihood of the labels, marginalizing over unlabelled nodes. Training is deterministic."""
    parameters = np.zeros((num_features + NUM_STATES, NUM_STATES))
    model = TreeModel(parameters[:num_features], parameters[num_features:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    num_steps = epochs * len(batches)
    for step in range(num_steps):
        gradient = (
            compute_gradient(model, batches[step % len(batches)])
            - WEIGHT_DECAY * parameters
        )
        first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
        scale = (
            np.sqrt(second_moment / (1 - SQUARE_DECAY ** (step + 1))) + SMALL_GRADIENT
        )
        parameters += (
            STEP
            * (1 - step / num_steps)
            * first_moment
            / (1 - MEAN_DECAY ** (step + 1))
            / scale
        )
    return model


def compute_gradient(model: TreeModel, batch: TrainingBatch) -> np.ndarray:
    """Compute the mean log-likelihood gradient: expected counts with labels clamped, minus unconstrained ones.

    The result has one row per feature, followed by the rows for the pairwise scores.
    """
    scores = model.scores(batch.features)
    conflict_mask = (batch.labels[:, None] >= 0) & (
        batch.labels[:, None] != np.arange(NUM_STATES)
    )
    clamped_marginals, clamped_pair_counts = batch.trees.marginals(
        scores + MASKED_SCORE * conflict_mask, model.pair_scores
    )
    free_marginals, free_pair_counts = batch.trees.marginals(scores, model.pair_scores)
    residuals = np.repeat(
        (clamped_marginals - free_marginals).T, batch.features.shape[1], axis=1
    )
    feature_gradients = [
        np.bincount(batch.features.ravel(), state_residuals, len(model.weights))
        for state_residuals in residuals
    ]
    return np.vstack(
        [np.transpose(feature_gradients), clamped_pair_counts - free_pair_counts]
    ) / len(batch.trees.roots)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
