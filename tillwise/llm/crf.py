"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

import logging
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)


class LabelledSequence(NamedTuple):
    """A labelled sequence. Each item's edge type, 0 or 1, selects the weights for the transition into it."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[int]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature weights for label 1 and transition weights ``transitions[edge][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def score(self, features: Iterable[str]) -> float:
        """Return an item's emission score for label 1, ignoring unknown features."""
        return sum(self.weights.get(feature, 0.0) for feature in features)

    def decode(self, scores: Sequence[float], edges: Sequence[int]) -> list[int]:
        """Return the most probable label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score, edge in zip(scores[1:], edges[1:]):
            (w_00, w_01), (w_10, w_11) = self.transitions[edge]
            backpointers.append(
                (best_1 + w_10 > best_0 + w_00, best_1 + w_11 > best_0 + w_01)
            )
            best_0, best_1 = (
                max(best_0 + w_00, best_1 + w_10),
                max(best_0 + w_01, best_1 + w_11) + score,
            )
        labels = [int(best_1 > best_0)]
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def fit_crf(
    examples: Sequence[LabelledSequence], penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood. Empty input gives zero weights."""
    examples = [example for example in examples if example.labels]
    if not examples:
        return LinearChainCRF({}, np.zeros((2, 2, 2)).tolist())
    # Items with the same features share a row of the design matrix.
    patterns = {}
    rows = np.array(
        [
            patterns.setdefault(tuple(item), len(patterns))
            for e in examples
            for item in e.features
        ]
    )
    columns = {
        name: index
        for index, name in enumerate(
            sorted({name for item in patterns for name in item})
        )
    }
    design_matrix = np.zeros((len(patterns), len(columns)))
    for item, row in patterns.items():
        design_matrix[row, [columns[name] for name in item]] = 1

    labels = np.concatenate([example.labels for example in examples]).astype(int)
    edges = np.concatenate([example.edges for example in examples]).astype(int)
    lengths = np.array([len(example.labels) for example in examples])
    non_starts = np.delete(np.arange(len(labels)), np.cumsum(lengths) - lengths)
    transition_counts = np.bincount(
        4 * edges[non_starts] + 2 * labels[non_starts - 1] + labels[non_starts],
        minlength=8,
    )
    observed = np.concatenate(
        [np.bincount(rows, labels) @ design_matrix, transition_counts]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (design_matrix @ weights[:-8])[rows]
        log_partition, marginals, expected_transitions = forward_backward(
            scores, weights[-8:].reshape(2, 2, 2), edges, lengths
        )
        expected = np.concatenate(
            [np.bincount(rows, marginals) @ design_matrix, expected_transitions.ravel()]
        )
        loss = log_partition - observed @ weights + penalty / 2 * weights @ weights
        return loss, expected - observed + penalty * weights

    params = _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(observed)))
    return LinearChainCRF(
        dict(zip(columns, params[:-8].tolist())), params[-8:].reshape(2, 2, 2).tolist()
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, edges: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, label 1 marginals and expected transition counts of concatenated sequences.

    Uses the scaled forward-backward algorithm, with each step vectorised across all sequences.
    """
    starts = np.cumsum(lengths) - lengths
    step_indices = [starts[lengths > step] + step for step in range(1, lengths.max())]
    log_norms = np.logaddexp(0, scores)
    forward = np.exp(np.column_stack([-log_norms, scores - log_norms]))
    factors = np.exp(transitions)[edges] * forward[:, None, :]
    scales = np.ones(len(scores))
    backward = np.ones_like(forward)
    for idx in step_indices:
        unscaled = np.einsum("ni,nij->nj", forward[idx - 1], factors[idx])
        scales[idx] = unscaled.sum(axis=1)
        forward[idx] = unscaled / scales[idx, None]
    for idx in reversed(step_indices):
        backward[idx - 1] = (
            np.einsum("nij,nj->ni", factors[idx], backward[idx]) / scales[idx, None]
        )

    pair_marginals = (
        np.roll(forward, 1, axis=0)[:, :, None]
        * factors
        * (backward / scales[:, None])[:, None, :]
    )
    pair_marginals[starts] = 0
    expected_transitions = np.array(
        [pair_marginals[edges == edge].sum(axis=0) for edge in (0, 1)]
    )
    return (
        log_norms.sum() + np.log(scales).sum(),
        forward[:, 1] * backward[:, 1],
        expected_transitions,
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss by L-BFGS with backtracking line search. ``loss_fn`` returns (loss, gradient)."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    for _ in range(1000):
        if np.abs(gradient).max() < 0.05:
            return params
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (
            not (trial := loss_fn(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    log.warning("Training stopped before it converged.")
    return params
