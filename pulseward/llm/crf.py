"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., ICML 2001).

Each step in a sequence has named features, whose weights contribute to the score of label 1, and a
link type that connects it to the previous step. Each link type has its own 2x2 transition matrix.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pulseward.llm.arrays import sizes_to_offsets, offsets_to_row_indices


class ChainStep(NamedTuple):
    """One position in a sequence: its active features and the type of its link to the previous position."""

    features: Sequence[str]
    link: int


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF model with feature weights and transition weights, indexed as ``transitions[link][prev_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, chain: Sequence[ChainStep]) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to label 0."""
        score0 = score1 = 0.0
        backpointers = []
        for features, link in chain:
            (t00, t01), (t10, t11) = (
                self.transitions[link] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            emission = sum([self.weights.get(name, 0.0) for name in features])
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels, label = [], score1 > score0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_crf(
    chains: Sequence[Sequence[ChainStep]],
    labels: Sequence[Sequence[bool]],
    links: int,
    l2_penalty: float = 1.0,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the log-likelihood minus ``l2_penalty / 2`` times the squared norm of the weights."""
    steps = [step for chain in chains for step in chain]
    names = sorted({name for step in steps for name in step.features})
    feature_index = {name: index for index, name in enumerate(names)}
    features = np.array(
        [feature_index[name] for step in steps for name in step.features], np.int64
    )
    step_ids = offsets_to_row_indices(
        sizes_to_offsets(np.array([len(step.features) for step in steps], np.int64))
    )
    y_true = np.array(
        [label for chain_labels in labels for label in chain_labels], np.int64
    )
    link_types = np.array([step.link for step in steps], np.int64)

    lengths = np.array([len(chain) for chain in chains if chain], np.int64)
    starts = sizes_to_offsets(lengths)[:-1]
    steps_by_position = [
        starts[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    linked = np.concatenate([np.empty(0, np.int64), *steps_by_position])
    transition_ids = (4 * link_types[linked, None] + np.arange(4)).ravel()
    true_transition_ids = (
        4 * link_types[linked] + 2 * y_true[linked - 1] + y_true[linked]
    )
    observed = np.append(
        np.bincount(features, y_true[step_ids], len(names)),
        np.bincount(true_transition_ids, minlength=4 * links),
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the loss and gradient with the forward-backward algorithm, vectorized across sequences."""
        emissions = np.outer(
            np.bincount(step_ids, weights[features], len(steps)), [0.0, 1.0]
        )
        log_potentials = (
            weights[len(names) :].reshape(links, 2, 2)[link_types]
            + emissions[:, None, :]
        )
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in steps_by_position:
            forward[idx] = np.logaddexp(
                *(forward[idx - 1, :, None] + log_potentials[idx]).transpose(1, 0, 2)
            )
        for idx in reversed(steps_by_position):
            backward[idx - 1] = np.logaddexp(
                *(log_potentials[idx] + backward[idx, None, :]).transpose(2, 0, 1)
            )
        log_z = np.logaddexp(*(forward + backward).T)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_z)
        pair_log_probs = (
            forward[linked - 1, :, None]
            + log_potentials[linked]
            + backward[linked, None, :]
            - log_z[linked, None, None]
        )
        expected = np.append(
            np.bincount(features, marginals[step_ids], len(names)),
            np.bincount(transition_ids, np.exp(pair_log_probs).ravel(), 4 * links),
        )
        loss = (
            log_z[starts].sum()
            - observed @ weights
            + l2_penalty / 2 * weights @ weights
        )
        return loss, expected - observed + l2_penalty * weights

    params = _minimize_lbfgs(loss_and_gradient, np.zeros(len(observed)))
    return LinearChainCrf(
        dict(zip(names, params.tolist())),
        params[len(names) :].reshape(links, 2, 2).tolist(),
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while np.abs(gradient).max() > 1e-6:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        params = params + direction
        improvement = loss - trial[0]
        if improvement <= 1e-4 * loss:
            break
        history.append((direction, trial[1] - gradient))
        loss, gradient = trial
    return params
