"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) on NumPy batches.

Each token is represented by its type, a row index into a binary feature matrix, so label scores are
computed once per type. A token's emission score also depends on the types in its context window.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from flightmart.llm.arrays import lengths_to_bounds, ranges

# Context window: relative positions whose features contribute to a token's label scores.
OFFSETS = (-2, -1, 0, 1)
SEQUENCES_PER_BATCH = 1024
# Adam learning rate and moment decay rates (beta1, beta2).
LEARNING_RATE = 0.3
MOMENTUM_DECAY = 0.8
SCALE_DECAY = 0.99


class Batch:
    """Packed sequences in time-major order. Inputs must be sorted by descending length.

    Step ``t`` contains only the sequences longer than ``t``, so no padding is needed.
    """

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        seq_indices = ranges(np.zeros_like(batch_sizes), batch_sizes)
        self.steps = [
            slice(*span) for span in pairwise(lengths_to_bounds(batch_sizes).tolist())
        ]
        self.tokens = starts[seq_indices] + timesteps
        self._time = timesteps
        self._time_left = lengths[seq_indices] - timesteps

    def neighbours(self, types: np.ndarray, offset: int) -> np.ndarray:
        """Return the type at ``offset`` from each token, or -1 if that is outside its sequence."""
        in_bounds = (self._time >= -offset) & (self._time_left > offset)
        return np.where(in_bounds, types.take(self.tokens + offset, mode="clip"), -1)

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) token slices for each step after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in pairwise(self.steps)
        ]


@dataclass(frozen=True)
class Crf:
    """CRF with ``weights`` indexed by (offset, feature, label) and label-to-label ``transitions``.

    The last feature indicates padding, meaning a position outside the sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, features: np.ndarray, types: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode the most likely labels for each sequence in the ragged array ``types``."""
        type_scores = (_add_padding_type(features) @ self.weights).astype(np.float32)
        labels = np.zeros(len(types), np.intp)
        lengths = np.diff(bounds)
        sorted_indices = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        for start in range(0, len(sorted_indices), SEQUENCES_PER_BATCH):
            batch_indices = sorted_indices[start : start + SEQUENCES_PER_BATCH]
            batch = Batch(bounds[batch_indices], lengths[batch_indices])
            labels[batch.tokens] = self._viterbi(
                batch, _compute_emissions(type_scores, batch, types)
            )
        return labels

    def _viterbi(self, batch: Batch, emissions: np.ndarray) -> np.ndarray:
        transitions = self.transitions.astype(np.float32)
        scores = np.ascontiguousarray(emissions.T)
        links = batch.links()
        for prev, step in links:
            best_incoming = (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
            # Only score differences matter, so shift them to preserve precision on long sequences.
            scores[:, step] += best_incoming - best_incoming[0]
        labels = np.empty(scores.shape[1], np.intp)
        labels[batch.steps[-1]] = scores[:, batch.steps[-1]].argmax(axis=0)
        for prev, step in reversed(links):
            scores[:, prev] += transitions.take(labels[step], axis=1)
            labels[prev.start : step.start] = scores[:, prev.start : step.start].argmax(
                axis=0
            )
        return labels

    def gradient(
        self, features: np.ndarray, types: np.ndarray, batch: Batch, labels: np.ndarray
    ) -> "Crf":
        """Compute the negative log-likelihood gradient for ``labels`` using forward-backward."""
        features, targets, links = (
            _add_padding_type(features),
            labels[batch.tokens],
            batch.links(),
        )
        emissions = _compute_emissions(features @ self.weights, batch, types)
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = potentials / potentials.sum(axis=1, keepdims=True)
        for prev, step in links:
            forward[step] = (forward[prev] @ exp_transitions) * potentials[step]
            forward[step] /= forward[step].sum(axis=1, keepdims=True)

        emission_grad = forward.copy()
        transition_grad = np.zeros_like(exp_transitions)
        for prev, step in reversed(links):
            ratio = emission_grad[step] / (forward[prev] @ exp_transitions)
            transition_grad += exp_transitions * (forward[prev].T @ ratio)
            np.subtract.at(transition_grad, (targets[prev], targets[step]), 1)
            emission_grad[prev] = forward[prev] * (ratio @ exp_transitions.T)
        emission_grad[np.arange(len(targets)), targets] -= 1

        weight_grad = np.empty_like(self.weights)
        for feature_grad, offset in zip(weight_grad, OFFSETS, strict=True):
            type_ids = batch.neighbours(types, offset) % len(features)
            type_grad = np.array(
                [
                    np.bincount(type_ids, column, len(features))
                    for column in emission_grad.T
                ]
            )
            feature_grad[:] = (type_grad @ features).T
        return Crf(weight_grad, transition_grad)


def fit_crf(
    features: np.ndarray,
    types: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    n_labels: int,
    iterations: int = 60,
    l2_penalty: float = 0.1,
) -> Crf:
    """Fit a CRF by minimizing the L2-regularized negative log-likelihood with full-batch Adam."""
    model = Crf(
        np.zeros((len(OFFSETS), features.shape[1] + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    if not len(types):
        return model
    lengths = np.diff(bounds)
    sorted_indices = np.argsort(-lengths)
    batch = Batch(bounds[sorted_indices], lengths[sorted_indices])
    moments = {name: np.zeros((2, *param.shape)) for name, param in vars(model).items()}
    for iteration in range(1, iterations + 1):
        gradients = model.gradient(features, types, batch, labels)
        for name, (first_moment, second_moment) in moments.items():
            param = getattr(model, name)
            grad = getattr(gradients, name) + l2_penalty * param
            first_moment += (1 - MOMENTUM_DECAY) * (grad - first_moment)
            second_moment += (1 - SCALE_DECAY) * (grad**2 - second_moment)
            denom = np.sqrt(second_moment / (1 - SCALE_DECAY**iteration)) + 1e-8
            param -= (
                LEARNING_RATE * first_moment / (1 - MOMENTUM_DECAY**iteration) / denom
            )
    return model


def _add_padding_type(features: np.ndarray) -> np.ndarray:
    """Append a padding type with its own indicator feature for positions outside a sequence."""
    features = np.pad(features.astype(float), (0, 1))
    features[-1, -1] = 1
    return features


def _compute_emissions(
    type_scores: np.ndarray, batch: Batch, types: np.ndarray
) -> np.ndarray:
    """Compute the emission score of each label for every token in the batch."""
    emissions = np.zeros((len(batch.tokens), type_scores.shape[2]), type_scores.dtype)
    for scores, offset in zip(type_scores, OFFSETS, strict=True):
        emissions += scores.take(batch.neighbours(types, offset), axis=0)
    return emissions
