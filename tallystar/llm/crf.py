"""A linear-chain conditional random field (CRF), vectorised across sequences."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallystar.llm.batches import sizes_to_offsets, concat_ranges

# The feature window covers the previous, current and next word.
CONTEXT_SIZE = 3


class PackedSequences:
    """Word sequences packed in time-major order, sorted by descending sequence length within each time step.

    Words with identical features share a type. ``features`` is indexed by type, and ``type_ids`` maps words to types.
    """

    def __init__(
        self, features: list[list[str]], type_ids: np.ndarray, lengths: np.ndarray
    ):
        self.features = [*features, ["edge"]]
        offsets = sizes_to_offsets(lengths)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.steps = list(pairwise(sizes_to_offsets(batch_sizes).tolist()))
        starts = offsets[np.argsort(-lengths, kind="stable")]
        self.words = starts[
            concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        prev_types = np.roll(type_ids, 1)
        next_types = np.roll(type_ids, -1)
        prev_types[offsets[:-1]] = next_types[offsets[1:] - 1] = len(features)
        self.context = [ids[self.words] for ids in (prev_types, type_ids, next_types)]

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) word slices for each time step after the first."""
        step_pairs = pairwise(self.steps)
        return [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in step_pairs
        ]

    def indicators(self, feature_ids: dict[str, int]) -> np.ndarray:
        """Build a multi-hot matrix with one row per word type and one column per feature in ``feature_ids``."""
        matrix = np.zeros((len(self.features), len(feature_ids)), dtype=np.float32)
        for row, names in zip(matrix, self.features):
            row[[feature_ids[name] for name in names if name in feature_ids]] = 1
        return matrix

    def emissions(self, type_scores: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and state from scores indexed by context position, type and state."""
        return sum(
            scores.take(type_ids, axis=0)
            for scores, type_ids in zip(type_scores, self.context)
        )


@dataclass(frozen=True)
class LinearChainCrf:
    """A fitted CRF: emission weights by context position, feature and state, and state transition weights."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: PackedSequences) -> np.ndarray:
        """Return each word's state using Viterbi decoding, breaking ties in favour of the lower state."""
        scores = sequences.emissions(
            sequences.indicators(self.numbers) @ self.weights
        ).T.copy()
        step_slices = sequences.links()
        transitions = self.transitions[:, :, None]
        for prev, curr in step_slices:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
            # Only relative scores matter, so normalise to avoid losing float32 precision on long sequences.
            scores[:, curr] -= scores[0, curr]
        path = scores.argmax(axis=0)
        for prev, curr in reversed(step_slices):
            path[prev] = (scores[:, prev] + self.transitions[:, path[curr]]).argmax(
                axis=0
            )
        states = np.empty_like(path)
        states[sequences.words] = path
        return states


def forward_backward(
    sequences: PackedSequences, emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word state marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    counts = np.zeros_like(transition_potentials)
    for prev, curr in sequences.links():
        forward[curr] *= forward[prev] @ transition_potentials
        forward[curr] /= forward[curr].sum(axis=1, keepdims=True)
    for prev, curr in reversed(sequences.links()):
        weighted_backward = potentials[curr] * backward[curr]
        unscaled_backward = weighted_backward @ transition_potentials.T
        normalizer = (forward[prev] * unscaled_backward).sum(axis=1, keepdims=True)
        backward[prev] = unscaled_backward / normalizer
        counts += (
            (forward[prev] / normalizer).T @ weighted_backward * transition_potentials
        )
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), counts


def fit_crf(
    sequences: PackedSequences,
    states: np.ndarray,
    state_count: int,
    margin: float = 4.0,
    l2_penalty: float = 0.1,
    iterations: int = 80,
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood of ``states`` with Adam.

    Where the true state is 0, it must outscore the others by ``margin`` (Gimpel and Smith, "Softmax-Margin CRFs", NAACL
    2010). This biases unseen words towards state 0, which is far more common at inference than in the training data.
    """
    feature_ids = {
        name: index
        for index, name in enumerate(sorted(set().union(*sequences.features)))
    }
    indicators = sequences.indicators(feature_ids).astype(float)
    targets = np.eye(state_count)[states[sequences.words]]
    observed_counts = sum(
        targets[prev].T @ targets[curr] for prev, curr in sequences.links()
    )
    margin_costs = margin * targets[:, :1] * (1 - targets)

    parameters, first_moment, second_moment = np.zeros(
        (3, CONTEXT_SIZE * len(feature_ids) + state_count, state_count)
    )
    weights = parameters[:-state_count].reshape(CONTEXT_SIZE, -1, state_count)
    transitions = parameters[-state_count:]
    for step in range(1, iterations + 1):
        emissions = sequences.emissions(indicators @ weights) + margin_costs
        probabilities, expected_counts = forward_backward(
            sequences, emissions, transitions
        )
        errors = (probabilities - targets).T.copy()
        type_errors = [
            [np.bincount(type_ids, row, len(indicators)) for row in errors]
            for type_ids in sequences.context
        ]
        gradient = (
            np.vstack(
                [
                    *(np.array(type_errors) @ indicators).swapaxes(1, 2),
                    expected_counts - observed_counts,
                ]
            )
            + l2_penalty * parameters
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = 0.4 * (1 - step / (iterations + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return LinearChainCrf(
        feature_ids, weights.astype(np.float32), transitions.astype(np.float32)
    )
