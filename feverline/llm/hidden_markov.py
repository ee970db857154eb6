"""Hidden Markov model using the scaled forward-backward algorithm of Rabiner (1989), vectorised across sequences."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from feverline.llm.arrays import lengths_to_offsets, concat_ranges

# Pseudo-counts per observed symbol for smoothing each state's emissions, distributed by overall symbol frequency.
_SMOOTHING = 0.5


class HiddenMarkovModel(NamedTuple):
    """Initial-state, transition and emission parameters, as either probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def initialise_model(
    frequencies: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Create a model with high self-transition probabilities and randomly perturbed symbol frequencies as emissions."""
    rng = np.random.default_rng(seed)
    transition = 0.9 * np.eye(states) + 0.1 * rng.dirichlet(np.ones(states), states)
    emission = _normalise(frequencies * rng.lognormal(0, 1, (states, len(frequencies))))
    return HiddenMarkovModel(np.full(states, 1 / states), transition, emission)


def reestimate(counts: HiddenMarkovModel, frequencies: np.ndarray) -> HiddenMarkovModel:
    """Re-estimate the model from expected counts (M step), smoothing so that no possible text has zero probability."""
    prior = _SMOOTHING * np.count_nonzero(frequencies) * _normalise(frequencies)
    return HiddenMarkovModel(
        *map(
            _normalise,
            (counts.start + 1, counts.transition + 1, counts.emission + prior),
        )
    )


def log10_likelihoods(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the exact log10 likelihood of each non-empty sequence, marginalised over all state paths."""
    longest_first, observations, offsets = _to_time_major(symbols, lengths)
    log_likelihoods = np.zeros(len(lengths))
    for _, scale in _forward(model, observations, offsets):
        log_likelihoods[: len(scale)] += np.log10(scale)
    return log_likelihoods[np.argsort(longest_first)]


def expected_counts(
    model: HiddenMarkovModel, symbols: np.ndarray, lengths: np.ndarray
) -> HiddenMarkovModel:
    """Run the Baum-Welch E step on non-empty sequences, in single precision."""
    model = HiddenMarkovModel(*(values.astype(np.float32) for values in model))
    num_states, num_symbols = model.emission.shape
    _, observations, offsets = _to_time_major(symbols, lengths)
    posterior = np.empty((num_states, len(symbols)), np.float32)
    scales = np.empty(len(symbols), np.float32)
    for (start, end), (alpha, scale) in zip(
        pairwise(offsets), _forward(model, observations, offsets)
    ):
        posterior[:, start:end], scales[start:end] = alpha, scale

    transition_weights = np.zeros((num_states, num_states))
    beta = np.ones((num_states, 0), np.float32)
    for prev_start, start, end in reversed(
        list(zip(offsets, offsets[1:], offsets[2:]))
    ):
        evidence = (
            model.emission.take(observations[start:end], axis=1) / scales[start:end]
        )
        evidence[:, : beta.shape[1]] *= beta
        prev_posterior = posterior[:, prev_start : prev_start + end - start]
        transition_weights += prev_posterior @ evidence.T
        beta = model.transition @ evidence
        prev_posterior *= beta
    emission_counts = np.stack(
        [np.bincount(observations, weights, num_symbols) for weights in posterior]
    )
    return HiddenMarkovModel(
        posterior[:, : len(lengths)].sum(axis=1, dtype=float),
        transition_weights * model.transition,
        emission_counts,
    )


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the sequence indices by descending length, the symbols in time-major order, and the time step offsets."""
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    offsets = lengths_to_offsets(active_counts)
    observations = np.empty(len(symbols), np.intp)
    observations[
        offsets[concat_ranges(np.zeros_like(lengths), lengths)]
        + np.repeat(np.argsort(longest_first), lengths)
    ] = symbols
    return longest_first, observations, offsets.tolist()


def _forward(
    model: HiddenMarkovModel, observations: np.ndarray, offsets: list[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the scaled forward probabilities and scaling factors of the active sequences at each time step.

    Each scaling factor is the probability of the current symbol given the preceding symbols.
    """
    alpha = None
    for start, end in pairwise(offsets):
        state_prior = (
            model.start[:, None]
            if alpha is None
            else model.transition.T @ alpha[:, : end - start]
        )
        alpha = model.emission.take(observations[start:end], axis=1)
        alpha *= state_prior
        scale = alpha.sum(axis=0)
        alpha /= scale
        yield alpha, scale


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
