"""A linear-chain conditional random field with two labels over the lines of texts.

Lines come as binary features; all texts of a batch advance together,
one line at a time, so the work per step is a few small array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CONTENT, BOILERPLATE = 0, 1


class LineModel(NamedTuple):
    """Weight of each feature for each label, and of each label after each other."""
    emission: np.ndarray
    transition: np.ndarray


def _fronts(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the first lines of all texts, then of the second lines, and so on.

    Texts are taken longest first, so those that still go on are a prefix
    of the step before.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    open_texts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    for step, count in enumerate(open_texts):
        yield starts[:count] + step


def viterbi(model: LineModel, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The likeliest label of every line; ``lengths`` has the lines of each text."""
    scores = features @ model.emission
    back = np.zeros((len(scores), 2), np.int8)
    fronts = list(_fronts(lengths))
    for before, now in zip(fronts, fronts[1:]):
        paths = scores[before[:len(now)]][:, :, None] + model.transition
        back[now] = paths.argmax(1)
        scores[now] += paths.max(1)
    labels = scores.argmax(1)
    for before, now in zip(fronts[-2::-1], fronts[:0:-1]):
        labels[before[:len(now)]] = back[now, labels[now]]
    return labels


def _gradient(model: LineModel, features: np.ndarray, lengths: np.ndarray,
              labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Difference of observed and expected feature and transition counts (forward-backward)."""
    scores = features @ model.emission
    forward, backward = scores.copy(), np.zeros_like(scores)
    fronts = list(_fronts(lengths))
    for before, now in zip(fronts, fronts[1:]):
        forward[now] += np.logaddexp.reduce(forward[before[:len(now)]][:, :, None] + model.transition, axis=1)
    observed, expected = np.zeros((2, 2)), np.zeros((2, 2))
    for before, now in zip(fronts[-2::-1], fronts[:0:-1]):
        before = before[:len(now)]
        onward = model.transition + (scores[now] + backward[now])[:, None, :]
        backward[before] = np.logaddexp.reduce(onward, axis=2)
        pairs = forward[before][:, :, None] + onward
        expected += np.exp(pairs - np.logaddexp.reduce(pairs.reshape(-1, 4), axis=1)[:, None, None]).sum(0)
        np.add.at(observed, (labels[before], labels[now]), 1)
    marginal = forward + backward
    marginal = np.exp(marginal - np.logaddexp.reduce(marginal, axis=1)[:, None])
    return features.T @ (np.eye(2)[labels] - marginal), observed - expected


def fit(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 200, rate: float = 0.1,
        penalty: float = 1e-3) -> LineModel:
    """Maximise the penalised likelihood of the labels by gradient ascent with Adam steps."""
    parameters = np.zeros(features.shape[1] * 2 + 4)
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        model = LineModel(parameters[:-4].reshape(-1, 2), parameters[-4:].reshape(2, 2))
        gradient = np.concatenate([part.ravel() for part in _gradient(model, features, lengths, labels)])
        gradient = gradient / max(len(labels), 1) - penalty * parameters
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient ** 2 - second)
        parameters += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return LineModel(parameters[:-4].reshape(-1, 2), parameters[-4:].reshape(2, 2))
