"""A small recurrent network for monthly revenue series, in NumPy.

Used inside ``applyInPandas``: each call trains a batch of short series
(a few dozen scaled points each) at once, every series with its own
weights, so the per-step NumPy overhead is shared by the batch.  The
cell is an Elman unit: h_t = tanh(w x_t + U h_{t-1} + b), and the output
y_t = v . h_t + c predicts x_{t+1}.  Training is full-batch
back-propagation through time with Adam; a series leaves the batch when
its mean squared error falls below the threshold, or at the iteration
limit.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 6


PARAM_SHAPES = {"w": (HIDDEN,), "U": (HIDDEN, HIDDEN), "b": (HIDDEN,), "v": (HIDDEN,), "c": ()}
PARAM_COUNT = sum(int(np.prod(shape)) for shape in PARAM_SHAPES.values())


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The named parameters as views of a (series, parameters) matrix."""
    out, at = {}, 0
    for name, shape in PARAM_SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[:, at:at + size].reshape((len(flat),) + shape)
        at += size
    return out


def init_params(batch: int, seed: int = 42) -> np.ndarray:
    """Starting weights, the same for every series, one row each."""
    rng = np.random.default_rng(seed)
    one = np.concatenate([
        rng.normal(0.0, 0.5, HIDDEN), rng.normal(0.0, 0.3 / np.sqrt(HIDDEN), HIDDEN * HIDDEN),
        np.zeros(HIDDEN), rng.normal(0.0, 0.5, HIDDEN), [0.5]])
    return np.tile(one, (batch, 1))


def _forward(p, x):
    """Hidden states (T+1, B, H, 1) starting from zeros, and outputs (B, T)."""
    B, T = x.shape
    given = (x.T[:, :, None] * p["w"] + p["b"])[..., None]
    hs = np.zeros((T + 1, B, HIDDEN, 1))
    for t in range(T):
        a = np.matmul(p["U"], hs[t], out=hs[t + 1])
        a += given[t]
        np.tanh(a, out=a)
    ys = (hs[1:, :, :, 0] * p["v"]).sum(axis=2).T + p["c"][:, None]
    return hs, ys


class Gradient:
    """Mean squared one-step error per series and its gradient, in reused buffers."""

    def __init__(self, x: np.ndarray, lengths: np.ndarray):
        B, T = x.shape
        self.x = x
        self.n = np.maximum(lengths - 1, 1)[:, None]
        self.valid = np.arange(T)[None, :] < (lengths[:, None] - 1)
        self.target = np.concatenate([x[:, 1:], np.zeros((B, 1))], axis=1)
        self.flat = np.zeros((B, PARAM_COUNT))
        self.named = _views(self.flat)
        self.das = np.zeros((T + 1, B, HIDDEN, 1))

    def __call__(self, p: dict[str, np.ndarray]) -> np.ndarray:
        hs, ys = _forward(p, self.x)
        err = (ys - self.target) * self.valid
        dy = 2.0 * err / self.n
        own = (dy.T[:, :, None] * p["v"])[..., None]
        slope = 1.0 - hs[1:] ** 2
        back = np.ascontiguousarray(np.transpose(p["U"], (0, 2, 1)))
        for t in range(self.x.shape[1] - 1, -1, -1):
            da = np.matmul(back, self.das[t + 1], out=self.das[t])
            da += own[t]
            da *= slope[t]
        das, before = self.das[:-1, :, :, 0], hs[:-1, :, :, 0]
        g = self.named
        g["w"][:] = (das * self.x.T[:, :, None]).sum(axis=0)
        g["U"][:] = np.matmul(np.transpose(das, (1, 2, 0)), np.transpose(before, (1, 0, 2)))
        g["b"][:] = das.sum(axis=0)
        g["v"][:] = (dy.T[:, :, None] * hs[1:, :, :, 0]).sum(axis=0)
        g["c"][:] = dy.sum(axis=1)
        return (err ** 2).sum(axis=1) / self.n[:, 0]


def train(x: np.ndarray, lengths: np.ndarray, learning_rate: float, error_threshold: float,
          max_iterations: int, seed: int = 42, start: np.ndarray | None = None):
    """Train one network per row of ``x`` (left-aligned, zero padded).

    ``start`` may hold parameters to begin with, one row per series, such
    as those of its last model; a row with NaN begins anew.  Returns the
    parameters, the final mean squared error per series and the number of
    iterations each series ran.
    """
    trained = init_params(len(x), seed)
    if start is not None:
        trained = np.where(np.isnan(start).any(axis=1, keepdims=True), trained, start)
    errors, iterations = np.zeros(len(x)), np.zeros(len(x), dtype=int)
    left = np.arange(len(x))                                # series still in the batch
    flat, gradient = trained.copy(), Gradient(x, lengths)
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for it in range(max_iterations + 1):
        error = gradient(_views(flat))
        done = (error < error_threshold) | (it == max_iterations)
        slopes = gradient.flat
        if done.any():
            trained[left[done]], errors[left[done]], iterations[left[done]] = flat[done], error[done], it
            left, flat, mean, square, slopes = (rows[~done] for rows in (left, flat, mean, square, slopes))
            if not len(left):
                break
            gradient = Gradient(x[left], lengths[left])
        g = np.clip(slopes, -1.0, 1.0)
        mean += 0.1 * (g - mean)
        square += 0.001 * (g * g - square)
        rate = learning_rate / (1 - 0.9 ** (it + 1))
        flat -= rate * mean / (np.sqrt(square / (1 - 0.999 ** (it + 1))) + 1e-8)
    return _views(trained), errors, iterations


def one_step_predictions(p, x):
    """Prediction of x[t+1] made after seeing x[..t], for every t."""
    _, ys = _forward(p, x)
    return ys


def forecast(p, x, lengths, horizon: int) -> np.ndarray:
    """Feed each series, then ``horizon`` steps of its own predictions."""
    B = x.shape[0]
    out = np.zeros((B, horizon))
    hs, ys = _forward(p, x)
    h = hs[lengths, np.arange(B)]
    y = ys[np.arange(B), lengths - 1]
    for k in range(horizon):
        out[:, k] = y
        h = np.tanh(np.matmul(p["U"], h) + (p["w"] * y[:, None] + p["b"])[..., None])
        y = (h[:, :, 0] * p["v"]).sum(axis=1) + p["c"]
    return out


def flatten(p, i: int) -> list[float]:
    """Parameters of series ``i`` as one flat list (for storage)."""
    return [float(v) for k in PARAM_SHAPES for v in np.ravel(p[k][i])]


def unflatten(flat_rows: list[list[float]]) -> dict[str, np.ndarray]:
    return _views(np.asarray(flat_rows, dtype=float))
