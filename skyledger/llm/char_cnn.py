"""A small character-level convolutional network for short text windows, implemented in NumPy.

Characters are embedded and convolved. Each feature map is max- and mean-pooled over every zone
of the window, and one hidden layer maps the pooled features to a logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.tasks import lengths_to_bounds

ALPHABET_SIZE = 128
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_ROWS_PER_STEP, _ROWS_PER_PREDICTION = 32, 256
_LEARNING_RATE = 0.02
# Default decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_FIRST_DECAY, _SECOND_DECAY = 0.9, 0.999


class _Activations(NamedTuple):
    patches: np.ndarray
    filtered: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


class CharCnn:
    """Binary classifier for rows of character codes below `ALPHABET_SIZE`, split into zones of the given widths."""

    def __init__(self, zone_widths: Sequence[int], seed: int = 0) -> None:
        self.zone_widths = tuple(zone_widths)
        self._zones = list(pairwise(lengths_to_bounds(zone_widths).tolist()))
        self._random = np.random.default_rng(seed)
        self.parameters = {
            "embedding": self._initial(ALPHABET_SIZE, _EMBEDDING, fan_in=8),
            "kernels": self._initial(_KERNEL * _EMBEDDING, _FILTERS),
            "kernel_bias": np.zeros(_FILTERS, np.float32),
            "hidden": self._initial(2 * _FILTERS * len(self._zones), _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": self._initial(_HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """Return one logit per row; higher values mean label 1 is more likely."""
        batch_starts = range(0, len(codes), _ROWS_PER_PREDICTION)
        batch_logits = [
            self._forward(codes[start : start + _ROWS_PER_PREDICTION]).logits
            for start in batch_starts
        ]
        return np.concatenate([np.empty(0), *batch_logits])

    def train(self, codes: np.ndarray, labels: np.ndarray, epochs: int) -> None:
        """Minimise the cross-entropy loss with Adam, decaying the learning rate linearly to zero."""
        shuffled_indices = np.concatenate(
            [self._random.permutation(len(codes)) for _ in range(epochs)]
        )
        batches = np.array_split(
            shuffled_indices, -(-len(shuffled_indices) // _ROWS_PER_STEP)
        )
        first_moment, second_moment = (
            {name: np.zeros_like(value) for name, value in self.parameters.items()}
            for _ in range(2)
        )
        for step, batch_indices in enumerate(batches, 1):
            bias_correction = (1 - _SECOND_DECAY**step) ** 0.5 / (
                1 - _FIRST_DECAY**step
            )
            step_size = (
                _LEARNING_RATE * (1 - (step - 1) / len(batches)) * bias_correction
            )
            for name, gradient in self.gradients(
                codes[batch_indices], labels[batch_indices]
            ).items():
                first_moment[name] += (1 - _FIRST_DECAY) * (
                    gradient - first_moment[name]
                )
                second_moment[name] += (1 - _SECOND_DECAY) * (
                    gradient**2 - second_moment[name]
                )
                self.parameters[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        weights = self.parameters
        activations = self._forward(codes)
        batch_size, width = codes.shape
        d_logits = (
            (0.5 + 0.5 * np.tanh(activations.logits / 2) - labels) / batch_size
        ).astype(activations.logits.dtype)
        d_hidden = np.outer(d_logits, weights["output"]) * (activations.hidden > 0)
        d_pooled = (d_hidden @ weights["hidden"].T).reshape(
            batch_size, len(self._zones), 2, _FILTERS
        )
        d_filtered = np.empty_like(activations.filtered)
        for zone, (start, end) in enumerate(self._zones):
            d_filtered[:, start:end] = d_pooled[:, zone, 1, None] / (end - start)
            max_indices = start + activations.filtered[:, start:end].argmax(axis=1)
            d_filtered[
                np.arange(batch_size)[:, None], max_indices, np.arange(_FILTERS)
            ] += d_pooled[:, zone, 0]
        d_filtered = (d_filtered * (activations.filtered > 0)).reshape(-1, _FILTERS)
        d_embedded = np.zeros(
            (batch_size, width + _KERNEL - 1, _EMBEDDING), d_filtered.dtype
        )
        for offset, kernels in enumerate(np.split(weights["kernels"], _KERNEL)):
            d_embedded[:, offset : offset + width] += (d_filtered @ kernels.T).reshape(
                batch_size, width, _EMBEDDING
            )
        flat_codes = self._padded(codes).ravel()
        d_embedding = [
            np.bincount(flat_codes, d_channel, ALPHABET_SIZE)
            for d_channel in d_embedded.reshape(-1, _EMBEDDING).T
        ]
        return {
            "embedding": np.stack(d_embedding, axis=1),
            "kernels": activations.patches.T @ d_filtered,
            "kernel_bias": d_filtered.sum(axis=0),
            "hidden": activations.pooled.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": activations.hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, codes: np.ndarray) -> _Activations:
        weights = self.parameters
        windows = np.lib.stride_tricks.sliding_window_view(
            self._padded(codes), _KERNEL, axis=1
        )
        patches = weights["embedding"].take(windows, axis=0).reshape(codes.size, -1)
        filtered = np.maximum(
            patches @ weights["kernels"] + weights["kernel_bias"], 0
        ).reshape(*codes.shape, _FILTERS)
        zones = [filtered[:, start:end] for start, end in self._zones]
        pooled = np.concatenate(
            [pool(zone, axis=1) for zone in zones for pool in (np.max, np.mean)], axis=1
        )
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        return _Activations(
            patches,
            filtered,
            pooled,
            hidden,
            hidden @ weights["output"] + weights["output_bias"],
        )

    @staticmethod
    def _padded(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (_KERNEL // 2, _KERNEL // 2)))

    def _initial(self, *shape: int, fan_in: int | None = None) -> np.ndarray:
        return self._random.normal(0, (2 / (fan_in or shape[0])) ** 0.5, shape).astype(
            np.float32
        )
