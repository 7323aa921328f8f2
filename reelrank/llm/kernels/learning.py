"""Shared classifier utilities: sparse matrices, an optimizer and probability calibration."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reelrank.kernels.arrays import concat_ranges
from reelrank.llm.kernels.ragged import Ragged

BATCH_ROWS = 32
MIN_STEPS = 150


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minibatches(rows: np.ndarray, epochs: int, seed: int) -> Iterator[np.ndarray]:
    """Yield shuffled minibatches for `epochs` epochs, adding more epochs if needed to reach `MIN_STEPS`."""
    n_batches = math.ceil(len(rows) / BATCH_ROWS)
    rng = np.random.default_rng(seed)
    for _ in range(max(epochs, math.ceil(MIN_STEPS / n_batches)) if n_batches else 0):
        yield from np.array_split(rng.permutation(rows), n_batches)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as each row's nonzero column indices (`slots`) and their `values`."""

    slots: Ragged
    values: np.ndarray

    @classmethod
    def counted(cls, hashes: Ragged, bits: int, slot_offset: int = 0) -> "SparseRows":
        """Hash features into 2 ** `bits` slots. Values are sqrt(relative frequency), so rows have unit L2 norm."""
        sorted_slots = Ragged(
            (hashes.values >> (64 - bits)).astype(np.int32), hashes.sizes
        ).sorted()
        is_run_start = sorted_slots.run_heads()
        starts = np.flatnonzero(is_run_start)
        slots = Ragged(
            sorted_slots.values[starts] + np.int32(slot_offset),
            sorted_slots.sums(is_run_start),
        )
        counts = np.diff(starts, append=len(is_run_start)).astype(np.float32)
        return cls(
            slots,
            np.sqrt(counts / np.repeat(hashes.sizes.astype(np.float32), slots.sizes)),
        )

    @classmethod
    def stacked(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically."""
        return cls(
            Ragged.stacked([block.slots for block in blocks]),
            np.concatenate([block.values for block in blocks]),
        )

    @classmethod
    def joined(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices horizontally. They must have the same rows and disjoint slots."""
        sizes = sum(block.slots.sizes for block in blocks)
        result = cls(
            Ragged(np.empty(sizes.sum(), np.int32), sizes),
            np.empty(sizes.sum(), np.float32),
        )
        starts = result.slots.starts
        for block in blocks:
            indices = concat_ranges(starts, block.slots.sizes)
            result.slots.values[indices], result.values[indices] = (
                block.slots.values,
                block.values,
            )
            starts += block.slots.sizes
        return result

    def take(self, rows: np.ndarray) -> "SparseRows":
        return SparseRows(
            self.slots.take(rows),
            Ragged(self.values, self.slots.sizes).take(rows).values,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix with one row per slot."""
        return self.slots.sums(
            (weights.take(self.slots.values, axis=0).T * self.values).T
        )


class Adagrad:
    """Updates weights in place, with per-weight learning rates that decay as squared gradients accumulate."""

    def __init__(self, weights: np.ndarray, rate: float, damping: float = 1e-2):
        self._weights, self._rate = weights, rate
        self._squares = np.full_like(weights, damping)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._squares[rows] += gradient**2
        self._weights[rows] -= self._rate * gradient / np.sqrt(self._squares[rows])

    def sparse_step(self, rows: np.ndarray, row_gradients: np.ndarray) -> None:
        """Update only the given rows, summing the gradients of duplicate row indices."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        gradient = np.zeros(
            (len(unique_rows), *row_gradients.shape[1:]), self._weights.dtype
        )
        np.add.at(gradient, inverse, row_gradients.astype(gradient.dtype))
        self.step(gradient, unique_rows)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: converts logits to calibrated probabilities with an affine transform and a sigmoid."""

    slope: float
    offset: float

    @classmethod
    def fitted(
        cls, logits: np.ndarray, labels: np.ndarray, prior_shift: float
    ) -> "Calibration":
        """Fit on held-out rows, then add `prior_shift` to the offset to correct for sampling bias.

        The fit is regularized toward the identity and stays near it on small samples. The slope is always positive.
        """
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        inputs = np.column_stack([logits, np.ones(len(logits))])
        identity = np.array([1.0, 0.0])

        def compute_loss(params: np.ndarray) -> float:
            scaled_logits = inputs @ params
            log_loss = np.sum(np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            return (
                log_loss + np.sum((params - identity) ** 2) / 2
                if params[0] > 0
                else math.inf
            )

        params = identity
        for _ in range(50):
            probs = sigmoid(inputs @ params)
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + np.eye(2)
            newton_step = np.linalg.solve(
                hessian, inputs.T @ (probs - targets) + params - identity
            )
            params = min(
                [
                    params,
                    *(params - newton_step / 2**halvings for halvings in range(12)),
                ],
                key=compute_loss,
            )
        return cls(float(params[0]), float(params[1] + prior_shift))

    def __call__(self, logits: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * logits.astype(np.float64) + self.offset)
