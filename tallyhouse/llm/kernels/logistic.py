"""Sparse logistic regression with a penalty on logit differences between paired examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.kernels.arrays import list_array, struct_array

# A small L2 penalty spreads weight across correlated features, such as a word and its stem.
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    TYPE = "array<struct<column: int, value: double>>"

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def counting(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        row_weights: np.ndarray,
        shape: tuple[int, int],
    ) -> SparseRows:
        """Build a matrix of (row, column) occurrence counts, scaled by ``row_weights``."""
        flat_indices, counts = np.unique_counts(rows * shape[1] + columns)
        rows, columns = np.divmod(flat_indices, max(shape[1], 1))
        return cls(rows, columns, counts * row_weights[rows], shape)

    @classmethod
    def from_arrow(cls, array: pa.ChunkedArray, num_columns: int) -> SparseRows:
        lists = array.combine_chunks()
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return cls(rows, columns.astype(np.intp), values, (len(lists), num_columns))

    def to_arrow(self) -> pa.Array:
        entries = struct_array(column=self.columns.astype(np.int32), value=self.values)
        return list_array(
            entries, np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        )

    def minus(self, other: SparseRows) -> SparseRows:
        flat_indices = np.concatenate(
            [m.rows * self.shape[1] + m.columns for m in (self, other)]
        )
        flat_indices, inverse = np.unique_inverse(flat_indices)
        values = _sum_by_group(
            inverse, np.append(self.values, -other.values), len(flat_indices)
        )
        rows, columns = np.divmod(flat_indices[values != 0], max(self.shape[1], 1))
        return SparseRows(rows, columns, values[values != 0], self.shape)

    def magnitudes(self) -> SparseRows:
        return SparseRows(self.rows, self.columns, np.abs(self.values), self.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            self.rows, self.values * vector[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            self.columns, self.values * vector[self.rows], self.shape[1]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_paired(
    examples: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    pair_diffs: SparseRows,
    pair_penalties: np.ndarray,
    l1_penalty: float,
    steps: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using accelerated projected gradient descent.

    Minimises the log loss weighted by ``sample_weights``, plus each pair's squared logit
    difference times half its penalty, plus ``l1_penalty`` times the sum of the weights. A
    pseudo-count of 0.5 per class keeps the bias finite.
    """
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    ones = np.ones(examples.shape[1])
    abs_diffs = pair_diffs.magnitudes()
    # Row sums of the worst-case Hessian bound the curvature, so no step can overshoot.
    sample_curvature = sample_weights * (examples.times(ones) + 1) / 4
    curvature = examples.transposed_times(sample_curvature) + _L2_PENALTY
    curvature += abs_diffs.transposed_times(pair_penalties * abs_diffs.times(ones))
    curvature = np.append(curvature, sample_curvature.sum() + 1)
    lower_bounds = np.append(np.zeros_like(ones), -np.inf)

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        errors = sample_weights * (sigmoid(examples.times(weights) + bias) - labels)
        grad_weights = (
            examples.transposed_times(errors) + l1_penalty + _L2_PENALTY * weights
        )
        grad_weights += pair_diffs.transposed_times(
            pair_penalties * pair_diffs.times(weights)
        )
        return np.append(grad_weights, errors.sum() + sigmoid(bias) - 0.5)

    params = lookahead = np.zeros_like(lower_bounds)
    for step in range(steps):
        prev_params = params
        params = np.maximum(
            lookahead - compute_gradient(lookahead[:-1], lookahead[-1]) / curvature,
            lower_bounds,
        )
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params[:-1], float(params[-1])


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(groups, values, num_groups).astype(float, copy=False)
