"""Sparse logistic regression with non-negative weights and a logit pairing penalty."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RIDGE_PENALTY = 0.01
_MAX_STEP = 2.0
_TRIAL_WEIGHTS = (2.0, 6.0)
_REFINEMENT_SWEEPS = 60
_NEAR_BEST_RATIO = 1 / 3
_CHANCE = 0.75


@dataclass(frozen=True)
class Incidence:
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_pairs(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> "Incidence":
        """Build a matrix from (row, column) coordinates, sorting and deduplicating them."""
        return cls(*np.divmod(np.unique(rows * shape[1] + columns), shape[1]), shape)

    @classmethod
    def of_lists(cls, column_lists: pa.ChunkedArray, num_columns: int) -> "Incidence":
        """Build a matrix from one list of column indices per row."""
        rows = np.repeat(
            np.arange(len(column_lists)), pc.list_value_length(column_lists).to_numpy()
        )
        return cls(
            rows,
            pc.list_flatten(column_lists).to_numpy(),
            (len(column_lists), num_columns),
        )

    @property
    def offsets(self) -> np.ndarray:
        """CSR row pointers: each row's start offset, followed by the total number of entries."""
        return np.searchsorted(self.rows, np.arange(self.shape[0] + 1))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Return column sums weighted by the per-row `values`, i.e. `X.T @ values`."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])

    def rows_with(self, column: int) -> np.ndarray:
        return self.rows[self.columns == column]

    def without(self, other: "Incidence") -> "Incidence":
        """Return a matrix of the entries that are not in `other`."""
        flat_indices, other_flat_indices = (
            matrix.rows * self.shape[1] + matrix.columns for matrix in (self, other)
        )
        keep_mask = np.isin(
            flat_indices,
            other_flat_indices,
            assume_unique=True,
            invert=True,
            kind="sort",
        )
        return Incidence(self.rows[keep_mask], self.columns[keep_mask], self.shape)


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    feature_matrix: Incidence,
    lost: Incidence,
    gained: Incidence,
    labels: np.ndarray,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimize log loss plus `pairing` times the squared differences of paired logits.

    `feature_matrix` holds each example's features; `lost` and `gained` hold those removed and added in its paired
    example. Features whose gain is close to the best are selected together, so they share the weight even if a few
    would explain the data. The rest are added by greedy forward selection until no gain exceeds the maximum expected
    by chance for this many features. This excludes words that appear in a few toxic texts by coincidence.
    """
    solver = _CoordinateDescent(
        feature_matrix, lost, gained, labels.astype(float), pairing
    )
    gains = solver.gains()
    min_gain = _CHANCE * np.log(feature_matrix.shape[1] + 1)
    initial_features = np.flatnonzero(
        gains > max(_NEAR_BEST_RATIO * gains.max(initial=0), min_gain / _CHANCE)
    )
    solver.admit(initial_features.tolist())
    while (gains := solver.gains()).max(initial=0) > min_gain:
        solver.admit([int(gains.argmax())])
    for _ in range(_REFINEMENT_SWEEPS):
        solver.sweep()
    return solver.weights, float(solver.bias)


class _CoordinateDescent:
    """Coordinate descent solver that incrementally updates each example's logit and paired logit difference."""

    def __init__(
        self,
        feature_matrix: Incidence,
        lost: Incidence,
        gained: Incidence,
        labels: np.ndarray,
        pairing: float,
    ):
        self.held = feature_matrix
        self.lost = lost
        self.gained = gained
        self.labels, self.pairing = labels, pairing
        self.weights = np.zeros(feature_matrix.shape[1])
        self.bias = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self.logits = np.full(len(labels), self.bias)
        self.gaps = np.zeros(len(labels))
        self.admitted: dict[int, list[np.ndarray]] = {}

    def gains(self) -> np.ndarray:
        """Return the objective reduction from adding each unselected feature at its best trial weight."""
        pairing_gradient = self.lost.column_sums(self.gaps) - self.gained.column_sums(
            self.gaps
        )
        pair_counts = sum(
            matrix.column_sums(np.ones(len(self.gaps)))
            for matrix in (self.lost, self.gained)
        )
        gains = np.zeros(len(self.weights))
        for weight in _TRIAL_WEIGHTS:
            loss_reduction = (
                np.logaddexp(0, self.logits)
                - np.logaddexp(0, self.logits + weight)
                + self.labels * weight
            )
            penalty = (
                self.pairing * weight * (2 * pairing_gradient + weight * pair_counts)
            )
            gains = np.maximum(gains, self.held.column_sums(loss_reduction) - penalty)
        gains[list(self.admitted)] = 0
        return gains

    def admit(self, features: list[int]) -> None:
        for feature in features:
            self.admitted[feature] = [
                matrix.rows_with(feature)
                for matrix in (self.held, self.lost, self.gained)
            ]
        for feature in features * int(max(_TRIAL_WEIGHTS) / _MAX_STEP):
            self._improve(feature)
        self.sweep()

    def sweep(self) -> None:
        """Take one Newton step on the bias and on each selected feature's weight."""
        probabilities = logistic(self.logits)
        step = _newton_step(
            (probabilities - self.labels).sum(),
            (probabilities * (1 - probabilities)).sum(),
            self.bias,
        )
        self.bias += step
        self.logits += step
        for feature in self.admitted:
            self._improve(feature)

    def _improve(self, feature: int) -> None:
        feature_rows, lost_rows, gained_rows = self.admitted[feature]
        probabilities = logistic(self.logits[feature_rows])
        weight = self.weights[feature]
        pairing_gradient = self.gaps[lost_rows].sum() - self.gaps[gained_rows].sum()
        gradient = (
            probabilities - self.labels[feature_rows]
        ).sum() + 2 * self.pairing * pairing_gradient
        hessian = (probabilities * (1 - probabilities)).sum() + 2 * self.pairing * (
            len(lost_rows) + len(gained_rows)
        )
        step = max(_newton_step(gradient, hessian, weight), -weight)
        self.weights[feature] += step
        self.logits[feature_rows] += step
        self.gaps[lost_rows] += step
        self.gaps[gained_rows] -= step


def _newton_step(gradient: float, hessian: float, value: float) -> float:
    return float(
        np.clip(
            -(gradient + _RIDGE_PENALTY * value) / (hessian + _RIDGE_PENALTY),
            -_MAX_STEP,
            _MAX_STEP,
        )
    )
