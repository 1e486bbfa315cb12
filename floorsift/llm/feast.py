"""Compute the leading eigenpairs of a covariance matrix by contour integration.

The integral of the resolvent around an interval of the real line is the projector onto the
eigenvectors whose eigenvalues lie in it (Polizzi, "Density-Matrix-Based Algorithm for Solving
Eigenvalue Problems", 2009, known as FEAST).

1. Inertia counts partition the top of the spectrum into intervals with few eigenvalues each.
2. Each interval runs as a Spark task. It applies a quadrature of the integral (a sum of complex
   shifted solves) to a block of vectors, then extracts eigenpairs by Rayleigh-Ritz.
3. A task succeeds only when the number of converged pairs equals the inertia count, so no
   eigenpair is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from floorsift.llm.vectors import to_list_array, to_matrix

# Eigenvalues below this fraction of the trace are rounding noise with no meaningful eigenvector.
MIN_VARIANCE_RATIO = 1e-10
QUADRATURE_NODES = 8
MAX_SWEEPS = 30

# Intervals narrower than this fraction of the trace are solved as one cluster rather than split.
_CLUSTER_WIDTH = 1e-8
_MIN_BLOCK_SIZE = 12
_EPSILON = np.finfo(np.float64).eps


class Interval(NamedTuple):
    """A spectral interval containing ``count`` eigenvalues.

    ``block`` is the subspace size, which also counts eigenvalues up to half a width outside it.
    """

    low: float
    high: float
    count: int
    block: int


class MissingEigenvalues(ArithmeticError):
    """Raised when contour integration finds fewer eigenvalues than the inertia count."""


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n_components`` eigenvalues, descending, and unit eigenvectors as columns.

    Eigenvalues below ``MIN_VARIANCE_RATIO`` of the trace are omitted, so fewer may be returned.
    The largest-magnitude entry of each vector is positive. For a repeated eigenvalue, the choice
    of orthonormal vectors is arbitrary.
    """
    dim, trace = len(covariance), np.trace(covariance)
    if trace <= 0 or n_components <= 0:
        return np.empty(0), np.empty((dim, 0))
    intervals = plan_intervals(InertiaCounter(covariance / trace), n_components)
    broadcast_matrix = spark.sparkContext.broadcast(covariance / trace)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for interval_index in batch["id"].to_pylist():
                values, vectors = solve_interval(
                    broadcast_matrix.value, intervals[interval_index]
                )
                yield pa.record_batch(
                    {"value": values, "vector": to_list_array(vectors.T)}
                )

    tasks_df = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = tasks_df.mapInArrow(
        solve_partition, "value double, vector array<double>"
    ).toArrow()
    broadcast_matrix.destroy()
    eigenpairs = eigenpairs.sort_by([("value", "descending")])[:n_components]
    # Vectors from adjacent intervals are orthogonal only up to rounding error divided by their
    # eigenvalue gap, so reorthogonalise them.
    vectors = np.linalg.qr(to_matrix(eigenpairs["vector"].combine_chunks(), dim).T).Q
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(eigenpairs))])
    return eigenpairs["value"].to_numpy() * trace, vectors * signs


class InertiaCounter:
    """Counts the eigenvalues of a symmetric matrix above a given shift, without computing them.

    By Sylvester's law of inertia, the count equals the number of positive pivots of the shifted
    matrix. The matrix is tridiagonalised once with Householder reflections, after which each count
    takes linear time.
    """

    def __init__(self, matrix: np.ndarray):
        self.width = len(matrix)
        self._diagonal, self._beside_squared = np.zeros(self.width), np.zeros(
            self.width
        )
        submatrix = matrix
        for row in range(self.width):
            self._diagonal[row], reflector, submatrix = (
                submatrix[0, 0],
                submatrix[1:, 0].copy(),
                submatrix[1:, 1:],
            )
            if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
                self._beside_squared[row + 1] = norm**2
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * (product - (reflector @ product) * reflector)
                submatrix = submatrix - np.stack(
                    [reflector, update], axis=1
                ) @ np.stack([update, reflector])

    def above(self, shifts: np.ndarray) -> np.ndarray:
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for diagonal, off_diagonal_squared in zip(self._diagonal, self._beside_squared):
            pivots = diagonal - shifts - off_diagonal_squared / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots > 0
        return counts


def plan_intervals(inertia: InertiaCounter, n_components: int) -> list[Interval]:
    """Find disjoint intervals covering the top ``n_components`` eigenvalues of a unit-trace matrix.

    The quadrature only weakly damps eigenvalues just outside an interval, so the block of vectors
    must be large enough to include them. Intervals are bisected until that block is small.
    """
    max_block_size = max(_MIN_BLOCK_SIZE, inertia.width // 8)
    pending = [(MIN_VARIANCE_RATIO, 1.5)]
    intervals = []
    while pending:
        low, high = pending.pop()
        margin = (high - low) / 2
        above_outer_low, above_low, above_high, above_outer_high = inertia.above(
            np.array([low - margin, low, high, high + margin])
        ).tolist()
        if above_low == above_high or above_high >= n_components:
            continue
        interval = Interval(
            low, high, above_low - above_high, above_outer_low - above_outer_high
        )
        if interval.block <= max_block_size or high - low < _CLUSTER_WIDTH:
            intervals.append(interval)
        else:
            split_point = _find_split_point(inertia, interval)
            pending += [(low, split_point), (split_point, high)]
    return intervals


def solve_interval(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues within ``interval`` and their unit eigenvectors as columns.

    Raises:
        MissingEigenvalues: if ``interval.count`` pairs do not converge within ``MAX_SWEEPS``
            iterations.
    """
    dim, identity = len(matrix), np.eye(len(matrix))
    tolerance = 8 * dim * _EPSILON * np.linalg.norm(matrix)
    block = np.random.default_rng(0).standard_normal((dim, interval.block))
    previously_converged = False
    for _ in range(MAX_SWEEPS):
        projected = sum(
            (weight * np.linalg.solve(shift * identity - matrix, block)).real
            for shift, weight in _contour_quadrature(interval)
        )
        basis = np.linalg.qr(projected).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ rotation
        residuals = np.linalg.norm(matrix @ block - block * values, axis=0)
        is_inside = (values > interval.low - 8 * _EPSILON) & (values <= interval.high)
        converged = np.flatnonzero(is_inside & (residuals <= tolerance))[
            -interval.count :
        ]
        # Run one extra iteration after convergence to refine the pairs to machine precision.
        if previously_converged and len(converged) == interval.count:
            return values[converged], block[:, converged]
        previously_converged = len(converged) == interval.count
    raise MissingEigenvalues(f"found {len(converged)} eigenvalues of {interval}")


def _contour_quadrature(interval: Interval) -> Iterator[tuple[complex, complex]]:
    """Return Gauss-Legendre shifts and weights on the upper semicircle of the contour.

    The lower semicircle follows by conjugate symmetry.
    """
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_NODES)
    offsets = (interval.high - interval.low) / 2 * np.exp(0.5j * np.pi * (nodes + 1))
    return zip((interval.low + interval.high) / 2 + offsets, weights * offsets / 2)


def _find_split_point(inertia: InertiaCounter, interval: Interval) -> float:
    """Find a split point far enough from all eigenvalues that rounding cannot move one past it."""
    quarter_width = (interval.high - interval.low) / 4
    bin_edges = np.linspace(
        interval.low + quarter_width, interval.high - quarter_width, interval.count + 2
    )
    empty_bins = np.flatnonzero(np.diff(inertia.above(bin_edges)) == 0)
    split_bin = empty_bins[np.abs(empty_bins - interval.count / 2).argmin()]
    return float(bin_edges[split_bin] + bin_edges[split_bin + 1]) / 2
