"""Inverted file (IVF) indexes of unit vectors by k-means cell, for exact and approximate search."""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np

from sessionbook.llm.arrays import counts_to_offsets, offsets_to_row_indices, sum_rows

_KMEANS_ITERATIONS = 4
_MIN_CELL_SIZE = 32
_BATCH_ROWS = 2_048
# Well above the float32 rounding error of an angle.
_ANGLE_MARGIN = 0.01


class ProbeConfig(NamedTuple):
    """Index settings. In approximate search, more homes and probes trade speed for recall."""

    # Each vector is assigned to its ``homes`` nearest cells; a query scans its ``probes`` nearest.
    homes: int = 4
    probes: int = 32
    # Maximum size of the k-means training sample. All vectors are still indexed.
    max_sample: int = 32_768
    # Whether a query scans every cell that could contain a match, not just the nearest ones.
    exact: bool = True

    def n_cells(self, n_vectors: int) -> int:
        """Return the number of cells for ``n_vectors``, or 1 if partitioning would save no work.

        The sample size caps the result. Additional vectors enlarge the cells; none is dropped.
        """
        n_cells = min(
            6 * isqrt(n_vectors), min(n_vectors, self.max_sample) // _MIN_CELL_SIZE
        )
        return n_cells if n_cells > self.homes * self.probes else 1


class CoarseQuantizer:
    """Spherical k-means fitted to a sample, whitened so that shared components do not dominate."""

    def __init__(self, sample: np.ndarray, n_vectors: int, probing: ProbeConfig):
        self.probing = probing
        self._mean = sample.mean(axis=0)
        centred = sample - self._mean
        eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(sample))
        self._whitening = eigvecs / np.sqrt(
            eigvals.clip(min=1e-3 * eigvals.max() + 1e-12)
        )
        points = self._whitened(sample)
        self._centres = points[: probing.n_cells(n_vectors)]
        for _ in range(_KMEANS_ITERATIONS):
            members, offsets = self.members(sample, 1)
            sums = sum_rows(points, members, offsets)
            self._centres = np.where(
                np.diff(offsets)[:, None] > 0, normalize_rows(sums), self._centres
            )

    def members(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign each vector to its ``k`` nearest cells; return the inverted lists and offsets."""
        k = min(k, len(self._centres))
        nearest = np.empty((len(vectors), k), np.min_scalar_type(len(self._centres)))
        for batch in _iter_batch_slices(0, len(vectors)):
            scores = self._whitened(vectors[batch]) @ self._centres.T
            nearest[batch] = np.argpartition(scores, -k, axis=1)[:, -k:]
        cell_sizes = np.bincount(nearest.ravel(), minlength=len(self._centres))
        return np.argsort(nearest.ravel(), kind="stable") // k, counts_to_offsets(
            cell_sizes
        )

    def _whitened(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_rows((vectors - self._mean) @ self._whitening)


class IvfIndex:
    """Approximate IVF index. Whether a query retrieves a vector is independent of the others."""

    def __init__(self, quantizer: CoarseQuantizer, vectors: np.ndarray):
        self._cells = quantizer
        self._members, self._bounds = quantizer.members(
            vectors, quantizer.probing.homes
        )

    def meetings(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and candidate indices of each probed cell, in bounded batches."""
        query_ids, offsets = self._cells.members(queries, self._cells.probing.probes)
        for cell in np.flatnonzero(np.diff(offsets) * np.diff(self._bounds)).tolist():
            for query_batch in _iter_batch_slices(offsets[cell], offsets[cell + 1]):
                for member_batch in _iter_batch_slices(
                    self._bounds[cell], self._bounds[cell + 1]
                ):
                    yield query_ids[query_batch], self._members[member_batch]


class ExactIndex:
    """Exact index that assigns each vector to one cell and prunes cells by their bounding cones."""

    def __init__(self, quantizer: CoarseQuantizer, vectors: np.ndarray):
        self._members, self._bounds = quantizer.members(vectors, 1)
        self._axes = normalize_rows(sum_rows(vectors, self._members, self._bounds))
        cell_ids = offsets_to_row_indices(self._bounds)
        cosines = np.einsum("ij,ij->i", vectors[self._members], self._axes[cell_ids])
        self._radii = np.zeros(len(self._axes))
        np.maximum.at(self._radii, cell_ids, _cosines_to_angles(cosines))

    def meetings(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``IvfIndex.meetings``; each pair with at least ``min_cosine`` appears exactly once.

        A query skips a cell only if the triangle inequality rules out its entire bounding cone.
        """
        max_angles = self._radii + _cosines_to_angles(min_cosine) + _ANGLE_MARGIN
        for query_batch in _iter_batch_slices(0, len(queries)):
            probe_mask = (
                _cosines_to_angles(self._axes @ queries[query_batch].T)
                <= max_angles[:, None]
            )
            for cell in np.flatnonzero(probe_mask.any(axis=1)).tolist():
                query_ids = query_batch.start + np.flatnonzero(probe_mask[cell])
                for member_batch in _iter_batch_slices(
                    self._bounds[cell], self._bounds[cell + 1]
                ):
                    yield query_ids, self._members[member_batch]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale every row to unit length. All-zero rows are unchanged."""
    return vectors / row_norms(vectors)[:, None]


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every row, clipped just above zero to avoid division by zero."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(min=1e-9)


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _iter_batch_slices(start: int, end: int) -> Iterator[slice]:
    return (slice(i, min(i + _BATCH_ROWS, end)) for i in range(start, end, _BATCH_ROWS))
