"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3


def padded_size(dimensions: int) -> int:
    """Round ``dimensions`` up to a power of two, as required by the Hadamard transform."""
    return 1 << max(dimensions - 1, 1).bit_length()


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column."""
    n_rows, n_cols = columns.shape
    for level in range(n_rows.bit_length() - 1):
        low, high = columns.reshape(n_rows >> level + 1, 2, n_cols << level).transpose(
            1, 0, 2
        )
        columns = np.stack([low + high, low - high], axis=1)
    return columns.reshape(n_rows, n_cols) / np.float32(np.sqrt(n_rows))


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables that bucket vectors by nearest signed axis under ``depth`` pseudo-rotations.

    Vectors are hashed by their direction from ``centre``, so that data concentrated in one
    region of the space is still distributed across buckets.
    """

    centre: np.ndarray
    n_tables: int
    depth: int
    seed: int

    @property
    def n_axes(self) -> int:
        return 2 * padded_size(len(self.centre))

    @property
    def n_buckets(self) -> int:
        return self.n_axes**self.depth

    def probes(self, vectors: np.ndarray, table_idx: int, n_probes: int) -> np.ndarray:
        """Return each vector's own bucket, followed by those most likely to contain its neighbours.

        Bucket ids are unique across all tables.
        """
        directions = self._directions(vectors)
        buckets = np.full((len(vectors), 1), table_idx, np.int64)
        costs = np.zeros((len(vectors), 1), np.float32)
        for level in range(self.depth):
            rotated = self._rotate(directions, table_idx, level).T
            axis_costs = np.hstack([-rotated, rotated])
            axes, axis_costs = _select_lowest_cost(
                np.arange(self.n_axes)[None], axis_costs, n_probes
            )
            # Prune candidates: the i-th bucket with the j-th axis ranks behind i * j - 1 others.
            ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            bucket_idx, axis_idx = np.nonzero(ranks <= n_probes)
            candidates = buckets[:, bucket_idx] * self.n_axes + axes[:, axis_idx]
            buckets, costs = _select_lowest_cost(
                candidates, costs[:, bucket_idx] + axis_costs[:, axis_idx], n_probes
            )
        return buckets

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.centre
        norms = np.linalg.norm(centred, axis=1)
        columns = np.zeros((self.n_axes // 2, len(vectors)), np.float32)
        columns[: len(self.centre)] = centred.T / np.where(norms > 0, norms, 1)
        return columns

    def _rotate(self, columns: np.ndarray, table_idx: int, level: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_idx, level])
        for signs in rng.choice(
            np.float32([-1, 1]), (ROTATION_ROUNDS, len(columns), 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns


def _select_lowest_cost(
    values: np.ndarray, costs: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    if n == 1:
        order = costs.argmin(axis=1, keepdims=True)
    else:
        order = np.argsort(costs, axis=1, kind="stable")[:, :n]
    return np.take_along_axis(values, order, 1), np.take_along_axis(costs, order, 1)
