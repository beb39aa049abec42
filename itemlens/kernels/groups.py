"""Guaranteed upper bounds on the cosine similarity between dense queries and small groups of targets.

Each target is its group's mean plus a residual whose norm is at most the group's radius. Each query is assigned to
an *anchor*, a nearby unit vector shared with a few other queries. Given the maximum projection of a group's residuals
onto each anchor, only the query's small component orthogonal to its anchor needs a worst-case bound.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa

from itemlens.kernels.centres import find_nearest_centres, fit_spherical_centres
from itemlens.kernels.rows import DenseRows, normalize_rows
from itemlens.kernels.scoring import screening_error_bound

# Smaller groups and more anchors give tighter but more expensive bounds. Neither affects the search results.
_GROUP_ROWS = 256
_GROUPS_PER_CLUSTER = 4
_ROWS_PER_ANCHOR = 64

_BOUNDS_AT_ONCE = 1 << 15


def assign_groups(rows: pa.Table) -> pa.Table:
    """Add ``anchor`` and ``group`` ID columns to a table of dense vectors and sort it by group.

    Each cluster is split into groups by similarity to its centre, so its outliers inflate only one group's radius.
    """
    unit_vectors = normalize_rows(DenseRows.of(rows).values)
    shuffled = np.random.default_rng(0).permutation(unit_vectors)
    (cluster_ids, similarities), (anchor_ids, _) = (
        find_nearest_centres(
            unit_vectors, fit_spherical_centres(shuffled, math.ceil(len(rows) / size))
        )
        for size in (_GROUPS_PER_CLUSTER * _GROUP_ROWS, _ROWS_PER_ANCHOR)
    )
    order = np.lexsort((similarities, cluster_ids))
    clusters = np.split(order, np.flatnonzero(np.diff(cluster_ids[order])) + 1)
    sizes = [
        len(group)
        for cluster in clusters
        for group in split_into_chunks(cluster, _GROUP_ROWS)
    ]
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        rows.append_column("anchor", pa.array(anchor_ids))
        .take(order)
        .append_column("group", pa.array(group_ids))
    )


def split_into_chunks(rows: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Split rows into roughly equal, non-empty chunks of at most ``max_size`` rows."""
    return np.array_split(rows, math.ceil(len(rows) / max_size)) if len(rows) else []


class VectorGroups:
    """Group and anchor statistics for rows from ``assign_groups``. Vectors must have unit or zero norm."""

    def __init__(self, rows: pa.Table, vectors: np.ndarray, vectors_f32: np.ndarray):
        self.rough = vectors_f32
        self.error = screening_error_bound(vectors.shape[1])
        offsets = np.flatnonzero(
            np.diff(rows["group"].to_numpy(), prepend=-1, append=-1)
        )
        self.members = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        self.means = np.array(
            [vectors[group].mean(axis=0) for group in self.members], np.float32
        )
        radii = [
            np.linalg.norm(vectors[group] - mean, axis=1).max()
            for group, mean in zip(self.members, self.means)
        ]
        self.radii = np.array(radii, np.float32) + self.error

        self.homes = rows["anchor"].to_numpy()
        anchors = normalize_rows(
            np.array([np.bincount(self.homes, column) for column in vectors_f32.T]).T
        )
        parallel = np.einsum("ij,ij->i", vectors, anchors[self.homes]).clip(-1, 1)[
            :, None
        ]
        self.anchors = anchors.astype(np.float32)
        self.along = parallel.astype(np.float32)
        self.across = np.sqrt(1 - parallel**2).astype(np.float32)

    def within_reach(self, targets: VectorGroups, floor: np.ndarray) -> np.ndarray:
        """Return a (target groups, queries) mask that is true where a group member may score at least ``floor``."""
        residuals = (
            targets.rough[group] - mean
            for group, mean in zip(targets.members, targets.means)
        )
        max_projections = (
            np.column_stack(
                [(group @ self.anchors.T).max(axis=0) for group in residuals]
            )
            + self.error
        )
        thresholds = (floor - 2 * self.error).astype(np.float32)[:, None]
        radii = targets.radii
        candidate_mask = np.empty((len(radii), len(floor)), bool)
        batch_size = max(_BOUNDS_AT_ONCE // len(radii), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(floor), batch_size)
        ):
            # The highest-scoring residual aligns with the query as closely as its maximum anchor projection allows.
            parallel = np.minimum(
                max_projections[self.homes[batch]], self.along[batch] * radii
            )
            orthogonal = np.sqrt((radii - parallel) * (radii + parallel))
            upper_bounds = (
                self.rough[batch] @ targets.means.T
                + self.along[batch] * parallel
                + self.across[batch] * orthogonal
            )
            candidate_mask[:, batch] = ~(upper_bounds < thresholds[batch]).T
        return candidate_mask
