"""Exact nearest-centroid search using a two-level index."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from articleflow.functions.vectors import l2_normalize

SCORES_PER_BATCH = 2_000_000
HUB_PASSES = 2
# Coarse enough to remove floating-point noise in matrix products, which varies with a row's position in its batch.
COSINE_DECIMALS = 13
ANGLE_TOLERANCE = 1e-6

# Takes vector indices and centroid indices, and returns a boolean mask of the eligible pairs.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class CentreTree(NamedTuple):
    """An index of n unit-length ``centres`` in about sqrt(n) ``groups``, each bounded by a radius around its hub.

    A vector is compared with every hub, then only with the groups that the triangle inequality cannot prune.
    """

    centres: np.ndarray
    hubs: np.ndarray
    radii: np.ndarray
    groups: list[np.ndarray]

    @classmethod
    def of(cls, centres: np.ndarray) -> "CentreTree":
        centres = l2_normalize(centres.astype(np.float64))
        hubs = centres[:: math.isqrt(len(centres))]
        for _ in range(HUB_PASSES):
            batches = np.array_split(
                centres, 1 + len(centres) * len(hubs) // SCORES_PER_BATCH
            )
            assignments = np.concatenate(
                [(batch @ hubs.T).argmax(axis=1) for batch in batches]
            )
            groups = [
                np.flatnonzero(assignments == hub) for hub in np.unique(assignments)
            ]
            hubs = l2_normalize(
                np.array([centres[group].sum(axis=0) for group in groups])
            )
        radii = np.array(
            [_angles(centres[group] @ hub).max() for group, hub in zip(groups, hubs)]
        )
        return cls(centres, hubs, radii + ANGLE_TOLERANCE, groups)

    def closest(
        self, vectors: np.ndarray, k: int, mask_fn: CandidateFilter | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each unit vector's ``k`` nearest eligible centroids.

        Ties go to the lower index. If fewer than ``k`` are eligible, the remaining slots have similarity ``-inf``.
        """
        angles = _angles(vectors @ self.hubs.T)
        nearest_hub = angles.argmin(axis=1)
        upper_bounds = np.cos(np.maximum(angles - self.radii, 0))
        indices = np.zeros((len(vectors), k), np.int32)
        cosines = np.full((len(vectors), k), -np.inf)
        for is_nearest in (True, False):
            for hub, group in enumerate(self.groups):
                active = np.flatnonzero(
                    ((nearest_hub == hub) == is_nearest)
                    & (upper_bounds[:, hub] >= cosines[:, -1])
                )
                batch_size = max(1, SCORES_PER_BATCH // len(group))
                for rows in (
                    active[start : start + batch_size]
                    for start in range(0, len(active), batch_size)
                ):
                    scores = (vectors[rows] @ self.centres[group].T).round(
                        COSINE_DECIMALS
                    )
                    scores = (
                        np.where(mask_fn(rows, group), scores, -np.inf)
                        if mask_fn
                        else scores
                    )
                    candidates = np.hstack(
                        [indices[rows], np.broadcast_to(group, scores.shape)]
                    )
                    scores = np.hstack([cosines[rows], scores])
                    top_k = np.lexsort((candidates, -scores))[:, :k]
                    indices[rows], cosines[rows] = (
                        np.take_along_axis(x, top_k, axis=1)
                        for x in (candidates, scores)
                    )
        return indices, cosines

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each unit vector's nearest centroid."""
        return self.closest(vectors, 1)[0][:, 0]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
