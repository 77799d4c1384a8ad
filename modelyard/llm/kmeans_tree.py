"""A hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Node ``i`` has centroid ``centres[i]`` and child range ``children[i]`` (empty for a leaf). Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> KMeansTree:
        """Split nodes with k-means until each has at most ``leaf_points`` sample points, or only identical points."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(members):
            indices = members[len(children)]
            child_centres, labels = _k_means(
                sample[indices], min(branching, -(-len(indices) // leaf_points)), rng
            )
            n_children = len(child_centres) if len(child_centres) > 1 else 0
            children.append(range(len(centres), len(centres) + n_children))
            centres.extend(child_centres[:n_children])
            members.extend(indices[labels == child] for child in range(n_children))
        return cls(np.array(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                labels = _nearest_centres(
                    points[indices], self.centres[children.start : children.stop]
                )
                stack.extend(
                    (children[child], indices[labels == child])
                    for child in np.unique(labels)
                )
        return leaves

    def best_bin_first(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        The search descends to the nearest child and pushes its siblings onto a priority queue keyed by centroid
        distance. After reaching a leaf, it resumes from the nearest branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - point
                ).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), children, strict=True)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the centroids of at most ``k`` non-empty clusters and each point's label."""
    candidates = np.unique(points[rng.permutation(len(points))[: 16 * k]], axis=0)
    centres = rng.permutation(candidates)[:k]
    for _ in range(_LLOYD_ITERATIONS if len(centres) > 1 else 0):
        sums = np.eye(len(centres))[_nearest_centres(points, centres)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    non_empty, labels = np.unique(
        _nearest_centres(points, centres), return_inverse=True
    )
    return centres[non_empty], labels


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T, axis=1)
