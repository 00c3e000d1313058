"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 15


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node's children have consecutive IDs; leaves have an empty range."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the sample until every leaf has at most ``leaf_rows`` rows or only identical vectors."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(sample.shape[1])]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(members):
            indices, first_child = members[len(children)], len(members)
            if len(indices) > leaf_rows:
                num_clusters = min(branching, math.ceil(2 * len(indices) / leaf_rows))
                child_centroids, labels = _spherical_kmeans(
                    sample[indices], num_clusters, rng
                )
                nonempty_clusters = np.unique(labels)
                if len(nonempty_clusters) > 1:
                    centroids.extend(child_centroids[nonempty_clusters])
                    members.extend(
                        indices[labels == cluster] for cluster in nonempty_clusters
                    )
            children.append(range(first_child, len(members)))
        return cls(np.array(centroids), children)

    @classmethod
    def from_bytes(cls, data: bytes, dimension: int) -> "KMeansTree":
        """Deserialize a tree written by :meth:`to_bytes`."""
        nodes = np.frombuffer(data, "<f8").reshape(-1, 2 + dimension)
        return cls(
            nodes[:, 2:],
            [range(*bounds) for bounds in nodes[:, :2].astype(int).tolist()],
        )

    def to_bytes(self) -> bytes:
        """Serialize each node's child ID range and centroid."""
        ranges = [(child_ids.start, child_ids.stop) for child_ids in self.children]
        return np.hstack([ranges, self.centres]).astype("<f8").tobytes()

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a copy with the given leaves replaced by subtrees, preserving existing node IDs."""
        centroids = [self.centres]
        children = list(self.children)
        for leaf, subtree in sorted(subtrees.items()):
            offset = len(children) - 1
            children[leaf], *new_ranges = (
                range(ids.start + offset, ids.stop + offset) for ids in subtree.children
            )
            children += new_ranges
            centroids.append(subtree.centres[1:])
        return KMeansTree(np.concatenate(centroids), children)

    def leaves(self) -> list[int]:
        """Return all leaf IDs in depth-first order, so adjacent entries are close in the tree."""
        leaf_ids, stack = [], [0]
        while stack:
            node = stack.pop()
            stack.extend(reversed(self.children[node]))
            if not self.children[node]:
                leaf_ids.append(node)
        return leaf_ids

    def descend(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily following the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaf_ids[indices] = node
            if child_ids := self.children[node]:
                nearest = (
                    vectors[indices] @ self.centres[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack.extend(
                    (child_ids[child], indices[nearest == child])
                    for child in np.unique(nearest)
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent adds its unexplored branches to a priority queue, and the next starts from the nearest one.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = 1 - self.centres[child_ids.start : child_ids.stop] @ query
                (_, node), *unexplored = sorted(zip(distances.tolist(), child_ids))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _spherical_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster with k-means++ initialization and return unit-norm centroids and each point's cluster label."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while len(seeds) < num_clusters:
        distances = np.minimum(distances, np.square(points - seeds[-1]).sum(axis=1))
        if not distances.any():
            break
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
    centroids = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids, (points @ centroids.T).argmax(axis=1)
