"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """Cluster centers and child ids, indexed by node. Node 0 is the root, and nodes without children are leaves."""

    centers: np.ndarray
    children: list[range]

    def count_leaves(self) -> int:
        return sum(not child_ids for child_ids in self.children)

    def leaves_in_order(self) -> Iterator[int]:
        """Yield all leaves in depth-first order, so that the leaves of each subtree are contiguous."""
        stack = [0]
        while stack:
            child_ids = self.children[node := stack.pop()]
            stack += child_ids
            if not child_ids:
                yield node

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                labels = _assign_nearest_center(points[rows], self.centers[child_ids])
                stack += [
                    (child_ids[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Descends to a leaf while queueing the unexplored siblings, then resumes from the nearest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = np.square(
                    self.centers[child_ids.start : child_ids.stop] - point
                ).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def fit_kmeans_tree(
    points: np.ndarray, leaf_points: float, branching: int, seed: int
) -> KMeansTree:
    """Recursively split the points with k-means until each leaf has at most `leaf_points` or cannot be split."""
    rng = np.random.default_rng(seed)
    centers = [np.zeros(points.shape[1])]
    node_rows = [np.arange(len(points))]
    children = []
    for rows in node_rows:
        first_child = len(node_rows)
        if len(rows) > leaf_points:
            labels = _run_kmeans(
                points[rows], min(branching, int(np.ceil(len(rows) / leaf_points))), rng
            )
            clusters = [rows[labels == label] for label in np.unique(labels)]
            if len(clusters) > 1:
                node_rows += clusters
                centers += [points[cluster].mean(axis=0) for cluster in clusters]
        children.append(range(first_child, len(node_rows)))
    return KMeansTree(np.array(centers), children)


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ initialization and return each point's cluster label."""
    initial_centers = [points[rng.integers(len(points))]]
    distances = np.square(points - initial_centers[0]).sum(axis=1)
    while len(initial_centers) < num_clusters and distances.any():
        initial_centers.append(
            points[rng.choice(len(points), p=distances / distances.sum())]
        )
        distances = np.minimum(
            distances, np.square(points - initial_centers[-1]).sum(axis=1)
        )
    labels = _assign_nearest_center(points, np.array(initial_centers))
    for _ in range(_LLOYD_ITERATIONS):
        membership = (np.unique(labels)[:, None] == labels).astype(float)
        labels = _assign_nearest_center(
            points, membership @ points / membership.sum(axis=1, keepdims=True)
        )
    return labels


def _assign_nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (np.square(centers).sum(axis=1) - 2 * (points @ centers.T)).argmin(axis=1)
