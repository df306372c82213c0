"""Random-projection trees for inner-product search: per-shard forests and a global routing tree."""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

NUM_TREES = 16
LEAF_SIZE = 128
# Number of indexed vectors used as probe queries to calibrate how many leaves a search reads.
NUM_PROBES = 64
# Minimum number of distinct sampled vectors per region of the routing tree.
REGION_SAMPLE = 8


class _Serializable:
    """Mixin that serializes array and numeric fields into a single binary column value."""

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes):
        return cls(**np.load(io.BytesIO(data)))


@dataclass(frozen=True)
class Forest(_Serializable):
    """Balanced binary trees where node `n` splits its rows evenly between `2n` and `2n + 1`.

    `planes` holds each internal node's unit normal followed by its offset. `rows` holds each tree's
    row indices in leaf order. A search reads `leaves_to_read` leaves.
    """

    ids: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    rows: np.ndarray
    leaves_to_read: int

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, k: int, recall: float
    ) -> "Forest":
        """Build a forest calibrated to roughly `recall` at `k`. `ids` must be sorted ascending."""
        rng = np.random.default_rng(len(ids))
        points = _augment_to_equal_norm(vectors, np.linalg.norm(vectors, axis=1).max())
        depth = max(math.ceil(math.log2(len(points) / LEAF_SIZE)), 0)
        planes, rows = zip(*(_build_tree(points, depth, rng) for _ in range(NUM_TREES)))
        forest = cls(ids, vectors, np.stack(planes), np.stack(rows), 0)
        probes = rng.permutation(len(ids))[:NUM_PROBES]
        leaf_counts = [
            count for row in probes for count in forest._leaves_needed(row, k)
        ]
        leaves_to_read = np.quantile(leaf_counts or [1], recall, method="higher")
        return replace(forest, leaves_to_read=int(leaves_to_read))

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted row indices in the `leaves_to_read` leaves nearest to the query."""
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[
            np.concatenate(list(islice(self._leaves(query), int(self.leaves_to_read))))
        ] = True
        return np.flatnonzero(is_candidate)

    def rerank(
        self, query: np.ndarray, query_id: int, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by inner product and their scores, excluding `query_id`.

        `rows` must be sorted ascending.
        """
        rows = rows[self.ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so equal vectors score equally.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        if len(rows) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf, nearest leaf first."""
        num_leaves = self.planes.shape[1]
        for tree, leaf in _iter_nearest_leaves(self.planes, query):
            scaled_start = leaf * len(self.ids)
            yield self.rows[
                tree,
                scaled_start
                // num_leaves : (scaled_start + len(self.ids))
                // num_leaves,
            ]

    def _leaves_needed(self, row: int, k: int) -> list[int]:
        """Return the number of leaves read to find each exact neighbour of an indexed vector."""
        query, leaf_counts = self.vectors[row], []
        nearest, _ = self.rerank(query, self.ids[row], np.arange(len(self.ids)), k)
        missing = set(nearest.tolist())
        for count, leaf in enumerate(self._leaves(query), 1):
            if not missing:
                break
            found = missing.intersection(leaf.tolist())
            leaf_counts += [count] * len(found)
            missing -= found
        return leaf_counts


@dataclass(frozen=True)
class Crown(_Serializable):
    """Top-level routing tree whose leaves are the regions used to partition the vectors."""

    planes: np.ndarray
    radius: float
    regions_to_visit: int

    @classmethod
    def grow(cls, sample: np.ndarray, min_regions: int) -> "Crown":
        """Build a routing tree with at least `min_regions` regions, if the sample is large enough.

        The returned tree routes each query to all regions.
        """
        sample = np.unique(sample, axis=0)
        radius = np.linalg.norm(sample, axis=1).max()
        max_depth = max(math.floor(math.log2(len(sample) / REGION_SAMPLE)), 0)
        depth = min(math.ceil(math.log2(min_regions)), max_depth)
        planes, _ = _build_tree(
            _augment_to_equal_norm(sample, radius),
            depth,
            np.random.default_rng(len(sample)),
        )
        return cls(planes, radius, len(planes))

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region that each vector is assigned to."""
        points = _augment_to_equal_norm(vectors, self.radius)
        nodes = np.ones(len(vectors), np.int32)
        for _ in range(len(self.planes).bit_length() - 1):
            planes = self.planes[nodes]
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", points, planes[:, :-1]) > planes[:, -1]
            )
        return nodes - len(self.planes)

    def route(self, query: np.ndarray, exhaustive: bool = False) -> list[int]:
        """Return the regions to search for a query, nearest first."""
        regions = (leaf for _, leaf in _iter_nearest_leaves(self.planes[None], query))
        return list(
            regions if exhaustive else islice(regions, int(self.regions_to_visit))
        )


def _augment_to_equal_norm(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Append a coordinate that equalizes norms, so the nearest point maximizes the inner product."""
    scaled = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), radius
    )
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_coordinate]).astype(np.float32)


def _iter_nearest_leaves(
    planes: np.ndarray, query: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield (tree, leaf) pairs best-first across all trees, by sum of squared margins crossed."""
    point = np.append(query / np.linalg.norm(query), [0, -1]).astype(np.float32)
    num_trees, num_leaves, _ = planes.shape
    queue = [(0.0, tree, 1) for tree in range(num_trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < num_leaves:
            margin = float(planes[tree, node].dot(point))
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield tree, node - num_leaves


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree one level at a time and return its split planes and leaf-ordered row indices.

    Each node is split at the median projection onto the line through two of its points.
    """
    planes = np.zeros((1 << depth, points.shape[1] + 1), np.float32)
    rows = np.arange(len(points), dtype=np.int32)
    for num_nodes in 1 << np.arange(depth):
        edges = np.arange(2 * num_nodes + 1) * len(points) // (2 * num_nodes)
        pivots_a, pivots_b = points[
            rows[rng.integers(edges[:-1:2], edges[2::2], (2, num_nodes))]
        ]
        # Add jitter so the normal is nonzero even when the two pivots are equal.
        normals = (
            pivots_a - pivots_b + 1e-3 * rng.standard_normal(pivots_a.shape, np.float32)
        )
        normals /= np.linalg.norm(normals, axis=1, keepdims=True)
        node_indices = np.repeat(np.arange(num_nodes), np.diff(edges[::2]))
        projections = np.einsum("ij,ij->i", points[rows], normals[node_indices])
        order = np.lexsort([projections, node_indices])
        rows = rows[order]
        projections = projections[order]
        midpoints = edges[1::2]
        medians = (projections[midpoints - 1] + projections[midpoints]) / 2
        planes[num_nodes : 2 * num_nodes] = np.column_stack([normals, medians])
    return planes, rows
