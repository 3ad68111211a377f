"""K-d tree spatial partitioning and per-task search for the k-nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from wellsift.distributed.arrays import groups

LEAF_ROWS = 384
ROUNDING_TOLERANCE = 1e-12
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class DistanceMetric:
    """Root mean square of scaled differences over the dimensions that are non-NaN in both points.

    `demand` is the approximate fraction of queries with a value in each dimension, and is 0 only if none can have one.
    Splits favour dimensions with higher `demand`. An approximate neighbour's distance may be up to
    (1 + `relative_error`) times the true neighbour's distance, plus `absolute_error`.
    """

    scales: np.ndarray
    demand: np.ndarray | float = 1.0
    relative_error: float = 0.0
    absolute_error: float = 0.0

    def distance(self, differences: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        scaled = np.fmax(np.abs(differences), 0) / self.scales
        return np.sqrt((scaled * scaled).sum(axis=1) / n_shared)

    def reach(self, radius: np.ndarray) -> np.ndarray:
        """Return the distance beyond which boxes can be pruned, given a current k-th neighbour at `radius`."""
        return (radius - self.absolute_error) / (1 + self.relative_error)


def group_by_missing_pattern(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group points by their non-missing dimensions and return (mask, row indices) pairs, largest group first."""
    present = ~np.isnan(points)
    packed = np.packbits(present, axis=1)
    pattern_keys = packed.view(
        {1: np.uint8, 2: np.uint16}.get(packed.shape[1], f"S{packed.shape[1]}")
    )
    pattern_groups = [
        (present[rows[0]], rows) for _, rows in groups(pattern_keys.ravel())
    ]
    return sorted(pattern_groups, key=lambda group: -len(group[1]))


def count_shared_dimensions(
    queries: np.ndarray, wanted: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count the dimensions each query shares with the donor `mask`, or 0 if the mask lacks its `wanted` dimension."""
    return (~np.isnan(queries[:, mask])).sum(axis=1) * ((wanted < 0) | mask[wanted])


def _hash_to_uniform(points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Hash each (point, node) pair to a deterministic pseudorandom number in [0, 1]."""
    hashes = np.nansum(points, axis=1).view(np.uint64) + nodes.astype(np.uint64)
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
    return hashes / 2.0**64


@dataclass(frozen=True)
class KdTree:
    """A k-d tree with node bounds `low` and `high`. Node i routes x[dimension] > cut to left[i] + 1; leaves have left -1."""

    dimension: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, metric: DistanceMetric, leaf_size: int
    ) -> tuple[KdTree, list[np.ndarray]]:
        """Return a tightly bounded tree over points with one missing-value pattern, and each node's sorted row indices."""
        node_rows, nodes = [np.arange(len(points))], []
        columns = np.ascontiguousarray(points.T)
        for rows in node_rows:
            coords = columns.take(rows, axis=1)
            low, high = coords.min(axis=1), coords.max(axis=1)
            splittable = (low < high) & (metric.demand > 0)
            if len(rows) <= leaf_size or not splittable.any():
                nodes.append((0, 0.0, -1, low, high, len(rows)))
                continue
            split_dim = np.where(
                splittable, coords.std(axis=1) / metric.scales * metric.demand, -1
            ).argmax()
            threshold = np.clip(
                coords[split_dim].mean(),
                low[split_dim],
                np.nextafter(high[split_dim], -np.inf),
            )
            nodes.append((split_dim, threshold, len(node_rows), low, high, len(rows)))
            node_rows += [
                rows[coords[split_dim] <= threshold],
                rows[coords[split_dim] > threshold],
            ]
        return cls(*map(np.array, zip(*nodes))), node_rows

    def covering_space(self) -> KdTree:
        """Return a tree with the same splits and with bounding boxes expanded to cover unseen points."""
        low = np.full_like(self.low, -np.inf)
        high = np.full_like(self.high, np.inf)
        for node in np.flatnonzero(self.left >= 0):
            left = self.left[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, self.dimension[node]] = low[left + 1, self.dimension[node]] = (
                self.cut[node]
            )
        return replace(self, low=low, high=high)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf. Missing values go to a pseudorandom child, weighted by child size to avoid bias."""
        nodes = np.zeros(len(points), dtype=np.int64)
        active = np.arange(len(points))
        while len(active := active[self.left[nodes[active]] >= 0]):
            current = nodes[active]
            coordinate = points[active, self.dimension[current]]
            left = self.left[current]
            go_right = coordinate > self.cut[current]
            missing = np.isnan(coordinate)
            go_right[missing] = (
                _hash_to_uniform(points[active[missing]], current[missing])
                > (self.size[left] / self.size[current])[missing]
            )
            nodes[active] = left + go_right
        return nodes

    def leaves_in_reach(
        self,
        queries: np.ndarray,
        n_shared: np.ndarray,
        pruning_radius: np.ndarray,
        metric: DistanceMetric,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the queries within `pruning_radius` of its box. Callers may shrink it while iterating."""
        stack = [(0, np.flatnonzero((n_shared > 0) & (pruning_radius >= 0)))]
        while stack:
            node, rows = stack.pop()
            active_queries = queries.take(rows, axis=0)
            box_offsets = active_queries - active_queries.clip(
                self.low[node], self.high[node]
            )
            rows = rows[
                metric.distance(box_offsets, n_shared[rows]) <= pruning_radius[rows]
            ]
            if len(rows) and self.left[node] < 0:
                yield node, rows
            elif len(rows):
                stack += [(self.left[node] + 1, rows), (self.left[node], rows)]


class KnnSearch:
    """Find the `k` nearest donors for each query, stored as `rows` (-1 for no match) and `distances`.

    Ties are broken by the lower row index. Donors beyond a query's `radius` are not searched.
    """

    def __init__(
        self,
        queries: np.ndarray,
        wanted: np.ndarray,
        donors: np.ndarray,
        metric: DistanceMetric,
        k: int,
        radius: np.ndarray | float = np.inf,
    ):
        self.queries = queries
        self.donors = donors
        self.metric = metric
        self.k = k
        self.rows = np.full((len(queries), k), -1)
        radius = np.full(len(queries), radius)
        # Initialise empty slots just beyond the radius so that donors exactly on the boundary are included.
        self.distances = np.nextafter(radius, np.inf)[:, None].repeat(k, axis=1)
        self._reach = metric.reach(radius)
        for mask, donor_rows in group_by_missing_pattern(donors):
            n_shared = count_shared_dimensions(queries, wanted, mask) * (
                self._reach >= 0
            )
            if n_shared.any():
                self._search_pattern(donor_rows, n_shared)

    def _search_pattern(self, donor_rows: np.ndarray, n_shared: np.ndarray) -> None:
        tree, node_rows = KdTree.build(self.donors[donor_rows], self.metric, LEAF_ROWS)

        def scan_leaf(leaf: int, query_rows: np.ndarray) -> None:
            # A leaf is oversized only when its points tie for every query, so only the first k need checking.
            candidates = (
                node_rows[leaf]
                if len(node_rows[leaf]) <= LEAF_ROWS
                else node_rows[leaf][: self.k]
            )
            for start in range(0, len(query_rows), LEAF_ROWS):
                self._compare(
                    query_rows[start : start + LEAF_ROWS],
                    donor_rows[candidates],
                    n_shared,
                )

        initial_leaves = np.full(len(self.queries), -1)
        unbounded = np.flatnonzero((n_shared > 0) & np.isinf(self._reach))
        initial_leaves[unbounded] = tree.leaf_of(self.queries[unbounded])
        for leaf, indices in groups(initial_leaves[unbounded]):
            scan_leaf(leaf, unbounded[indices])
        for leaf, query_rows in tree.leaves_in_reach(
            self.queries, n_shared, self._reach, self.metric
        ):
            scan_leaf(leaf, query_rows[initial_leaves[query_rows] != leaf])

    def _compare(
        self, query_rows: np.ndarray, donor_rows: np.ndarray, n_shared: np.ndarray
    ) -> None:
        """Prune most donors with one matrix product, then compute exact distances for the rest and update the top k."""
        origin = self.donors[donor_rows[0]]
        queries = (self.queries[query_rows] - origin) / self.metric.scales
        donors = (self.donors[donor_rows] - origin) / self.metric.scales
        present = ~np.isnan(queries)
        queries = np.where(present, queries, 0)
        donors = np.where(np.isnan(origin), 0, donors)
        query_sq_norms = (queries * queries).sum(axis=1)
        donor_squares = donors * donors
        approx_scores = (
            np.hstack([-2 * queries, present]) @ np.hstack([donors, donor_squares]).T
        )

        threshold = (
            self.distances[query_rows, -1] ** 2 * n_shared[query_rows] - query_sq_norms
        )
        tolerance = ROUNDING_TOLERANCE * (query_sq_norms + donor_squares.sum())
        is_candidate = approx_scores <= (threshold + tolerance)[:, None]
        if np.count_nonzero(is_candidate) > 2 * self.k * len(query_rows):
            threshold = np.minimum(
                threshold,
                np.partition(approx_scores, self.k - 1, axis=1)[:, self.k - 1],
            )
            is_candidate = approx_scores <= (threshold + tolerance)[:, None]
        query_indices, donor_indices = np.divmod(
            np.flatnonzero(is_candidate), len(donor_rows)
        )
        if len(query_indices):
            self._merge(query_rows[query_indices], donor_rows[donor_indices], n_shared)

    def _merge(
        self, query_rows: np.ndarray, donor_rows: np.ndarray, n_shared: np.ndarray
    ) -> None:
        exact_distances = self.metric.distance(
            self.queries[query_rows] - self.donors[donor_rows], n_shared[query_rows]
        )
        updated_queries = np.unique(query_rows)
        query_ids = np.concatenate([updated_queries.repeat(self.k), query_rows])
        rows = np.concatenate([self.rows[updated_queries].ravel(), donor_rows])
        distances = np.concatenate(
            [self.distances[updated_queries].ravel(), exact_distances]
        )
        order = np.lexsort((rows, distances, query_ids))
        top_k = order[
            np.searchsorted(query_ids[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.rows[updated_queries], self.distances[updated_queries] = (
            rows[top_k],
            distances[top_k],
        )
        self._reach[updated_queries] = self.metric.reach(
            self.distances[updated_queries, -1]
        )
