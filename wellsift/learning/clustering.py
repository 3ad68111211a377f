"""K-means over a range of cluster counts, with validity indices and a dendrogram to help choose k.

All values of k share the same passes of Lloyd's algorithm, so a sweep scans the data no more often than a
single clustering would.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wellsift.distributed.blocks import MIN_SHARDS, Block, BlockDataset
from wellsift.functions.sql import select, create_local_df
from wellsift.operators.scaling import Scaler
from wellsift.operators.summary import drop_incomplete_rows, summarise
from wellsift.roles import ColumnRoles

# Converged when updating each centre to its cluster mean would reduce the inertia by less than this fraction.
TOLERANCE = 1e-3
MAX_PASSES = 300
WARM_UP_STEPS = 15


class Clustering(NamedTuple):
    """Cluster centres with the count, sum and total squared distance of the rows assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    squares: np.ndarray

    @property
    def inertia(self) -> float:
        return float(self.squares.sum())

    @property
    def means(self) -> np.ndarray:
        return np.where(
            self.sizes[:, None] > 0,
            self.sums / np.maximum(self.sizes, 1)[:, None],
            self.centres,
        )

    @property
    def slack(self) -> np.ndarray:
        """The reduction in each cluster's inertia from moving its centre to its mean."""
        return self.sizes * np.square(self.means - self.centres).sum(axis=1)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.square(centres).sum(axis=1)[:, None]
        - 2 * centres @ x.T
        + np.einsum("ij,ij->i", x, x),
        0,
    )


def _compute_cluster_stats(x: np.ndarray, centres: np.ndarray) -> tuple:
    distances = _squared_distances(x, centres)
    membership = (distances.argmin(axis=0) == np.arange(len(centres))[:, None]).astype(
        float
    )
    return membership.sum(axis=1), membership @ x, (membership * distances).sum(axis=1)


def _evaluate_centres(
    blocks: BlockDataset, candidates: Sequence[np.ndarray]
) -> list[Clustering]:
    totals = blocks.aggregate(
        lambda block: enumerate(
            _compute_cluster_stats(block.x.T, centres) for centres in candidates
        )
    )
    return [Clustering(centres, *totals[i]) for i, centres in enumerate(candidates)]


def _warm_start(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialise centres from one block using k-means++ and a few Lloyd iterations."""
    centres = x[[rng.integers(len(x))]]
    while len(centres) < k:
        weights = _squared_distances(x, centres).min(axis=0) + 1e-300
        centres = np.vstack([centres, x[rng.choice(len(x), p=weights / weights.sum())]])
    for _ in range(WARM_UP_STEPS):
        centres = Clustering(centres, *_compute_cluster_stats(x, centres)).means
    return centres


def _select_initial_centres(
    blocks: BlockDataset, k_values: range, seed: int
) -> list[np.ndarray]:
    """Generate candidate centres from several blocks and, for each k, pick those with the lowest global inertia."""

    def generate_candidates(block: Block):
        if block.shard < MIN_SHARDS and block.part == 0:
            rng = np.random.default_rng([seed, block.shard])
            yield 0, [_warm_start(block.x.T, k, rng) for k in k_values]

    candidates = _evaluate_centres(blocks, blocks.aggregate(generate_candidates)[0])
    return [
        min(
            (c for c in candidates if len(c.centres) == k), key=lambda c: c.inertia
        ).means
        for k in k_values
    ]


def _run_lloyd_iterations(
    blocks: BlockDataset, initial_centres: Sequence[np.ndarray]
) -> list[Clustering]:
    clusterings = _evaluate_centres(blocks, initial_centres)
    for _ in range(MAX_PASSES):
        unconverged = [
            i
            for i, c in enumerate(clusterings)
            if c.slack.sum() > TOLERANCE * c.inertia
        ]
        if not unconverged:
            break
        for i, updated in zip(
            unconverged,
            _evaluate_centres(blocks, [clusterings[i].means for i in unconverged]),
        ):
            clusterings[i] = updated
    else:
        warnings.warn(
            f"{len(unconverged)} clusterings did not converge in {MAX_PASSES} passes",
            RuntimeWarning,
            2,
        )
    return clusterings


def _add_farthest_centre(blocks: BlockDataset, centres: np.ndarray) -> np.ndarray:
    def find_farthest_point(block: Block):
        distances = _squared_distances(block.x.T, centres).min(axis=0)
        yield 0, (distances.max(), block.x.T[distances.argmax()].tolist())

    return np.vstack([centres, blocks.aggregate(find_farthest_point, max)[0][1]])


def _fit_kmeans(blocks: BlockDataset, k_values: range, seed: int) -> list[Clustering]:
    """Fit one clustering per k, with no empty clusters and with inertia decreasing as k increases."""
    clusterings: list[Clustering] = []
    for k, candidate in zip(
        k_values,
        _run_lloyd_iterations(blocks, _select_initial_centres(blocks, k_values, seed)),
    ):
        # On a poor local optimum, restart from the previous clustering: adding a centre must reduce its inertia.
        best = (
            clusterings[-1]
            if clusterings and candidate.inertia >= clusterings[-1].inertia
            else candidate
        )
        for _ in range(k):
            if np.count_nonzero(best.sizes) < k:
                (best,) = _run_lloyd_iterations(
                    blocks, [_add_farthest_centre(blocks, best.centres[best.sizes > 0])]
                )
        clusterings.append(best)
    return clusterings


def _silhouettes(
    blocks: BlockDataset, clusterings: Sequence[Clustering]
) -> dict[int, float]:
    """Compute the mean silhouette score for each k using squared Euclidean distance.

    With this distance, a row's mean distance to a cluster can be derived from the cluster's mean and variance.
    """

    def sum_silhouettes(block: Block):
        rows = np.arange(len(block.x.T))
        for c in clusterings:
            labels = _squared_distances(block.x.T, c.centres).argmin(axis=0)
            mean_distances = (
                _squared_distances(block.x.T, c.means)
                + ((c.squares - c.slack) / c.sizes)[:, None]
            )
            intra_dist = (
                mean_distances[labels, rows]
                * c.sizes[labels]
                / np.maximum(c.sizes[labels] - 1, 1)
            )
            mean_distances[labels, rows] = np.inf
            inter_dist = mean_distances.min(axis=0)
            yield len(c.centres), (
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
            )[c.sizes[labels] > 1].sum()

    return {
        k: total / blocks.n_rows
        for k, total in blocks.aggregate(sum_silhouettes).items()
    }


def _count_distinct_up_to(blocks: BlockDataset, limit: int) -> int:
    def take_distinct(*parts: np.ndarray) -> np.ndarray:
        return np.unique(np.vstack(parts), axis=0)[:limit]

    return len(
        blocks.aggregate(
            lambda block: [(0, take_distinct(block.x.T))], take_distinct
        ).get(0, ())
    )


def _standardised_blocks(
    df: DataFrame, columns: Sequence[str], key: str
) -> BlockDataset:
    complete_df = drop_incomplete_rows(select(df, [key, *columns], {}), columns)
    summaries = summarise(complete_df, columns)
    return BlockDataset.pack(
        Scaler.standard(summaries).apply(complete_df),
        ColumnRoles(tuple(columns), key=key),
        summaries[columns[0]].n,
    )


def sweep_cluster_counts(
    df: DataFrame, columns: Sequence[str], seed: int, max_k: int = 10, key: str = "id"
) -> DataFrame:
    """Cluster the standardised complete rows for k from 1 to `max_k`, keeping k below the number of distinct points."""
    blocks = _standardised_blocks(df, columns, key)
    k_values = range(1, _count_distinct_up_to(blocks, max_k + 1))
    clusterings = _fit_kmeans(blocks, k_values, seed) if k_values else []

    silhouettes = _silhouettes(blocks, clusterings[1:])
    report = []
    for k, c in zip(k_values, clusterings):
        explained_inertia = clusterings[0].inertia - c.inertia
        calinski_harabasz = (
            explained_inertia / (k - 1) / (c.inertia / (blocks.n_rows - k))
            if k > 1 and c.inertia
            else None
        )
        report.append(
            (
                k,
                c.centres.tolist(),
                c.sizes.astype(int).tolist(),
                c.inertia,
                calinski_harabasz,
                silhouettes.get(k),
            )
        )
    return create_local_df(
        df.sparkSession,
        report,
        "k int, centres array<array<double>>, sizes array<bigint>, inertia double, "
        "calinski_harabasz double, silhouette double",
    )


class _DendrogramNode(NamedTuple):
    cluster: int
    left_child: int | None
    right_child: int | None
    height: float
    n: int
    centre: np.ndarray

    def joined(self, other: _DendrogramNode, cluster_id: int) -> _DendrogramNode:
        """Merge two clusters into a node whose height is their Ward distance, sqrt(2 * increase in inertia)."""
        n = self.n + other.n
        height = np.sqrt(2 * self.n * other.n / n) * np.linalg.norm(
            self.centre - other.centre
        )
        centre = (self.n * self.centre + other.n * other.centre) / n
        return _DendrogramNode(
            cluster_id, self.cluster, other.cluster, height, n, centre
        )


def dendrogram(
    df: DataFrame,
    columns: Sequence[str],
    seed: int,
    max_leaves: int = 32,
    key: str = "id",
) -> DataFrame:
    """Build a dendrogram by applying Ward linkage to at most `max_leaves` k-means clusters of the complete rows.

    Merging individual rows would take quadratic time, and a plot shows only the top levels anyway.
    """
    blocks, nodes = _standardised_blocks(df, columns, key), []
    if k := _count_distinct_up_to(blocks, max_leaves):
        (clustering,) = _fit_kmeans(blocks, range(k, k + 1), seed)
        nodes = [
            _DendrogramNode(
                i, None, None, 0.0, int(clustering.sizes[i]), clustering.means[i]
            )
            for i in range(k)
        ]
    roots = list(nodes)
    while len(roots) > 1:
        merged = min(
            (a.joined(b, len(nodes)) for a, b in combinations(roots, 2)),
            key=lambda node: node.height,
        )
        roots = [
            *(
                root
                for root in roots
                if root.cluster not in (merged.left_child, merged.right_child)
            ),
            merged,
        ]
        nodes.append(merged)
    schema = "cluster int, left_child int, right_child int, height double, n bigint, centre array<double>"
    return create_local_df(df.sparkSession, nodes, schema)
