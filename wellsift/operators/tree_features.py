"""Feature generation using shallow decision trees on every pair, and optionally triple, of numeric features.

A single pass counts rows by feature combination, binned values, class and fold. One task per combination
then fits and evaluates the trees for every depth and fold on those counts, so the number of scans does not
grow with the number of combinations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.arrays import vector, with_numpy_column
from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.distributed.parallel import map_concurrently, run_concurrently
from wellsift.functions.numbers import inner_edges
from wellsift.functions.sql import select, create_local_df
from wellsift.learning.bins import Bins, Layout, fit_bins
from wellsift.learning.design import DesignTransform
from wellsift.learning.evaluation import metric
from wellsift.learning.trees import LEAF, tune_on_counts
from wellsift.operators.association import (
    ASSOCIATION_BINS,
    cramers_v,
    correlation_from_counts,
)
from wellsift.operators.impute import fill_with_means
from wellsift.operators.sampling import FOLDS, approx_fold_expr
from wellsift.operators.summary import summarise
from wellsift.roles import ColumnRoles

DEPTHS = (3, 4, 5, 6, 7)
MIN_INCREASE = 0.05

# Bins per feature for pairs and triples: a count table has at most 4,096 or 32,768 cells per class and fold.
BINS = {2: 64, 3: 32}

# Approximate number of output values looked up per batch, so that their indices fit in the CPU cache.
OUTPUT_BATCH_SIZE = 1 << 16


def _leaf_outputs(counts: np.ndarray) -> np.ndarray:
    """Return each leaf's predicted class, followed by its class probabilities."""
    return np.vstack([counts.argmax(axis=0), counts / counts.sum(axis=0)])


def _cramers_v(values: np.ndarray, counts: np.ndarray) -> float | None:
    """Compute Cramer's V from per-leaf `values` and class `counts`, binning the values like any numeric feature."""
    edges = inner_edges(values.min(), values.max(), ASSOCIATION_BINS)
    observed = counts @ np.eye(ASSOCIATION_BINS)[np.searchsorted(edges, values)]
    observed = observed[observed.any(axis=1)][:, observed.any(axis=0)]
    if min(observed.shape) < 2:
        return None
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    phi_square = (np.square(observed - expected) / expected).sum() / observed.sum()
    return min(float(np.sqrt(phi_square / (min(observed.shape) - 1))), 1.0)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits, since a task holds every combination's table until its last block."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _merge_sparse_counts(first: tuple, second: tuple) -> tuple:
    """Sum two sparse count tables, each stored as (sorted indices, counts)."""
    indices = np.append(first[0], second[0])
    counts = np.append(first[1], second[1])
    order = np.argsort(indices, kind="stable")
    starts = np.flatnonzero(np.diff(indices[order], prepend=-1))
    return indices[order[starts]], _downcast_counts(
        np.add.reduceat(counts[order], starts, dtype=np.uint64)
    )


def _grid_sizes(bins: Sequence[Bins], inputs: tuple[int, ...]) -> np.ndarray:
    return bins[len(inputs) - 2].layout.sizes[list(inputs)]


def _grid_indices(
    bins: Sequence[Bins], x: np.ndarray, combos: Iterable[tuple]
) -> Iterator[np.ndarray]:
    """For each feature combination, yield every row's flat index in that combination's bin grid."""
    codes = [binning.codes(x) for binning in bins]
    for combo in combos:
        indices = np.zeros(x.shape[1], np.intp)
        for feature_index, size in zip(combo, _grid_sizes(bins, combo)):
            indices *= size
            indices += codes[len(combo) - 2][feature_index]
        yield indices


@dataclass(frozen=True)
class CombinationTree:
    """A decision tree on one feature combination, stored as a grid-cell-to-leaf lookup and per-leaf class counts.

    Its outputs are the predicted class followed by the class probabilities; `strengths` holds their Cramer's V.
    """

    name: str
    inputs: tuple[int, ...]
    leaf_at: np.ndarray
    counts: np.ndarray
    depth: int
    strengths: tuple[float | None, ...]
    input_v: float
    pair_v: float
    min_increase: float

    @property
    def baseline(self) -> float:
        return max(self.input_v, self.pair_v)

    @property
    def kept(self) -> dict[int, str]:
        """Column names by output index, for outputs whose Cramer's V exceeds the baseline by more than `min_increase`."""
        return {
            output: f"{self.name}_{output - 1}" if output else self.name
            for output, v in enumerate(self.strengths)
            if v is not None and v > self.baseline + self.min_increase
        }

    def correlation(self, output: int, method: str = "pearson") -> float:
        """Return the correlation between a selected output and the class label on the training data."""
        values, inverse = np.unique(
            _leaf_outputs(self.counts)[output], return_inverse=True
        )
        return correlation_from_counts(
            self.counts @ np.eye(len(values))[inverse], values, method
        )


def _fit_trees(
    blocks: BlockDataset,
    design: DesignTransform,
    bins: Sequence[Bins],
    combos: Sequence[tuple],
    n_classes: int,
    tune: Callable,
) -> dict[int, tuple]:
    """Fit a tree per combination and return its leaf lookup, leaf class counts, depth and Cramer's V per output."""
    n_slots = n_classes * FOLDS

    def build_count_tables(block: Block):
        class_fold_slots = block.y * FOLDS + block.folds[0]
        for combo_index, cell_indices in enumerate(
            _grid_indices(bins, design.inputs(block.x), combos)
        ):
            counts = np.bincount(cell_indices * n_slots + class_fold_slots)
            indices = np.flatnonzero(counts > 0)
            yield combo_index, (
                indices.astype(np.int32),
                _downcast_counts(counts[indices]),
            )

    def fit_tree(combo_index: int, count_table: tuple) -> tuple:
        (indices, sparse_counts), layout = count_table, Layout(
            _grid_sizes(bins, combos[combo_index])
        )
        grid = layout.cells(np.indices(layout.sizes).reshape(len(layout.sizes), -1))
        occupied_cells, inverse = np.unique(indices // n_slots, return_inverse=True)
        counts = np.zeros((n_classes, FOLDS, len(occupied_cells)))
        counts.reshape(n_slots, -1)[indices % n_slots, inverse] = sparse_counts
        tuned = tune(layout, grid[occupied_cells], counts)
        leaves = np.flatnonzero(tuned.tree.left == LEAF)
        leaf_by_cell = leaves.searchsorted(tuned.tree.leaves(0, layout, grid)).astype(
            np.min_scalar_type(len(leaves))
        )
        leaf_counts = tuned.counts[:, leaves]
        output_v = tuple(
            _cramers_v(values, leaf_counts) for values in _leaf_outputs(leaf_counts)
        )
        return leaf_by_cell, leaf_counts, tuned.depth, output_v

    return blocks.aggregate(build_count_tables, _merge_sparse_counts, fit_tree)


@dataclass(frozen=True)
class TreeFeatures:
    """Adds the selected tree outputs as treefeat_<i> (predicted class) and treefeat_<i>_<class> (class probability).

    Combinations are numbered in feature order, pairs before triples. An output is selected if its Cramer's V
    exceeds that of each input, and for a triple that of its pairs' predictions, by more than `min_increase`.
    `bins` holds the pair bins followed by the triple bins, so enabling triples does not change the pair trees.
    """

    features: tuple[str, ...]
    design: DesignTransform
    bins: tuple[Bins, ...]
    trees: tuple[CombinationTree, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        seed: int,
        triples: bool = False,
        depths: Sequence[int] = DEPTHS,
        min_increase: float = MIN_INCREASE,
        input_v: Mapping[str, float | None] | None = None,
        score: str = "accuracy",
    ) -> TreeFeatures:
        """Fit the trees on mean-imputed features, selecting depths by the `score` metric.

        Pass `input_v` to avoid recomputing Cramer's V for the input features.
        """
        spark = df.sparkSession
        features = roles.numeric
        sizes = (2, 3) if triples else (2,)
        combos = [
            combo
            for size in sizes
            for combo in combinations(range(len(features)), size)
        ]
        summaries, blocks = run_concurrently(
            spark,
            lambda: summarise(df, features),
            lambda: BlockDataset.pack(
                df, roles, df.count(), [approx_fold_expr(roles.key, seed)]
            ),
        )
        means = np.array([s.mean or 0.0 for s in summaries.values()])
        design = DesignTransform(vector(features), np.arange(len(features)), means)
        if not combos or not blocks.n_rows:
            return cls(features, design, (), ())

        def compute_input_v() -> Mapping[str, float | None]:
            scores_df = cramers_v(
                fill_with_means(df, summaries), roles.keeping(features), summaries
            )
            return {row.feature: row.cramers_v for row in scores_df.collect()}

        bins = tuple(
            map_concurrently(
                spark, lambda size: fit_bins(blocks, design, BINS[size]), sizes
            )
        )
        tune = partial(
            tune_on_counts, depths=depths, min_leaves=[1], score=metric(score)
        )
        v_by_feature, fitted = run_concurrently(
            spark,
            lambda: input_v or compute_input_v(),
            lambda: _fit_trees(blocks, design, bins, combos, roles.n_classes, tune),
        )
        trees: dict[tuple[int, ...], CombinationTree] = {}
        for combo_index, combo in enumerate(combos):
            max_input_v = max(v_by_feature[features[index]] or 0.0 for index in combo)
            max_pair_v = (
                max(trees[pair].strengths[0] or 0.0 for pair in combinations(combo, 2))
                if len(combo) > 2
                else 0.0
            )
            trees[combo] = CombinationTree(
                f"treefeat_{combo_index}",
                combo,
                *fitted[combo_index],
                max_input_v,
                max_pair_v,
                min_increase,
            )
        return cls(features, design, bins, tuple(trees.values()))

    def useful(self) -> TreeFeatures:
        """Return a copy with only the trees that have at least one selected output."""
        return replace(self, trees=tuple(tree for tree in self.trees if tree.kept))

    def of_size(self, n_inputs: int) -> TreeFeatures:
        """Return a copy with only the trees that have `n_inputs` input features."""
        return replace(
            self,
            trees=tuple(tree for tree in self.trees if len(tree.inputs) == n_inputs),
        )

    @property
    def names(self) -> tuple[str, ...]:
        """The names of the generated features."""
        return tuple(name for tree in self.trees for name in tree.kept.values())

    def _outputs(self, x: np.ndarray) -> np.ndarray:
        """Return an (outputs, rows) matrix stored in Spark's row-by-row order, to avoid copying the wide matrix."""
        cell_indices = _grid_indices(
            self.bins, self.design.inputs(x), (tree.inputs for tree in self.trees)
        )
        leaves = np.array(
            [
                tree.leaf_at.take(indices)
                for tree, indices in zip(self.trees, cell_indices)
            ]
        )
        leaf_values = [
            values
            for tree in self.trees
            for values in _leaf_outputs(tree.counts)[list(tree.kept)]
        ]
        values = np.concatenate(leaf_values)
        offsets = np.cumsum([0, *map(len, leaf_values[:-1])])
        n_selected = np.array([len(tree.kept) for tree in self.trees])
        result = np.empty((x.shape[1], len(leaf_values)))
        for start in range(
            0, len(result), batch_size := max(OUTPUT_BATCH_SIZE // len(leaf_values), 1)
        ):
            batch_leaves = leaves[:, batch := slice(start, start + batch_size)].repeat(
                n_selected, axis=0
            )
            values.take(
                np.add(batch_leaves.T, offsets, order="C"),
                out=result[batch],
                mode="clip",
            )
        return result.T

    def apply_as_array(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the features as a single array column. Prefer this to `apply` when there are hundreds of features."""
        if not self.names:
            return select(df, df.columns, {output_column: vector([])})
        return with_numpy_column(
            df,
            output_column,
            "array<double>",
            self.useful()._outputs,
            self.design.source,
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the features as individual columns."""
        feature_exprs = {
            name: f"_made[{index}]" for index, name in enumerate(self.names)
        }
        return select(self.apply_as_array(df, "_made"), df.columns, feature_exprs)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree output with its Cramer's V, its baselines and whether it was selected."""
        rows = []
        for tree in self.trees:
            inputs = ",".join(self.features[index] for index in tree.inputs)
            for output, v in enumerate(tree.strengths):
                candidate = f"share_{output - 1}" if output else "predicted"
                rows.append(
                    (
                        inputs,
                        candidate,
                        tree.depth,
                        v,
                        tree.input_v,
                        tree.pair_v,
                        output in tree.kept,
                    )
                )
        return create_local_df(
            spark,
            rows,
            "inputs string, candidate string, depth int, cramers_v double, input_v double, pair_v double, kept boolean",
        )
