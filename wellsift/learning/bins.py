"""Equal-frequency binning for tree models, based on exact global ranks, and histograms over the bins.

Values are counted by bit prefix, and each pass refines the dense ranges using a longer prefix. The counts are exact
and independent of how rows are partitioned into blocks, so the same rows always produce the same bins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from wellsift.distributed.blocks import TRANSPOSE_CHUNK_ROWS, Block, BlockDataset
from wellsift.learning.design import DesignTransform

# Number of low-order bits of a double to ignore in each pass.
IGNORED_BITS = (48, 40, 32, 24, 16, 8, 0)
# A range is refined if its row count exceeds this fraction of the target bin size.
COARSEST_RANGE = 1 / 8
MAX_JOINT_VALUES = 128
MAX_BUNDLE_VALUES = 8192


class Layout:
    """Flat histogram layout that concatenates the bins of all inputs. Each cell is a candidate split.

    The split at a cell sends rows left if they fall in that bin or a lower bin of its input. The last
    `n_categories` inputs are categorical: only rows in the cell's own bin go left, and every bin except
    the first (missing values) counts as a separate feature.
    """

    def __init__(self, sizes: Sequence[int], n_categories: int = 0):
        self.sizes = np.asarray(sizes)
        self.starts = self.sizes.cumsum() - self.sizes
        self.n_cells = int(self.sizes.sum())
        self.n_ordered = len(self.sizes) - n_categories
        self.input_of = np.arange(len(self.sizes)).repeat(self.sizes)
        self.unordered = self.input_of >= self.n_ordered
        is_first = np.diff(self.input_of, prepend=-1) > 0
        self.feature_of = np.where(
            is_first & self.unordered, -1, np.cumsum(is_first ^ self.unordered) - 1
        )
        self.feature_cells = np.flatnonzero(is_first ^ self.unordered)
        self.n_features = len(self.feature_cells)

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Convert bin indices of shape (inputs, rows) to cell indices of shape (rows, inputs)."""
        dtype = np.min_scalar_type(self.n_cells)
        return np.ascontiguousarray(
            (codes.astype(dtype) + self.starts.astype(dtype)[:, None]).T
        )

    def goes_right(
        self,
        split: np.ndarray,
        cells: np.ndarray,
        rows: np.ndarray,
        as_bins: bool = False,
    ) -> np.ndarray:
        """Return whether each of the given `rows` of `cells` goes right at its corresponding split.

        If `as_bins` is set, `cells` holds bin indices, as returned by `to_row_major`.
        """
        cell = cells.take(rows * cells.shape[1] + (inputs := self.input_of.take(split)))
        if as_bins:
            cell = cell + self.starts.take(inputs)
        right = cell > split
        return (
            right
            if self.n_ordered == len(self.sizes)
            else right | ((cell < split) & self.unordered.take(split))
        )

    def left_sums(
        self, cells: np.ndarray, stats: np.ndarray, slots: np.ndarray, n_slots: int
    ) -> np.ndarray:
        """Sum the row statistics in the left child of each split, per slot. The shape is (stats, slots, cells)."""
        flat_indices = (slots * self.n_cells).repeat(cells.shape[1])
        flat_indices += cells.ravel()
        sums = np.empty((len(stats), n_slots, self.n_cells), stats.dtype)
        n_ordered_cells = self.sizes[: self.n_ordered].sum()
        for stat, target in zip(stats.astype(float), sums):
            histogram = np.bincount(
                flat_indices, stat.repeat(cells.shape[1]), target.size
            ).reshape(target.shape)
            # Every input's bins have the same total, so subtracting it resets the cumulative sum between inputs.
            histogram[:, self.starts[1 : self.n_ordered]] -= np.bincount(
                slots, stat, n_slots
            )[:, None]
            histogram[:, :n_ordered_cells].cumsum(
                axis=1, out=histogram[:, :n_ordered_cells]
            )
            target[:] = histogram
        return sums

    def totals(self, left_sums: np.ndarray) -> np.ndarray:
        """Return the sums over all rows in each slot."""
        first_input = left_sums[:, :, : self.sizes[0]]
        return first_input[:, :, -1] if self.n_ordered else first_input.sum(axis=2)

    def draw(
        self, n_nodes: int, n_features: int | None, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample `n_features` feature indices per node without replacement; None selects all features."""
        if n_features is None or n_features >= self.n_features:
            return np.tile(np.arange(self.n_features), (n_nodes, 1))
        random_keys = rng.random((n_nodes, self.n_features), dtype=np.float32)
        return np.sort(np.argpartition(random_keys, n_features, axis=1)[:, :n_features])


def to_row_major(codes: np.ndarray) -> np.ndarray:
    """Transpose bin indices to (rows, inputs). Unlike cell indices, they take one byte each for any input count."""
    transposed = np.empty(codes.shape[::-1], codes.dtype)
    for start in range(0, len(transposed), TRANSPOSE_CHUNK_ROWS):
        transposed[start : start + TRANSPOSE_CHUNK_ROWS] = (
            codes[:, start : start + TRANSPOSE_CHUNK_ROWS].copy().T
        )
    return transposed


def _combined(
    columns: Sequence[np.ndarray], sizes: Sequence[int], most: int
) -> Iterator[tuple]:
    """Group adjacent columns up to a joint cardinality of `most`. A single column may exceed the limit.

    For each group, yield every row's joint code, a representative row index per code, and the column slice.
    """
    group_codes = [np.zeros(len(columns[0]), np.uint8)]
    group_starts = [0]
    for column_idx, (values, size) in enumerate(zip(columns, sizes)):
        combined = group_codes[-1].astype(np.intp) * size + values
        if column_idx and np.count_nonzero(np.bincount(combined)) > most:
            group_codes.append(combined := values)
            group_starts.append(column_idx)
        dense_codes = np.cumsum(np.bincount(combined) > 0) - 1
        group_codes[-1] = dense_codes.astype(np.min_scalar_type(dense_codes[-1])).take(
            combined
        )
    for joint_codes, bounds in zip(
        group_codes, pairwise([*group_starts, len(columns)])
    ):
        yield joint_codes, np.unique(joint_codes, return_index=True)[1], slice(*bounds)


def _sum_by_index(
    indices: np.ndarray, n_indices: int, stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `stats` by index and return the indices with any nonzero sum, along with their sums."""
    sums = np.zeros((len(stats), n_indices), stats.dtype)
    for stat, total in zip(stats, sums):
        np.add.at(total, indices, stat)
    (nonzero_indices,) = (sums != 0).any(axis=0).nonzero()
    return nonzero_indices, sums.take(nonzero_indices, axis=1)


class BundledInputs:
    """Equivalent of `Layout.left_sums`, optimised for repeated aggregation over the same rows of ordered inputs.

    Adjacent inputs with low joint cardinality are aggregated as one group. This applies to features derived from the
    same sources, so a wide matrix costs little more than a narrow one. Adjacent groups in turn form bundles: when it
    saves work, rows with the same slot and the same values across a bundle are pre-aggregated.
    """

    def __init__(self, layout: Layout, codes: np.ndarray):
        self.n_cells, self.groups = layout.n_cells, []
        for joint_codes, unique_rows, input_slice in _combined(
            codes, layout.sizes, MAX_JOINT_VALUES
        ):
            cells = np.flatnonzero(
                (layout.input_of >= input_slice.start)
                & (layout.input_of < input_slice.stop)
            )
            inputs = layout.input_of[cells]
            goes_left = (
                codes[inputs, unique_rows[:, None]] <= cells - layout.starts[inputs]
            ).astype(float)
            self.groups.append((joint_codes, goes_left, slice(cells[0], cells[-1] + 1)))
        group_codes, sizes = zip(
            *(
                (joint_codes, len(goes_left))
                for joint_codes, goes_left, _ in self.groups
            )
        )
        self.width = max(sizes)
        self.bundles = list(_combined(group_codes, sizes, MAX_BUNDLE_VALUES))

    def left_sums(
        self,
        stats: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        n_slots: int,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute left-child sums, packing pairs of statistics into complex numbers. `out` must be contiguous."""
        sums = np.empty((len(stats), n_slots, self.n_cells)) if out is None else out
        stats, pairs = stats.take(rows, axis=1), np.zeros(
            (-(-len(stats) // 2), len(rows)), complex
        )
        pairs.real, pairs.imag[: len(stats) // 2] = stats[::2], stats[1::2]
        offsets = slots * self.width
        index_buffer = np.empty(len(rows), np.intp)
        histogram = np.empty(n_slots * self.width, complex)
        parts = np.empty((len(pairs), 2, n_slots * self.width))
        sums_2d = sums.reshape(-1, self.n_cells)
        histograms_2d = parts.reshape(-1, self.width)[: len(sums_2d)]
        for bundle_codes, unique_rows, group_slice in self.bundles:
            bundle_rows = rows
            bundle_offsets = offsets
            bundle_pairs = pairs
            size = len(unique_rows)
            if 2 * n_slots * size < (group_slice.stop - group_slice.start - 1) * len(
                rows
            ):
                keys, bundle_pairs = _sum_by_index(
                    slots * size + bundle_codes.take(rows), n_slots * size, pairs
                )
                bundle_slots = keys // size
                bundle_rows = unique_rows.take(keys - bundle_slots * size)
                bundle_offsets = bundle_slots * self.width
            for joint_codes, goes_left, cells in self.groups[group_slice]:
                indices = np.add(
                    bundle_offsets,
                    joint_codes.take(bundle_rows),
                    out=index_buffer[: len(bundle_rows)],
                )
                for pair, part in zip(bundle_pairs, parts):
                    histogram.fill(0)
                    np.add.at(histogram, indices, pair)
                    part[0], part[1] = histogram.real, histogram.imag
                np.matmul(
                    histograms_2d[:, : len(goes_left)], goes_left, out=sums_2d[:, cells]
                )
        return sums


@dataclass(frozen=True)
class Bins:
    """Interior bin edges for each input. The last `n_categories` inputs hold category indices."""

    edges: tuple[np.ndarray, ...]
    n_categories: int = 0

    @cached_property
    def layout(self) -> Layout:
        return Layout([len(edges) + 1 for edges in self.edges], self.n_categories)

    def codes(self, x: np.ndarray) -> np.ndarray:
        """Return the bin index of each value."""
        codes = np.empty(x.shape, np.min_scalar_type(self.layout.sizes.max(initial=0)))
        for edges, values, out in zip(self.edges, x, codes):
            # With few edges, a linear scan is several times faster than binary search.
            use_scan = len(edges) <= 64
            out[:] = (
                (values > edges[:, None]).view(np.uint8).sum(0, np.uint8)
                if use_scan
                else edges.searchsorted(values)
            )
        return codes


def _bit_prefixes(values: np.ndarray, ignored_bits: int) -> np.ndarray:
    return values.view(np.uint64) >> np.uint64(ignored_bits)


def _merge_ranges(ranges: np.ndarray, ignored_bits: int) -> np.ndarray:
    """Merge ranges that share a bit prefix. `ranges` has rows (low, high, count) and must be sorted ascending."""
    lows, highs, counts = ranges
    prefixes = _bit_prefixes(lows, ignored_bits)
    starts = np.flatnonzero(np.diff(prefixes, prepend=~prefixes[:1]))
    return np.array(
        [
            lows[starts],
            np.maximum.reduceat(highs, starts),
            np.add.reduceat(counts, starts),
        ]
    )


def _sort_ranges(*ranges: np.ndarray) -> np.ndarray:
    stacked = np.hstack(ranges)
    return stacked.take(stacked[0].argsort(), axis=1)


def _count_ranges(
    blocks: BlockDataset,
    design: DesignTransform,
    crowded: dict[int, np.ndarray],
    ignored_bits: int,
) -> list:
    """Count values in finer subranges in one pass. `crowded` maps input indices to the ranges to refine."""

    def count_block_ranges(block: Block):
        inputs, block_ranges = design.inputs(block.x), []
        for input_idx, (lows, highs, _) in crowded.items():
            values = np.sort(inputs[input_idx] + 0.0)
            starts, stops = values.searchsorted(lows), values.searchsorted(
                highs, side="right"
            )
            in_range = np.concatenate(
                [values[start:stop] for start, stop in zip(starts, stops)]
            )
            block_ranges.append(
                _merge_ranges(
                    np.array([in_range, in_range, np.ones(len(in_range))]), ignored_bits
                )
            )
        yield 0, block_ranges

    return blocks.aggregate(
        count_block_ranges,
        lambda *partials: [
            _merge_ranges(_sort_ranges(*pair), ignored_bits) for pair in zip(*partials)
        ],
    )[0]


def _compute_bin_edges(ranges: np.ndarray, max_bins: int) -> np.ndarray:
    lows, highs, counts = ranges
    midpoints = np.minimum(
        highs[:-1] / 2 + lows[1:] / 2, np.nextafter(lows[1:], -np.inf)
    )
    if len(counts) <= max_bins:
        return midpoints
    midrank_bins = np.floor((counts.cumsum() - counts / 2) / counts.sum() * max_bins)
    return midpoints[np.diff(midrank_bins) > 0]


def fit_bins(
    blocks: BlockDataset,
    design: DesignTransform,
    max_bins: int,
    category_sizes: Sequence[int] = (),
) -> Bins:
    """Fit up to `max_bins` bins per input, using one bin per distinct value where possible.

    The trailing inputs may be categorical, with indices from 0 to the corresponding entry of `category_sizes`.
    """
    ranges = [np.array([[-np.inf], [np.inf], [blocks.n_rows]])] * (
        design.width - len(category_sizes)
    )
    for ignored_bits in IGNORED_BITS:
        too_coarse = [
            (lows < highs)
            & (
                (counts > COARSEST_RANGE * blocks.n_rows / max_bins)
                | (len(counts) < max_bins)
            )
            for lows, highs, counts in ranges
        ]
        if not (
            to_refine := {
                i: ranges[i][:, mask] for i, mask in enumerate(too_coarse) if mask.any()
            }
        ):
            break
        for i, refined in zip(
            to_refine, _count_ranges(blocks, design, to_refine, ignored_bits)
        ):
            ranges[i] = _sort_ranges(ranges[i][:, ~too_coarse[i]], refined)
    ordered_edges = (
        _compute_bin_edges(input_ranges, max_bins) for input_ranges in ranges
    )
    return Bins(
        (*ordered_edges, *(np.arange(size) + 0.5 for size in category_sizes)),
        len(category_sizes),
    )


def bin_blocks(
    blocks: BlockDataset,
    design: DesignTransform,
    max_bins: int,
    category_sizes: Sequence[int] = (),
) -> tuple[Bins, BlockDataset]:
    """Fit bins and encode the blocks as bin indices, so later passes read one eighth of the bytes."""
    bins = fit_bins(blocks, design, max_bins, category_sizes)
    return bins, blocks.mapped(lambda features: bins.codes(design.inputs(features)))
