"""Per-row bitmaps encoding which side of each split a row falls on, summed to count many splits at once."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

from wellsift.distributed.blocks import TRANSPOSE_CHUNK_ROWS, TASK_VALUES
from wellsift.learning.bins import Layout
from wellsift.learning.trees import LEAF, Splits, Trees, gains, prepend_row_total

# Above this ratio of total splits to candidate features per node, counting only the candidate features is faster.
MAX_SPLITS_PER_TRIED = 128

# Approximate batch sizes for summing bitmaps and scoring splits, chosen to fit in the CPU cache.
BYTES_PER_BATCH = 1 << 19
SPLITS_PER_BATCH = 1 << 15

# (counter width in bits, mask selecting alternate counters, max terms whose sum fits in twice the width).
COUNTER_WIDENING_STEPS = (
    (1, 0x5555555555555555, 3),
    (2, 0x3333333333333333, 5),
    (4, 0x0F0F0F0F0F0F0F0F, 17),
)
ROWS_PER_BYTE = 255

# The top four bits of each word are reserved for carries.
WORD_DTYPE = np.dtype("<u8")
BITS_USED = 60


def _splits_per_feature(layout: Layout) -> np.ndarray:
    """Count the splits per feature, excluding the last bin of ordered inputs because it separates no rows."""
    inputs = layout.input_of[layout.feature_cells]
    return np.where(inputs < layout.n_ordered, layout.sizes[inputs] - 1, 1)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _sum_terms(terms: np.ndarray, out: np.ndarray) -> None:
    """Sum over axis 1 into `out`. Three terms are added directly, which takes half the passes of a reduction."""
    if terms.shape[1] == 3:
        np.add(terms[:, 0], terms[:, 1], out=out)
        out += terms[:, 2]
    else:
        np.add.reduce(terms, axis=1, out=out, initial=None)


def _shortlist_splits(side_counts: np.ndarray, min_leaf: int) -> np.ndarray:
    """Return a mask of splits whose gain could be their node's highest, allowing for rounding in the input dtype.

    `side_counts` holds the counts for one side (left or right) of each split, shaped (nodes, classes, splits), with
    the node totals last.
    """
    n_classes = side_counts.shape[1]
    totals = side_counts[:, :, -1:]
    n = totals.sum(axis=1)
    weights = np.ones((len(side_counts), n_classes + 1, n_classes), side_counts.dtype)
    weights[:, 1:] = totals / n[:, None] - np.eye(n_classes, dtype=side_counts.dtype)
    projected = weights @ side_counts
    side_size = projected[:, 0]
    scores = np.einsum("ncs,ncs->ns", projected[:, 1:], projected[:, 1:])
    denominator = n - side_size
    too_small = np.minimum(side_size, denominator) < min_leaf
    denominator *= side_size
    denominator += too_small
    scores *= ~too_small
    scores /= denominator
    tolerance = 8 * n_classes**1.5 * np.finfo(side_counts.dtype).eps * np.sqrt(n)
    return scores >= np.square(
        np.maximum(np.sqrt(scores.max(axis=1, keepdims=True)) - tolerance, 0)
    )


class SplitBitmaps:
    """One split bitmap per row of a block, plus a trailing all-zero bitmap for padding.

    A bit is set when the row falls on the same side of the split as the first row. Splits that partition the rows
    identically share a bit, and the last split is a sentinel that sends every row left. `places` maps each split to
    its counter; counter i corresponds to bit i // n_bytes of byte i % n_bytes.
    """

    def __init__(self, layout: Layout, codes: np.ndarray):
        self.widths = _splits_per_feature(layout)
        self.firsts = self.widths.cumsum() - self.widths
        self.cells = np.append(
            _concat_ranges(layout.feature_cells, self.widths), layout.n_cells - 1
        )
        inputs = layout.input_of[self.cells]
        thresholds = (self.cells - layout.starts[inputs]).astype(codes.dtype)[:, None]
        unordered = np.append(layout.unordered[self.cells[:-1]], False)

        def goes_left(splits: np.ndarray, bin_codes: np.ndarray) -> np.ndarray:
            values = bin_codes.take(inputs[splits], axis=0)
            is_categorical = unordered[splits]
            flags = values <= thresholds[splits]
            flags[is_categorical] = (
                values[is_categorical] == thresholds[splits[is_categorical]]
            )
            return flags

        def encode_sides(splits: np.ndarray, bin_codes: np.ndarray) -> np.ndarray:
            return goes_left(splits, bin_codes).view(np.uint8) ^ self.flipped[
                splits, None
            ].view(np.uint8)

        splits = np.arange(len(self.cells))
        split_by_digest = {}
        self.flipped = ~goes_left(splits, codes[:, :1]).all(axis=1)
        digests = (
            hashlib.blake2b(np.packbits(encode_sides(split, codes))).digest()
            for split in splits[:, None]
        )
        distinct, inverse = np.unique(
            list(map(split_by_digest.setdefault, digests, splits)), return_inverse=True
        )

        self.n_rows = codes.shape[1]
        self.n_bytes = -(-len(distinct) // BITS_USED) * WORD_DTYPE.itemsize
        usable = np.flatnonzero(
            np.arange(self.n_bytes) % WORD_DTYPE.itemsize * 8 + np.arange(8)[:, None]
            < BITS_USED
        )
        self.places, split_by_bit = usable[inverse], np.full((8, self.n_bytes), -1)
        split_by_bit.flat[usable[: len(distinct)]] = distinct
        self.sets = np.zeros((self.n_rows + 1, self.n_bytes), np.uint8)
        for start in range(0, self.n_rows, TRANSPOSE_CHUNK_ROWS):
            chunk = codes[:, start : start + TRANSPOSE_CHUNK_ROWS].copy()
            packed = np.zeros((self.n_bytes, chunk.shape[1]), np.uint8)
            for bit_splits in split_by_bit[::-1]:
                packed += packed
                packed += encode_sides(bit_splits, chunk)
            self.sets[start : start + chunk.shape[1]] = packed.T
        self.sets &= np.packbits(split_by_bit >= 0, axis=0, bitorder="little")

    @staticmethod
    def suit(layout: Layout, n_rows: int, max_features: int | None) -> bool:
        """Return whether bitmaps for `n_rows` rows fit in one task and save work at `max_features` per node."""
        n_splits = int(_splits_per_feature(layout).sum())
        return (
            n_rows * n_splits <= 8 * TASK_VALUES
            and n_splits <= MAX_SPLITS_PER_TRIED * (max_features or n_splits)
        )

    def descend(self, trees: Trees, nodes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the child node each row is routed to, or its current node if that is a leaf."""
        splits = self.cells.searchsorted(trees.cell)
        is_internal = trees.left != LEAF
        (bit, byte), flipped = (
            np.divmod(self.places[splits], self.n_bytes),
            self.flipped[splits],
        )
        children = np.where(
            is_internal,
            trees.left + np.array([~flipped, flipped]),
            np.arange(len(is_internal)),
        ).T.ravel()
        flags = self.sets.take(rows * self.n_bytes + byte.take(nodes))
        flags &= (1 << bit).astype(np.uint8).take(nodes)
        return children.take(2 * nodes + (flags > 0))

    def _added(self, rows: np.ndarray) -> np.ndarray:
        """Return per-bit counts for each column of `rows`, which must have 3, 6, ..., 15, 30, ... or 255 entries."""
        counters = self.sets.view(WORD_DTYPE).take(rows, axis=0)[None]
        for bits, mask, max_terms in COUNTER_WIDENING_STEPS:
            terms = counters.reshape(
                len(counters), min(max_terms, counters.shape[1]), -1
            )
            lower, upper = sums = np.empty((2, len(terms), terms.shape[2]), WORD_DTYPE)
            _sum_terms(terms, upper)
            terms &= mask
            _sum_terms(terms, lower)
            upper -= lower
            upper >>= bits
            counters = sums.reshape(2 * len(terms), -1, *counters.shape[2:])
        return (
            counters[:, 0]
            .swapaxes(0, 1)
            .copy()
            .view(np.uint8)
            .reshape(rows.shape[1], -1)
        )

    def counts(self, rows: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Count the rows with each bit set, as one (classes, counters) array per node in the smallest dtype that fits.

        `rows` must be sorted by node and class. `sizes`, shaped (nodes, classes), gives the row count of each group.
        """
        starts = sizes.cumsum() - sizes.ravel()
        remainders = sizes.ravel() % ROWS_PER_BYTE
        remainder_counts = np.zeros((sizes.size, 8 * self.n_bytes), np.uint8)
        batch_size = BYTES_PER_BATCH // self.n_bytes
        pending = np.argsort(-remainders)[: np.count_nonzero(remainders)]
        while len(pending):
            step = 15 if (max_remainder := int(remainders[pending[0]])) > 15 else 3
            offsets = np.arange(-(-max_remainder // step) * step)[:, None]
            batch = pending[: max(batch_size // (len(offsets) + 3), 1)]
            padded = np.where(
                offsets < remainders[batch],
                rows.take(starts[batch] + offsets, mode="clip"),
                self.n_rows,
            )
            remainder_counts[batch], pending = (
                self._added(padded),
                pending[len(batch) :],
            )

        counts = list(remainder_counts.reshape(*sizes.shape, -1))
        chunk_size = max(batch_size // ROWS_PER_BYTE, 1) * ROWS_PER_BYTE
        for group in np.flatnonzero(sizes >= ROWS_PER_BYTE).tolist():
            node, label = divmod(group, sizes.shape[1])
            counts[node] = counts[node].astype(
                np.min_scalar_type(sizes[node].max()), copy=False
            )
            uncounted_rows = rows[
                starts[group] + remainders[group] : starts[group] + sizes[node, label]
            ]
            total = counts[node][label]
            for start in range(0, len(uncounted_rows), chunk_size):
                for partial_counts in self._added(
                    uncounted_rows[start : start + chunk_size].reshape(
                        ROWS_PER_BYTE, -1
                    )
                ):
                    total += partial_counts
        return counts

    def best(
        self, counts: Sequence[np.ndarray], features: np.ndarray, min_leaf: int
    ) -> Splits:
        """Return each node's best split among its candidate `features`, choosing the first on ties.

        Exact gains are computed only for shortlisted splits.
        """
        widths = self.widths[features]
        starts = self.firsts[features]
        shortlists = []
        lengths = widths.sum(axis=1, keepdims=True)
        for start in range(
            0,
            len(counts),
            batch_size := max(SPLITS_PER_BATCH // int(lengths.max() + 1), 1),
        ):
            n_splits = lengths[batch := slice(start, start + batch_size)]
            # Pad each node's candidates with the sentinel split, which has zero gain and provides the node totals.
            candidates = np.full(
                (len(n_splits), n_splits.max() + 1), len(self.cells) - 1
            )
            candidates[np.arange(candidates.shape[1]) < n_splits] = _concat_ranges(
                starts[batch].ravel(), widths[batch].ravel()
            )
            counter_ids = self.places.take(candidates, mode="wrap")
            side_counts = np.array(
                [
                    node_counts.take(ids, axis=1, mode="wrap")
                    for node_counts, ids in zip(counts[batch], counter_ids)
                ]
            )
            shortlisted = _shortlist_splits(
                side_counts.astype(np.promote_types(side_counts.dtype, np.float32)),
                min_leaf,
            )
            node, index = np.divmod(np.flatnonzero(shortlisted), candidates.shape[1])
            shortlists.append(
                (
                    start + node,
                    candidates[node, index],
                    side_counts[node, :, index],
                    side_counts[:, :, -1].copy(),
                )
            )

        node, splits, side_counts, totals = map(np.concatenate, zip(*shortlists))
        side_counts, totals = (
            prepend_row_total(array.T.astype(float, order="C"))
            for array in (side_counts, totals)
        )
        parent_counts = totals.take(node, axis=1)
        nodes = np.arange(len(counts))
        left_counts = np.where(
            self.flipped[splits], parent_counts - side_counts, side_counts
        )
        split_gains = gains(left_counts, parent_counts, min_leaf)
        max_indices = np.flatnonzero(
            split_gains
            == np.maximum.reduceat(split_gains, node.searchsorted(nodes)).take(node)
        )
        best = max_indices[node[max_indices].searchsorted(nodes)]
        return Splits(
            split_gains[best], self.cells[splits[best]], left_counts[:, best], totals
        )
