"""Row bitmaps for evaluating small trees on a block, 64 rows at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from wellsift.learning.bins import Layout
from wellsift.learning.trees import LEAF, Trees

# Approximate batch size (rows times trees), chosen so that a batch's bitmaps fit in the CPU cache.
GROUP_SIZE = 32_768


def packed(flags: np.ndarray) -> np.ndarray:
    """Pack each row of a Boolean matrix into a bitmap of 64-bit words."""
    bitmaps = np.zeros((len(flags), -(-flags.shape[1] // 64)), np.uint64)
    bitmaps.view(np.uint8)[:, : -(-flags.shape[1] // 8)] = np.packbits(flags, axis=1)
    return bitmaps


def bitmap_cardinalities(bitmaps: np.ndarray) -> np.ndarray:
    """Return the number of rows (set bits) in each bitmap."""
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.uint32)


class RowBitmaps:
    """Bitmaps of the rows that go left at each split in a layout of ordered inputs, or only at the given `splits`."""

    def __init__(
        self, layout: Layout, codes: np.ndarray, splits: np.ndarray | None = None
    ):
        self.n_rows = codes.shape[1]
        self.trees_at_once = 1 + GROUP_SIZE // max(codes.shape[1], 256)
        thresholds = np.arange(layout.sizes.max(), dtype=codes.dtype)[:, None]
        if splits is None:
            masks = (
                values <= thresholds[:size] for values, size in zip(codes, layout.sizes)
            )
        else:
            inputs = layout.input_of[splits]
            batches = np.array_split(
                np.arange(len(splits)), -(-len(splits) // (8 * self.trees_at_once))
            )
            masks = (
                codes[inputs[batch]]
                <= thresholds[splits[batch] - layout.starts[inputs[batch]]]
                for batch in batches
            )
        self.going_left = np.vstack(list(map(packed, masks)))

    def members(self, trees: Trees) -> np.ndarray:
        """Return the row bitmap of each node, followed by an empty sentinel bitmap."""
        bitmaps = np.empty((len(trees.left) + 1, self.going_left.shape[1]), np.uint64)
        bitmaps[trees.roots], bitmaps[-1] = self.going_left[-1], 0
        for level, left in trees.levels():
            remaining_rows = bitmaps.take(level, axis=0)
            left_rows = self.going_left.take(trees.cell[level], axis=0)
            left_rows &= remaining_rows
            remaining_rows ^= left_rows
            bitmaps[left], bitmaps[left + 1] = left_rows, remaining_rows
        return bitmaps

    def leaf_numbers(self, trees: Trees) -> Iterator[np.ndarray]:
        """For each tree, yield every row's leaf index within that tree."""
        for batch in trees.in_parts(self.trees_at_once):
            n_leaves = np.diff(batch.leaf_starts)
            leaves = np.full((len(n_leaves), n_leaves.max()), -1)
            leaves[np.arange(leaves.shape[1]) < n_leaves[:, None]] = np.flatnonzero(
                batch.left == LEAF
            )
            bitmaps = self.members(batch)[leaves.T]
            leaf_indices = np.zeros(
                (len(leaves), self.n_rows), np.min_scalar_type(len(bitmaps) - 1)
            )
            # Set the top index bit for rows in the upper leaves, then OR those into the lower leaves and repeat.
            for bit in reversed(range((len(bitmaps) - 1).bit_length())):
                bitmaps, upper = bitmaps[: 1 << bit], bitmaps[1 << bit :]
                bitmaps[: len(upper)] |= upper
                leaf_indices += leaf_indices
                leaf_indices += np.unpackbits(
                    np.bitwise_or.reduce(upper).view(np.uint8),
                    axis=1,
                    count=self.n_rows,
                )
            yield from leaf_indices.astype(np.intp)


def assign_leaves(tree: Trees, layout: Layout, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in one tree, building bitmaps only for its splits and the full row set."""
    splits, inverse = np.unique(tree.cell, return_inverse=True)
    (leaves,) = RowBitmaps(
        layout, codes, np.append(splits, layout.n_cells - 1)
    ).leaf_numbers(replace(tree, cell=inverse))
    return leaves
