"""NumPy helpers for flat arrays that are divided into consecutive runs, such as the words of several texts."""

from __future__ import annotations

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_runs(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run to one value, or one row of values, with `ufunc`. Empty runs yield zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    result = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, bounds[non_empty])
    return result


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each element that differs from its predecessor in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting is several times faster than hash-based `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the SplitMix64 constants."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(
    values: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each sliding window of `size` values within a run, and the window count per run.

    The values must already be 64-bit hashes.
    """
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    n_windows = max(len(values) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes += values[offset : offset + n_windows]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
    return hashes[concat_ranges(bounds[:-1], counts)], counts
