"""Transform features into model inputs: column selection, imputation, pairwise interactions and scaling.

Matrices have shape (features, rows) throughout this package, so NumPy operates on long contiguous arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wellsift.distributed.arrays import with_numpy_column

PREPROCESSING = ("none", "norm", "std", "poly")

# Approximate number of values per batch when computing moments, chosen to fit in the CPU cache.
VALUES_PER_BATCH = 1 << 15


class Moments(NamedTuple):
    """Per-feature count, mean, sum of squared deviations, minimum and maximum, ignoring NaNs."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> Moments:
        batch_size = max(VALUES_PER_BATCH // max(x.shape[1], 1), 1)
        batch_moments = (
            cls._of_few(x[start : start + batch_size])
            for start in range(0, max(len(x), 1), batch_size)
        )
        return cls(*map(np.concatenate, zip(*batch_moments)))

    @classmethod
    def _of_few(cls, x: np.ndarray) -> Moments:
        not_nan = ~np.isnan(x)
        n = not_nan.sum(axis=1)
        centred = np.where(not_nan, x, 0)
        mean = centred.sum(axis=1) / np.maximum(n, 1)
        np.subtract(centred, mean[:, None], out=centred, where=not_nan)
        low = np.fmin.reduce(x, axis=1, initial=np.inf)
        high = np.fmax.reduce(x, axis=1, initial=-np.inf)
        return cls(n, mean, np.vecdot(centred, centred), low, high)

    def merged(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of rows."""
        other_weight = other.n / np.maximum(self.n + other.n, 1)
        delta = other.mean - self.mean
        sum_squares = (
            self.squares + other.squares + delta * delta * self.n * other_weight
        )
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(
            self.n + other.n, self.mean + delta * other_weight, sum_squares, low, high
        )


def _add_pairwise_products(x: np.ndarray) -> np.ndarray:
    expanded = np.empty((len(x) * (len(x) + 1) // 2, x.shape[1]))
    start = len(x)
    expanded[:start] = x
    for i in range(len(x)):
        remaining = x[i + 1 :]
        np.multiply(x[i], remaining, out=expanded[start : start + len(remaining)])
        start += len(remaining)
    return expanded


@dataclass(frozen=True, eq=False)
class DesignTransform:
    """Select `columns` from the `source` array, impute NaNs, optionally add pairwise products, then shift and scale.

    `centre` and `spread` are the mean and standard deviation of the resulting inputs.
    """

    source: str
    columns: np.ndarray
    fills: np.ndarray
    products: bool = False
    offset: np.ndarray | float = 0.0
    divisor: np.ndarray | float = 1.0
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    @property
    def width(self) -> int:
        n_selected = len(self.columns)
        return n_selected * (n_selected + 1) // 2 if self.products else n_selected

    def scaled(
        self, preprocess: str, moments: Moments, n_rows: int, scale_mask: Sequence[bool]
    ) -> DesignTransform:
        """Return a copy that applies `preprocess` scaling to the columns in `scale_mask`, given its input moments."""
        _, mean, sum_squares, low, high = (stat[:, None] for stat in moments)
        std = np.where(low < high, np.sqrt(sum_squares / max(n_rows, 1)), 1.0)
        offset, divisor = {
            "std": (mean, std),
            "norm": (np.minimum(low, mean), np.where(low < high, high - low, 1.0)),
        }.get(preprocess, (0.0, 1.0))
        if not all(scale_mask) and not self.products:
            offset = np.where(np.c_[scale_mask], offset, 0.0)
            divisor = np.where(np.c_[scale_mask], divisor, 1.0)
        scaled_mean = (mean - offset) / divisor
        scaled_std = std / divisor
        return replace(
            self, offset=offset, divisor=divisor, centre=scaled_mean, spread=scaled_std
        )

    def inputs(
        self, features: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the model inputs for all rows, or only for the indices in `rows`."""
        if (
            rows is not None
            and len(rows) * len(features) < len(self.columns) * features.shape[1]
        ):
            # Select rows before columns when that gives a smaller intermediate array.
            features, rows = features.take(rows, axis=1), None
        x = np.ascontiguousarray(features[self.columns])
        x = x if rows is None else x.take(rows, axis=1)
        np.copyto(x, self.fills[:, None], where=np.isnan(x))
        if self.products:
            x = _add_pairwise_products(x)
        if np.any(self.offset):
            x -= self.offset
        if np.any(self.divisor != 1):
            x /= self.divisor
        return x

    def with_points(self, df: DataFrame) -> DataFrame:
        """Add the model inputs as the array column `point`."""
        return with_numpy_column(df, "point", "array<double>", self.inputs, self.source)
