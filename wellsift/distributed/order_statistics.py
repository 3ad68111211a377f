"""Exact order statistics and quantiles without sorting or shuffling the values.

Each pass builds a histogram with a bounded number of buckets, and the next pass refines only the buckets
that contain a requested rank. A million rows take two passes, and a trillion take four or five. Duplicate
values add no cost, because a bucket whose minimum equals its maximum is resolved immediately.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wellsift.functions.sql import aggregate, array, number, quote_identifier

CELLS_PER_PASS = 8192

# Log-scale buckets need no known value range: fewer than 364,000 of them cover all finite doubles.
INITIAL_BUCKET_EXPR = "floor(signum(value) * log1p(abs(value)) * 256)"


class _ValueRange(NamedTuple):
    """A range of `n` values from one series, with observed minimum `low` and maximum `high`."""

    series: int
    low: float
    high: float
    n: int


class _Histogram(NamedTuple):
    lows: np.ndarray
    highs: np.ndarray
    counts: np.ndarray

    def locate(self, series_index: int, rank: int) -> tuple[_ValueRange, int]:
        """Return the bucket that contains `rank` and the rank's offset within it."""
        cumulative_counts = np.cumsum(self.counts)
        index = np.searchsorted(cumulative_counts, rank, side="right")
        bucket = _ValueRange(
            series_index,
            float(self.lows[index]),
            float(self.highs[index]),
            int(self.counts[index]),
        )
        return bucket, rank - int(cumulative_counts[index]) + bucket.n


def _compute_histograms(
    df: DataFrame, series: Sequence[str], bucket_expr: str
) -> list[_Histogram]:
    values_df = df.selectExpr(f"posexplode({array(series)}) AS (place, value)").filter(
        "value IS NOT NULL"
    )
    agg_exprs = {"low": "min(value)", "high": "max(value)", "n": "count(*)"}
    buckets = (
        aggregate(
            values_df.selectExpr("*", f"{bucket_expr} AS cell"),
            ["place", "cell"],
            agg_exprs,
        )
        .toArrow()
        .sort_by("low")
    )
    series_indices, *columns = (
        buckets[name].to_numpy() for name in ("place", *agg_exprs)
    )
    return [
        _Histogram(*(column[series_indices == i] for column in columns))
        for i in range(len(series))
    ]


def _refine_ranges(
    df: DataFrame, series: Sequence[str], ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, _Histogram]:
    def per_range_expr(values: Iterable[float]) -> str:
        return f"{array(map(number, values))}[place]"

    filtered_series = [
        f"if({series[r.series]} BETWEEN {number(r.low)} AND {number(r.high)}, {series[r.series]}, NULL)"
        for r in ranges
    ]
    fraction = f"(value - {per_range_expr(r.low for r in ranges)}) / {per_range_expr(r.high - r.low for r in ranges)}"
    bucket_expr = f"if({per_range_expr(r.n for r in ranges)} <= {CELLS_PER_PASS}, value, floor({fraction} * {CELLS_PER_PASS}))"
    return dict(zip(ranges, _compute_histograms(df, filtered_series, bucket_expr)))


def order_statistics(
    df: DataFrame,
    series: Sequence[str],
    select_ranks: Callable[[list[int]], Sequence[Iterable[int]]],
) -> tuple[list[int], list[dict[int, float]]]:
    """Compute the values at selected zero-based ranks of each series.

    Each series is a SQL expression that yields finite doubles; nulls are ignored. `select_ranks` receives the
    non-null count of every series and returns the ranks to compute for each.
    Returns those counts and one rank-to-value mapping per series.
    """
    if not series:
        return [], []
    histograms = _compute_histograms(df, series, INITIAL_BUCKET_EXPR)
    counts = [int(histogram.counts.sum()) for histogram in histograms]
    results: list[dict[int, float]] = [{} for _ in series]
    pending = [
        (rank, *histograms[i].locate(i, rank))
        for i, ranks in enumerate(select_ranks(counts))
        for rank in ranks
    ]
    while True:
        for rank, bucket, offset in pending:
            if offset == 0 or bucket.low == bucket.high:
                results[bucket.series][rank] = bucket.low
            elif offset == bucket.n - 1:
                results[bucket.series][rank] = bucket.high
        pending = [
            (rank, bucket, offset)
            for rank, bucket, offset in pending
            if rank not in results[bucket.series]
        ]
        if not pending:
            return counts, results
        refined = _refine_ranges(
            df, series, sorted({bucket for _, bucket, _ in pending})
        )
        pending = [
            (rank, *refined[bucket].locate(bucket.series, offset))
            for rank, bucket, offset in pending
        ]


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return exact, linearly interpolated quantiles per column. They are None for a column with no non-null values."""

    def get_bounding_ranks(n: int) -> set[int]:
        return (
            {
                round_fn(p * (n - 1))
                for p in probabilities
                for round_fn in (math.floor, math.ceil)
            }
            if n
            else set()
        )

    def interpolate(values: dict[int, float], position: float) -> float:
        lower = values[math.floor(position)]
        upper = values[math.ceil(position)]
        return lower + (upper - lower) * (position - math.floor(position))

    series = [f"double({quote_identifier(name)})" for name in columns]
    counts, results = order_statistics(
        df, series, lambda counts: [get_bounding_ranks(n) for n in counts]
    )
    return {
        name: [interpolate(values, p * (n - 1)) if n else None for p in probabilities]
        for name, n, values in zip(columns, counts, results)
    }
