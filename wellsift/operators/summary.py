"""Single-pass summary statistics for numeric columns: count, range, mean and variance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from wellsift.functions.sql import aggregate_values, array, quote_identifier
from wellsift.roles import ColumnRoles

MOMENTS = {
    "n": "count(value)",
    "low": "min(value)",
    "high": "max(value)",
    "mean": "avg(value)",
    "variance": "var_pop(value)",
}


@dataclass(frozen=True)
class ColumnSummary:
    """Statistics of a column's non-null values. If there are none, every field except `n` is None."""

    n: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None

    @classmethod
    def from_row(cls, row: Row) -> ColumnSummary:
        """Build a summary from the `MOMENTS` aggregates. Constant columns get zero variance despite rounding error."""
        if row.n and row.low == row.high:
            return cls(row.n, row.low, row.high, row.low, 0.0)
        return cls(row.n, row.low, row.high, row.mean, row.variance)

    @classmethod
    def pooled(cls, summaries: Iterable[ColumnSummary]) -> ColumnSummary:
        """Merge several summaries into one summary of their combined values."""
        if not (non_empty := [s for s in summaries if s.n]):
            return cls()
        n = sum(s.n for s in non_empty)
        mean = sum(s.n * s.mean for s in non_empty) / n
        variance = sum(s.n * (s.variance + (s.mean - mean) ** 2) for s in non_empty) / n
        return cls(
            n,
            min(s.low for s in non_empty),
            max(s.high for s in non_empty),
            mean,
            variance,
        )

    @property
    def varies(self) -> bool:
        return self.low != self.high

    @property
    def scale(self) -> float:
        """The population standard deviation, or 1 if it is zero or undefined, so it is safe to divide by."""
        return math.sqrt(self.variance) if self.variance else 1.0

    @property
    def sample_deviation(self) -> float | None:
        return math.sqrt(self.variance * self.n / (self.n - 1)) if self.n > 1 else None


def as_doubles(columns: Sequence[str]) -> dict[str, str]:
    """Map each column name to an expression that casts the column to double."""
    return {name: f"double({quote_identifier(name)})" for name in columns}


def summarise(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute summary statistics for each column, preserving the order of `columns`."""
    rows = aggregate_values(df, as_doubles(columns), [], MOMENTS).collect()
    return dict.fromkeys(columns, ColumnSummary()) | {
        row.feature: ColumnSummary.from_row(row) for row in rows
    }


def column_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute only the count, minimum and maximum of each column, which costs little more than a scan."""
    range_exprs = (
        f"struct(count({expr}) AS n, min({expr}) AS low, max({expr}) AS high)"
        for expr in as_doubles(columns).values()
    )
    ranges = df.selectExpr(array(range_exprs)).first()[0] if columns else ()
    return {name: ColumnSummary(*row) for name, row in zip(columns, ranges)}


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`."""
    return df.filter(
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
    )


def class_sizes(df: DataFrame, roles: ColumnRoles) -> list[int]:
    """Return the row count of each class."""
    return list(
        df.selectExpr(
            *(f"count_if({quote_identifier(roles.label)} = {c})" for c in roles.classes)
        ).first()
    )
