"""Feature scaling, equal-width binning and interaction terms. Other columns pass through unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from wellsift.functions.numbers import bin_index, inner_edges
from wellsift.functions.sql import number, quote_identifier, with_columns
from wellsift.operators.summary import ColumnSummary, column_ranges


@dataclass(frozen=True)
class Scaler:
    """Maps each column x to (x - offset) / divisor. A column without training values becomes null."""

    offsets: dict[str, float | None]
    divisors: dict[str, float]

    @classmethod
    def standard(cls, summaries: Mapping[str, ColumnSummary]) -> Scaler:
        """Create a scaler that standardises to mean 0 and population standard deviation 1."""
        return cls(
            {name: s.mean for name, s in summaries.items()},
            {name: s.scale for name, s in summaries.items()},
        )

    @classmethod
    def min_max(cls, summaries: Mapping[str, ColumnSummary]) -> Scaler:
        """Create a scaler that maps the training range to [0, 1]. Out-of-range values are not clipped."""
        ranges = {
            name: s.high - s.low if s.varies else 1.0 for name, s in summaries.items()
        }
        return cls({name: s.low for name, s in summaries.items()}, ranges)

    def _terms(self) -> list[tuple[str, str, str]]:
        return [
            (name, number(offset), number(self.divisors[name]))
            for name, offset in self.offsets.items()
        ]

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale in place, or into new columns if a suffix is given."""
        return with_columns(
            df,
            {
                name + suffix: f"({quote_identifier(name)} - {offset}) / {divisor}"
                for name, offset, divisor in self._terms()
            },
        )

    def undo(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Restore the original columns from the output of `apply` called with the same suffix."""
        return with_columns(
            df,
            {
                name: f"{quote_identifier(name + suffix)} * {divisor} + {offset}"
                for name, offset, divisor in self._terms()
            },
        )


def add_equal_width_bins(
    df: DataFrame, columns: Sequence[str], n_bins: int = 5
) -> DataFrame:
    """Add a `<column>_bin` index for each column, using equal-width, right-closed bins."""
    edges_by_column = {
        name: map(number, inner_edges(s.low, s.high, n_bins))
        for name, s in column_ranges(df, columns).items()
    }
    return with_columns(
        df,
        {
            f"{name}_bin": bin_index(quote_identifier(name), edges)
            for name, edges in edges_by_column.items()
        },
    )


def add_interactions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the product `<a>_x_<b>` for each pair of distinct columns."""
    return with_columns(
        df,
        {
            f"{a}_x_{b}": f"double({quote_identifier(a)}) * {quote_identifier(b)}"
            for a, b in combinations(columns, 2)
        },
    )
