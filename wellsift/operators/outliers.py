"""Outlier clipping. All rows are retained and nulls are preserved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wellsift.distributed.order_statistics import quantiles
from wellsift.functions.numbers import clip
from wellsift.functions.sql import (
    aggregate,
    melt,
    number,
    quote_identifier,
    with_columns,
)
from wellsift.operators.summary import summarise

# Approximate bounds have a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000


def iqr_bounds(
    q1: float | None, q3: float | None, multiplier: float = 1.5
) -> tuple[float | None, float | None]:
    """Return the bounds `multiplier` interquartile ranges below `q1` and above `q3`."""
    return (
        (None, None)
        if q1 is None
        else (q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1))
    )


@dataclass(frozen=True)
class OutlierBounds:
    """Lower and upper clipping bounds for each column. None means unbounded."""

    bounds: dict[str, tuple[float | None, float | None]]

    @classmethod
    def from_deviations(
        cls, df: DataFrame, columns: Sequence[str], n_std: float = 3.0
    ) -> OutlierBounds:
        """Fit bounds at `n_std` sample standard deviations from the mean."""
        bounds = dict.fromkeys(columns, (None, None))
        for name, s in summarise(df, columns).items():
            if s.n > 1:
                bounds[name] = (
                    s.mean - n_std * s.sample_deviation,
                    s.mean + n_std * s.sample_deviation,
                )
        return cls(bounds)

    @classmethod
    def from_quartiles(
        cls, df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
    ) -> OutlierBounds:
        """Fit bounds at `multiplier` interquartile ranges beyond the exact quartiles."""
        return cls(
            {
                name: iqr_bounds(*pair, multiplier)
                for name, pair in quantiles(df, columns, [0.25, 0.75]).items()
            }
        )

    @classmethod
    def from_quantiles(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        low: float = 0.01,
        high: float = 0.99,
    ) -> OutlierBounds:
        """Fit bounds at the exact `low` and `high` quantiles."""
        return cls(
            {
                name: tuple(pair)
                for name, pair in quantiles(df, columns, [low, high]).items()
            }
        )

    @classmethod
    def from_sketch(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        low: float = 0.01,
        high: float = 0.99,
    ) -> OutlierBounds:
        """Fit bounds at the approximate `low` and `high` quantiles in a single scan."""
        percentile_expr = f"approx_percentile(double(value), array({number(low)}, {number(high)}), {SKETCH_ACCURACY})"
        rows = aggregate(
            melt(df, columns), ["feature"], {"pair": percentile_expr}
        ).collect()
        return cls(
            dict.fromkeys(columns, (None, None))
            | {row.feature: tuple(row.pair) for row in rows if row.pair}
        )

    def upper_only(self) -> OutlierBounds:
        return OutlierBounds(
            {name: (None, upper) for name, (_, upper) in self.bounds.items()}
        )

    def lower_only(self) -> OutlierBounds:
        return OutlierBounds(
            {name: (lower, None) for name, (lower, _) in self.bounds.items()}
        )

    def expressions(self) -> dict[str, str]:
        return {
            name: clip(quote_identifier(name), *bounds)
            for name, bounds in self.bounds.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        return with_columns(df, self.expressions())

    def effect(self, df: DataFrame) -> DataFrame:
        """Report each column's bounds and the number of values that would be clipped at each bound."""
        report_exprs = {
            name: f"""struct(count({quote_identifier(name)}) AS n, {number(lower)} AS lower_limit, {number(upper)} AS upper_limit,
                             count_if({quote_identifier(name)} < {number(lower)}) AS n_raised,
                             count_if({quote_identifier(name)} > {number(upper)}) AS n_lowered)"""
            for name, (lower, upper) in self.bounds.items()
        }
        return melt(aggregate(df, [], report_exprs), list(report_exprs)).selectExpr(
            "feature", "value.*"
        )
