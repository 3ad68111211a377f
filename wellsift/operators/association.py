"""Association measures between features and the label, and feature selection based on them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.defaults import limit_codegen_method_size
from wellsift.distributed.lookups import ValueTable
from wellsift.functions.numbers import inner_edges, map_intervals
from wellsift.functions.sql import (
    aggregate_by_feature,
    aggregate_values,
    array,
    quote_identifier,
    select,
    create_local_df,
    with_columns,
)
from wellsift.operators.summary import MOMENTS, ColumnSummary, as_doubles, column_ranges
from wellsift.roles import ColumnRoles

# Cramer's V needs categories, so numeric features are first discretised into this many equal-width bins.
ASSOCIATION_BINS = 5

MIN_SIGNIFICANCE = 0.1

ROW_COUNT_EXPR = "coalesce(sum(n), 0)"


def class_count_aggregates(roles: ColumnRoles) -> dict[str, str]:
    """Build aggregate expressions for a group's total row count (n) and per-class counts (n_0, n_1, ...)."""
    return {"n": "count(*)"} | {
        f"n_{c}": f"count_if({quote_identifier(roles.label)} = {c})"
        for c in roles.classes
    }


def class_counts(
    df: DataFrame, roles: ColumnRoles, ranges: Mapping[str, ColumnSummary] | None = None
) -> DataFrame:
    """Return (feature, value, n, n_0, n_1, ...) for every category value and every bin of a numeric feature.

    Passing precomputed `ranges` for the numeric features avoids an extra scan.
    """
    ranges = ranges or (column_ranges(df, roles.numeric) if roles.numeric else {})
    value_exprs = {}
    for name, expr in as_doubles(roles.numeric).items():
        edges = inner_edges(ranges[name].low, ranges[name].high, ASSOCIATION_BINS)
        value_exprs[name] = map_intervals(
            expr, edges, [str(bin_index) for bin_index in range(ASSOCIATION_BINS)]
        )
    value_exprs |= {
        name: f"string({quote_identifier(name)})" for name in roles.categorical
    }
    counts_df = aggregate_values(
        df,
        value_exprs,
        {"_key": "string(value)"},
        class_count_aggregates(roles),
        [roles.label],
    )
    return counts_df.withColumnRenamed("_key", "value")


def contingency_table(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return (feature, value, class, n) for each observed combination."""
    counts_expr = array(f"n_{c}" for c in roles.classes)
    cells_df = class_counts(df, roles).selectExpr(
        "feature", "value", f"posexplode({counts_expr}) AS (class, n)"
    )
    return cells_df.filter("n > 0")


def rank_features(stats_df: DataFrame, statistic: str) -> DataFrame:
    """Add a 1-based `rank` by descending statistic to a DataFrame with one row per feature.

    The statistic is compared at nine decimal places, and ties are broken by feature name.
    """
    order_by = f"round({quote_identifier(statistic)}, 9) DESC NULLS LAST, feature"
    return stats_df.selectExpr("*", f"row_number() OVER (ORDER BY {order_by}) AS rank")


def cramers_v_from_counts(counts_df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute (feature, n, n_values, cramers_v) from `class_counts`; V is null with fewer than two values or classes."""
    agg_exprs = {"n": ROW_COUNT_EXPR, "n_values": "count(n)"}
    for c in roles.classes:
        agg_exprs[f"n_{c}"] = f"sum(n_{c})"
        agg_exprs[f"fit_{c}"] = f"sum(double(n_{c}) * n_{c} / n)"
    phi_square = (
        " + ".join(f"coalesce(try_divide(fit_{c}, n_{c}), 0)" for c in roles.classes)
        + " - 1"
    )
    n_classes = " + ".join(f"int(n_{c} > 0)" for c in roles.classes)
    dof = f"least(n_values, {n_classes}) - 1"
    # The last digits depend on summation order; round them off so that identical tables tie exactly.
    rounded_v = f"round(sqrt(least(try_divide({phi_square}, {dof}), 1)), 12)"
    v = f"CASE WHEN {dof} < 1 THEN NULL WHEN {phi_square} < 1e-15 THEN 0 ELSE {rounded_v} END"
    return select(
        aggregate_by_feature(counts_df, roles.features, agg_exprs),
        ["feature", "n", "n_values"],
        {"cramers_v": v},
    )


def cramers_v(
    df: DataFrame, roles: ColumnRoles, ranges: Mapping[str, ColumnSummary] | None = None
) -> DataFrame:
    """Compute uncorrected Cramer's V between each feature and the label, over that feature's non-null rows."""
    return cramers_v_from_counts(class_counts(df, roles, ranges), roles)


def _clamp_correlation(expr: str) -> str:
    return f"if(abs({expr}) > 1, signum({expr}), {expr})"


def _pearson_with_moments(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute the Pearson correlation and `MOMENTS` in one pass, for each feature that has non-null values."""
    y = quote_identifier(roles.label)
    both_vary = f"min(value) < max(value) AND min({y}) < max({y})"
    r = f"try_divide(covar_pop(value, {y}), sqrt(var_pop(value)) * stddev_pop({y}))"
    agg_exprs = {
        **MOMENTS,
        "correlation": f"if({both_vary}, {_clamp_correlation(r)}, NULL)",
    }
    return aggregate_values(
        df, as_doubles(roles.numeric), [], agg_exprs, using=[roles.label]
    )


def _pearson(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    agg_exprs = {"n": ROW_COUNT_EXPR, "correlation": "max(correlation)"}
    return aggregate_by_feature(
        _pearson_with_moments(df, roles), roles.numeric, agg_exprs
    )


def _cumulative_class_counts(
    df: DataFrame, roles: ColumnRoles, running_totals: Mapping[str, str]
) -> DataFrame:
    """Return class counts per distinct value of each feature, with `running_totals` over all lower values."""
    counts_df = aggregate_values(
        df,
        as_doubles(roles.numeric),
        ["value"],
        class_count_aggregates(roles),
        using=[roles.label],
    )
    return (
        ValueTable.build(counts_df).with_totals_before(["value"], running_totals).table
    )


def _spearman(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute Spearman's rho by ranking distinct values rather than rows. Class ranks are derived from class sizes."""
    cumulative_df = _cumulative_class_counts(df, roles, {"below": "n"})
    agg_exprs = {
        "n": ROW_COUNT_EXPR,
        "x_squares": "sum(double(n) * below * (below + n)) / 4",
    }
    for c in roles.classes:
        agg_exprs |= {
            f"n_{c}": f"sum(n_{c})",
            f"ranks_{c}": f"sum(n_{c} * (below + n / 2))",
        }
    centred_ranks = {
        c: "(" + "".join(f"n_{lower} + " for lower in range(c)) + f"n_{c} / 2 - n / 2)"
        for c in roles.classes
    }
    cross_products = " + ".join(
        f"{centred_ranks[c]} * (ranks_{c} - n_{c} * (n / 2))" for c in roles.classes
    )
    y_squares = " + ".join(
        f"n_{c} * {centred_ranks[c]} * {centred_ranks[c]}" for c in roles.classes
    )
    rho = f"try_divide({cross_products}, sqrt(x_squares * ({y_squares})))"
    return with_columns(
        aggregate_by_feature(cumulative_df, roles.numeric, agg_exprs),
        {"correlation": _clamp_correlation(rho)},
    )


def _kendall(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute Kendall's tau-b from the cumulative class counts of lower values, without materialising row pairs."""
    running_totals = {f"below_{c}": f"n_{c}" for c in roles.classes}
    cumulative_df = _cumulative_class_counts(df, roles, running_totals)
    pairs = list(combinations(roles.classes, 2))
    net_concordant = " + ".join(
        f"double(n_{high}) * below_{low} - double(n_{low}) * below_{high}"
        for low, high in pairs
    )
    agg_exprs = {
        "n": ROW_COUNT_EXPR,
        "balance": f"sum({net_concordant})",
        "untied": f"sum(double(n) * ({' + '.join(running_totals)}))",
    }
    agg_exprs |= {f"n_{c}": f"sum(n_{c})" for c in roles.classes}
    cross_class_pairs = " + ".join(f"double(n_{low}) * n_{high}" for low, high in pairs)
    tau = f"try_divide(balance, sqrt(untied * ({cross_class_pairs})))"
    return with_columns(
        aggregate_by_feature(cumulative_df, roles.numeric, agg_exprs),
        {"correlation": _clamp_correlation(tau)},
    )


CORRELATIONS = {"pearson": _pearson, "spearman": _spearman, "kendall": _kendall}


def validate_correlation_method(method: str) -> None:
    if method not in CORRELATIONS:
        raise ValueError(
            f"unknown correlation {method!r}; choose from {', '.join(CORRELATIONS)}"
        )


def correlation(
    df: DataFrame, roles: ColumnRoles, method: str = "pearson"
) -> DataFrame:
    """Correlate each numeric feature with the label, returning (feature, n, <method>); null if either is constant."""
    validate_correlation_method(method)
    return select(
        CORRELATIONS[method](df, roles), ["feature", "n"], {method: "correlation"}
    )


def correlation_from_counts(
    counts: np.ndarray, values: np.ndarray, method: str
) -> float:
    """Compute the correlation from a small contingency table of classes by ascending values. Neither may be constant."""
    marginals = (counts.sum(axis=1), counts.sum(axis=0))
    if method == "kendall":
        class_signs, value_signs = (
            np.sign(np.subtract.outer(*[np.arange(size)] * 2)) for size in counts.shape
        )
        untied_pairs = [
            marginal.sum() ** 2 - np.square(marginal).sum() for marginal in marginals
        ]
        return float(
            np.vdot(counts, class_signs @ counts @ value_signs.T)
            / np.sqrt(np.prod(untied_pairs))
        )
    scores = (
        [marginal.cumsum() - marginal / 2 for marginal in marginals]
        if method == "spearman"
        else (range(len(counts)), values)
    )
    covariance = np.cov(
        np.reshape(np.meshgrid(*scores, indexing="ij"), (2, -1)),
        aweights=counts.ravel(),
        ddof=0,
    )
    return float(covariance[0, 1] / np.sqrt(covariance.diagonal().prod()))


@dataclass(frozen=True)
class FeatureSignificance:
    """A feature's association with the label (None where undefined) and whether the feature was selected."""

    cramers_v: float | None
    correlation: float | None
    keep: bool


@dataclass(frozen=True)
class FeatureSelector:
    """Drops features whose Cramer's V or absolute correlation is below a threshold, ignoring undefined statistics."""

    features: dict[str, FeatureSignificance]
    method: str

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        threshold: float = MIN_SIGNIFICANCE,
        method: str = "pearson",
        by_cramers_v: bool = True,
        by_correlation: bool = True,
    ) -> FeatureSelector:
        """Score and select features. `method` is the correlation type: 'pearson', 'spearman' or 'kendall'."""
        with limit_codegen_method_size(df.sparkSession):
            pearson_rows = _pearson_with_moments(df, roles).collect()
            ranges = dict.fromkeys(roles.numeric, ColumnSummary()) | {
                row.feature: ColumnSummary.from_row(row) for row in pearson_rows
            }
            v_by_feature = {
                row.feature: row.cramers_v
                for row in cramers_v(df, roles, ranges).collect()
            }
        if method == "pearson":
            correlations = {row.feature: row.correlation for row in pearson_rows}
        else:
            correlations = {
                row.feature: row[method]
                for row in correlation(df, roles, method).collect()
            }

        def evaluate_feature(v: float | None, r: float | None) -> FeatureSignificance:
            scores = [
                value
                for value, enabled in ((v, by_cramers_v), (r, by_correlation))
                if enabled and value is not None
            ]
            return FeatureSignificance(
                v, r, all(abs(value) >= threshold for value in scores)
            )

        return cls(
            {
                name: evaluate_feature(v_by_feature[name], correlations.get(name))
                for name in roles.features
            },
            method,
        )

    @property
    def kept(self) -> tuple[str, ...]:
        return tuple(
            name for name, significance in self.features.items() if significance.keep
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.drop(
            *(
                name
                for name, significance in self.features.items()
                if not significance.keep
            )
        )

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, *astuple(significance))
            for name, significance in self.features.items()
        ]
        return create_local_df(
            spark,
            rows,
            f"feature string, cramers_v double, {self.method} double, keep boolean",
        )
