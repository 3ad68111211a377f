"""Naive Bayes classifiers on DataFrames. Vocabularies are stored as tables, so they can be arbitrarily large."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wellsift.distributed.lookups import ValueTable, lookup_column_name
from wellsift.functions.numbers import argmax
from wellsift.functions.sql import (
    aggregate_values,
    number,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.operators.association import class_counts
from wellsift.operators.impute import fill_with_means
from wellsift.operators.summary import MOMENTS, ColumnSummary, as_doubles
from wellsift.roles import ColumnRoles

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9

# Constant column aggregated alongside the features to get the class sizes in the same pass.
ALL_ROWS_KEY = "_every_row"


def _log_priors(class_sizes: Sequence[int]) -> list[float | None]:
    return [math.log(size / sum(class_sizes)) if size else None for size in class_sizes]


def _score_and_predict(
    df: DataFrame,
    keep: Sequence[str],
    intercepts: Sequence[float | None],
    terms: Sequence[list[str]],
) -> DataFrame:
    """Sum each class's intercept and terms into score_<c> and predict the argmax. Empty classes score null."""
    score_exprs = {
        f"score_{c}": " + ".join([number(intercept), *class_terms])
        for c, (intercept, class_terms) in enumerate(zip(intercepts, terms))
    }
    scored_df = select(df, keep, score_exprs)
    return select(
        scored_df,
        keep,
        {"predicted": argmax(list(score_exprs))} | {name: name for name in score_exprs},
    )


@dataclass(frozen=True)
class GaussianBayes:
    """Gaussian naive Bayes over numeric features. Nulls are mean-imputed and constant features are excluded."""

    summaries: dict[str, ColumnSummary]
    log_priors: tuple[float | None, ...]
    densities: tuple[dict[str, tuple[float, float]], ...]

    @classmethod
    def fit(cls, df: DataFrame, roles: ColumnRoles) -> GaussianBayes:
        """Compute per-class moments of the observed values in one pass, then add imputed values analytically."""
        columns = as_doubles(roles.numeric) | {ALL_ROWS_KEY: "1D"}
        class_summaries = defaultdict(lambda: [ColumnSummary()] * roles.n_classes)
        for row in aggregate_values(
            df, columns, [roles.label], MOMENTS, using=[roles.label]
        ).collect():
            class_summaries[row.feature][row[roles.label]] = ColumnSummary.from_row(row)
        class_sizes = [summary.n for summary in class_summaries[ALL_ROWS_KEY]]
        feature_summaries = {
            name: pooled
            for name in roles.numeric
            if (pooled := ColumnSummary.pooled(class_summaries[name])).varies
        }
        epsilon = VARIANCE_SMOOTHING * max(
            (s.variance * s.n / sum(class_sizes) for s in feature_summaries.values()),
            default=0,
        )

        def fit_gaussian(name: str, label: int) -> tuple[float, float]:
            mean = feature_summaries[name].mean
            observed = class_summaries[name][label]
            imputed_summary = ColumnSummary.pooled(
                [
                    observed,
                    ColumnSummary(
                        class_sizes[label] - observed.n, mean, mean, mean, 0.0
                    ),
                ]
            )
            return imputed_summary.mean, imputed_summary.variance + epsilon

        densities = tuple(
            {
                name: fit_gaussian(name, c)
                for name in feature_summaries
                if class_sizes[c]
            }
            for c in roles.classes
        )
        return cls(feature_summaries, tuple(_log_priors(class_sizes)), densities)

    def predict(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return the `keep` columns, the predicted class and the unnormalised log score of each class."""

        def log_density_sql(name: str, mean: float, variance: float) -> str:
            deviation = f"({quote_identifier(name)} - {number(mean)})"
            return f"({number(-math.log(2 * math.pi * variance) / 2)} - {deviation} * {deviation} / {number(2 * variance)})"

        terms = [
            [
                log_density_sql(name, *class_params[name])
                for name in sorted(class_params)
            ]
            for class_params in self.densities
        ]
        return _score_and_predict(
            fill_with_means(df, self.summaries), keep, self.log_priors, terms
        )


@dataclass(frozen=True)
class TokenBayes:
    """Naive Bayes over tokens, with Laplace (add-one) smoothing.

    A row has one token per categorical value and one per positive numeric feature. The score of a class is
    its intercept in `base` plus its weights in `tokens` for each of the row's in-vocabulary tokens.
    """

    roles: ColumnRoles
    tokens: ValueTable
    base: tuple[float | None, ...]

    @staticmethod
    def _tokens(df: DataFrame, roles: ColumnRoles) -> DataFrame:
        return with_columns(
            df,
            {
                name: f"if({quote_identifier(name)} > 0, 'above zero', NULL)"
                for name in roles.numeric
            },
        )

    @classmethod
    def _count(cls, df: DataFrame, roles: ColumnRoles) -> tuple[ValueTable, list[int]]:
        """Return the per-class token counts and the class sizes."""
        tokens_df = with_columns(cls._tokens(df, roles), {ALL_ROWS_KEY: "''"})
        counts_df = class_counts(
            tokens_df,
            replace(roles, numeric=(), categorical=(*roles.features, ALL_ROWS_KEY)),
        )
        counts = ValueTable.build(
            counts_df, {f"n_{c}": f"sum(n_{c})" for c in roles.classes}
        )
        return counts, [counts.total_of(ALL_ROWS_KEY, f"n_{c}") for c in roles.classes]

    @classmethod
    def bernoulli(cls, df: DataFrame, roles: ColumnRoles) -> TokenBayes:
        """Fit Bernoulli naive Bayes. Each intercept includes the log probability that all tokens are absent."""
        counts, class_sizes = cls._count(df, roles)
        log_absent_exprs = (
            f"coalesce(sum(log1p(-(n_{c} + 1) / {number(n + 2)})), 0)"
            for c, n in enumerate(class_sizes)
        )
        log_absent_probs = (
            counts.table.filter(f"feature <> '{ALL_ROWS_KEY}'")
            .selectExpr(*log_absent_exprs)
            .first()
        )
        intercepts = tuple(
            None if log_prior is None else log_prior + log_absent
            for log_prior, log_absent in zip(_log_priors(class_sizes), log_absent_probs)
        )
        weights = {
            f"weight_{c}": f"ln((n_{c} + 1) / ({number(n + 1)} - n_{c}))"
            for c, n in enumerate(class_sizes)
        }
        return cls(roles, counts.with_columns(weights), intercepts)

    @classmethod
    def multinomial(cls, df: DataFrame, roles: ColumnRoles) -> TokenBayes:
        """Fit multinomial naive Bayes, with one distribution over the full vocabulary per class."""
        (counts, class_sizes), weights = cls._count(df, roles), {}
        for c in roles.classes:
            smoothed_total = sum(
                counts.total_of(name, f"n_{c}") + counts.n_values(name)
                for name in roles.features
            )
            weights[f"weight_{c}"] = (
                f"ln(try_divide(n_{c} + 1, {number(smoothed_total)}))"
            )
        return cls(roles, counts.with_columns(weights), tuple(_log_priors(class_sizes)))

    def predict(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return the `keep` columns, the predicted class and the unnormalised log score of each class."""
        features = self.roles.features
        default_weights = {f"weight_{c}": 0.0 for c in self.roles.classes}
        terms = [
            [
                quote_identifier(lookup_column_name(name, weight_col))
                for name in features
            ]
            for weight_col in default_weights
        ]
        return _score_and_predict(
            self.tokens.attach(self._tokens(df, self.roles), features, default_weights),
            keep,
            self.base,
            terms,
        )
