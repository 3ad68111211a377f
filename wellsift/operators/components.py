"""Principal component analysis (PCA) of standardised columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import (
    number,
    quote_identifier,
    select,
    create_local_df,
    with_columns,
)
from wellsift.operators.scaling import Scaler
from wellsift.operators.summary import drop_incomplete_rows, column_ranges, summarise

# An explained variance ratio below this threshold is treated as rounding error.
NEGLIGIBLE_VARIANCE = 1e-14


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    `loadings` has one unit-length row per component, in descending order of variance. Each row's sign is chosen so
    that its largest-magnitude loading is positive.
    """

    columns: tuple[str, ...]
    scaler: Scaler
    loadings: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> PrincipalComponents:
        """Compute the covariance matrix in two passes over the complete rows, then eigendecompose it."""
        complete_df = drop_incomplete_rows(df, columns)
        scaler = Scaler.standard(summarise(complete_df, columns))
        lower_triangle = np.tril_indices(len(columns))
        covariance_exprs = (
            f"coalesce(avg({quote_identifier(columns[i])} * {quote_identifier(columns[j])}), 0)"
            for i, j in zip(*lower_triangle)
        )
        covariance = np.zeros((len(columns), len(columns)))
        covariance[lower_triangle] = (
            scaler.apply(complete_df).selectExpr(*covariance_exprs).first()
        )

        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        variances = eigenvalues[::-1]
        loadings = eigenvectors.T[::-1]
        signs = np.sign(
            np.take_along_axis(
                loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
            )
        )
        variances = np.where(
            variances > NEGLIGIBLE_VARIANCE * variances.sum(), variances, 0.0
        )
        return cls(tuple(columns), scaler, loadings * signs + 0.0, variances)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each loading with its component's explained variance ratio; empty if all columns are constant."""
        variance_ratios = (
            self.variances / self.variances.sum()
            if self.variances.any()
            else np.empty(0)
        )
        rows = [
            (i + 1, name, loading, ratio, min(variance_ratios[: i + 1].sum(), 1.0))
            for i, ratio in enumerate(variance_ratios)
            for name, loading in zip(self.columns, self.loadings[i])
        ]
        schema = "component int, feature string, loading double, variance_ratio double, cumulative_ratio double"
        return create_local_df(spark, rows, schema)

    def apply(self, df: DataFrame, n_components: int = 2) -> DataFrame:
        """Drop incomplete rows and add the component scores as pc1, pc2, ..."""
        standardised_cols = [
            quote_identifier(f"{name}_standardised") for name in self.columns
        ]
        components = (self.loadings * (self.variances > 0)[:, None])[:n_components]
        score_exprs = {
            f"pc{i + 1}": " + ".join(
                f"{number(weight)} * {x}"
                for weight, x in zip(component, standardised_cols)
            )
            for i, component in enumerate(components)
        }
        return select(
            self.scaler.apply(drop_incomplete_rows(df, self.columns), "_standardised"),
            df.columns,
            score_exprs,
        )

    def biplot(self, df: DataFrame) -> DataFrame:
        """Add pc1 and pc2, plus range-scaled copies so that scores and loadings can be plotted on the same axes."""
        scores_df = self.apply(df)
        spans = {
            name: s.high - s.low if s.varies else None
            for name, s in column_ranges(scores_df, ["pc1", "pc2"]).items()
        }
        return with_columns(
            scores_df,
            {
                f"{name}_scaled": f"{name} / {number(span)}"
                for name, span in spans.items()
            },
        )
