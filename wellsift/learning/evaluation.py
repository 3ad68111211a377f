"""Confusion matrices, classification metrics and feature importance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import aggregate, create_local_df
from wellsift.roles import ColumnRoles

TOP_FEATURES = 100


def accuracy(confusion: np.ndarray) -> float:
    """Return the fraction of correct predictions, or 0 if there are no rows."""
    return float(confusion.trace() / max(confusion.sum(), 1))


def _macro_average(numerators: np.ndarray, denominators: np.ndarray) -> float:
    return float(
        (numerators / np.maximum(denominators, 1)).sum()
        / max(np.count_nonzero(denominators), 1)
    )


def balanced_accuracy(confusion: np.ndarray) -> float:
    """Return the mean recall over the classes present in the labels."""
    return _macro_average(confusion.diagonal(), confusion.sum(axis=1))


def f1_macro(confusion: np.ndarray) -> float:
    """Return the mean F1 score over the classes present in the labels or predictions."""
    return _macro_average(
        2 * confusion.diagonal(), confusion.sum(axis=0) + confusion.sum(axis=1)
    )


METRICS = {
    "accuracy": accuracy,
    "balanced_accuracy": balanced_accuracy,
    "f1_macro": f1_macro,
}


def metric(name: str) -> Callable[[np.ndarray], float]:
    """Look up a metric by name, raising ValueError if it is unknown."""
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    return METRICS[name]


def confusion_matrix(predictions: DataFrame, roles: ColumnRoles) -> np.ndarray:
    """Count predictions by actual class (rows) and `predicted` class (columns)."""
    confusion = np.zeros((roles.n_classes, roles.n_classes), dtype=np.int64)
    for actual, predicted, n in aggregate(
        predictions, [roles.label, "predicted"], {"n": "count(*)"}
    ).collect():
        confusion[actual, predicted] = n
    return confusion


def confusion_table(
    spark: SparkSession, matrices: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return one row per cell of each named confusion matrix, with the actual class total and the matrix's accuracy."""
    rows = [
        (
            scope,
            actual,
            predicted,
            n,
            confusion[actual].sum(),
            accuracy(confusion) if confusion.any() else None,
        )
        for scope, confusion in matrices.items()
        for (actual, predicted), n in np.ndenumerate(confusion)
    ]
    schema = "scope string, actual int, predicted int, n bigint, n_actual bigint, accuracy double"
    return create_local_df(spark, rows, schema)


def importance_table(
    spark: SparkSession,
    feature_names: Sequence[str],
    importances: np.ndarray | None,
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Return the `top_n` features by normalised importance, or an empty table if the model has no importances."""
    normalised = [] if importances is None else importances / (importances.sum() or 1)
    ranked = sorted(
        zip(feature_names, normalised), key=lambda entry: (-entry[1], entry[0])
    )[:top_n]
    rows = [
        (rank, name, importance)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_local_df(spark, rows, "rank int, feature string, importance double")
