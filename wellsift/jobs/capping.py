"""Jobs that cap outliers in the training measurements to limit their influence on a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import array, literal, struct
from wellsift.operators.outliers import OutlierBounds
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.waterpoints import MEASUREMENTS


def cap_outliers_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each measurement at three sample standard deviations from its mean."""
    measurements_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    return OutlierBounds.from_deviations(measurements_df, MEASUREMENTS).apply(
        measurements_df
    )


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each measurement to [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR], using exact quartiles."""
    measurements_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    return OutlierBounds.from_quartiles(measurements_df, MEASUREMENTS).apply(
        measurements_df
    )


def cap_outliers_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap at exact percentiles, returning one row per record and rule: 'upper' (99th), 'lower' (1st) and 'both'."""
    measurements_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    bounds = OutlierBounds.from_quantiles(measurements_df, MEASUREMENTS)
    bounds_by_rule = {
        "upper": bounds.upper_only(),
        "lower": bounds.lower_only(),
        "both": bounds,
    }
    capped_structs = array(
        struct({"rule": literal(rule), **rule_bounds.expressions()})
        for rule, rule_bounds in bounds_by_rule.items()
    )
    return measurements_df.selectExpr("id", f"inline({capped_structs})")


def cap_outliers_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write measurements capped at approximate 1st and 99th percentiles, and report the bounds and their effect."""
    measurements_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    bounds = OutlierBounds.from_sketch(measurements_df, MEASUREMENTS)
    Stage(spark, output_dir, "capped").publish(
        {"measures": bounds.apply(measurements_df)}, bounds
    )
    return bounds.effect(measurements_df)
