"""Feature selection jobs that measure each feature's association with the class and drop weak features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.operators.association import (
    FeatureSelector,
    contingency_table,
    correlation,
    cramers_v,
    rank_features,
)
from wellsift.plans.settings import Settings
from wellsift.plans.transforming import ScreenedEncoding
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.waterpoints import ALL_FEATURES, CORE_FEATURES, MEASUREMENTS


def _correlation_with_class(tables: Tables, method: str) -> DataFrame:
    return correlation(
        tables.labelled(*MEASUREMENTS), ColumnRoles(MEASUREMENTS), method
    )


def class_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by class and core feature value, with measurements split into five equal-width bins."""
    return contingency_table(
        Tables(spark, data_dir).labelled(*CORE_FEATURES.features), CORE_FEATURES
    )


def cramers_v_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric and categorical features together by Cramer's V against the class."""
    labelled_df = Tables(spark, data_dir).labelled(*ALL_FEATURES.features)
    return rank_features(cramers_v(labelled_df, ALL_FEATURES), "cramers_v")


def pearson_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's Pearson correlation with the class, ignoring missing values."""
    return _correlation_with_class(Tables(spark, data_dir), "pearson")


def spearman_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measurement's Spearman rank correlation with the class, which is robust to long tails."""
    return _correlation_with_class(Tables(spark, data_dir), "spearman")


def kendall_with_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall's tau-b between each measurement and the class over all row pairs."""
    return _correlation_with_class(Tables(spark, data_dir), "kendall")


def low_significance_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop features with Cramer's V or absolute correlation below 0.1, write both tables and report each decision."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.stored_labelled(*ALL_FEATURES.features)
    scoring_df = tables.scoring(*ALL_FEATURES.features)
    selector = FeatureSelector.fit(labelled_df, ALL_FEATURES)
    output_tables = {
        "train": selector.apply(labelled_df),
        "scoring": selector.apply(scoring_df),
    }
    Stage(spark, output_dir, "screened").publish(output_tables, selector)
    return selector.report(spark)


def screen_encode_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature selection on the raw features (screen 1) and after encoding the selected ones (screen 2)."""
    labelled_df = Tables(spark, data_dir).stored_labelled(*CORE_FEATURES.features)
    pipeline, _ = ScreenedEncoding.fit(labelled_df, CORE_FEATURES, Settings())
    raw_report_df = pipeline.first.report(spark)
    encoded_report_df = pipeline.second.report(spark)
    return raw_report_df.selectExpr("1 AS screen", "*").unionByName(
        encoded_report_df.selectExpr("2 AS screen", "*")
    )
