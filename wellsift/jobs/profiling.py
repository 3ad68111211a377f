"""Jobs that profile the raw tables before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.operators import profile
from wellsift.sources.tables import Tables
from wellsift.waterpoints import (
    CATEGORIES,
    COORDINATES,
    MIN_OCCURRENCES,
    MEASUREMENT_PLACEHOLDERS,
    POSITION,
    REDUNDANT_COLUMN_PAIRS,
    class_name,
)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each training column: null count, distinct count, and quartiles or mode."""
    return profile.exact_profile(Tables(spark, data_dir).read("waterpoints"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile using sketches, for tables where exact profiling is too expensive."""
    return profile.approx_profile(Tables(spark, data_dir).read("waterpoints"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of labelled water points in each class, to show class imbalance."""
    distribution_df = profile.class_shares(Tables(spark, data_dir).labelled())
    return distribution_df.selectExpr(
        "class", f"{class_name('class')} AS status_group", "n", "share"
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency table of each categorical column, ranked by descending count."""
    return profile.frequency_table(
        Tables(spark, data_dir).training(*CATEGORIES), CATEGORIES
    )


def zero_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zeros used as missing-value placeholders, per column and in all three position columns at once."""
    return profile.placeholder_counts(
        Tables(spark, data_dir).read("waterpoints"),
        MEASUREMENT_PLACEHOLDERS,
        {"position": POSITION},
    )


def region_coordinate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coordinate means and standard deviations per region, to estimate regional mean imputation error."""
    return profile.group_statistics(
        Tables(spark, data_dir).training("region", *COORDINATES), "region", COORDINATES
    )


def twin_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each redundant column is functionally dependent on its retained column, and so is safe to drop."""
    return profile.count_dependency_violations(
        Tables(spark, data_dir).read("waterpoints"), REDUNDANT_COLUMN_PAIRS
    )


def unseen_category_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring rows with no learned encoding (null, unseen or rare in training) per categorical column."""
    tables = Tables(spark, data_dir)
    train_df = tables.training(*CATEGORIES)
    scoring_df = tables.scoring(*CATEGORIES)
    return profile.value_coverage(train_df, scoring_df, CATEGORIES, MIN_OCCURRENCES)
