"""Jobs that clean dates, flags and categorical values in the training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import melt, select
from wellsift.operators.categories import RareCategoryGrouper, BinaryFlagEncoder
from wellsift.operators.outliers import OutlierBounds
from wellsift.plans.cleaning import (
    merge_synonyms,
    normalize_free_text,
    add_missing_category_columns,
)
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.waterpoints import CATEGORIES, FREE_TEXT, MIN_OCCURRENCES, record_age


def recorded_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record age in days, both raw and capped to each table's IQR bounds to limit the effect of bad dates."""

    def compute_ages(df: DataFrame) -> DataFrame:
        ages_df = select(df, ["id"], {"age_days": record_age()}).selectExpr(
            "*", "double(age_days) AS age_capped"
        )
        return OutlierBounds.from_quartiles(ages_df, ["age_capped"]).apply(ages_df)

    return Tables(spark, data_dir).raw().each(compute_ages).stacked()


def two_valued_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's columns with exactly two distinct values, and encode the lower as 0 and the higher as 1."""

    def encode_flags(df: DataFrame) -> DataFrame:
        encoder = BinaryFlagEncoder.fit(df, df.drop("id").columns)
        return melt(df, encoder.expressions(), keep=["id"]).selectExpr(
            "id", "feature", "int(value) AS flag"
        )

    return Tables(spark, data_dir).raw().each(encode_flags).stacked()


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge category synonyms and replace 'unknown' with null. Constant and redundant columns are excluded."""
    return merge_synonyms(Tables(spark, data_dir).both(*CATEGORIES))


def free_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text columns to three-character keys that group spelling variants of a name."""
    return normalize_free_text(Tables(spark, data_dir).both(*FREE_TEXT))


def group_rare_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace values that are infrequent in training with 'Rare', and null out columns that become constant.

    The retained values and dropped columns are saved for later batches.
    """
    tables = Tables(spark, data_dir)
    grouper = RareCategoryGrouper.fit(
        tables.training(*CATEGORIES), CATEGORIES, MIN_OCCURRENCES
    )
    Stage(spark, output_dir, "rare_grouping").publish({}, grouper)
    return add_missing_category_columns(grouper.apply(tables.both(*CATEGORIES))).select(
        "dataset", "id", *CATEGORIES
    )
