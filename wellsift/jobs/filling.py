"""Jobs that impute missing values in the training and scoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.scratch import materialise
from wellsift.functions.sql import select
from wellsift.operators.categories import recode
from wellsift.operators.impute import (
    HierarchicalModeImputer,
    GroupMeanImputer,
    KnnImputer,
    most_frequent,
)
from wellsift.plans.cleaning import SIMILARITY_ERROR, fill_missing_names
from wellsift.sources.tables import ROW_KEY, Datasets, Tables
from wellsift.waterpoints import (
    CATEGORIES,
    COORDINATES,
    MEASUREMENTS,
    MEASUREMENT_PLACEHOLDERS,
    POSITION,
    SIMILARITY_LEVELS,
    UNKNOWN_WORDS,
)

# Categorical columns that field staff often leave blank.
MODE_FILL_COLUMNS = (
    "funder",
    "installer",
    "scheme_name",
    "management",
    "payment",
    "water_quality",
    "quantity",
    "source",
)


def fill_coordinates_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder zeros with null and impute missing coordinates with the mean per dataset and region."""
    records_df = Tables(spark, data_dir).both("region", *MEASUREMENT_PLACEHOLDERS)
    return (
        GroupMeanImputer.fit(records_df, COORDINATES, ["dataset", "region"])
        .apply(records_df)
        .drop("region")
    )


def fill_height_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing heights with the mean of the five nearest training points, using exact k-NN on coordinates."""
    positions_df = materialise(
        fill_coordinates_by_region(spark, data_dir).select(*ROW_KEY, *POSITION)
    )
    imputer = KnnImputer.fit(
        Datasets.unstack(positions_df).train, POSITION, required=COORDINATES
    )
    observed_df = select(
        positions_df.filter("gps_height IS NOT NULL"),
        [*ROW_KEY, "gps_height"],
        {"was_missing": "false"},
    )
    return observed_df.union(
        select(
            imputer.fills(positions_df, ROW_KEY),
            ROW_KEY,
            {"gps_height": "value", "was_missing": "true"},
        )
    )


def fill_measures_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing measurement, return the mean and ids of five approximate nearest training neighbours."""
    tables = Tables(spark, data_dir)
    imputer = KnnImputer.fit(
        tables.training(*MEASUREMENTS), MEASUREMENTS, allowed_error=SIMILARITY_ERROR
    )
    return imputer.fills(tables.both(*MEASUREMENTS), ROW_KEY)


def fill_name_and_subvillage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing water point names with the mode of their dataset, and missing subvillages with the ward."""

    def impute_names(df: DataFrame) -> DataFrame:
        return fill_missing_names(df, most_frequent(df, "wpt_name")).select(
            "id", "wpt_name", "subvillage"
        )

    return Tables(spark, data_dir).raw().each(impute_names).stacked()


def fill_backoff_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories with the mode of similar training rows, falling back from district to basin level."""
    records_df = recode(
        Tables(spark, data_dir).both(*CATEGORIES), CATEGORIES, {}, UNKNOWN_WORDS
    )
    imputer = HierarchicalModeImputer.fit(
        Datasets.unstack(records_df).train, MODE_FILL_COLUMNS, SIMILARITY_LEVELS
    )
    return imputer.apply(records_df).select(*ROW_KEY, *MODE_FILL_COLUMNS)
