"""Categorical encoding jobs. Encoders are fitted on training rows and applied to the training and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import array, quote_identifier, select
from wellsift.operators import evidence
from wellsift.operators.association import rank_features
from wellsift.operators.encoders import (
    DEFAULT_ENCODERS,
    CategoryEncoder,
    OneHotEncoding,
)
from wellsift.roles import ColumnRoles
from wellsift.sources.tables import ROW_KEY, Tables
from wellsift.waterpoints import CATEGORIES, CORE_CATEGORIES, MEASUREMENTS

# These features range in cardinality from a few values to a count that grows with the dataset.
ENCODED_FEATURES = ("funder", "subvillage", "ward", "quantity")
ROLES = ColumnRoles(categorical=ENCODED_FEATURES)

ONE_HOT_FEATURES = (*CORE_CATEGORIES, "permit", "ward")


def _apply_target_encoder(tables: Tables, encoder_name: str) -> DataFrame:
    return CategoryEncoder.fit(
        tables.labelled(*ENCODED_FEATURES), ROLES, [encoder_name]
    ).apply(tables.both(*ENCODED_FEATURES))


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) and information value for each category and class pair."""
    return evidence.evidence_table(
        Tables(spark, data_dir).labelled(*ENCODED_FEATURES), ROLES
    )


def information_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by information value for 'non functional' versus 'functional needs repair'."""
    labelled_df = Tables(spark, data_dir).labelled(*CATEGORIES)
    return rank_features(
        evidence.information_value(labelled_df, ColumnRoles(categorical=CATEGORIES)),
        "information_value",
    )


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its weight of evidence per class pair. Null and unseen values map to a neutral 0."""
    return _apply_target_encoder(Tables(spark, data_dir), "woe")


def target_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its target mean over the labelled rows. Unseen values map to null."""
    return _apply_target_encoder(Tables(spark, data_dir), "mean_target")


def target_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its zero-based rank by target mean within its feature."""
    return _apply_target_encoder(Tables(spark, data_dir), "ordinal_target")


def ordinal_binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode categories by lowest training id, and binary-encode ordinal + 1 (all zeros if unseen)."""
    tables = Tables(spark, data_dir)
    encoder = CategoryEncoder.fit(
        tables.training(*ENCODED_FEATURES), ROLES, ["ordinal", "binary"]
    )
    columns = {}
    for feature in ENCODED_FEATURES:
        columns[f"{feature}_ordinal"] = f"{feature}_ordinal"
        columns[f"{feature}_binary"] = array(
            map(quote_identifier, encoder.columns(feature, "binary"))
        )
    return select(encoder.apply(tables.both(*ENCODED_FEATURES)), ROW_KEY, columns)


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its training row count. Unseen values map to null."""
    tables = Tables(spark, data_dir)
    return CategoryEncoder.fit(
        tables.training(*ENCODED_FEATURES), ROLES, ["count"]
    ).apply(tables.both(*ENCODED_FEATURES))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each row as its active indices and names, a sparse format that scales to high cardinality."""
    tables = Tables(spark, data_dir)
    encoder = OneHotEncoding.fit(tables.training(*ONE_HOT_FEATURES), ONE_HOT_FEATURES)
    return encoder.apply(tables.both(*ONE_HOT_FEATURES)).drop(*ONE_HOT_FEATURES)


def encoder_stack(
    spark: SparkSession, data_dir: str, encoders: Sequence[str] = DEFAULT_ENCODERS
) -> DataFrame:
    """Build a numeric feature matrix of the measurements and core categorical features, applying all `encoders`."""
    tables = Tables(spark, data_dir)
    roles = ColumnRoles(MEASUREMENTS, CORE_CATEGORIES)
    return CategoryEncoder.fit(
        tables.labelled(*CORE_CATEGORIES), roles, encoders
    ).apply(tables.both(*roles.features))
