"""Numeric feature engineering jobs: transforms, binning, scaling, interaction terms and tree-based features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import melt, create_local_df
from wellsift.operators import scaling
from wellsift.operators.discretise import TreeBins
from wellsift.operators.summary import summarise
from wellsift.operators.transforms import BestForms, add_forms, fit_shapes, form_name
from wellsift.operators.tree_features import TreeFeatures
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import Stage
from wellsift.sources.tables import ROW_KEY, Datasets, Tables
from wellsift.waterpoints import MEASUREMENTS, SEED

ROLES = ColumnRoles(numeric=MEASUREMENTS)


def shifted_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logarithm and reciprocal of each measurement after shifting its minimum to at least 1."""
    train_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    return add_forms(
        train_df, fit_shapes(train_df, MEASUREMENTS), ["log", "reciprocal"]
    ).drop(*MEASUREMENTS)


def box_cox_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Box-Cox exponent for each measurement, write the transformed values and report the fit.

    Exponents above 2 fall back to a plain square, because higher powers produce excessively large values.
    """
    train_df = Tables(spark, data_dir).training(*MEASUREMENTS)
    transform_params = fit_shapes(train_df, MEASUREMENTS, with_exponent=MEASUREMENTS)
    transformed_df = add_forms(train_df, transform_params, ["power"]).drop(
        *MEASUREMENTS
    )
    published = Stage(spark, output_dir, "box_cox").publish(
        {"powers": transformed_df}, transform_params
    )
    summaries = summarise(
        published.table("powers"), [form_name(name, "power") for name in MEASUREMENTS]
    )
    rows = [
        (name, params.n, params.shift, params.exponent, params.rule, summary.mean)
        for (name, params), summary in zip(transform_params.items(), summaries.values())
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, n bigint, shift double, exponent double, rule string, mean_power double",
    )


def best_numeric_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare four transforms per measurement by Cramer's V against the class, and write the best one's output."""
    labelled_df = Tables(spark, data_dir).stored_labelled(*MEASUREMENTS)
    transformer = BestForms.fit(labelled_df, ROLES)
    Stage(spark, output_dir, "best_forms").publish(
        {"labelled": transformer.apply(labelled_df)}, transformer
    )
    rows = [
        (
            name,
            scores["raw"],
            scores["log"],
            scores["reciprocal"],
            transformer.shapes[name].exponent,
            scores["power"],
            transformer.choices[name],
        )
        for name, scores in transformer.strengths.items()
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, v_raw double, v_log double, v_reciprocal double, exponent double, v_power double, "
        "choice string",
    )


def tree_discretise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin each measurement with a decision tree, write each row's class 1 probability and report the bins."""
    labelled_df = Tables(spark, data_dir).labelled(*MEASUREMENTS)
    discretiser = TreeBins.fit(labelled_df, ROLES, SEED)
    Stage(spark, output_dir, "tree_bins").publish(
        {"labelled": discretiser.apply(labelled_df).drop(*MEASUREMENTS)}, discretiser
    )
    return discretiser.report(spark)


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise each measurement into five equal-width bins, matching the binning used for feature selection."""
    return scaling.add_equal_width_bins(
        Tables(spark, data_dir).training(*MEASUREMENTS), MEASUREMENTS
    ).drop(*MEASUREMENTS)


def scale_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit standard (_std) and min-max (_norm) scalers on the training data, save them and scale both tables."""
    tables = Tables(spark, data_dir)
    summaries = summarise(tables.training(*MEASUREMENTS), MEASUREMENTS)
    standard_scaler = scaling.Scaler.standard(summaries)
    min_max_scaler = scaling.Scaler.min_max(summaries)
    Stage(spark, output_dir, "scalers").publish(
        {}, {"std": standard_scaler, "norm": min_max_scaler}
    )
    scaled_df = min_max_scaler.apply(
        standard_scaler.apply(tables.both("region", *MEASUREMENTS), "_std"), "_norm"
    )
    return scaled_df.select(
        *ROW_KEY,
        "region",
        *(name + suffix for name in MEASUREMENTS for suffix in ("_std", "_norm")),
    )


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pairwise products of the measurements so that a linear model can capture interaction effects."""
    return scaling.add_interactions(
        Tables(spark, data_dir).training(*MEASUREMENTS), MEASUREMENTS
    )


def tree_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit shallow trees on measurement pairs and return the outputs that are clearly more predictive than the inputs."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.stored_labelled(*MEASUREMENTS)
    pair_trees = TreeFeatures.fit(labelled_df, ROLES, SEED)
    features_df = pair_trees.apply(
        Datasets(labelled_df, tables.scoring(*MEASUREMENTS)).stacked()
    )
    return melt(features_df, pair_trees.names, keep=ROW_KEY).selectExpr(
        *ROW_KEY, "feature", "double(value) AS value"
    )


def tree_triple_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a tree per measurement triple and write the outputs that outperform its inputs and pair features."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.stored_labelled(*MEASUREMENTS)
    triple_trees = TreeFeatures.fit(labelled_df, ROLES, SEED, triples=True).of_size(3)
    datasets = {"train": labelled_df, "scoring": tables.scoring(*MEASUREMENTS)}
    output_tables = {
        name: triple_trees.apply(df).drop(*MEASUREMENTS)
        for name, df in datasets.items()
    }
    Stage(spark, output_dir, "triple_features").publish(
        output_tables, triple_trees.useful()
    )
    return triple_trees.report(spark)
