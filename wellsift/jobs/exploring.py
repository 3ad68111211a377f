"""Exploratory analysis jobs that prepare plot data for use with any plotting library."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellsift.functions.values import parse_strict_date
from wellsift.learning.clustering import dendrogram, sweep_cluster_counts
from wellsift.operators import plots
from wellsift.operators.components import PrincipalComponents
from wellsift.sources.tables import Tables
from wellsift.waterpoints import MEASUREMENTS, SEED, cast_measurements


def _clustered_embeddings(tables: Tables) -> DataFrame:
    return plots.clustered_points(
        tables.read("embeddings"), cluster="label", vector="embedding"
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-bin histograms of the raw measurements. Placeholder zeros show up as spikes."""
    return plots.histograms(
        cast_measurements(Tables(spark, data_dir).read("waterpoints")), MEASUREMENTS
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class histograms of the raw measurements, using shared bins so they can be overlaid."""
    tables = Tables(spark, data_dir)
    return plots.class_histograms(
        cast_measurements(tables.read("waterpoints")).join(tables.classes(), "id"),
        MEASUREMENTS,
    )


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for the raw measurements."""
    return plots.box_plots(
        cast_measurements(Tables(spark, data_dir).read("waterpoints")), MEASUREMENTS
    )


def measure_class_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class in 100 bins of each measurement, for data too large to plot point by point."""
    return plots.scatter_cells(
        Tables(spark, data_dir).labelled(*MEASUREMENTS), MEASUREMENTS
    )


def daily_measure_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max of each measurement by recording date to show drift during data collection."""
    train_df = Tables(spark, data_dir).training("date_recorded", *MEASUREMENTS)
    return plots.timeline(
        train_df.selectExpr("*", f"{parse_strict_date('date_recorded')} AS day"),
        "day",
        MEASUREMENTS,
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PCA loadings and explained variance for the standardised measurements."""
    return PrincipalComponents.fit(
        Tables(spark, data_dir).training(*MEASUREMENTS), MEASUREMENTS
    ).report(spark)


def pca_biplot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project complete records onto the first two principal components and attach class labels where available."""
    tables = Tables(spark, data_dir)
    measurements_df = tables.training(*MEASUREMENTS)
    scores_df = PrincipalComponents.fit(measurements_df, MEASUREMENTS).biplot(
        measurements_df
    )
    return scores_df.join(tables.classes(), "id", "left").select(
        "id", "class", "pc1", "pc2", "pc1_scaled", "pc2_scaled"
    )


def pca_class_overlap(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = (0, 2)
) -> DataFrame:
    """Compute each class's distribution on a 20x20 PC1/PC2 grid (by default, non-functional and functional)."""
    scores_df = pca_biplot_scores(spark, data_dir).filter(F.col("class").isin(*classes))
    grid_df = plots.cluster_grid(
        scores_df.selectExpr("class AS cluster", "array(pc1, pc2) AS point")
    )
    return grid_df.selectExpr(
        "cluster AS class", "x_cell", "y_cell", "n", "n / cluster_size AS share"
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the measurements for k = 1 to 10 and report three metrics for choosing k."""
    return sweep_cluster_counts(
        Tables(spark, data_dir).training(*MEASUREMENTS), MEASUREMENTS, SEED
    )


def cluster_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dendrogram from 32 initial clusters. A jump in merge height suggests a natural cluster count."""
    return dendrogram(
        Tables(spark, data_dir).training(*MEASUREMENTS), MEASUREMENTS, SEED
    )


def cluster_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each embedding dimension per preassigned cluster to show how the clusters differ."""
    return plots.cluster_means(_clustered_embeddings(Tables(spark, data_dir)))


def cluster_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per cluster on a 20x20 grid of the first two embedding dimensions, and rank clusters by size."""
    return plots.cluster_grid(_clustered_embeddings(Tables(spark, data_dir)))
