"""Jobs that report on logged grid search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.operators import sweeps
from wellsift.sources.tables import Tables


def cv_result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trial's mean score, standard deviation and rank within its search, flagging the best per search."""
    return sweeps.result_summary(Tables(spark, data_dir).read("tuning_trials"))


def sweep_parameter_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify parameters as fixed or swept per search and model, and list their values in trial order."""
    return sweeps.parameter_roles(Tables(spark, data_dir).read("tuning_trials"))


def sweep_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build score heatmap cells for each search, with two swept parameters as axes and the rest as slices."""
    return sweeps.score_matrix(Tables(spark, data_dir).read("tuning_trials"))
