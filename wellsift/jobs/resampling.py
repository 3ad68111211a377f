"""Jobs that split the labelled data for validation and balance its classes. All sampling is seeded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.parallel import run_concurrently
from wellsift.functions.sql import melt
from wellsift.operators.impute import fill_with_means
from wellsift.operators.oversampling import levelled_sizes, oversample
from wellsift.operators.sampling import fit_folds, with_split
from wellsift.operators.summary import class_sizes, summarise
from wellsift.roles import ColumnRoles
from wellsift.sources.tables import Tables
from wellsift.waterpoints import MEASUREMENTS, NEEDS_REPAIR, SEED


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 20% of each class as 'test', so that both splits have the same class distribution."""
    return with_split(Tables(spark, data_dir).labelled(), ColumnRoles(), SEED)


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to five equal-sized folds under three schemes: two independent repeats and one stratified."""
    labelled_df = Tables(spark, data_dir).stored_labelled()
    roles = ColumnRoles()
    first_repeat, second_repeat, stratified = run_concurrently(
        spark,
        lambda: fit_folds(labelled_df, roles, SEED, repeat=0),
        lambda: fit_folds(labelled_df, roles, SEED, repeat=1),
        lambda: fit_folds(labelled_df, roles, SEED, stratified=True),
    )
    fold_exprs = {
        "repeat_1": first_repeat.expression,
        "repeat_2": second_repeat.expression,
        "stratified": stratified.expression,
    }
    return melt(labelled_df, fold_exprs, keep=["id", "class"]).selectExpr(
        "feature AS scheme", "id", "class", "value AS fold"
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, target_sizes: Sequence[int] | None = None
) -> DataFrame:
    """Return the labelled measurements with minority classes oversampled using SMOTE.

    `target_sizes` has one row count per class; 0 leaves a class unchanged. By default the needs-repair class
    is oversampled to the size of the majority class.
    """
    labelled_df = Tables(spark, data_dir).stored_labelled(*MEASUREMENTS)
    roles = ColumnRoles(MEASUREMENTS)
    resolved_sizes = target_sizes or levelled_sizes(
        class_sizes(labelled_df, roles), NEEDS_REPAIR
    )
    return oversample(
        fill_with_means(labelled_df, summarise(labelled_df, MEASUREMENTS)),
        roles,
        resolved_sizes,
        SEED,
    )
