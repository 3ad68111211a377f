"""Test train/test splits, cross-validation folds and oversampling."""

import numpy as np
import pytest

from tests.support import view
from wellsift.jobs import resampling
from wellsift.operators.sampling import with_split
from wellsift.roles import ColumnRoles
from wellsift.waterpoints import MEASUREMENTS


def test_stratified_split_holds_out_20_percent_per_class(spark, odd_dir):
    split = resampling.stratified_split(spark, odd_dir).toPandas()
    class_counts = view(odd_dir, "labelled")["class"].value_counts()
    assert split["class"].value_counts().to_dict() == class_counts.to_dict()
    assert (
        split[split.split == "test"]["class"].value_counts().to_dict()
        == (class_counts / 5).round().to_dict()
    )


def test_split_depends_on_seed_not_row_order(spark):
    def get_test_ids(input_df, seed):
        return {
            row.id
            for row in with_split(input_df, ColumnRoles(), seed)
            .where("split = 'test'")
            .collect()
        }

    df = spark.range(500).selectExpr("id", "if(id < 2, 1, 2) AS class")
    assert (
        get_test_ids(df, 23)
        == get_test_ids(df.repartition(5), 23)
        != get_test_ids(df, 24)
    )


def test_folds_are_balanced_and_repeats_are_independent(spark, odd_dir):
    folds = resampling.cv_fold_assignment(spark, odd_dir).toPandas()
    stratified = folds[folds.scheme == "stratified"]
    for _, group in [*folds.groupby("scheme"), *stratified.groupby("class")]:
        assert np.ptp(np.bincount(group.fold, minlength=5)) <= 1
    by_id = folds.pivot(index="id", columns="scheme", values="fold")
    assert (by_id.repeat_1 == by_id.repeat_2).mean() == pytest.approx(0.2, abs=0.05)


def test_smote_interpolates_between_same_class_nearest_neighbours(
    spark, odd_dir, either_method
):
    labelled = view(odd_dir, "labelled")
    result = resampling.smote_oversample(spark, odd_dir).toPandas()
    minority = labelled[list(MEASUREMENTS)].fillna(labelled[list(MEASUREMENTS)].mean())[
        labelled["class"] == 1
    ]
    synthetic = result[result.sample_no > 0]
    assert len(result) - len(synthetic) == len(labelled)
    assert (result["class"] == 1).sum() == labelled["class"].value_counts().max()
    assert (
        synthetic.groupby("base_id").sample_no.max()
        == synthetic.groupby("base_id").size()
    ).all()
    assert (
        synthetic.base_id != synthetic.neighbour_id
    ).all() and synthetic.gap.between(0, 1).all()

    base = minority.loc[synthetic.base_id].to_numpy()
    neighbour = minority.loc[synthetic.neighbour_id].to_numpy()
    assert synthetic[list(MEASUREMENTS)].to_numpy() == pytest.approx(
        base + synthetic[["gap"]].to_numpy() * (neighbour - base)
    )
    fifth_nearest = np.sort(
        np.linalg.norm(base[:, None] - minority.to_numpy(), axis=2)
    )[:, 5]
    assert (
        np.linalg.norm(neighbour - base, axis=1) <= fifth_nearest * (1 + 1e-9)
    ).all()


def test_smote_rejects_target_below_current_class_size(spark, small_dir):
    with pytest.raises(ValueError, match="cannot be oversampled"):
        resampling.smote_oversample(spark, small_dir, (5, 0, 0))
