"""Test fitted transforms, supervised binning and tree-based features against brute-force references."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.support import view
from wellsift.functions.sql import create_local_df
from wellsift.jobs import shaping
from wellsift.operators.encoders import ENCODERS, CategoryEncoder
from wellsift.operators.scaling import Scaler
from wellsift.operators.summary import summarise
from wellsift.operators.tree_features import TreeFeatures
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.waterpoints import MEASUREMENTS


def cramers_v(values: pd.Series, classes: pd.Series) -> float:
    values = values.dropna()
    edges = [values.min() + i * (values.max() - values.min()) / 5 for i in range(1, 5)]
    observed = pd.crosstab(
        np.searchsorted(edges, values), classes[values.index]
    ).to_numpy()
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    return np.sqrt(
        (np.square(observed - expected) / expected).sum()
        / observed.sum()
        / (min(observed.shape) - 1)
    )


def shift_to_positive(values: pd.Series) -> pd.Series:
    return values.dropna() - min(values.min(), 1) + 1


def power_transform(s: pd.Series, exponent: float) -> pd.Series:
    return s**2 if exponent > 2 else (s**exponent - 1) / exponent


def weighted_gini_impurity(groups) -> float:
    return sum(
        len(y) * (1 - np.square(np.bincount(y) / len(y)).sum()) for y in groups
    ) / sum(map(len, groups))


def test_box_cox_exponents_maximise_likelihood(spark, odd_dir):
    train = view(odd_dir, "train")
    grid = np.arange(-4.9975, 5, 0.005)
    for row in shaping.box_cox_fit(spark, odd_dir).collect():
        logs = np.log(shift_to_positive(train[row.feature]).to_numpy())
        # Omitting the transform's constant -1 leaves the variance unchanged and avoids loss of precision.
        variances = np.exp(np.outer(grid, logs)).var(axis=1) / grid**2
        log_likelihood = (grid - 1) * logs.sum() - len(logs) / 2 * np.log(variances)
        assert row.exponent == pytest.approx(grid[log_likelihood.argmax()], abs=0.005)
        assert row.mean_power == pytest.approx(
            power_transform(shift_to_positive(train[row.feature]), row.exponent).mean()
        )


def test_transform_with_highest_cramers_v_is_stored(spark, odd_dir, tmp_path):
    labelled = view(odd_dir, "labelled")
    report = shaping.best_numeric_transform(spark, odd_dir, str(tmp_path))
    stored = Stage(spark, str(tmp_path), "best_forms").current().table("labelled")
    for row in report.collect():
        s = shift_to_positive(labelled[row.feature])
        candidates = {
            "raw": labelled[row.feature],
            "log": np.log(s),
            "reciprocal": 1 / s,
            "power": power_transform(s, row.exponent),
        }
        scores = {
            name: cramers_v(values, labelled["class"]).round(10)
            for name, values in candidates.items()
        }
        assert {name: row[f"v_{name}"] for name in candidates} == pytest.approx(scores)
        assert row.choice == max(scores, key=scores.get)
        assert f"{row.feature}_{row.choice}".removesuffix("_raw") in stored.columns


def test_supervised_bins_have_exact_counts_and_are_no_worse_than_any_single_split(
    spark, odd_dir, either_method
):
    labelled = view(odd_dir, "labelled")
    report = shaping.tree_discretise(spark, odd_dir).toPandas()
    assert set(report.feature) == set(MEASUREMENTS)
    for feature, bins in report.groupby("feature"):
        x, y = labelled[[feature, "class"]].dropna().to_numpy().T
        groups = [
            y[np.searchsorted(bins.upper_edge[:-1], x) == bin_index].astype(int)
            for bin_index in bins["bin"]
        ]
        assert bins.n.tolist() == [len(group) for group in groups]
        assert bins.class1_share.tolist() == pytest.approx(
            [(group == 1).mean() for group in groups]
        )
        assert (
            len(bins) <= 2 ** bins.depth.max() and bins.n.min() >= bins.min_leaf.max()
        )
        splits = (
            [y[x <= threshold].astype(int), y[x > threshold].astype(int)]
            for threshold in np.unique(x)
        )
        impurities = [
            weighted_gini_impurity(split)
            for split in splits
            if min(map(len, split)) >= bins.min_leaf.max()
        ]
        assert weighted_gini_impurity(groups) <= min(impurities, default=1) + 1e-9


def test_pair_features_are_calibrated_and_outperform_their_inputs(spark, medium_dir):
    labelled = view(medium_dir, "labelled")
    result = shaping.tree_pair_features(spark, medium_dir).toArrow().to_pandas()
    imputed = labelled[list(MEASUREMENTS)].fillna(labelled[list(MEASUREMENTS)].mean())
    pairs = [(a, b) for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1 :]]
    assert (
        len(result)
        == result.feature.nunique() * (len(labelled) + len(view(medium_dir, "scoring")))
        > 0
    )
    for name, values in (
        result[result.dataset == "train"]
        .pivot(index="id", columns="feature", values="value")
        .items()
    ):
        pair_index, *label = map(int, name.split("_")[1:])
        baseline = max(
            cramers_v(imputed[column], labelled["class"])
            for column in pairs[pair_index]
        )
        assert cramers_v(values, labelled["class"]) > baseline + 0.05
        assert values.nunique() <= 128
        if label:
            class_rates = (labelled["class"] == label[0]).groupby(values).mean()
            assert class_rates.tolist() == pytest.approx(class_rates.index.tolist())


def test_pair_trees_are_unaffected_by_triples_and_depend_on_metric(spark, small_dir):
    labelled = Tables(spark, small_dir).stored_labelled(*MEASUREMENTS)
    roles = ColumnRoles(MEASUREMENTS)
    pair_trees = {
        tree.inputs: tree for tree in TreeFeatures.fit(labelled, roles, 23).trees
    }
    for tree in TreeFeatures.fit(labelled, roles, 23, triples=True).trees:
        if len(tree.inputs) == 2:
            assert (tree.strengths, tree.kept) == (
                pair_trees[tree.inputs].strengths,
                pair_trees[tree.inputs].kept,
            )
        else:
            assert tree.pair_v == max(
                pair_trees[pair].strengths[0] or 0
                for pair in combinations(tree.inputs, 2)
            )
    balanced_accuracy_trees = TreeFeatures.fit(
        labelled, roles, 23, score="balanced_accuracy"
    ).trees
    assert [tree.depth for tree in balanced_accuracy_trees] != [
        tree.depth for tree in pair_trees.values()
    ]


def test_stores_only_triple_features_that_outperform_their_pairs(
    spark, small_dir, tmp_path
):
    report = shaping.tree_triple_features(spark, small_dir, str(tmp_path)).toPandas()
    stored = (
        Stage(spark, str(tmp_path), "triple_features")
        .current()
        .table("train")
        .toPandas()
    )
    assert len(report) == 35 * 4
    assert (
        report.kept
        == (report.cramers_v > np.maximum(report.input_v, report.pair_v) + 0.05)
    ).all()
    scores = [
        cramers_v(values, stored["class"])
        for _, values in stored.filter(like="treefeat").items()
    ]
    assert scores == pytest.approx(report.cramers_v[report.kept].tolist())


@pytest.mark.parametrize("kind", [Scaler.standard, Scaler.min_max])
def test_scaling_is_invertible(spark, kind):
    df = create_local_df(
        spark, [(1.0, 4.0), (3.0, 4.0), (None, 4.0)], "x double, constant double"
    )
    scaler = kind(summarise(df, df.columns))
    assert scaler.undo(scaler.apply(df)).collect() == df.collect()


def test_combined_encoders_handle_binary_target_and_case_sensitive_values(spark):
    rows = [(1, "a", 0), (2, "A", 1), (3, "b.c", 1), (4, "a", 1), (5, None, 0)]
    df = create_local_df(spark, rows, "id int, x string, class int")
    roles = ColumnRoles(categorical=("x",), n_classes=2)
    encoder = CategoryEncoder.fit(df, roles, ENCODERS)
    encoded = encoder.apply(df).orderBy("id")
    assert summarise(encoded, encoder.output_roles.numeric)["x_woe"].n == 5
    pdf = encoded.toPandas()
    assert (
        pdf[encoder.columns("x", "onehot")].to_numpy() == np.eye(4, 3)[[1, 0, 2, 1, 3]]
    ).all()
    assert pdf[encoder.columns("x", "binary")].to_numpy().tolist() == [
        [0, 1],
        [1, 0],
        [1, 1],
        [0, 1],
        [0, 0],
    ]
    with pytest.raises(ValueError, match="unknown encoder"):
        CategoryEncoder.fit(df, roles, ["hashing"])
