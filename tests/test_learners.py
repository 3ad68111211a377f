"""Test the learners on a small synthetic dataset against optimality conditions, MLlib and their persisted copies."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from wellsift.distributed import blocks
from wellsift.distributed.arrays import vector
from wellsift.distributed.sizes import GROUP_ROWS_CONF
from wellsift.functions.sql import create_local_df
from wellsift.learning import gini_trees, linear
from wellsift.learning.bins import fit_bins
from wellsift.learning.boosting import Boosting
from wellsift.learning.design import DesignTransform
from wellsift.learning.evaluation import balanced_accuracy, f1_macro
from wellsift.learning.extra_trees import ExtraTrees
from wellsift.learning.gini_trees import DecisionTree
from wellsift.learning.linear import KernelSvm, LinearSvc, Logistic
from wellsift.learning.mllib import GradientBoosting
from wellsift.learning.perceptron import Network, Perceptron
from wellsift.learning.presets import get_preset
from wellsift.learning.random_forest import RandomForest
from wellsift.learning.training import ModelConfig, TrainingTask, TrainingSet
from wellsift.learning.trees import GrowthLimits, grow_local_trees
from wellsift.operators.association import FeatureSelector
from wellsift.roles import ColumnRoles

ROLES = ColumnRoles(numeric=("a", "b", "noise", "constant"))
SMALL_SETTINGS = {
    "boosting": ModelConfig(
        Boosting(n_estimators=30, max_leaves=6, min_leaf=5, dropout=True)
    ),
    "boosting by class": ModelConfig(GradientBoosting(n_estimators=4, max_depth=3)),
    "tree": ModelConfig(DecisionTree(max_depth=4)),
    "forest": ModelConfig(RandomForest(n_trees=10, max_depth=5, max_features=2)),
    "forest on few of many inputs": ModelConfig(
        RandomForest(n_trees=20, max_depth=6, max_features=1)
    ),
    "extra trees": ModelConfig(ExtraTrees(n_trees=20, max_depth=5, min_leaf=5)),
    "linear svc": ModelConfig(LinearSvc(), "poly"),
    "kernel svm": ModelConfig(KernelSvm(gamma=0.1), "std"),
    "perceptron": ModelConfig(Perceptron(hidden_layers=(16, 8), max_passes=5), "std"),
    "knn": get_preset("knn").standard,
    "mllib": get_preset("gaussian_bayes").standard,
}


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    a, b, noise = rng.normal(size=(3, 1500))
    y = (np.array([3 * a, 3 * b, 0 * a]) + rng.gumbel(size=(3, 1500))).argmax(axis=0)
    rows = zip(
        range(1500), y, a, 100 + 10 * b, np.where(noise > 1, None, noise), np.ones(1500)
    )
    df = create_local_df(
        spark,
        rows,
        "id bigint, class int, a double, b double, noise double, constant double",
    )
    return TrainingSet.pack(df, ROLES, seed=23, repeats=2)


@pytest.mark.parametrize("name", SMALL_SETTINGS)
def test_restored_model_is_accurate_on_held_out_rows(spark, data, stage, name):
    (model,) = data.fit_many([(SMALL_SETTINGS[name], 0)])
    restored = stage.publish({}, model).fitted()
    expected, actual = (
        m.predict(data.frame(0, inside=True)).orderBy("id").toPandas()
        for m in (model, restored)
    )
    assert expected.equals(actual)
    assert (actual["class"] == actual.predicted).mean() > 0.7


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_regression_weights_match_mllib(data, penalty):
    model = data.fit(ModelConfig(Logistic(penalty, c=0.02), "std"))
    df = data.input_frame(TrainingTask(model.setting.learner, model.design, None))
    estimator = LogisticRegression(
        regParam=1 / (0.02 * 1500),
        elasticNetParam=float(penalty == "l1"),
        standardization=False,
        tol=1e-9,
    )
    expected = estimator.fit(
        df.select("label", array_to_vector("point").alias("features"))
    ).coefficientMatrix.toArray()
    assert model.predictor.weights[:, :-1] == pytest.approx(expected, abs=5e-3)
    assert penalty == "l2" or not model.predictor.weights[:, 2].any()


def test_wide_logistic_model_optimises_same_objective(data):
    """Repeating each feature 100 times splits its weight across the copies, making the L2 penalty 100 times weaker."""
    narrow = data.fit(ModelConfig(Logistic(c=0.1), "std")).predictor.weights
    wide = data.fit(
        ModelConfig(Logistic(c=0.001), "std", ROLES.numeric * 100)
    ).predictor.weights
    assert 100 * wide[:, :4] == pytest.approx(narrow[:, :4], abs=0.01)


def test_linear_svc_weights_minimise_objective(data):
    model = data.fit(ModelConfig(LinearSvc("l2", c=0.5), "std"))
    pdf = data.input_frame(
        TrainingTask(model.setting.learner, model.design, None)
    ).toPandas()
    x = np.column_stack([np.stack(pdf.point), np.ones(len(pdf))])
    weights = model.predictor.weights
    signs = np.where(pdf.label.to_numpy() == np.arange(3)[:, None], 1, -1)
    gradient = -(signs * np.maximum(1 - signs * (weights @ x.T), 0)) @ x + weights * [
        1,
        1,
        1,
        1,
        0,
    ]
    assert np.abs(gradient).max() < 1e-3 * len(pdf)


def test_perceptron_gradient_matches_finite_difference():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 3))
    y = rng.integers(0, 3, 30)
    network = Network.initial((3, 5, 4, 3), seed=1)
    direction = rng.normal(size=len(network.parameters))
    plus_h, minus_h = (
        replace(network, parameters=network.parameters + h * direction)
        for h in (1e-6, -1e-6)
    )
    slope = (plus_h.loss(x, y, 2.0) - minus_h.loss(x, y, 2.0)) / 2e-6
    assert network.gradient(x, y, 2.0) @ direction == pytest.approx(slope, rel=1e-4)


def test_linear_fit_warns_on_non_convergence(data, monkeypatch):
    monkeypatch.setattr(linear, "MAX_PASSES", 2)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        data.fit(ModelConfig(Logistic()))


def test_only_listed_features_are_scaled(data):
    model = data.fit(ModelConfig(Logistic(), "std", features=("a", "b"), scaled=("a",)))
    pdf = (
        data.input_frame(TrainingTask(model.setting.learner, model.design, None))
        .join(data.rows, "id")
        .toPandas()
    )
    a, b = np.stack(pdf.point).T
    assert (a.mean(), a.std()) == pytest.approx((0, 1)) and (b == pdf.b).all()


def fit_on_small_blocks(data, config: ModelConfig, monkeypatch):
    """Fit a predictor with fold 0 held out, using 64-row blocks and a row limit that forces distributed training."""
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 64)
    spark_conf = data.rows.sparkSession.conf
    spark_conf.set(GROUP_ROWS_CONF, 300)
    try:
        return (
            TrainingSet.pack(data.rows, ROLES, seed=23, repeats=1)
            .fit_many([(config, 0)])[0]
            .predictor
        )
    finally:
        spark_conf.unset(GROUP_ROWS_CONF)


def test_forest_is_independent_of_training_strategy_and_block_size(data, monkeypatch):
    config = ModelConfig(
        RandomForest(n_trees=3, max_depth=4, max_features=2),
        features=("a", "b", "constant"),
    )
    monkeypatch.setattr(gini_trees, "CELLS_PER_PASS", 500)
    local = data.fit_many([(config, 0)])[0].predictor
    distributed = fit_on_small_blocks(data, config, monkeypatch)
    assert np.array_equal(distributed.sums, local.sums) and np.array_equal(
        distributed.trees.cell, local.trees.cell
    )
    assert distributed.importances() == pytest.approx(local.importances())
    assert len(set(local.sums[0, local.trees.roots])) == 3


def test_boosting_is_independent_of_training_strategy_and_block_size(data, monkeypatch):
    config = ModelConfig(
        Boosting(6, max_depth=3, max_leaves=6, min_leaf=20, dropout=True),
        features=("a", "b"),
    )
    local = data.fit_many([(config, 0)])[0].predictor
    distributed = fit_on_small_blocks(data, config, monkeypatch)
    assert np.array_equal(distributed.values, local.values) and np.array_equal(
        distributed.trees.cell, local.trees.cell
    )


def test_default_model_detects_rare_class_despite_noise_features(spark):
    noise = {
        f"noise_{i}": f"pmod(xxhash64(id, {i}), 4) AS noise_{i}" for i in range(40)
    }
    df = spark.range(8000).selectExpr(
        "id",
        "int(id < 80) AS flag",
        *noise.values(),
        "if(id < 80, 1, 2 * int(id % 2)) AS class",
    )
    learner = get_preset("dropout_boosting").standard.learner
    model = TrainingSet.pack(df, ColumnRoles((*noise, "flag")), seed=23).fit(
        ModelConfig(replace(learner, n_estimators=40))
    )
    predictions = model.predict(df).toPandas()
    assert ((predictions.predicted == 1) == (predictions.flag == 1)).all()


def test_max_fit_rows_preserves_class_proportions(data):
    sample = replace(data, max_fit_rows=300).fitting_blocks
    class_counts = sample.aggregate(
        lambda block: [(0, np.bincount(block.y, minlength=3))]
    )[0]
    assert (
        class_counts.sum() == 300
        and np.abs(class_counts - data.class_sizes() / 5).max() < 1
    )
    assert replace(data, max_fit_rows=None).fitting_blocks is data.blocks


def test_long_tailed_feature_gets_equal_frequency_bins(spark):
    n_rows, columns = 2_000_000, ("spread", "flat")
    df = spark.range(n_rows).selectExpr(
        "id",
        "if(id % 100 = 0, exp(id / 1e4), 1000 + id / 1e9) AS spread",
        "if(id = 5, 1 + 1e-12, 1) AS flat",
    )
    packed = blocks.BlockDataset.pack(df, ColumnRoles(columns), n_rows)
    bins = fit_bins(
        packed, DesignTransform(vector(columns), np.arange(2), np.zeros(2)), 32
    )
    bin_counts = packed.aggregate(
        lambda block: [(0, np.bincount(bins.codes(block.x)[0], minlength=32))]
    )[0]
    assert bin_counts == pytest.approx(
        n_rows / 32, rel=0.15
    ) and bins.layout.sizes.tolist() == [32, 2]


def reference_boosting(layout, cells, y, train_mask, learner) -> np.ndarray:
    """Score all rows with textbook sequential boosting, searching for each split over all rows in `train_mask`."""
    y_onehot = y == np.arange(3)[:, None]
    scores = np.tile(
        np.log(y_onehot[:, train_mask].mean(axis=1, keepdims=True)), len(y)
    )
    for _ in range(learner.n_estimators):
        probs = np.exp(scores - np.logaddexp.reduce(scores))
        gradient = (probs - y_onehot) * train_mask
        hessian = 1.5 * probs * (1 - probs) * train_mask
        limits = GrowthLimits(learner.max_depth, learner.max_leaves, learner.min_leaf)
        tree, _ = grow_local_trees(
            layout,
            cells,
            np.vstack([train_mask, gradient]),
            np.zeros(len(y), int),
            1,
            limits,
        )
        leaves = tree.leaves(0, layout, cells)
        for c in range(3):
            step = np.bincount(leaves, gradient[c])[leaves] / (
                np.bincount(leaves, hessian[c])[leaves] + learner.l2
            )
            scores[c] -= learner.learning_rate * step
    return scores


def test_boosting_scores_match_reference_implementation(data):
    learner = Boosting(n_estimators=12, max_depth=8, max_leaves=12, min_leaf=20, l2=1)
    (model,) = data.fit_many([(ModelConfig(learner), 0)])
    pdf = data.rows.selectExpr(
        "*", f"{data.fold_expressions[0]} <> 0 AS training"
    ).toPandas()
    x = model.design.inputs(pdf[list(ROLES.numeric)].to_numpy().T)
    bins = model.predictor.bins
    y = pdf["class"].to_numpy()
    train_mask = pdf.training.to_numpy()
    expected = reference_boosting(
        bins.layout, bins.layout.cells(bins.codes(x)), y, train_mask, learner
    )
    assert model.predictor.scores(x)[:, train_mask] == pytest.approx(
        expected[:, train_mask], abs=1e-3
    )


def test_boosted_models_reused_in_sweep_match_individual_fits(data):
    limits = [(30, 50), (20, 50), (2, 50), (30, 3)]
    configs = [
        ModelConfig(Boosting(12, max_depth=depth, max_leaves=leaves, min_leaf=20))
        for depth, leaves in limits
    ]
    predictors = [
        model.predictor
        for model in data.fit_many([(config, None) for config in configs])
    ]
    assert predictors[0] is predictors[1]
    assert np.array_equal(predictors[1].values, data.fit(configs[1]).predictor.values)
    for model, (depth, leaves) in zip(predictors, limits):
        assert (
            model.trees.positions()[1].max() <= depth
            and np.diff(model.trees.leaf_starts).max() <= leaves
        )


def test_multinomial_bayes_accepts_values_below_training_range(data):
    shifted_df = data.rows.selectExpr("* EXCEPT (a)", "a - 100 AS a")
    assert (
        data.fit(get_preset("multinomial_bayes").standard)
        .predict(shifted_df)
        .toPandas()
        .predicted.notna()
        .all()
    )


def test_predicts_majority_class_without_features(data):
    model = data.fit(ModelConfig(Logistic(), features=()))
    assert set(model.predict(data.rows).toPandas().predicted) == {
        data.class_sizes().argmax()
    }


def test_metrics_ignore_absent_classes():
    confusion = np.array([[3, 0, 1], [0, 0, 0], [2, 0, 2]])
    assert balanced_accuracy(confusion) == pytest.approx((3 / 4 + 2 / 4) / 2)
    assert f1_macro(confusion) == pytest.approx((6 / 9 + 4 / 7) / 2)
