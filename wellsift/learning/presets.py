"""Named model presets, each with a default config and a hyperparameter grid for sweeps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import product

from wellsift.learning.boosting import Boosting
from wellsift.learning.extra_trees import ExtraTrees
from wellsift.learning.gini_trees import DecisionTree
from wellsift.learning.linear import KernelSvm, LinearSvc, Logistic
from wellsift.learning.mllib import GradientBoosting, Mllib
from wellsift.learning.normal_bayes import GaussianNaiveBayes
from wellsift.learning.perceptron import Perceptron
from wellsift.learning.random_forest import RandomForest
from wellsift.learning.training import ModelConfig
from wellsift.learning.voting import NearestNeighbours


@dataclass(frozen=True)
class Preset:
    """A default model config and the hyperparameter grid to sweep for its learner."""

    standard: ModelConfig
    grid: Mapping[str, Sequence] = field(default_factory=dict)

    def settings(self, sweep: bool = False) -> list[ModelConfig]:
        """Return the default config or, with `sweep`, every grid combination (last parameter varying fastest)."""
        grid = self.grid if sweep else {}
        learners = (
            replace(self.standard.learner, **dict(zip(grid, values)))
            for values in product(*grid.values())
        )
        return [replace(self.standard, learner=learner) for learner in learners]


DEFAULT_PRESET = "dropout_boosting"

# Model parameters and sweep grids for the water point problem.
PRESETS = {
    "gradient_boosting": Preset(
        ModelConfig(GradientBoosting(n_estimators=100, max_depth=8, learning_rate=0.2)),
        {
            "n_estimators": (25, 35, 50, 65, 80, 100),
            "max_depth": (3, 4, 5, 6),
            "learning_rate": (0.01, 0.05, 0.1, 0.2, 0.35, 0.5),
        },
    ),
    "extra_trees": Preset(
        ModelConfig(ExtraTrees(n_trees=300, min_leaf=25, max_depth=20, max_leaves=100)),
        {
            "n_trees": (100, 200, 300),
            "min_leaf": (25, 40, 60, 80, 100),
            "max_depth": (10, 16, 23, 30, 40),
            "max_leaves": (25, 40, 60, 80, 100),
        },
    ),
    "random_forest": Preset(
        ModelConfig(RandomForest(n_trees=300, max_depth=15, max_features=70)),
        {
            "n_trees": (100, 200, 300),
            "max_depth": (5, 8, 12, 16, 20, 25),
            "max_features": (30, 40, 50, 60, 70, 80),
        },
    ),
    "dropout_boosting": Preset(
        ModelConfig(
            Boosting(
                n_estimators=300,
                learning_rate=0.1,
                max_leaves=130,
                max_depth=20,
                min_leaf=20,
                l1=0.05,
                l2=0.05,
                dropout=True,
            )
        ),
        {
            "learning_rate": (0.1, 0.2),
            "max_depth": (10, 20, 30, 40),
            "max_leaves": (35, 60, 85, 110, 135),
        },
    ),
    "leaf_limited_boosting": Preset(
        ModelConfig(
            Boosting(
                n_estimators=80, learning_rate=0.075, max_leaves=30, max_depth=6, l2=1.0
            )
        ),
        {
            "n_estimators": (25, 35, 50, 65, 80, 100),
            "learning_rate": (0.01, 0.05, 0.1, 0.2, 0.35, 0.5),
            "max_leaves": (15, 25, 35, 50),
        },
    ),
    "logistic": Preset(
        ModelConfig(Logistic(penalty="l1", c=1), "std"),
        {"penalty": ("l1", "l2"), "c": (0.01, 0.1, 0.5, 1, 2.5, 5, 7.5, 10, 25, 100)},
    ),
    "mlp": Preset(
        ModelConfig(Perceptron(alpha=0.1, hidden_layers=(256,)), "std"),
        {
            "alpha": (0.01, 0.1, 0.5, 1, 2.5, 5, 10),
            "hidden_layers": ((64,), (128,), (256,), (128, 64)),
        },
    ),
    "linear_svc": Preset(
        ModelConfig(LinearSvc(penalty="l1", c=0.1), "std"),
        {
            "c": (0.01, 0.05, 0.1, 0.2, 0.35, 0.5, 1, 2.5, 5, 7.5, 10, 25, 100),
            "penalty": ("l1", "l2"),
        },
    ),
    "kernel_svm": Preset(
        ModelConfig(KernelSvm(gamma=0.005, c=50), "std"),
        {"gamma": (0.001, 0.01, 0.1, 1, 10), "c": (0.01, 0.1, 1, 5, 10, 50, 100)},
    ),
    "decision_tree": Preset(
        ModelConfig(DecisionTree(max_depth=7)), {"max_depth": (3, 4, 5, 6, 7)}
    ),
    "knn": Preset(ModelConfig(NearestNeighbours(k=5), "std")),
    "gaussian_bayes": Preset(ModelConfig(GaussianNaiveBayes())),
    "bernoulli_bayes": Preset(
        ModelConfig(Mllib("NaiveBayes", (("modelType", "bernoulli"),), "x > 0"))
    ),
    "multinomial_bayes": Preset(
        ModelConfig(
            Mllib("NaiveBayes", (("modelType", "multinomial"),), "greatest(x, 0)"),
            "norm",
        )
    ),
}

# Common short names for the presets.
ALIASES = {
    "gradient": "gradient_boosting",
    "extra": "extra_trees",
    "forest": "random_forest",
    "light": "dropout_boosting",
    "xgb": "leaf_limited_boosting",
    "logreg": "logistic",
    "linearsvc": "linear_svc",
    "svm": "kernel_svm",
}


def get_preset(name: str) -> Preset:
    """Look up a preset by name or alias, raising ValueError if it is unknown."""
    name = ALIASES.get(name, name)
    if name not in PRESETS:
        raise ValueError(
            f"unknown model preset {name!r}; choose from {', '.join(PRESETS)}"
        )
    return PRESETS[name]
