"""A lightweight feature matrix of measurements and core categories, for trying models without full cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from wellsift.learning.training import Classifier, TrainingSet
from wellsift.operators.encoders import CategoryEncoder
from wellsift.operators.sampling import TEST_FRACTION, with_split
from wellsift.roles import ColumnRoles
from wellsift.sources.tables import Tables
from wellsift.waterpoints import CORE_FEATURES, SEED

# Weights of evidence are log odds, so they are additive in a linear model. Trees can split on one ordered encoding.
LINEAR_MODEL_ENCODERS = ("woe",)
TREE_MODEL_ENCODERS = ("mean_target",)


def split_labelled_rows(
    tables: Tables, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with their measurements, core categories, class and train/test `split` column."""
    return with_split(
        tables.stored_labelled(*CORE_FEATURES.features), CORE_FEATURES, seed, test_share
    )


@dataclass(frozen=True)
class Experiment:
    """Labelled rows with a `split` column, and the encoder fitted on the 'train' split."""

    source: DataFrame
    encoder: CategoryEncoder

    @classmethod
    def prepare(
        cls, tables: Tables, encoders: Sequence[str], test_share: float = TEST_FRACTION
    ) -> Experiment:
        """Hold out `test_share` of each class and encode the categorical features."""
        return cls.encode(split_labelled_rows(tables, test_share), encoders)

    @classmethod
    def encode(cls, df: DataFrame, encoders: Sequence[str]) -> Experiment:
        """Build an experiment from the output of `split_labelled_rows`, fitting the encoder on the 'train' split."""
        return cls(
            df,
            CategoryEncoder.fit(df.filter("split = 'train'"), CORE_FEATURES, encoders),
        )

    @cached_property
    def rows(self) -> DataFrame:
        """All rows with their categorical features numerically encoded."""
        return self.encoder.apply(self.source)

    @property
    def roles(self) -> ColumnRoles:
        return self.encoder.output_roles

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    def packed(self, n_repeats: int = 0) -> TrainingSet:
        """Build a `TrainingSet` with `n_repeats` five-fold cross-validation splits and per-fold encodings."""
        train_df = self.encoder.apply(
            self.source.filter("split = 'train'"), keep_sources=True
        )
        return TrainingSet.pack(
            train_df, self.roles, SEED, n_repeats, relearn=self.encoder.relearn
        )

    def predictions(self, model: Classifier) -> DataFrame:
        """Return (id, class, split, predicted) for every labelled row."""
        return model.predict(self.rows).select("id", "class", "split", "predicted")
