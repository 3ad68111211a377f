"""Jobs that classify the scoring table with models that need no tuning: k-nearest neighbours and naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.arrays import vector
from wellsift.functions.sql import select
from wellsift.learning.bayes import GaussianBayes, TokenBayes
from wellsift.learning.voting import KnnReferenceSet
from wellsift.operators.impute import fill_with_means
from wellsift.operators.summary import summarise
from wellsift.roles import ColumnRoles
from wellsift.sources.tables import Tables
from wellsift.waterpoints import (
    CLASS_NAMES,
    CORE_CATEGORIES,
    CORE_FEATURES,
    MEASUREMENTS,
)

TOKEN_COLUMNS = (*CORE_CATEGORIES, "funder", "ward", "subvillage")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scoring row's k-NN prediction (k=5) and neighbour ids, using standardised measurements."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.stored_labelled(*MEASUREMENTS)
    summaries = summarise(labelled_df, MEASUREMENTS)

    def assemble_vectors(df: DataFrame, **extra_columns: str) -> DataFrame:
        return select(
            fill_with_means(df, summaries),
            ["id"],
            {"point": vector(MEASUREMENTS), **extra_columns},
        )

    reference_set = KnnReferenceSet(
        assemble_vectors(labelled_df, label="class"),
        tuple(s.scale for s in summaries.values()),
        len(CLASS_NAMES),
    )
    return reference_set.vote(assemble_vectors(tables.scoring(*MEASUREMENTS)))


def gaussian_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class scores and predictions from Gaussian naive Bayes on the measurements."""
    tables = Tables(spark, data_dir)
    return GaussianBayes.fit(
        tables.labelled(*MEASUREMENTS), ColumnRoles(MEASUREMENTS)
    ).predict(tables.scoring(*MEASUREMENTS))


def bernoulli_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bernoulli naive Bayes scores and predictions from core categories and binarised (> 0) measurements."""
    tables = Tables(spark, data_dir)
    features = CORE_FEATURES.features
    return TokenBayes.bernoulli(tables.labelled(*features), CORE_FEATURES).predict(
        tables.scoring(*features)
    )


def multinomial_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multinomial naive Bayes scores and predictions, using categories of any cardinality as tokens."""
    tables = Tables(spark, data_dir)
    roles = ColumnRoles(categorical=TOKEN_COLUMNS)
    return TokenBayes.multinomial(tables.labelled(*TOKEN_COLUMNS), roles).predict(
        tables.scoring(*TOKEN_COLUMNS)
    )
