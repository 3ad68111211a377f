"""Streaming scoring: maintain a prediction for the latest record of each water point."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wellsift.functions.sql import select
from wellsift.learning.presets import get_preset
from wellsift.learning.training import Classifier
from wellsift.operators.encoders import CategoryEncoder
from wellsift.plans.experiments import LINEAR_MODEL_ENCODERS, Experiment
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.streaming.uploads import (
    VERSION_COLUMNS,
    with_null_version,
    checkpointed_writer,
)
from wellsift.streaming.upserts import UpsertTable, get_latest_records
from wellsift.waterpoints import CORE_FEATURES, class_name, select_known_values

PREDICTIONS_STAGE = "predictions"


@dataclass(frozen=True)
class RecordScorer:
    """A classifier trained on the measurements and core categorical features, with its fitted encoder."""

    encoder: CategoryEncoder
    model: Classifier

    @classmethod
    def fit(cls, tables: Tables, model: str) -> RecordScorer:
        experiment = Experiment.prepare(tables, LINEAR_MODEL_ENCODERS, test_share=0)
        return cls(
            experiment.encoder, experiment.packed().fit(get_preset(model).standard)
        )

    def apply(self, records: DataFrame) -> DataFrame:
        predictions = self.model.predict(self.encoder.apply(records))
        return select(
            predictions,
            ["id", "upload_id", "received_at"],
            {"predicted_status": class_name("predicted")},
        )


def prediction_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table that holds each water point's prediction and identifies its source upload."""
    return UpsertTable(
        Stage(spark, output_dir, PREDICTIONS_STAGE), ("id",), VERSION_COLUMNS
    )


def score_uploads(
    uploads: DataFrame, tables: Tables, output_dir: str, model: str = "logistic"
) -> DataStreamWriter:
    """Return a stream writer that scores uploads and upserts the predictions.

    The first run trains the `model` preset and backfills predictions for the scoring table.
    """
    scorer = Stage(tables.spark, output_dir, "upload_scorer").fitted_once(
        lambda: RecordScorer.fit(tables, model)
    )
    predictions = prediction_table(tables.spark, output_dir)
    if predictions.stage.find() is None:
        predictions.upsert(
            scorer.apply(with_null_version(tables.scoring(*CORE_FEATURES.features)))
        )

    def score_batch(batch_df: DataFrame, _batch_id: int) -> None:
        predictions.upsert(
            get_latest_records(scorer.apply(batch_df), ["id"], VERSION_COLUMNS)
        )

    records = select_known_values(
        uploads, ["id", *VERSION_COLUMNS, *CORE_FEATURES.features]
    )
    return checkpointed_writer(records, output_dir, PREDICTIONS_STAGE).foreachBatch(
        score_batch
    )
