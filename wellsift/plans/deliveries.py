"""End-to-end pipeline for raw CSV lines. Ids repeat across deliveries, so records are keyed by `line_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellsift.distributed.scratch import materialise
from wellsift.functions.sql import with_columns
from wellsift.plans.cleaning import clean
from wellsift.plans.modelling import predict_matrices, submit, train_models
from wellsift.plans.settings import Settings
from wellsift.plans.transforming import transform
from wellsift.sources.csv_files import (
    FILE_KEY,
    LINE_COLUMNS,
    align_labels,
    parse_records,
)
from wellsift.sources.stages import StageVersion, Stage
from wellsift.sources.tables import RECORD_FIELDS, DataFrameTables
from wellsift.waterpoints import class_name

INGESTED_STAGE = "ingested"
ALIGNED_STAGE = "aligned"
PREDICTED_STAGE = "predicted"


def ingest(lines_df: DataFrame, output_dir: str | None) -> StageVersion:
    """Publish valid records to the `train` and `scoring` tables, and rejected lines to `quarantine`."""
    parsed_df = parse_records(lines_df)
    valid_df = parsed_df.filter("verdict = 'ok'").select(
        "line_id", *FILE_KEY, *RECORD_FIELDS
    )
    return Stage(lines_df.sparkSession, output_dir, INGESTED_STAGE).publish(
        {
            "train": valid_df.filter("file_kind = 'train'"),
            "scoring": valid_df.filter("file_kind = 'test'"),
            "quarantine": parsed_df.filter("verdict <> 'ok'").select(
                *LINE_COLUMNS, "verdict"
            ),
        }
    )


def _attach_labels(
    lines_df: DataFrame, train_df: DataFrame, output_dir: str
) -> StageVersion:
    """Publish matched training labels to `classes`, and records without a valid matching label to `set_aside`."""
    aligned_df = materialise(
        align_labels(lines_df).join(train_df.select("line_id", "id"), "line_id")
    )
    classes_df = aligned_df.filter("verdict = 'ok'").select("line_id", "class")
    tables = {"classes": classes_df, "set_aside": aligned_df.filter("verdict <> 'ok'")}
    return Stage(lines_df.sparkSession, output_dir, ALIGNED_STAGE).publish(tables)


def run_from_lines(
    lines_df: DataFrame, output_dir: str, settings: Settings
) -> DataFrame:
    """Run all stages on the combined deliveries and return predictions for all labelled and scoring records.

    The submission identifies each scoring record by its delivery id and original record id.
    """
    spark = lines_df.sparkSession
    train_df, scoring_df = map(ingest(lines_df, output_dir).table, ("train", "scoring"))
    classes_df = _attach_labels(lines_df, train_df, output_dir).table("classes")
    labels_df = with_columns(classes_df, {"status_group": class_name("class")})
    input_dfs = {
        "waterpoints": train_df,
        "waterpoint_labels": labels_df,
        "scoring_points": scoring_df,
    }
    rekeyed_dfs = {
        name: with_columns(df, {"id": "line_id"}) for name, df in input_dfs.items()
    }
    clean(DataFrameTables(spark, output_dir, rekeyed_dfs), output_dir, settings)
    transform(spark, output_dir, settings)
    train_models(spark, output_dir, settings)

    columns = ("id AS line_id", f"{class_name('predicted')} AS status_group")
    train_pred_df, test_pred_df, scoring_pred_df = predict_matrices(
        spark, output_dir, "train", "test", "scoring"
    )
    predictions_df = (
        train_pred_df.selectExpr(*columns, "class", "false AS held_out")
        .union(test_pred_df.selectExpr(*columns, "class", "true"))
        .union(scoring_pred_df.selectExpr(*columns, "NULL", "false"))
        .join(train_df.union(scoring_df), "line_id")
        .select("line_id", *FILE_KEY, "id", "class", "held_out", "status_group")
    )
    published_df = (
        Stage(spark, output_dir, PREDICTED_STAGE)
        .publish({PREDICTED_STAGE: predictions_df})
        .table(PREDICTED_STAGE)
    )
    submit(
        spark,
        output_dir,
        published_df.filter("file_kind = 'test'").select(
            "delivery_id", "id", "status_group"
        ),
    )
    return published_df
