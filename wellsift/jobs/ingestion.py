"""Jobs that ingest delivered files and labels into typed tables and track every rejected row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.scratch import materialise
from wellsift.functions.sql import with_columns
from wellsift.plans.deliveries import ingest
from wellsift.sources.csv_files import FILE_KEY, align_labels, check_label_alignment
from wellsift.sources.stages import Stage
from wellsift.sources.tables import RECORD_FIELDS, Tables
from wellsift.waterpoints import class_code, class_name


def ingest_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the delivered CSV lines and return each line's validation status, with typed fields for valid lines.

    Valid records are written to the `train` and `scoring` tables. Rejected lines are written to `quarantine`
    with their raw text, so they neither fail the load nor get silently dropped.
    """
    stage = ingest(Tables(spark, data_dir).read("survey_csv_lines"), output_dir)
    records_df = stage.table("train").unionByName(stage.table("scoring"))
    valid_df = records_df.selectExpr(
        "line_id", *FILE_KEY, "'ok' AS verdict", *RECORD_FIELDS
    )
    return valid_df.unionByName(
        stage.table("quarantine").drop("line_no", "line"), allowMissingColumns=True
    )


def align_label_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each delivery's training and label lines by position and return a validation status per position.

    Label files must match their training file line by line, so one missing line mislabels all later records.
    The `agreement` output table reports whether row counts and ids match for each delivery.
    """
    aligned_df = materialise(
        align_labels(Tables(spark, data_dir).read("survey_csv_lines")).drop("line_id")
    )
    Stage(spark, output_dir, "label_alignment").publish(
        {"agreement": check_label_alignment(aligned_df)}
    )
    return aligned_df


def attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join water points to their labels on id and return a validation status for every id in either table.

    Labelled records are written to `training` with all their columns. Ids with a missing record, a missing
    label or an invalid label are written to `set_aside`.
    """
    tables = Tables(spark, data_dir)
    records_df = tables.read("waterpoints")
    record_ids_df = records_df.selectExpr("id", "region", "true AS recorded")
    labels_df = with_columns(
        tables.read("waterpoint_labels"),
        {"class": class_code("status_group"), "listed": "true"},
    )
    validation_expr = """CASE WHEN recorded IS NULL THEN 'no_features' WHEN listed IS NULL THEN 'no_label'
                      WHEN class IS NULL THEN 'bad_class' ELSE 'ok' END AS verdict"""
    validation_df = record_ids_df.join(labels_df, "id", "full").selectExpr(
        "id", "region", "status_group", "class", validation_expr
    )
    stage = Stage(spark, output_dir, "labelled").publish(
        {
            "training": tables.with_classes(records_df),
            "set_aside": validation_df.filter("verdict <> 'ok'"),
        }
    )
    status_group_expr = f"{class_name('class')} AS status_group"
    valid_df = stage.table("training").selectExpr(
        "id", "region", status_group_expr, "class", "'ok' AS verdict"
    )
    return valid_df.unionByName(stage.table("set_aside"))
