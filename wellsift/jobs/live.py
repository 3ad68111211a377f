"""Streaming jobs that process all available uploads, then stop and return their output table.

When rerun with the same `output_dir`, a job processes only new files and reuses its fitted state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.scratch import resolve_output_dir
from wellsift.sources.tables import Tables
from wellsift.streaming.class_counts import count_classes, daily_class_shares
from wellsift.streaming.encoding import encode_uploads, encoded_uploads
from wellsift.streaming.scoring import prediction_table, score_uploads
from wellsift.streaming.screening import (
    read_feature_selection,
    update_feature_selection,
)
from wellsift.streaming.uploads import run_available_now

UPLOADS_TABLE = "survey_uploads"


def stream_clean_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate uploads, derive their age, and impute coordinates and encode wards with fixed training statistics."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    run_available_now(encode_uploads(tables.stream(UPLOADS_TABLE), tables, output_dir))
    return encoded_uploads(spark, output_dir)


def stream_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the predicted status of each scoring or uploaded water point, based on its latest record."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    run_available_now(score_uploads(tables.stream(UPLOADS_TABLE), tables, output_dir))
    return prediction_table(spark, output_dir).read()


def stream_daily_class_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the count and share of each class per inspection date, including all late-arriving uploads."""
    output_dir = resolve_output_dir(spark, output_dir)
    run_available_now(
        count_classes(Tables(spark, data_dir).stream(UPLOADS_TABLE), output_dir)
    )
    return daily_class_shares(spark, output_dir)


def stream_cramers_v(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and select core categorical features by Cramer's V, using each water point's latest inspection."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    run_available_now(
        update_feature_selection(tables.stream(UPLOADS_TABLE), tables, output_dir)
    )
    return read_feature_selection(spark, output_dir)
