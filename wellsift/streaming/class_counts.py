"""Daily inspection counts by class, updated as late uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wellsift.functions.sql import select
from wellsift.functions.values import parse_strict_date
from wellsift.sources.stages import Stage
from wellsift.streaming.uploads import (
    deduplicate_within_batches,
    labelled_uploads,
    checkpointed_writer,
)
from wellsift.streaming.upserts import UpsertTable

DAILY_CLASSES_STAGE = "daily_classes"


def _count_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    # Counts increase monotonically, so `n` also serves as the version column.
    return UpsertTable(
        Stage(spark, output_dir, DAILY_CLASSES_STAGE), ("day", "class"), ("n",)
    )


def count_classes(uploads_df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Deduplicate uploads, count them by inspection date and class, and upsert the changed counts.

    There is no watermark because arbitrarily late uploads must be counted; the state store keeps one id per upload.
    """
    counts_table = _count_table(uploads_df.sparkSession, output_dir)
    inspections_df = select(
        labelled_uploads(uploads_df),
        ["upload_id", "received_at", "class"],
        {"day": parse_strict_date("date_recorded")},
    )
    counts_df = (
        deduplicate_within_batches(
            inspections_df.filter("day IS NOT NULL"), "upload_id"
        )
        .dropDuplicates(["upload_id"])
        .groupBy("day", "class")
        .agg(F.count("*").alias("n"), F.max("received_at").alias("last_received_at"))
    )
    writer = checkpointed_writer(counts_df, output_dir, DAILY_CLASSES_STAGE).outputMode(
        "update"
    )
    return writer.foreachBatch(
        lambda batch_df, _batch_id: counts_table.upsert(batch_df)
    )


def daily_class_shares(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the stored counts with each class's share of the daily total. Each day has at most one row per class."""
    counts_df = _count_table(spark, output_dir).read()
    return counts_df.selectExpr(
        "day",
        "class",
        "n",
        "n / sum(n) OVER (PARTITION BY day) AS share",
        "last_received_at",
    )
