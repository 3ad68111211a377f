"""Helpers for reading corpus tables from a data directory, and for splitting and sampling training data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`.

    The file only needs to exist on the submitting machine.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return (doc_id, label) for the ids whose rows agree on a label of 0 or 1. Null ids and labels are ignored."""
    valid = (
        labels.select("doc_id", F.col(column).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_ranges = valid.groupBy("doc_id").agg(
        F.min("label").alias("lowest"), F.max("label").alias("label")
    )
    return label_ranges.filter("lowest = label").drop("lowest")


def sample_labels(labels: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most `max_rows` labels by hashing the id, so the result is deterministic across runs and retries."""
    return labels.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
