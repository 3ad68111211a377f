"""Shared streaming helpers for versioning and deduplicating uploads and running checkpointed queries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellsift.functions.sql import with_columns
from wellsift.waterpoints import class_code

# For each water point, the upload that sorts highest by these columns takes precedence.
VERSION_COLUMNS = ("received_at", "upload_id")


def with_null_version(records: DataFrame) -> DataFrame:
    """Add null version columns to batch records so that any upload supersedes them."""
    return with_columns(
        records,
        {"received_at": "cast(NULL AS timestamp_ntz)", "upload_id": "bigint(NULL)"},
    )


def labelled_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads with a valid status label, encoded in a `class` column."""
    return with_columns(uploads, {"class": class_code("status_group")}).filter(
        "class IS NOT NULL"
    )


def deduplicate_within_batches(
    stream: DataFrame, key: str, version_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest row per `key` in each Arrow batch, ordered by `version_columns` with nulls lowest.

    Stateful operators have no map-side combine, so deduplicating before the shuffle limits skew from hot keys.
    """

    def deduplicate(batches):
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in (key, *version_columns)]
            )
            yield sorted_batch.take(
                np.unique(
                    sorted_batch[key].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return stream.mapInArrow(deduplicate, stream.schema)


def checkpointed_writer(
    stream: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to `{output_dir}/checkpoints/{name}`."""
    return stream.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
