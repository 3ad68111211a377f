"""Categorical feature selection, updated incrementally as inspections supersede earlier water point records.

The state store holds the latest record for each water point. Each micro-batch looks up only its own keys and emits a
changelog of retractions and insertions, which is applied to the stored contingency counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState

from wellsift.distributed.scratch import materialise
from wellsift.distributed.shipping import ship_package
from wellsift.functions.sql import aggregate, aggregate_values, number, select, struct
from wellsift.operators.association import MIN_SIGNIFICANCE, cramers_v_from_counts
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.streaming.uploads import (
    with_null_version,
    deduplicate_within_batches,
    labelled_uploads,
    checkpointed_writer,
)
from wellsift.waterpoints import CORE_CATEGORIES

FEATURE_SELECTION_STAGE = "live_screen"
ROLES = ColumnRoles(categorical=CORE_CATEGORIES)
RECORD_SCHEMA = ", ".join([*(f"{name} string" for name in ROLES.features), "class int"])
SIGNED_COUNTS = {"n": "sum(sign)"} | {
    f"n_{c}": f"sum(if(class = {c}, sign, 0))" for c in ROLES.classes
}

# Bucket consecutive ids under one state key to amortise the overhead of each Python call.
IDS_PER_STATE_KEY = 128
STATE_SCHEMA = "id array<bigint>, received array<bigint>, upload array<bigint>, record array<string>"
MIN_VERSION = -(2**63)


def _to_versioned_records(df: DataFrame) -> DataFrame:
    """Return (id, received, upload, record), with integer version columns and the record serialised as JSON."""
    microseconds = "bigint(1000000 * cast(received_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(20, 6)))"
    columns = {
        "received": f"coalesce({microseconds}, {MIN_VERSION}L)",
        "upload": f"coalesce(upload_id, {MIN_VERSION}L)",
        "record": f"to_json({struct({name: name for name in (*ROLES.features, ROLES.label)})})",
    }
    return select(df, ["id"], columns)


def _emit_changelog(
    _entry: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state, emitting superseded records with sign -1 and new or updated records with sign 1."""
    previous_by_id = {row[0]: row for row in zip(*state.get)} if state.exists else {}
    latest_by_id = dict(previous_by_id)
    for pdf in arrivals:
        for row in zip(
            *(pdf[name].tolist() for name in ("id", "received", "upload", "record"))
        ):
            latest_by_id[row[0]] = max(row, latest_by_id.get(row[0], row))
    state.update(tuple(map(list, zip(*latest_by_id.values()))))
    changed_ids = [
        point_id
        for point_id, row in latest_by_id.items()
        if previous_by_id.get(point_id) != row
    ]
    retractions, insertions = (
        [rows[point_id][-1] for point_id in changed_ids if point_id in rows]
        for rows in (previous_by_id, latest_by_id)
    )
    if insertions:
        yield pd.DataFrame(
            {
                "record": retractions + insertions,
                "sign": [-1] * len(retractions) + [1] * len(insertions),
            }
        )


def update_feature_selection(
    uploads: DataFrame,
    tables: Tables,
    output_dir: str,
    threshold: float = MIN_SIGNIFICANCE,
) -> DataStreamWriter:
    """Return a stream writer that updates the stored counts and statistics together.

    The labelled table is ingested once, on the first run.
    """
    spark = tables.spark
    selection_stage = Stage(spark, output_dir, FEATURE_SELECTION_STAGE)
    bootstrap_stage = Stage(spark, output_dir, f"{FEATURE_SELECTION_STAGE}_start")
    snapshot = bootstrap_stage.find() or bootstrap_stage.publish(
        {
            "labelled": _to_versioned_records(
                with_null_version(tables.labelled(*ROLES.features))
            )
        }
    )
    labelled = spark.readStream.schema(snapshot.table("labelled").schema).parquet(
        snapshot.path("labelled")
    )

    def apply_changelog(changelog: DataFrame, batch_id: int) -> None:
        records = changelog.selectExpr(
            "sign", f"inline(array(from_json(record, '{RECORD_SCHEMA}')))"
        )
        counts = aggregate_values(
            records, ROLES.features, ["value"], SIGNED_COUNTS, ["sign", "class"]
        )
        if previous_version := selection_stage.find():
            combined_counts = counts.unionByName(previous_version.table("counts"))
            counts = aggregate(
                combined_counts,
                ["feature", "value"],
                {name: f"sum({name})" for name in SIGNED_COUNTS},
            )
        # A batch that is replayed after a failure must run to rebuild its state, but must not be counted twice.
        counts = materialise(counts.where("n > 0"))
        if not previous_version or previous_version.details["batch_id"] < batch_id:
            keep_expr = f"coalesce(cramers_v >= {number(threshold)}, true) AS keep"
            results = {
                "counts": counts,
                "screen": cramers_v_from_counts(counts, ROLES).selectExpr(
                    "*", keep_expr
                ),
            }
            selection_stage.publish(results, details={"batch_id": batch_id})

    ship_package(spark)
    versioned_records = deduplicate_within_batches(
        labelled.union(_to_versioned_records(labelled_uploads(uploads))),
        "id",
        ["received", "upload"],
    )
    grouped_records = versioned_records.selectExpr(
        "*", f"id DIV {IDS_PER_STATE_KEY} AS entry"
    ).groupBy("entry")
    changelog = grouped_records.applyInPandasWithState(
        _emit_changelog, "record string, sign int", STATE_SCHEMA, "append", "NoTimeout"
    )
    return checkpointed_writer(
        changelog, output_dir, FEATURE_SELECTION_STAGE
    ).foreachBatch(apply_changelog)


def read_feature_selection(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return (feature, n, n_values, cramers_v, keep) as of the latest micro-batch."""
    return Stage(spark, output_dir, FEATURE_SELECTION_STAGE).current().table("screen")
