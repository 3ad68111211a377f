"""Clean and encode streaming uploads using statistics that are fitted once and then frozen."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wellsift.distributed.parallel import run_concurrently
from wellsift.functions.sql import with_columns
from wellsift.operators.categories import RareCategoryGrouper
from wellsift.operators.encoders import CategoryEncoder
from wellsift.operators.impute import GroupMeanImputer
from wellsift.roles import ColumnRoles
from wellsift.sources.stages import Stage
from wellsift.sources.tables import Tables
from wellsift.streaming.uploads import deduplicate_within_batches, checkpointed_writer
from wellsift.waterpoints import (
    COORDINATES,
    MIN_OCCURRENCES,
    select_known_values,
    record_age,
)

ENCODED_TABLE = "encoded_uploads"
FIELDS = {
    "upload_id": "bigint",
    "id": "bigint",
    "age_days": "int",
    "longitude": "double",
    "latitude": "double",
    "ward": "string",
    "ward_mean_target": "double",
}


@dataclass(frozen=True)
class UploadEncoder:
    """Computes record age, imputes coordinates with regional means, groups rare wards and target-encodes the ward."""

    region_means: GroupMeanImputer
    rare_wards: RareCategoryGrouper
    ward_means: CategoryEncoder

    @classmethod
    def fit(cls, tables: Tables) -> UploadEncoder:
        coordinate_imputer, ward_grouper = run_concurrently(
            tables.spark,
            lambda: GroupMeanImputer.fit(
                tables.training("region", *COORDINATES), COORDINATES, ["region"]
            ),
            lambda: RareCategoryGrouper.fit(
                tables.training("ward"), ["ward"], MIN_OCCURRENCES, drop_constant=False
            ),
        )
        grouped_df = ward_grouper.apply(tables.labelled("ward"))
        ward_encoder = CategoryEncoder.fit(
            grouped_df, ColumnRoles(categorical=("ward",)), ["mean_target"]
        )
        return cls(coordinate_imputer, ward_grouper, ward_encoder)

    def apply(self, uploads_df: DataFrame) -> DataFrame:
        selected_df = select_known_values(
            uploads_df,
            ["upload_id", "id", "date_recorded", "region", "ward", *COORDINATES],
        )
        imputed_df = self.region_means.apply(
            with_columns(selected_df, {"age_days": record_age()})
        )
        encoded_df = self.ward_means.apply(
            self.rare_wards.apply(imputed_df), keep_sources=True
        )
        return encoded_df.select(*FIELDS)


def encode_uploads(
    uploads_df: DataFrame, tables: Tables, output_dir: str
) -> DataStreamWriter:
    """Encode and deduplicate uploads, appending each to a Parquet table exactly once.

    There is no watermark because duplicates can arrive at any time; the state store keeps one id per upload.
    """
    encoder = Stage(tables.spark, output_dir, "upload_encoder").fitted_once(
        lambda: UploadEncoder.fit(tables)
    )
    deduplicated_df = deduplicate_within_batches(
        encoder.apply(uploads_df), "upload_id"
    ).dropDuplicates(["upload_id"])
    return (
        checkpointed_writer(deduplicated_df, output_dir, ENCODED_TABLE)
        .format("parquet")
        .option("path", f"{output_dir}/{ENCODED_TABLE}")
    )


def encoded_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the rows committed so far by `encode_uploads`."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in FIELDS.items())
    return spark.read.schema(schema).parquet(f"{output_dir}/{ENCODED_TABLE}")
