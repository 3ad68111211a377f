"""Input tables, read with explicit schemas from `<data_dir>/<name>.parquet`."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.files import Folder
from wellsift.distributed.parallel import map_concurrently, get_shuffle_partitions
from wellsift.distributed.scratch import materialise_to_parquet
from wellsift.distributed.sizes import fits_broadcast
from wellsift.waterpoints import class_code, select_known_values

# Column names and types of a water point record, in source file order.
RECORD_FIELDS = {
    "id": "bigint",
    "amount_tsh": "double",
    "date_recorded": "string",
    "funder": "string",
    "gps_height": "int",
    "installer": "string",
    "longitude": "double",
    "latitude": "double",
    "wpt_name": "string",
    "num_private": "int",
    "basin": "string",
    "subvillage": "string",
    "region": "string",
    "region_code": "int",
    "district_code": "int",
    "ward": "string",
    "population": "int",
    "public_meeting": "boolean",
    "recorded_by": "string",
    "scheme_name": "string",
    "permit": "string",
    "construction_year": "int",
    "extraction_type": "string",
    "extraction_type_group": "string",
    "extraction_type_class": "string",
    "management": "string",
    "management_group": "string",
    "payment": "string",
    "payment_type": "string",
    "water_quality": "string",
    "quality_group": "string",
    "quantity": "string",
    "quantity_group": "string",
    "source": "string",
    "source_type": "string",
    "source_class": "string",
    "waterpoint_type": "string",
    "waterpoint_type_group": "string",
}
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_FIELDS.items())

SCHEMAS = {
    "waterpoints": RECORD_SCHEMA,
    "waterpoint_labels": "id bigint, status_group string",
    "scoring_points": RECORD_SCHEMA,
    "survey_uploads": f"upload_id bigint, received_at timestamp_ntz, {RECORD_SCHEMA}, status_group string",
    "survey_csv_lines": "line_id bigint, delivery_id bigint, file_kind string, line_no int, line string",
    "tuning_trials": (
        "trial_id bigint, search_id bigint, estimator string, "
        "params array<struct<name: string, value: string>>, fold_scores array<double>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Composite key of a row in the union of the training and scoring datasets.
ROW_KEY = ("dataset", "id")

# Estimated memory per (id, class) row, and the target number of labels per task in a shuffle hash join.
LABEL_BYTES = 32
LABELS_PER_TASK = 500_000


class Datasets(NamedTuple):
    """A pair of training and scoring DataFrames."""

    train: DataFrame
    scoring: DataFrame

    @classmethod
    def unstack(cls, combined_df: DataFrame) -> Datasets:
        """Split the output of `stacked` back into two datasets, dropping `class` from the scoring rows."""
        train_df, scoring_df = (
            combined_df.filter(f"dataset = '{name}'").drop("dataset")
            for name in cls._fields
        )
        return cls(train_df, scoring_df.drop("class"))

    def stacked(self) -> DataFrame:
        """Union both datasets, adding a leading `dataset` column that identifies each row's source."""
        train_df, scoring_df = (
            df.selectExpr(f"'{name}' AS dataset", "*")
            for name, df in self._asdict().items()
        )
        return train_df.unionByName(scoring_df, allowMissingColumns=True)

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Datasets:
        """Apply `transform` to each dataset concurrently."""
        return Datasets(*map_concurrently(self.train.sparkSession, transform, self))


@dataclass(frozen=True)
class Tables:
    """Reads the input tables in a data directory.

    `training`, `scoring`, `labelled` and `both` return the id and the requested columns, with measurements as
    doubles (null if unknown) and categories as strings.
    """

    spark: SparkSession
    data_dir: str

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stream(self, name: str, max_batch_bytes: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream, with a soft limit of `max_batch_bytes` per micro-batch."""
        file_name = f"{name}.parquet"
        # The file source requires a directory or glob, so use a glob for single-file tables.
        path_pattern = (
            f"{{{file_name}}}"
            if Folder(self.spark, self.data_dir).has_file(file_name)
            else file_name
        )
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(f"{self.data_dir}/{path_pattern}")

    def classes(self) -> DataFrame:
        """Return the id and encoded class of every valid label."""
        encoded_df = self.read("waterpoint_labels").selectExpr(
            "id", f"{class_code('status_group')} AS class"
        )
        return encoded_df.filter("class IS NOT NULL")

    def with_classes(self, df: DataFrame) -> DataFrame:
        """Inner join records to their labels, appending `class` as the last column.

        Labels too large to broadcast use a shuffle hash join with bounded partitions to avoid sorting wide records.
        """
        classes_df = self.classes()
        n_labels = self.read("waterpoint_labels").count()
        if fits_broadcast(self.spark, n_labels * LABEL_BYTES):
            return df.join(classes_df, "id")
        n_partitions = max(
            get_shuffle_partitions(df), math.ceil(n_labels / LABELS_PER_TASK)
        )
        return df.repartition(n_partitions, "id").join(
            classes_df.repartition(n_partitions, "id").hint("shuffle_hash"), "id"
        )

    def training(self, *columns: str) -> DataFrame:
        return select_known_values(self.read("waterpoints"), ["id", *columns])

    def scoring(self, *columns: str) -> DataFrame:
        return select_known_values(self.read("scoring_points"), ["id", *columns])

    def labelled(self, *columns: str) -> DataFrame:
        """Return the training rows that have a valid label, with `class` as the last column."""
        return self.training(*columns).join(self.classes(), "id")

    def stored_labelled(self, *columns: str) -> DataFrame:
        """Materialise the labelled rows in balanced partitions so multi-pass fits run the join only once."""
        # A large join needs this shuffle anyway; with a broadcast join it spreads single-file input across cores.
        return materialise_to_parquet(
            self.with_classes(self.training(*columns).repartition("id"))
        )

    def both(self, *columns: str) -> DataFrame:
        return Datasets(self.training(*columns), self.scoring(*columns)).stacked()

    def raw(self) -> Datasets:
        """Read the raw training and scoring tables."""
        return Datasets(self.read("waterpoints"), self.read("scoring_points"))


@dataclass(frozen=True)
class DataFrameTables(Tables):
    """Input tables backed by existing DataFrames, keyed by table name."""

    frames: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        return self.frames[name]
