"""Versioned stage outputs with atomic publishing.

Each run writes a new numbered version of a stage and commits it by writing a manifest. Readers see the
latest committed version, so a rerun replaces the stage and an interrupted run has no visible effect. Nothing
is ever deleted; `Stage.superseded` lists the versions a retention job may remove.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellsift.distributed.defaults import limit_codegen_method_size
from wellsift.distributed.files import Folder
from wellsift.distributed.parallel import run_concurrently
from wellsift.distributed.scratch import resolve_output_dir
from wellsift.sources.fitted import load_fitted, save_fitted

MANIFEST = "manifest.json"
UPSTREAM_KEY = "builds_on"
VERSION_NAME_PATTERN = re.compile(r"edition-[0-9]{10}")
FORMAT_OPTIONS = {"parquet": {}, "csv": {"header": "true", "escape": '"'}}


class IncompleteStageError(RuntimeError):
    """Raised when a stage does not exist, was never committed or is missing a table."""


@dataclass(frozen=True)
class StageVersion:
    """A committed version of a stage's output."""

    folder: Folder
    manifest: dict

    @property
    def name(self) -> str:
        return self.folder.path.rpartition("/")[2]

    @property
    def details(self) -> dict:
        """The metadata published with the tables."""
        return self.manifest["details"]

    def path(self, table: str) -> str:
        return self.folder.path_of(table)

    def table(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        if not self.folder.has(f"{name}/_SUCCESS"):
            raise IncompleteStageError(f"{self.path(name)} is missing or half-written")
        file_format = self.manifest["format"]
        schema = StructType.fromJson(self.manifest["tables"][name])
        return self.folder.spark.read.load(
            self.path(name), file_format, schema, **FORMAT_OPTIONS[file_format]
        )

    def fitted(self):
        """Load the fitted object saved with this version."""
        return load_fitted(Folder(self.folder.spark, self.folder.path_of("fitted")))


class Stage:
    """Manages the versions of stage `name` under `output_dir`, which defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str):
        self.spark = spark
        self.folder = Folder(spark, f"{resolve_output_dir(spark, output_dir)}/{name}")

    def _edition_names(self) -> list[str]:
        return [
            name for name in self.folder.names() if VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        fitted: object = None,
        details: Mapping | None = None,
        file_format: str = "parquet",
    ) -> StageVersion:
        """Write the tables concurrently, then commit them as the current version."""
        version_numbers = [
            int(name.removeprefix("edition-")) for name in self._edition_names()
        ]
        version_dir = Folder(
            self.spark,
            self.folder.path_of(f"edition-{max(version_numbers, default=0) + 1:010d}"),
        )
        writes = [
            partial(
                df.write.save,
                version_dir.path_of(name),
                file_format,
                **FORMAT_OPTIONS[file_format],
            )
            for name, df in tables.items()
        ]
        if fitted is not None:
            writes.append(
                partial(
                    save_fitted,
                    fitted,
                    Folder(self.spark, version_dir.path_of("fitted")),
                )
            )
        with limit_codegen_method_size(self.spark):
            run_concurrently(self.spark, *writes)
        manifest = {
            "format": file_format,
            "details": dict(details or {}),
            "tables": {name: df.schema.jsonValue() for name, df in tables.items()},
        }
        manifest_json = json.dumps(manifest, indent=1)
        version_dir.write(MANIFEST, manifest_json.encode())
        return StageVersion(version_dir, json.loads(manifest_json))

    def edition(self, name: str) -> StageVersion:
        """Load a committed version by name."""
        version_dir = Folder(self.spark, self.folder.path_of(name))
        return StageVersion(version_dir, json.loads(version_dir.read(MANIFEST)))

    def find(self) -> StageVersion | None:
        """Return the latest committed version, or None if there is none."""
        committed_names = (
            name
            for name in reversed(self._edition_names())
            if self.folder.has(f"{name}/{MANIFEST}")
        )
        return next(map(self.edition, committed_names), None)

    def current(self) -> StageVersion:
        """Return the latest committed version, or raise `IncompleteStageError` if there is none."""
        version = self.find()
        if version is None:
            raise IncompleteStageError(f"{self.folder.path} is missing or half-written")
        return version

    def fitted_once(self, fit: Callable[[], object]):
        """Load the saved fitted object, calling `fit` and publishing its result only if no version is committed."""
        return (self.find() or self.publish({}, fit())).fitted()

    def superseded(self) -> list[str]:
        """Return the paths of older versions that the current version does not depend on."""
        current = self.current()
        dependencies = current.details.get(UPSTREAM_KEY, ())
        return [
            self.folder.path_of(name)
            for name in self._edition_names()
            if name < current.name and name not in dependencies
        ]
