"""Merge-on-read upserts for Parquet: each batch writes only its changes, and reads return the latest row per key.

Rows are ordered by their version columns rather than by write order, so late data cannot overwrite a newer row
and replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.parallel import map_concurrently
from wellsift.sources.stages import UPSTREAM_KEY, StageVersion, Stage

ROWS_TABLE = "rows"

# Once a read has to merge this many stage versions, the next upsert compacts the most recent ones.
MAX_EDITIONS = 32


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Map-side aggregation keeps hot keys cheap."""
    latest_row = F.max_by(F.struct(*df.columns), F.struct(*version_columns)).alias(
        "row"
    )
    return df.groupBy(*keys).agg(latest_row).select("row.*")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that resolves each key to the highest-version row ever upserted."""

    stage: Stage
    keys: tuple[str, ...]
    version: tuple[str, ...]

    @staticmethod
    def _live(current: StageVersion | None) -> list[str]:
        return [*current.details[UPSTREAM_KEY], current.name] if current else []

    def _parts(self, stage_versions: Sequence[str]) -> list[DataFrame]:
        return [self.stage.edition(name).table(ROWS_TABLE) for name in stage_versions]

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            get_latest_records(
                reduce(DataFrame.unionByName, dfs), self.keys, self.version
            )
            if len(dfs) > 1
            else dfs[0]
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._combined(self._parts(self._live(self.stage.current())))

    def upsert(self, changes: DataFrame) -> None:
        """Upsert `changes`, which must have unique keys.

        Compaction starts at the oldest stage version with no more rows than all newer ones combined, or at the newest
        if none qualifies. This avoids rewriting a large base table until the accumulated changes reach its size.
        """
        active_versions = self._live(self.stage.find())
        if len(active_versions) >= MAX_EDITIONS:
            dfs = self._parts(active_versions)
            row_counts = map_concurrently(
                changes.sparkSession, lambda df: df.count(), dfs
            )
            candidate_indices = (
                i
                for i, row_count in enumerate(row_counts)
                if row_count <= sum(row_counts[i + 1 :])
            )
            compaction_start = next(candidate_indices, len(row_counts) - 1)
            changes = self._combined([*dfs[compaction_start:], changes])
            active_versions = active_versions[:compaction_start]
        self.stage.publish(
            {ROWS_TABLE: changes}, details={UPSTREAM_KEY: active_versions}
        )
