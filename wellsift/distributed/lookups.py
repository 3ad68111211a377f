"""Left joins against fitted lookup tables whose size depends on the data.

A table's size is measured when it is built. Tables within the broadcast threshold are broadcast. Larger ones use a
shuffle join, with hot keys on the large side salted across partitions to mitigate skew.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from wellsift.distributed.parallel import get_shuffle_partitions
from wellsift.distributed.running import with_exclusive_prefix_sums
from wellsift.distributed.scratch import materialise
from wellsift.distributed.sizes import fits_broadcast, total_bytes_expr
from wellsift.functions.sql import (
    aggregate,
    array,
    literal,
    number,
    quote_identifier,
    with_columns,
)

# A key is hot if it would fill a quarter of a partition by itself and accounts for at least this fraction of rows.
MIN_HOT_KEY_FRACTION = 0.001

# Salted keys are hash-partitioned, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 16
STREAM_SALTS = 8

# Up to this many values, searching an array literal is cheaper than a join.
MAX_INLINED_VALUES = 32


def _salt_count_expr(key_source: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression for each key's salt count: proportional to row count for hot keys, otherwise 1."""
    key_hash_expr = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    n_partitions = get_shuffle_partitions(key_source)
    hot_threshold = max(0.25 / n_partitions, MIN_HOT_KEY_FRACTION)
    hashes_df = key_source.selectExpr(f"{key_hash_expr} AS key")
    # freqItems returns at most 1 / hot_threshold keys: every hot key plus false positives, so count them exactly.
    candidates = (
        ", ".join(
            f"{key}L" for key in hashes_df.freqItems(["key"], hot_threshold).first()[0]
        )
        or "NULL"
    )
    counts = dict(
        hashes_df.groupBy(F.expr(f"if(key IN ({candidates}), key, NULL)"))
        .count()
        .collect()
    )
    fractions = {
        key: count / sum(counts.values())
        for key, count in counts.items()
        if key is not None
    }
    salt_counts = {
        key: math.ceil(fraction * SALTS_PER_PARTITION * n_partitions)
        for key, fraction in fractions.items()
    }
    entries = ", ".join(
        f"{key}L, {salt_counts[key]}L"
        for key in sorted(salt_counts)
        if fractions[key] >= hot_threshold
    )
    return (
        f"coalesce(try_element_at(map({entries}), {key_hash_expr}), 1L)"
        if entries
        else "1L"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner or semi shuffle join, salting the hot keys of `df` to spread them across tasks.

    Hot keys are detected by scanning `df`, or `key_source` if given as a cheaper source of the same keys. A streaming
    DataFrame cannot be scanned in advance, so every key gets a small fixed number of salts.
    """
    salt_count = (
        f"{STREAM_SALTS}L"
        if df.isStreaming
        else _salt_count_expr(df if key_source is None else key_source, keys)
    )
    hash_columns = ", ".join(
        quote_identifier(field.name)
        for field in df.schema
        if not isinstance(field.dataType, MapType)
    )
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({hash_columns}), {salt_count}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {salt_count} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per join key, and its estimated size in bytes."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        materialised_df = materialise(df)
        return cls(
            materialised_df,
            tuple(keys),
            materialised_df.selectExpr(total_bytes_expr(materialised_df)).first()[0],
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto `df`. The added columns are null for null or unmatched keys."""
        if fits_broadcast(df.sparkSession, self.size):
            return df.join(F.broadcast(self.table), list(self.keys), "left")
        return salted_join(df, self.table, self.keys)


def lookup_column_name(feature: str, column: str) -> str:
    """Return the name of the column that `ValueTable.attach` adds for a feature."""
    return f"_{column}_of_{feature}"


@dataclass(frozen=True)
class ValueTable:
    """Fitted statistics for several features: one row per (feature, value), with per-feature aggregates in `totals`."""

    table: DataFrame
    totals: dict[str, dict[str, float | None]]

    @classmethod
    def build(
        cls, df: DataFrame, totals: Mapping[str, str] | None = None
    ) -> ValueTable:
        """Materialise `df`, then compute each feature's size and the aggregates in `totals` in a single pass."""
        materialised_df = materialise(df)
        agg_exprs = {
            "n_values": "count(*)",
            "text_bytes": "sum(octet_length(string(value)))",
            **(totals or {}),
        }
        rows = aggregate(materialised_df, ["feature"], agg_exprs).collect()
        return cls(
            materialised_df,
            {
                row.feature: {name: row[name] for name in agg_exprs}
                for row in sorted(rows)
            },
        )

    def total_of(self, feature: str, name: str) -> float:
        """Return the named aggregate for a feature, or 0 if the feature has no values."""
        return self.totals[feature][name] if feature in self.totals else 0

    def n_values(self, feature: str) -> int:
        return self.total_of(feature, "n_values")

    def total(self, name: str) -> str:
        """Return a SQL expression that looks up the named aggregate for each table row's feature."""
        entries = (
            f"{literal(feature)}, {number(totals[name])}"
            for feature, totals in self.totals.items()
        )
        return f"map({', '.join(entries)})[feature]" if self.totals else number(None)

    def with_columns(self, expressions: Mapping[str, str]) -> ValueTable:
        return replace(self, table=with_columns(self.table, expressions))

    def with_totals_before(
        self, order_by: Sequence[Column | str], weights: Mapping[str, str]
    ) -> ValueTable:
        """Add exclusive prefix sums over each feature's values; see `running.with_exclusive_prefix_sums`."""
        largest_group = max(map(self.n_values, self.totals), default=0)
        return replace(
            self,
            table=with_exclusive_prefix_sums(
                self.table, ["feature"], order_by, weights, largest_group
            ),
        )

    def _small_features(self, features: Sequence[str], n_columns: int) -> list[str]:
        """Return as many features as fit in a single broadcast, smallest first."""
        entry_bytes = 40 + 8 * n_columns
        sizes = {
            name: self.total_of(name, "text_bytes") + self.n_values(name) * entry_bytes
            for name in features
        }
        by_size = sorted(features, key=sizes.get)
        spark = self.table.sparkSession
        return [
            name
            for name, size in zip(by_size, accumulate(map(sizes.get, by_size)))
            if fits_broadcast(spark, size)
        ]

    def _inlined(
        self,
        df: DataFrame,
        features: Sequence[str],
        columns: Mapping[str, float | None],
    ) -> DataFrame:
        """Look up low-cardinality features without a join by inlining their entries as literals in the query plan."""
        entries_df = self.table.filter(
            f"feature IN ({', '.join(map(literal, features))})"
        )
        rows = sorted(entries_df.select("feature", "value", *columns).collect())
        dtypes = dict(entries_df.dtypes)
        index_exprs, lookup_exprs = {}, {}
        for feature in features:
            feature_rows, index_column = [
                row for row in rows if row.feature == feature
            ], lookup_column_name(feature, "entry")
            position = f"array_position({array(literal(row.value) for row in feature_rows)}, {quote_identifier(feature)})"
            index_exprs[index_column] = f"int(coalesce({position}, 0))"
            for column, default in columns.items():
                values = (
                    default,
                    *(
                        default if row[column] is None else row[column]
                        for row in feature_rows
                    ),
                )
                array_expr = (
                    f"cast({array(map(literal, values))} AS array<{dtypes[column]}>)"
                )
                lookup_exprs[lookup_column_name(feature, column)] = (
                    f"get({array_expr}, {quote_identifier(index_column)})"
                )
        return with_columns(with_columns(df, index_exprs), lookup_exprs)

    def _broadcast(
        self, df: DataFrame, features: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        """Broadcast join each feature. Prefixing the join key with the feature index lets them reuse one broadcast."""
        index_expr = f"array_position({array(map(literal, features))}, feature)"
        lookup_df = F.broadcast(
            self.table.filter(f"{index_expr} > 0").selectExpr(
                f"concat({index_expr}, ':', value)", *columns
            )
        )
        for feature_index, feature in enumerate(features, start=1):
            join_key, *names = (
                lookup_column_name(feature, column) for column in ("key", *columns)
            )
            join_condition = F.expr(
                f"{quote_identifier(join_key)} = concat('{feature_index}:', {quote_identifier(feature)})"
            )
            df = df.join(lookup_df.toDF(join_key, *names), join_condition, "left")
        return df

    def attach(
        self,
        df: DataFrame,
        features: Sequence[str],
        columns: Mapping[str, float | None],
    ) -> DataFrame:
        """Look up `columns` for each feature value and add them to `df`, named by `lookup_column_name`.

        `columns` maps each column to its default (a number or None) for unmatched values. The result may also
        contain helper columns.
        """
        small_features = self._small_features(features, len(columns))
        joined_df = df
        for feature in (name for name in features if name not in small_features):
            entries_df = self.table.filter(f"feature = {literal(feature)}").select(
                "value", *columns
            )
            lookup_df = entries_df.toDF(
                feature, *(lookup_column_name(feature, column) for column in columns)
            )
            joined_df = salted_join(joined_df, lookup_df, [feature], key_source=df)
        if broadcast_features := [
            name for name in small_features if self.n_values(name) > MAX_INLINED_VALUES
        ]:
            joined_df = self._broadcast(joined_df, broadcast_features, list(columns))
        inlined_features = [
            name for name in small_features if name not in broadcast_features
        ]
        default_exprs = {
            lookup_column_name(
                feature, column
            ): f"coalesce({quote_identifier(lookup_column_name(feature, column))}, {literal(default)})"
            for feature, (column, default) in product(features, columns.items())
            if feature not in inlined_features and default is not None
        }
        joined_df = with_columns(joined_df, default_exprs)
        return (
            self._inlined(joined_df, inlined_features, columns)
            if inlined_features
            else joined_df
        )
