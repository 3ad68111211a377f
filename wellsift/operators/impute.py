"""Missing value imputation using global means, group means, modes and k-nearest neighbours."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import vector
from wellsift.distributed.kdtree import DistanceMetric
from wellsift.distributed.lookups import LookupTable
from wellsift.distributed.neighbours import nearest_neighbours
from wellsift.distributed.parallel import run_concurrently
from wellsift.functions.sql import (
    aggregate,
    aggregate_values,
    array,
    literal,
    number,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.operators.summary import ColumnSummary, summarise


def fill_with_means(df: DataFrame, summaries: Mapping[str, ColumnSummary]) -> DataFrame:
    """Fill nulls with each column's mean from `summaries`, or 0 if the mean is undefined."""
    return with_columns(
        df,
        {
            name: f"coalesce({quote_identifier(name)}, {number(s.mean or 0)})"
            for name, s in summaries.items()
        },
    )


def most_frequent(df: DataFrame, column: str) -> str | None:
    """Return the most frequent non-null value of a column, breaking ties by the lowest value."""
    counts = aggregate(
        select(df, [], {"value": quote_identifier(column)}).dropna(),
        ["value"],
        {"n": "count(*)"},
    )
    mode_row = counts.orderBy(F.desc("n"), "value").first()
    return mode_row.value if mode_row else None


def fill_with_value(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Fill nulls in `column` with a constant."""
    return with_columns(
        df, {column: f"coalesce({quote_identifier(column)}, {literal(value)})"}
    )


def fill_from_column(df: DataFrame, column: str, fallback_column: str) -> DataFrame:
    """Fill nulls in `column` with the same row's value of `fallback_column`."""
    return with_columns(
        df,
        {
            column: f"coalesce({quote_identifier(column)}, {quote_identifier(fallback_column)})"
        },
    )


@dataclass(frozen=True)
class GroupMeanImputer:
    """Fills nulls with the group mean. Values stay null if the row has no group or the group has no mean."""

    means: LookupTable
    columns: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], group_keys: Sequence[str]
    ) -> GroupMeanImputer:
        mean_exprs = {
            f"_mean_{name}": f"avg({quote_identifier(name)})" for name in columns
        }
        return cls(
            LookupTable.build(aggregate(df, group_keys, mean_exprs), group_keys),
            tuple(columns),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce({quote_identifier(name)}, {quote_identifier('_mean_' + name)})"
            for name in self.columns
        }
        return select(with_columns(self.means.attach(df), fill_exprs), df.columns, {})


def _group_key_exprs(levels: Sequence[Sequence[str]]) -> list[str]:
    """Build a collision-free composite key expression for each level. The key is null if any key column is null."""
    encoded_keys = (
        ", ".join(
            f"'/', length({quote_identifier(key)}), ':', {quote_identifier(key)}"
            for key in keys
        )
        for keys in levels
    )
    return [f"concat('{level}', {keys})" for level, keys in enumerate(encoded_keys)]


@dataclass(frozen=True)
class HierarchicalModeImputer:
    """Fills nulls with the group mode from the first grouping level that has one.

    Groups and frequencies are computed before imputation. A row skips any level where one of its keys is null.
    """

    modes: LookupTable
    levels: tuple[tuple[str, ...], ...]
    columns: tuple[str, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], levels: Sequence[Sequence[str]]
    ) -> HierarchicalModeImputer:
        """Compute group modes. Only the finest levels scan the input; coarser levels roll up their counts."""
        finest_levels = [
            tuple(keys)
            for keys in levels
            if not any(set(keys) < set(other) for other in levels)
        ]
        rollups = defaultdict(list)
        for keys, key_expr in zip(levels, _group_key_exprs(levels)):
            rollups[
                next(finer for finer in finest_levels if set(keys) <= set(finer))
            ].append(key_expr)

        def count_by_group(keys: Sequence[str], key_exprs: Sequence[str]) -> DataFrame:
            base_counts = aggregate_values(
                df, columns, [*keys, "value"], {"n": "count(*)"}, using=keys
            )
            keyed_counts = base_counts.selectExpr(
                f"explode({array(key_exprs)}) AS _group", "feature", "value", "n"
            ).dropna()
            return (
                aggregate(keyed_counts, ["_group", "feature", "value"], {"n": "sum(n)"})
                if len(key_exprs) > 1
                else keyed_counts
            )

        counts = reduce(DataFrame.union, map(count_by_group, rollups, rollups.values()))
        # Spark uses a sort-based aggregate for the mode, and a leading numeric hash compares far faster than strings.
        hashed_counts = counts.selectExpr("xxhash64(_group, feature) AS number", "*")
        feature_modes = aggregate(
            hashed_counts,
            ["number", "_group", "feature"],
            {"mode": "min(struct(-n, value)).value"},
        )
        mode_maps = aggregate(
            feature_modes,
            ["_group"],
            {"by_name": "map_from_entries(collect_list(struct(feature, mode)))"},
        )
        modes_expr = array(f"by_name[{literal(name)}]" for name in columns)
        modes = select(
            mode_maps, ["_group"], {"_modes": f"cast({modes_expr} AS array<string>)"}
        )
        return cls(
            LookupTable.build(modes, ["_group"]),
            tuple(map(tuple, levels)),
            tuple(columns),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the fitted modes. Complete rows get a null join key to skip the lookup."""
        joined_df = with_columns(df, {"_complete": _all_not_null(self.columns)})
        mode_columns = []
        for level, key_expr in enumerate(_group_key_exprs(self.levels)):
            mode_columns.append(f"_modes_{level}")
            keyed_df = with_columns(
                joined_df, {"_group": f"if(_complete, NULL, {key_expr})"}
            )
            joined_df = self.modes.attach(keyed_df).withColumnRenamed(
                "_modes", mode_columns[-1]
            )
        fill_exprs = {
            name: f"coalesce({', '.join([quote_identifier(name), *(f'get({modes}, {index})' for modes in mode_columns)])})"
            for index, name in enumerate(self.columns)
        }
        return select(with_columns(joined_df, fill_exprs), df.columns, {})


@dataclass(frozen=True)
class KnnImputer:
    """Fills nulls with the mean of the `k` nearest training rows that have a value in that column (the donors).

    Distance is computed over the standardised `columns` that are non-null in both rows. Columns in `required`
    are not imputed, and a row missing any of them is neither imputed nor used as a donor. A null without
    donors falls back to the column's training mean. `allowed_error` is the (relative, absolute) tolerance on
    each donor's distance; a non-zero tolerance lets a search in dense data stop in its first cell.
    """

    donors: DataFrame
    summaries: dict[str, ColumnSummary]
    required: tuple[str, ...]
    k: int
    metric: DistanceMetric

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        required: Sequence[str] = (),
        key: str = "id",
        k: int = 5,
        allowed_error: tuple[float, float] = (0.0, 0.0),
    ) -> KnnImputer:
        targets = [name for name in columns if name not in required]
        null_count_expr = " + ".join(
            f"int({quote_identifier(name)} IS NULL)" for name in targets
        )
        eligible_df = df.filter(
            f"{null_count_expr} < {len(targets)} AND {_all_not_null(required)}"
        )
        donors = select(
            eligible_df, [], {"id": quote_identifier(key), "point": vector(columns)}
        )

        # Tune the search to the training null pattern so that imputed values do not depend on the input batch.
        demand_exprs = (
            f"coalesce(sum(if({quote_identifier(name)} IS NULL, 0, _gaps)), 0) + 1"
            for name in columns
        )
        summaries, counts = run_concurrently(
            df.sparkSession,
            lambda: summarise(df, columns),
            with_columns(df, {"_gaps": null_count_expr})
            .selectExpr(*demand_exprs)
            .first,
        )
        demand = np.array(
            [
                0 if targets == [name] else n / max(counts)
                for name, n in zip(columns, counts)
            ]
        )
        metric = DistanceMetric(
            np.array([s.scale for s in summaries.values()]), demand, *allowed_error
        )
        return cls(donors, summaries, tuple(required), k, metric)

    @property
    def targets(self) -> list[str]:
        return [name for name in self.summaries if name not in self.required]

    def fills(self, df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Return (`keys`..., feature, value, donor_ids) for each null to impute. `keys` must uniquely identify a row."""
        columns = list(self.summaries)
        point_expr = f"if({_all_not_null(self.required)}, {vector(columns)}, array_repeat(double(NULL), {len(columns)}))"
        null_indices = array(
            f"if({quote_identifier(name)} IS NULL, {columns.index(name)}, NULL)"
            for name in self.targets
        )
        queries = select(
            df, keys, {"point": point_expr, "wanted": f"explode({null_indices})"}
        ).filter("wanted IS NOT NULL")

        neighbours_df = nearest_neighbours(queries, self.donors, self.metric, self.k)
        donor_sum = " + ".join(
            f"coalesce(get(neighbours, {i}).payload, 0)" for i in range(self.k)
        )
        means = array(number(s.mean) for s in self.summaries.values())
        return select(
            neighbours_df,
            keys,
            {
                "feature": f"{array(map(literal, columns))}[wanted]",
                "value": f"coalesce(try_divide({donor_sum}, size(neighbours)), {means}[wanted])",
                "donor_ids": "sort_array(neighbours.id)",
            },
        )

    def apply(self, df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
        """Impute the target columns. Only rows with nulls are shuffled for the join with the imputed values."""
        pivot_exprs = {
            f"_fill_{name}": f"max(if(feature = {literal(name)}, value, NULL))"
            for name in self.targets
        }
        fills_df = aggregate(self.fills(df, keys), keys, pivot_exprs)
        joined_df = df.filter(f"NOT ({_all_not_null(self.targets)})").join(
            fills_df, list(keys), "left"
        )
        fill_exprs = {
            name: f"coalesce({quote_identifier(name)}, {quote_identifier('_fill_' + name)})"
            for name in self.targets
        }
        return df.filter(_all_not_null(self.targets)).union(
            select(with_columns(joined_df, fill_exprs), df.columns, {})
        )


def _all_not_null(columns: Sequence[str]) -> str:
    return (
        " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in columns)
        or "true"
    )
