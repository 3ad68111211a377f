"""Prefix sums and row numbers over groups of any size.

A window function sorts each group in a single task. To avoid that, groups are split into contiguous slices,
prefix sums are computed within each slice, and the totals of preceding slices are added as offsets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellsift.distributed.scratch import materialise
from wellsift.distributed.sizes import max_group_rows
from wellsift.functions.sql import aggregate


def _sum_preceding(
    weight: str, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.expr(f"sum({weight})").over(window)


def _slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], weights: Mapping[str, str]
) -> DataFrame:
    """Return the totals of the preceding slices for every slice except the first in each group."""
    totals = {
        f"_before_{name}": f"coalesce(sum({weight}), 0)"
        for name, weight in weights.items()
    }
    offsets = {name: _sum_preceding(name, group_by, ["_slice"]) for name in totals}
    return (
        aggregate(sliced_df, [*group_by, "_slice"], totals)
        .withColumns(offsets)
        .dropna(subset=list(totals))
    )


def _add_prefix_sums(
    sliced_df: DataFrame,
    offsets_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, str],
) -> DataFrame:
    keys = [*group_by, "_slice"]
    local_sums_df = sliced_df.withColumns(
        {
            name: _sum_preceding(weight, keys, order_by)
            for name, weight in weights.items()
        }
    )
    totals = {
        name: F.expr(f"coalesce({name}, 0) + coalesce(_before_{name}, 0)")
        for name in weights
    }
    return (
        local_sums_df.join(offsets_df, keys, "left")
        .withColumns(totals)
        .drop("_slice", *(f"_before_{n}" for n in weights))
    )


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, str],
    largest_group: float = math.inf,
) -> DataFrame:
    """Add a column per weight with its sum over the group's preceding rows. A weight of 1 gives zero-based row numbers.

    `order_by` must be unique within each group, and the `group_by` columns must not be null. If `largest_group`
    gives a known maximum row count that fits in one task, a plain window is used without slicing.
    """
    if largest_group <= max_group_rows(df.sparkSession):
        return df.withColumns(
            {
                name: F.zeroifnull(_sum_preceding(sql, group_by, order_by))
                for name, sql in weights.items()
            }
        )
    # Range boundaries are sampled, so materialise the slices to keep them consistent across both reads.
    sliced_df = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # Safe to broadcast: only groups that cross a range boundary have offsets, so there are fewer rows than partitions.
    return _add_prefix_sums(
        sliced_df,
        F.broadcast(_slice_offsets(sliced_df, group_by, weights)),
        group_by,
        order_by,
        weights,
    )


def renumber(
    df: DataFrame,
    group_by: Sequence[str],
    sort_key: str,
    name: str,
    slice_rows: int = 65_536,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group as column `name`, ordered by `sort_key`.

    `sort_key` must be a non-negative integer column that is unique within each group.
    """
    sliced_df = df.withColumn("_slice", F.expr(f"{sort_key} DIV {slice_rows}"))
    return _add_prefix_sums(
        sliced_df,
        _slice_offsets(sliced_df, group_by, {name: "1"}),
        group_by,
        [sort_key],
        {name: "1"},
    )
