"""Data profiling: column statistics, value distributions and redundant column detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from wellsift.distributed.lookups import ValueTable
from wellsift.distributed.order_statistics import quantiles
from wellsift.distributed.parallel import run_concurrently
from wellsift.functions.numbers import finite_or_null
from wellsift.functions.sql import (
    aggregate,
    aggregate_by_feature,
    aggregate_values,
    array,
    literal,
    melt,
    quote_identifier,
    select,
    create_local_df,
    with_columns,
)
from wellsift.operators.summary import as_doubles, summarise

QUARTILES = (0.25, 0.5, 0.75)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%; quartile rank error is at most 0.1%.
DISTINCT_SKETCH_BITS = 14
QUARTILE_SKETCH_ACCURACY = 1000


def _columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _nullify_infinities(df: DataFrame) -> DataFrame:
    return with_columns(
        df,
        {
            name: finite_or_null(quote_identifier(name))
            for name in _columns_of_type(df, FractionalType)
        },
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (feature, value, n) for each distinct non-null value in `columns`."""
    return aggregate_values(df, columns, ["value"], {"n": "count(*)"})


def _profile_columns(df: DataFrame, columns: Sequence[str], dtype: str) -> DataFrame:
    melted_df = melt(
        df, {name: f"cast({quote_identifier(name)} AS {dtype})" for name in columns}
    )
    mode_expr = "min(if(value IS NULL, NULL, struct(-n AS negated, value)))"
    return aggregate(
        aggregate(melted_df, ["feature", "value"], {"n": "count(*)"}),
        ["feature"],
        {
            "n_filled": "sum(if(value IS NULL, 0, n))",
            "n_null": "sum(if(value IS NULL, n, 0))",
            "n_distinct": "count(value)",
            "top": f"{mode_expr}.value" if dtype == "string" else "string(NULL)",
            "top_count": (
                f"-{mode_expr}.negated" if dtype == "string" else "bigint(NULL)"
            ),
        },
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column: null and distinct counts, plus a numeric summary or the mode."""
    df = _nullify_infinities(df)
    integral_columns = _columns_of_type(df, IntegralType)
    fractional_columns = _columns_of_type(df, FractionalType)
    numeric_columns = [*integral_columns, *fractional_columns]
    columns_by_type = {
        "bigint": integral_columns,
        "double": fractional_columns,
        "string": [name for name in df.columns if name not in numeric_columns],
    }
    counts_df = reduce(
        DataFrame.unionByName,
        [
            _profile_columns(df, columns, dtype)
            for dtype, columns in columns_by_type.items()
            if columns
        ],
    )
    count_rows, summaries, quartiles = run_concurrently(
        df.sparkSession,
        counts_df.collect,
        lambda: summarise(df, numeric_columns),
        lambda: quantiles(df, numeric_columns, QUARTILES),
    )
    counts = dict.fromkeys(df.columns, (0, 0, 0, None, None)) | {
        row.feature: row[1:] for row in count_rows
    }
    numeric_stats = {
        name: (s.mean, s.sample_deviation, s.low, *quartiles[name], s.high)
        for name, s in summaries.items()
    }
    return create_local_df(
        df.sparkSession,
        [
            (name, *count[:3], *numeric_stats.get(name, [None] * 7), *count[3:])
            for name, count in counts.items()
        ],
        "feature string, n_filled bigint, n_null bigint, n_distinct bigint, mean double, std double, "
        "min_value double, q25 double, median double, q75 double, max_value double, top string, top_count bigint",
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return exact non-null counts with approximate distinct counts and quartiles. Shuffles sketches, not raw values."""
    df = _nullify_infinities(df)
    hash_exprs = {
        name: f"if({quote_identifier(name)} IS NULL, NULL, xxhash64({quote_identifier(name)}))"
        for name in df.columns
    }
    distinct_expr = f"least(hll_sketch_estimate(hll_sketch_agg(value, {DISTINCT_SKETCH_BITS})), count(*))"
    counts_df = aggregate_values(
        df, hash_exprs, [], {"n_filled": "count(*)", "n_distinct": distinct_expr}
    )

    numeric_exprs = as_doubles(
        [*_columns_of_type(df, IntegralType), *_columns_of_type(df, FractionalType)]
    )
    percentile_expr = f"approx_percentile(value, {array(map(literal, QUARTILES))}, {QUARTILE_SKETCH_ACCURACY})"
    quartile_exprs = {
        name: f"{percentile_expr}[{index}]"
        for index, name in enumerate(("q25", "median", "q75"))
    }
    stats_df = counts_df.unionByName(
        aggregate_values(df, numeric_exprs, [], quartile_exprs),
        allowMissingColumns=True,
    )
    count_exprs = {
        name: f"coalesce(max({name}), 0)" for name in ("n_filled", "n_distinct")
    }
    return aggregate_by_feature(
        stats_df,
        df.columns,
        count_exprs | {name: f"max({name})" for name in quartile_exprs},
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, share and rank of each value in each column. Rank 1 is the most frequent."""
    counts = ValueTable.build(count_values(df, columns), {"n": "sum(n)"})
    ranked_df = counts.with_totals_before([F.desc("n"), "value"], {"ahead": "1"}).table
    return select(
        ranked_df,
        ["feature", "value", "n"],
        {"share": f"n / {counts.total('n')}", "rank": "ahead + 1"},
    )


def class_shares(df: DataFrame, label: str = "class") -> DataFrame:
    """Return the row count and share of each class."""
    return aggregate(df, [label], {"n": "count(*)"}).selectExpr(
        "*", "n / sum(n) OVER () AS share"
    )


def placeholder_counts(
    df: DataFrame,
    placeholders: Mapping[str, Sequence[float]],
    groups: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count placeholder and missing values for each column and column group.

    A group counts as a placeholder if all of its columns hold one, and as missing if any is null or non-finite.
    """
    count_exprs = {}
    for feature, columns in (
        {name: [name] for name in placeholders} | dict(groups)
    ).items():
        all_placeholders = " AND ".join(
            f"{quote_identifier(name)} IN ({', '.join(map(literal, placeholders[name]))})"
            for name in columns
        )
        any_missing = " OR ".join(
            f"{finite_or_null(quote_identifier(name))} IS NULL" for name in columns
        )
        count_exprs[feature] = (
            f"struct(count_if({all_placeholders}) AS n_zero, count_if({any_missing}) AS n_null)"
        )
    counts_df = melt(
        aggregate(df, [], {"_rows": "count(*)", **count_exprs}),
        list(count_exprs),
        keep=["_rows"],
    )
    return counts_df.selectExpr(
        "feature", "value.*", "try_divide(value.n_zero, _rows) AS zero_share"
    )


def group_statistics(
    df: DataFrame, group_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the non-null count, null count, mean and sample standard deviation of each column by group."""
    return aggregate(
        melt(
            df.filter(f"{quote_identifier(group_key)} IS NOT NULL"),
            columns,
            keep=[group_key],
        ),
        [group_key, "feature"],
        {
            "n_known": "count(value)",
            "n_unknown": "count_if(value IS NULL)",
            "mean": "avg(value)",
            "std": "stddev_samp(value)",
        },
    )


def count_dependency_violations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count the rows that violate the functional dependency of each (determinant, dependent) column pair.

    The result lists the determinant under `kept` and the dependent under `twin`.
    """
    pairs_expr = array(
        f"struct(string({quote_identifier(determinant)}) AS a, string({quote_identifier(dependent)}) AS b)"
        for determinant, dependent in pairs
    )
    pairs_df = (
        df.selectExpr(f"posexplode({pairs_expr}) AS (pair, value)")
        .selectExpr("pair", "value.*")
        .dropna()
    )
    joint_counts = aggregate(pairs_df, ["pair", "a", "b"], {"n": "count(*)"})
    marginal_counts = aggregate(
        melt(joint_counts, ["a", "b"], keep=["pair", "n"]),
        ["pair", "feature", "value"],
        {"n": "sum(n)", "most": "max(n)"},
    )
    total_exprs = {
        "n_rows": "sum(n) FILTER (WHERE feature = 'a')",
        "kept_values": "count_if(feature = 'a')",
        "twin_values": "count_if(feature = 'b')",
        "n_conflicts": "sum(n - most) FILTER (WHERE feature = 'a')",
    }
    names_df = create_local_df(
        df.sparkSession,
        [(i, *p) for i, p in enumerate(pairs)],
        "pair int, kept string, twin string",
    )
    report_df = names_df.join(
        aggregate(marginal_counts, ["pair"], total_exprs), "pair", "left"
    ).fillna(0)
    return select(
        report_df, ["kept", "twin", *total_exprs], {"redundant": "n_conflicts = 0"}
    )


def value_coverage(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str], min_count: int
) -> DataFrame:
    """For each column, count the scoring rows whose value is null, or is unseen, rare or common in the training data."""
    tagged_df = select(train_df, columns, {"_scored": "false"}).union(
        select(scoring_df, columns, {"_scored": "true"})
    )
    counts_df = aggregate(
        melt(tagged_df, columns, keep=["_scored"]),
        ["feature", "value"],
        {"trained": "count_if(NOT _scored)", "scored": "count_if(_scored)"},
    )
    return aggregate(
        counts_df,
        ["feature"],
        {
            "n_null": "sum(if(value IS NULL, scored, 0))",
            "n_unseen": "sum(if(value IS NOT NULL AND trained = 0, scored, 0))",
            "n_rare": f"sum(if(value IS NOT NULL AND trained > 0 AND trained < {min_count}, scored, 0))",
            "n_kept": f"sum(if(value IS NOT NULL AND trained >= {min_count}, scored, 0))",
            "unseen_values": "count_if(value IS NOT NULL AND trained = 0)",
        },
    )
