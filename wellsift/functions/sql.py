"""Helpers for quoting SQL identifiers and literals, and DataFrame reshaping utilities shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral, Real

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names, or a mapping of output name to SQL expression.
Columns = Sequence[str] | Mapping[str, str]


def quote_identifier(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def literal(value: str | bool | float | None) -> str:
    """Format a Python scalar as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, Integral):
        return f"({value})"
    if isinstance(value, Real):
        return number(value)
    # Escape dollar signs to prevent Spark's ${...} variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from a mapping of field name to expression."""
    return f"struct({', '.join(f'{sql} AS {quote_identifier(name)}' for name, sql in fields.items())})"


def select(
    df: DataFrame, keep: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Select the `keep` columns followed by the named expressions."""
    return df.selectExpr(
        *map(quote_identifier, keep),
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in expressions.items()),
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection, preserving column order."""
    return (
        select(
            df,
            [],
            {name: quote_identifier(name) for name in df.columns} | dict(expressions),
        )
        if expressions
        else df
    )


def _to_named_expressions(columns: Columns) -> Mapping[str, str]:
    return (
        columns
        if isinstance(columns, Mapping)
        else {name: quote_identifier(name) for name in columns}
    )


def _to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return df.groupBy(*map(quote_identifier, keys)).agg(
        *_to_aliased_columns(expressions)
    )


def _explode_columns(
    df: DataFrame, columns: Columns, keep: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return the exploded rows (`keep`..., _place, value) and an expression mapping `_place` to its column name."""
    if not columns:
        return (
            select(df, keep, {"_place": "0", "value": "double(NULL)"}).where("false"),
            "''",
        )
    expressions = _to_named_expressions(columns)
    exploded_df = df.selectExpr(
        *map(quote_identifier, keep),
        f"posexplode({array(expressions.values())}) AS (_place, value)",
    )
    return exploded_df, f"{array(map(literal, expressions))}[_place]"


def melt(df: DataFrame, columns: Columns, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot `columns` to long format (`keep`..., feature, value). The columns must have a common type."""
    exploded_df, feature_expr = _explode_columns(df, columns, keep)
    return select(exploded_df, keep, {"feature": feature_expr, "value": "value"})


def per_column_literal(values: Iterable[float | None]) -> str:
    """Build an expression for `aggregate_values` that looks up a constant by source column position."""
    return f"{array(map(number, values))}[_place]"


def aggregate_values(
    df: DataFrame,
    columns: Columns,
    keys: Columns,
    expressions: Mapping[str, str],
    using: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the non-null values of each column in a single pass, returning (feature, `keys`..., aggregates...).

    Keys and aggregates may refer to `value` and to the columns named in `using`.
    """
    exploded_df, feature_expr = _explode_columns(df, columns, using)
    aggregated_df = (
        exploded_df.where("value IS NOT NULL")
        .groupBy("_place", *_to_aliased_columns(_to_named_expressions(keys)))
        .agg(*_to_aliased_columns(expressions))
    )
    return aggregated_df.selectExpr(
        f"{feature_expr} AS feature", *map(quote_identifier, [*keys, *expressions])
    )


def aggregate_by_feature(
    df: DataFrame, features: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Aggregate by `feature`, first adding a null row for each of `features` so that all appear in the result."""
    feature_expr = (
        f"explode(cast({array(map(literal, features))} AS array<string>)) AS feature"
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(feature_expr)
    return aggregate(
        df.unionByName(placeholder_df, allowMissingColumns=True),
        ["feature"],
        expressions,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted statistics as a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
