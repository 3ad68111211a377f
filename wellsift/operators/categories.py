"""Categorical data cleaning: synonym mapping, text normalisation, binary flag encoding and rare category grouping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wellsift.distributed.lookups import ValueTable, lookup_column_name
from wellsift.functions.sql import (
    aggregate,
    literal,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.functions.values import name_key, null_if_in, map_with_default
from wellsift.operators.profile import count_values

RARE = "Rare"
PROBE_ROWS = 200


def recode(
    df: DataFrame,
    columns: Sequence[str],
    synonyms: Mapping[str, Mapping[str, str]],
    null_values: Sequence[str],
) -> DataFrame:
    """Map each column's synonyms to canonical values, and replace `null_values` with null in all `columns`."""
    default_exprs = {
        name: null_if_in(quote_identifier(name), null_values) for name in columns
    }
    return with_columns(
        df,
        {
            name: map_with_default(
                quote_identifier(name), synonyms.get(name, {}), default_exprs[name]
            )
            for name in columns
        },
    )


def normalize_text_columns(
    df: DataFrame, null_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Normalise each free-text column in `null_values` to short keys, after replacing its listed values with null."""
    return with_columns(
        df,
        {
            name: name_key(null_if_in(quote_identifier(name), values))
            for name, values in null_values.items()
        },
    )


@dataclass(frozen=True)
class BinaryFlagEncoder:
    """Encodes columns with exactly two distinct values as 0/1. `columns` maps each to (type, min, max) as strings."""

    columns: dict[str, tuple[str, str, str]]

    @classmethod
    def fit(cls, df: DataFrame, candidates: Sequence[str]) -> BinaryFlagEncoder:
        """Find non-constant columns with no values between their min and max, using two scans and no distinct count."""
        dtypes = dict(df.dtypes)
        value_exprs = {
            name: (
                f"nanvl({quote_identifier(name)}, NULL)"
                if dtypes[name] in ("float", "double")
                else quote_identifier(name)
            )
            for name in candidates
        }
        # Three distinct values in the first rows rule a column out, which avoids a full scan of most columns.
        first_rows = select(df, [], value_exprs).head(PROBE_ROWS)
        bounds_exprs = {
            name: f"if(min({x}) < max({x}), array(string(min({x})), string(max({x}))), NULL)"
            for name, x in value_exprs.items()
            if len({row[name] for row in first_rows} - {None}) <= 2
        }
        bounds = (
            aggregate(df, [], bounds_exprs).first().asDict() if bounds_exprs else {}
        )
        candidate_encoder = cls(
            {name: (dtypes[name], *pair) for name, pair in bounds.items() if pair}
        )
        if not candidate_encoder.columns:
            return candidate_encoder
        check_exprs = {
            name: f"count({flag}) = count({value_exprs[name]})"
            for name, flag in candidate_encoder.expressions().items()
        }
        is_binary = aggregate(df, [], check_exprs).first()
        return cls(
            {
                name: spec
                for name, spec in candidate_encoder.columns.items()
                if is_binary[name]
            }
        )

    def expressions(self) -> dict[str, str]:
        """Build SQL expressions that map the lower value to 0, the higher to 1, and anything else to null."""
        return {
            name: f"""CASE {quote_identifier(name)} WHEN cast({literal(low)} AS {dtype}) THEN 0
                                         WHEN cast({literal(high)} AS {dtype}) THEN 1 END"""
            for name, (dtype, low, high) in self.columns.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        return with_columns(df, self.expressions())


@dataclass(frozen=True)
class RareCategoryGrouper:
    """Replaces values with too few training rows with 'Rare', and optionally drops columns that end up constant."""

    kept_values: ValueTable
    columns: tuple[str, ...]
    dropped: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        min_count: int,
        drop_constant: bool = True,
    ) -> RareCategoryGrouper:
        grouped_expr = f"if(n >= {min_count}, value, {literal(RARE)}) AS value"
        kept_values = ValueTable.build(
            count_values(df, columns)
            .selectExpr("feature", grouped_expr, "1 AS kept")
            .distinct()
        )
        dropped = tuple(
            name
            for name in columns
            if drop_constant and kept_values.n_values(name) == 1
        )
        return cls(
            kept_values, tuple(name for name in columns if name not in dropped), dropped
        )

    def apply(self, df: DataFrame) -> DataFrame:
        grouped_exprs = {}
        for name in self.columns:
            value_col = quote_identifier(name)
            kept_col = quote_identifier(lookup_column_name(name, "kept"))
            grouped_exprs[name] = (
                f"if({value_col} IS NOT NULL AND {kept_col} IS NULL, {literal(RARE)}, {value_col})"
            )
        output_exprs = {
            name: grouped_exprs.get(name, quote_identifier(name))
            for name in df.columns
            if name not in self.dropped
        }
        return select(
            self.kept_values.attach(df, self.columns, {"kept": None}), [], output_exprs
        )
