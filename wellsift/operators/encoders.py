"""Categorical feature encoders, all fitted from a single table of per-value counts."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, product

from pyspark.sql import DataFrame

from wellsift.distributed.lookups import ValueTable, lookup_column_name
from wellsift.distributed.parallel import map_concurrently
from wellsift.distributed.scratch import materialise
from wellsift.functions.sql import (
    aggregate,
    aggregate_values,
    array,
    literal,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.functions.values import map_with_default
from wellsift.operators.association import class_count_aggregates
from wellsift.operators.evidence import class_pairs, compute_woe
from wellsift.roles import ColumnRoles, out_of_fold_column

ENCODERS = (
    "onehot",
    "binary",
    "count",
    "ordinal",
    "woe",
    "ordinal_target",
    "mean_target",
)
SUPERVISED_ENCODERS = frozenset({"woe", "ordinal_target", "mean_target"})
DEFAULT_ENCODERS = ("woe", "mean_target")

# Upper limit on the number of indicators that can be used as table columns or named model inputs.
MAX_NAMED_INDICATORS = 100_000


def validate_encoders(encoders: Sequence[str]) -> None:
    """Raise ValueError if any encoder name is unknown."""
    for name in encoders:
        if name not in ENCODERS:
            raise ValueError(
                f"unknown encoder {name!r}; choose from {', '.join(ENCODERS)}"
            )


def _fit_encoding_table(
    df: DataFrame, roles: ColumnRoles, encoders: set[str]
) -> ValueTable:
    """Build a lookup table with one row per (feature, value) and the columns required by `encoders`."""
    needs_label = bool(encoders & SUPERVISED_ENCODERS)
    needs_first_key = bool(encoders & {"ordinal", "binary"})
    agg_exprs = (
        class_count_aggregates(roles)
        | {"mean_target": f"avg({quote_identifier(roles.label)})"}
        if needs_label
        else {"n": "count(*)"}
    )
    if needs_first_key:
        agg_exprs["first_key"] = f"min({quote_identifier(roles.key)})"
    extra_cols = [roles.label] * needs_label + [roles.key] * needs_first_key
    return _encoding_table_from_counts(
        aggregate_values(df, roles.categorical, ["value"], agg_exprs, extra_cols),
        roles,
        encoders,
    )


def _fit_out_of_fold_tables(
    df: DataFrame,
    roles: ColumnRoles,
    encoders: set[str],
    fold_expr: str,
    folds: Sequence[int],
) -> list[ValueTable]:
    """Fit one out-of-fold lookup table per fold for the supervised `encoders`. Rows are counted once, grouped by fold."""
    count_exprs = class_count_aggregates(roles)
    folds_df = with_columns(df, {"_fold": fold_expr})
    group_keys = ["value", "_fold"]
    extra_cols = [roles.label, "_fold"]
    fold_counts_df = materialise(
        aggregate_values(
            folds_df, roles.categorical, group_keys, count_exprs, extra_cols
        )
    )
    label_sum = " + ".join(f"{c} * n_{c}" for c in roles.classes)
    agg_exprs = {name: f"sum({name})" for name in count_exprs} | {
        "mean_target": f"sum({label_sum}) / sum(n)"
    }

    def fit_fold(fold: int) -> ValueTable:
        return _encoding_table_from_counts(
            aggregate(
                fold_counts_df.filter(f"_fold != {fold}"),
                ["feature", "value"],
                agg_exprs,
            ),
            roles,
            encoders,
        )

    return map_concurrently(df.sparkSession, fit_fold, folds)


def _encoding_table_from_counts(
    counts_df: DataFrame, roles: ColumnRoles, encoders: set[str]
) -> ValueTable:
    table = (
        compute_woe(counts_df, class_pairs(roles))
        if "woe" in encoders
        else ValueTable.build(counts_df)
    )
    if encoders & {"ordinal", "binary"}:
        table = table.with_totals_before(["first_key", "value"], {"ordinal": "1"})
    if "ordinal_target" in encoders:
        table = table.with_totals_before(
            ["mean_target", "value"], {"ordinal_target": "1"}
        )
    if "onehot" in encoders:
        table = table.with_totals_before(["value"], {"place": "1"})
    return table


@dataclass(frozen=True)
class OneHotEncoding:
    """One-hot encoding with one indicator per training value, ordered by feature and then by value.

    With `pairs_as_one`, a feature with exactly two values drops the indicator for the first one.
    """

    values: ValueTable
    features: tuple[str, ...]
    pairs_as_one: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], pairs_as_one: bool = True
    ) -> OneHotEncoding:
        return cls(
            _fit_encoding_table(
                df, ColumnRoles(categorical=tuple(features)), {"onehot"}
            ),
            tuple(features),
            pairs_as_one,
        )

    def _skipped(self, feature: str) -> int:
        return int(self.pairs_as_one and self.values.n_values(feature) == 2)

    def _starts(self) -> list[int]:
        return [
            0,
            *accumulate(
                self.values.n_values(name) - self._skipped(name)
                for name in self.features
            ),
        ]

    @property
    def width(self) -> int:
        return self._starts()[-1]

    def indicated_values(self) -> dict[str, tuple[str, ...]]:
        """Return each feature's values that have an indicator, in indicator order."""
        if self.width > MAX_NAMED_INDICATORS:
            raise ValueError(
                f"{self.width} indicators are too many to name; group rare values first"
            )
        rows = sorted(
            self.values.table.selectExpr("place", "feature", "value").collect()
        )
        return {
            name: tuple(row.value for row in rows if row.feature == name)[
                self._skipped(name) :
            ]
            for name in self.features
        }

    def _attached(
        self, df: DataFrame, offsets: Sequence[int], missing: int
    ) -> tuple[DataFrame, list[str]]:
        """Look up each feature's indicator position plus its offset; return the DataFrame and the added column names."""
        skipped_expr = map_with_default(
            "feature", {name: self._skipped(name) for name in self.features}
        )
        offset_expr = map_with_default("feature", dict(zip(self.features, offsets)))
        table = self.values.with_columns(
            {"position": f"int(nullif(place - {skipped_expr}, -1) + {offset_expr})"}
        )
        position_cols = [
            quote_identifier(lookup_column_name(name, "position"))
            for name in self.features
        ]
        return table.attach(df, self.features, {"position": missing}), position_cols

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace each feature with the 1-based index of its active indicator, or 0 if none is active."""
        indexed_df, position_cols = self._attached(
            df, [1] * len(self.features), missing=0
        )
        return select(
            with_columns(indexed_df, dict(zip(self.features, position_cols))),
            df.columns,
            {},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the sparse representation: `width`, and the `positions` and `names` of each row's active indicators."""
        indexed_df, position_cols = self._attached(df, self._starts(), missing=-1)
        name_exprs = (
            f"if({position} < 0, '', concat({literal(name + '_')}, {quote_identifier(name)}, '_onehot'))"
            for name, position in zip(self.features, position_cols)
        )
        sparse_exprs = {
            "width": f"int({self.width})",
            "positions": f"array_remove({array(position_cols)}, -1)",
            "names": f"array_remove({array(name_exprs)}, '')",
        }
        return select(indexed_df, df.columns, sparse_exprs)


def _column_suffixes(values: Sequence[str]) -> dict[str, str]:
    """Map values to safe, unique column suffixes, since Spark ignores case and expands ${...} in column names."""
    suffixes, seen = {}, set()
    for value in values:
        suffix = value.replace("${", "$(")
        while suffix.lower() in seen:
            suffix += "~"
        seen.add(suffix.lower())
        suffixes[value] = suffix
    return suffixes


@dataclass(frozen=True)
class CategoryEncoder:
    """Applies any combination of encoders to the same string columns; each reads the source, never another's output.

    encoder         columns                     null or unseen value
    woe             <f>_woe_<i> per class pair  0
    mean_target     <f>_mean_target             null
    ordinal_target  <f>_ordinal_target          null
    ordinal         <f>_ordinal                 null
    count           <f>_count                   null
    binary          <f>_<digit>_binary          all 0
    onehot          <f>_<value>_onehot          all 0
    """

    values: ValueTable
    roles: ColumnRoles
    encoders: tuple[str, ...]
    indicated: dict[str, tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        roles: ColumnRoles,
        encoders: Sequence[str] = DEFAULT_ENCODERS,
    ) -> CategoryEncoder:
        validate_encoders(encoders)
        table = _fit_encoding_table(df, roles, set(encoders))
        onehot_values = (
            OneHotEncoding(table, roles.categorical).indicated_values()
            if "onehot" in encoders
            else {}
        )
        return cls(table, roles, tuple(encoders), onehot_values)

    def _looked_up(self, encoder: str) -> dict[str, float | None]:
        """Map each column of `values` that an encoder needs to its default for null or unseen values."""
        if encoder == "woe":
            return {f"woe_{i}": 0.0 for i in range(len(class_pairs(self.roles)))}
        return dict.fromkeys(
            {"binary": ["ordinal"], "count": ["n"], "onehot": []}.get(
                encoder, [encoder]
            )
        )

    def _encoded(self, feature: str, encoder: str) -> dict[str, str]:
        """Build an encoder's output expressions for one feature, using the lookup columns that `apply` attaches."""
        lookup_cols = [
            quote_identifier(lookup_column_name(feature, column))
            for column in self._looked_up(encoder)
        ]
        if encoder == "woe":
            suffixes = (
                [f"woe_{i}" for i in range(len(lookup_cols))]
                if len(lookup_cols) > 1
                else ["woe"]
            )
            return {
                f"{feature}_{suffix}": woe_col
                for suffix, woe_col in zip(suffixes, lookup_cols)
            }
        if encoder == "binary":
            code = f"coalesce({lookup_cols[0]} + 1, 0)"
            n_bits = max(self.values.n_values(feature).bit_length(), 1)
            return {
                f"{feature}_{i}_binary": f"int(bit_get({code}, {n_bits - 1 - i}))"
                for i in range(n_bits)
            }
        if encoder == "onehot":
            return {
                f"{feature}_{suffix}_onehot": f"int({quote_identifier(feature)} <=> {literal(value)})"
                for value, suffix in _column_suffixes(self.indicated[feature]).items()
            }
        return {f"{feature}_{encoder}": lookup_cols[0]}

    def columns(self, feature: str, encoder: str) -> list[str]:
        """Return an encoder's output column names for one feature."""
        return list(self._encoded(feature, encoder))

    @property
    def output_roles(self) -> ColumnRoles:
        """The column roles after `apply`, when every feature is numeric."""
        encoded_cols = [
            name
            for feature in self.roles.categorical
            for e in self.encoders
            for name in self.columns(feature, e)
        ]
        return replace(
            self.roles, numeric=(*self.roles.numeric, *encoded_cols), categorical=()
        )

    def apply(
        self, df: DataFrame, keep_sources: bool = False, fold: int | None = None
    ) -> DataFrame:
        """Add the encoded columns, and drop the source columns unless `keep_sources` is set.

        If the encoder was fitted with `fold` held out, its columns are named by `roles.out_of_fold_column`.
        """
        source_cols = self.roles.categorical
        output_exprs = {}
        for feature, encoder in product(source_cols, self.encoders):
            output_exprs |= {
                out_of_fold_column(name, fold): sql
                for name, sql in self._encoded(feature, encoder).items()
            }
        lookup_defaults = ChainMap(*map(self._looked_up, self.encoders))
        passthrough_cols = [
            name for name in df.columns if keep_sources or name not in source_cols
        ]
        return select(
            (
                self.values.attach(df, source_cols, lookup_defaults)
                if lookup_defaults
                else df
            ),
            passthrough_cols,
            output_exprs,
        )

    def relearn(
        self, labelled_df: DataFrame, folds_by_expr: Mapping[str, Sequence[int]]
    ) -> DataFrame:
        """Add out-of-fold encodings by refitting the supervised encoders with each fold held out.

        This prevents target leakage: a model scored on a fold gets no input derived from that fold's labels.
        `folds_by_expr` maps each cross-validation repeat's fold assignment expression to the folds it can produce.
        """
        supervised_encoders = tuple(
            name for name in self.encoders if name in SUPERVISED_ENCODERS
        )
        encoded_df = labelled_df
        for fold_expr, folds in folds_by_expr.items() if supervised_encoders else ():
            tables = _fit_out_of_fold_tables(
                labelled_df, self.roles, set(supervised_encoders), fold_expr, folds
            )
            for fold, table in zip(folds, tables):
                encoded_df = replace(
                    self, values=table, encoders=supervised_encoders
                ).apply(encoded_df, keep_sources=True, fold=fold)
        return encoded_df
