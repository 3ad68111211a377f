"""Weight of evidence (WoE) and information value (IV) of category values, for each pair of classes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from wellsift.distributed.lookups import ValueTable
from wellsift.functions.sql import aggregate_by_feature, array
from wellsift.operators.association import class_counts
from wellsift.roles import ColumnRoles


def class_pairs(roles: ColumnRoles) -> list[tuple[int, int]]:
    """Return all (good, bad) class pairs, treating the lower class as good."""
    return list(combinations(roles.classes, 2))


def compute_woe(counts_df: DataFrame, pairs: Sequence[tuple[int, int]]) -> ValueTable:
    """Build a lookup table from per-value class counts, adding woe_<i> and iv_<i> for the i-th class pair.

    WoE is ln(proportion of the good class / proportion of the bad class). If a value occurs in only one of the two
    classes, its WoE is clipped to the feature's most extreme finite WoE on that side; if in neither, its WoE is 0.
    """
    odds = [f"try_divide(nullif(n_{good}, 0), n_{bad})" for good, bad in pairs]
    total_exprs = {f"n_{c}": f"sum(n_{c})" for pair in pairs for c in pair}
    total_exprs |= {
        f"{agg_func}_odds_{i}": f"{agg_func}({ratio})"
        for i, ratio in enumerate(odds)
        for agg_func in ("min", "max")
    }
    table = ValueTable.build(counts_df, total_exprs)

    woe_exprs, iv_exprs = {}, {}
    for i, (good, bad) in enumerate(pairs):
        total_good = table.total(f"n_{good}")
        total_bad = table.total(f"n_{bad}")
        min_odds = table.total(f"min_odds_{i}")
        max_odds = table.total(f"max_odds_{i}")
        finite_odds = f"coalesce({odds[i]}, CASE WHEN n_{good} > 0 THEN {max_odds} WHEN n_{bad} > 0 THEN {min_odds} END)"
        woe_exprs[f"woe_{i}"] = (
            f"coalesce(ln(try_divide({finite_odds}, try_divide({total_good}, {total_bad}))), 0)"
        )
        proportion_diff = (
            f"try_divide(n_{good}, {total_good}) - try_divide(n_{bad}, {total_bad})"
        )
        # Adding zero normalises -0.0 to 0.0.
        iv_exprs[f"iv_{i}"] = f"coalesce(woe_{i} * ({proportion_diff}), 0) + 0"
    return table.with_columns(woe_exprs).with_columns(iv_exprs)


def evidence_table(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return counts, weight of evidence and information value per feature, value and class pair."""
    pairs = class_pairs(roles)
    pair_structs = array(
        f"struct({good} AS good_class, {bad} AS bad_class, n_{good} AS n_good, n_{bad} AS n_bad, "
        f"woe_{i} AS woe, iv_{i} AS iv)"
        for i, (good, bad) in enumerate(pairs)
    )
    return compute_woe(class_counts(df, roles), pairs).table.selectExpr(
        "feature", "value", f"inline({pair_structs})"
    )


def information_value(
    df: DataFrame, roles: ColumnRoles, good: int = 0, bad: int = 1
) -> DataFrame:
    """Return (feature, n_values, information_value), measuring how well each feature separates the two classes."""
    woe_df = compute_woe(class_counts(df, roles), [(good, bad)]).table
    agg_exprs = {
        "n_values": "count(value)",
        "information_value": "coalesce(sum(iv_0), 0)",
    }
    return aggregate_by_feature(woe_df, roles.features, agg_exprs)
