"""Seeded train/test splits and cross-validation folds with exact sizes.

Each row gets a pseudorandom value derived from its key. Order statistics of these values give the cut points,
so row assignment is a plain expression: it needs no sort or shuffle, and large classes cause no task skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from wellsift.distributed.order_statistics import order_statistics
from wellsift.functions.numbers import map_intervals, uniform_draw
from wellsift.functions.sql import quote_identifier, with_columns
from wellsift.roles import ColumnRoles

FOLDS = 5
TEST_FRACTION = 0.2


@dataclass(frozen=True)
class StratifiedSplitter:
    """Assigns each row to a named split by comparing its random draw with its stratum's cut points."""

    draw: str
    strata: tuple[str, ...]
    cuts: tuple[tuple[float, ...], ...]
    parts: tuple

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        draw_expr: str,
        strata: Sequence[str],
        split_labels: Sequence,
        get_split_sizes: Callable[[list[int]], list[list[int]]],
    ) -> StratifiedSplitter:
        """Compute the cut points. `get_split_sizes` maps the row counts of the strata to each stratum's split sizes."""

        def get_cut_ranks(sizes: list[int]) -> list[list[int]]:
            return [
                [end - 1 for end in accumulate(split_sizes[:-1])]
                for split_sizes in get_split_sizes(sizes)
            ]

        stratum_exprs = [f"if({stratum}, {draw_expr}, NULL)" for stratum in strata]
        sizes, draws = order_statistics(
            df,
            stratum_exprs,
            lambda counts: [set(ranks) - {-1} for ranks in get_cut_ranks(counts)],
        )
        cuts = tuple(
            tuple(draw_by_rank.get(rank, -1.0) for rank in ranks)
            for draw_by_rank, ranks in zip(draws, get_cut_ranks(sizes))
        )
        return cls(draw_expr, tuple(strata), cuts, tuple(split_labels))

    @property
    def expression(self) -> str:
        cases = (
            f"WHEN {s} THEN {map_intervals(self.draw, cuts, self.parts)}"
            for s, cuts in zip(self.strata, self.cuts)
        )
        return f"CASE {' '.join(cases)} END"

    def apply(self, df: DataFrame, output_column: str) -> DataFrame:
        return with_columns(df, {output_column: self.expression})


def _class_strata(roles: ColumnRoles) -> list[str]:
    return [f"{quote_identifier(roles.label)} = {c}" for c in roles.classes]


def with_split(
    df: DataFrame, roles: ColumnRoles, seed: int, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add a `split` column: 'test' for `test_share` of each class, rounded to the nearest row, and 'train' otherwise."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    if test_share == 0:
        return with_columns(df, {"split": "'train'"})

    def get_split_sizes(sizes: list[int]) -> list[list[int]]:
        test_sizes = [math.floor(n * test_share + 0.5) for n in sizes]
        return [[n_test, n - n_test] for n, n_test in zip(sizes, test_sizes)]

    draw_expr = uniform_draw([quote_identifier(roles.key)], seed, "split")
    return StratifiedSplitter.fit(
        df, draw_expr, _class_strata(roles), ("test", "train"), get_split_sizes
    ).apply(df, "split")


def stratified_sample(
    df: DataFrame, roles: ColumnRoles, seed: int, n_rows: int
) -> DataFrame:
    """Sample `n_rows` rows, or all rows if there are fewer, preserving class proportions to within one row."""

    def get_split_sizes(sizes: list[int]) -> list[list[int]]:
        total = max(sum(sizes), n_rows)
        sample_sizes = (
            end * n_rows // total - start * n_rows // total
            for start, end in pairwise([0, *accumulate(sizes)])
        )
        return [[n_sampled, n - n_sampled] for n, n_sampled in zip(sizes, sample_sizes)]

    draw_expr = uniform_draw([quote_identifier(roles.key)], seed, "sample")
    return df.filter(
        StratifiedSplitter.fit(
            df, draw_expr, _class_strata(roles), (True, False), get_split_sizes
        ).expression
    )


def fit_folds(
    df: DataFrame,
    roles: ColumnRoles,
    seed: int,
    repeat: int = 0,
    stratified: bool = False,
    folds: int = FOLDS,
) -> StratifiedSplitter:
    """Fit folds whose sizes differ by at most one row, both overall and, if stratified, within each class.

    Different values of `repeat` give independent folds.
    """

    def get_split_sizes(sizes: list[int]) -> list[list[int]]:
        # Allocate round-robin: each stratum resumes at the fold where the previous one stopped.
        sizes_and_offsets = zip(sizes, [0, *accumulate(sizes)])
        return [
            [
                n // folds + ((fold - offset) % folds < n % folds)
                for fold in range(folds)
            ]
            for n, offset in sizes_and_offsets
        ]

    draw_expr = uniform_draw(
        [quote_identifier(roles.key)],
        seed,
        f"{'stratified ' * stratified}folds {repeat}",
    )
    return StratifiedSplitter.fit(
        df,
        draw_expr,
        _class_strata(roles) if stratified else ["true"],
        range(folds),
        get_split_sizes,
    )


def approx_fold_expr(key: str, seed: int, folds: int = FOLDS) -> str:
    """Build a fold assignment expression without scanning the data. Fold sizes are equal only in expectation."""
    return (
        f"int({uniform_draw([quote_identifier(key)], seed, 'quick folds')} * {folds})"
    )
