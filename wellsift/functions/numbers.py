"""Numeric SQL expressions: cleaning, clipping, binning and deterministic random numbers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from wellsift.functions.sql import array, literal, number


def finite_or_null(x: str) -> str:
    """Cast `x` to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({x})) < double('inf'), double({x}), NULL)"


def clip(x: str, lower: float | None, upper: float | None) -> str:
    """Clip `x` to the given bounds. Nulls are preserved, and a bound of None is ignored."""
    lower_sql = number(lower)
    upper_sql = number(upper)
    return f"CASE WHEN {x} < {lower_sql} THEN {lower_sql} WHEN {x} > {upper_sql} THEN {upper_sql} ELSE {x} END"


def equal_width_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return the `n_bins` + 1 edges of equal-width bins from `low` to `high`."""
    return [low + i * (high - low) / n_bins for i in range(n_bins + 1)]


def map_intervals(x: str, edges: Sequence[float], labels: Sequence) -> str:
    """Map `x` to the label of its right-closed interval. `labels` must have one more element than `edges`."""
    cases = " ".join(
        f"WHEN {x} <= {number(edge)} THEN {literal(label)}"
        for edge, label in zip(edges, labels)
    )
    return f"CASE {cases} WHEN {x} IS NOT NULL THEN {literal(labels[-1])} END"


def inner_edges(low: float | None, high: float | None, n_bins: int) -> list[float]:
    """Return the interior edges of equal-width bins. If `low` equals `high`, every value falls in the middle bin."""
    if low == high:
        return [-math.inf] * (n_bins // 2) + [math.inf] * ((n_bins - 1) // 2)
    return equal_width_edges(low, high, n_bins)[1:-1]


def bin_index(x: str, edges: Iterable[str], right_closed: bool = True) -> str:
    """Return the zero-based bin index of `x`. A value on an edge falls in the lower bin if `right_closed` is set."""
    return (
        " + ".join(f"int({x} {'>' if right_closed else '>='} {edge})" for edge in edges)
        or f"int({x} * 0)"
    )


def grid_cell(x: str, low: str, high: str, n_cells: int) -> str:
    """Return the grid cell index of `x` on a plot axis from `low` to `high`.

    The maximum falls in the last cell. On a zero-length axis, every value maps to cell 0.
    """
    return f"int(least(floor(coalesce(try_divide({n_cells} * ({x} - {low}), {high} - {low}), 0)), {n_cells - 1}))"


def uniform_draw(keys: Sequence[str], seed: int, salt: str) -> str:
    """Return a deterministic uniform value in [0, 1), computed by hashing `keys`, `seed` and `salt`.

    Unlike `rand`, it is independent of row order and partitioning, and is stable across task retries.
    """
    hash_expr = f"xxhash64({literal(salt)}, bigint({seed}), {', '.join(keys)})"
    return f"(shiftrightunsigned({hash_expr}, 11) / {number(2**53)})"


def total(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced expression tree, so long sums do not overflow the optimiser's stack."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]


def argmax(scores: Sequence[str]) -> str:
    """Return the zero-based index of the largest non-null score, taking the first on ties."""
    return f"int(array_position({array(scores)}, array_max({array(scores)})) - 1)"
