"""SQL expression builders for strings, dates and coded values."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from wellsift.functions.sql import literal

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def full_match(expr: str, pattern: str) -> str:
    """Build a predicate that checks whether the entire string matches the regular expression."""
    return f"{expr} RLIKE " + literal(rf"\A(?:{pattern})\z")


def null_if_in(expr: str, placeholders: Sequence) -> str:
    """Replace placeholder values in `expr` with null."""
    return (
        f"if({expr} IN ({', '.join(map(literal, placeholders))}), NULL, {expr})"
        if placeholders
        else expr
    )


def map_with_default(expr: str, mapping: Mapping, default: str = "NULL") -> str:
    """Look up the value of `expr` in `mapping`, falling back to the SQL expression `default`."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expr} {cases} ELSE {default} END" if mapping else default


def name_key(expr: str, length: int = 3) -> str:
    """Build a normalised prefix key to match spelling variants: 'A/b_Cd' and 'abc d' both give '_abc_'."""
    return f"concat('_', lower(left(replace(replace(replace({expr}, '_'), ' '), '/'), {length})), '_')"


def parse_strict_date(expr: str) -> str:
    """Parse a strict yyyy-MM-dd date. Other formats and invalid dates become null."""
    return f"if({full_match(expr, ISO_DATE_PATTERN)}, try_cast({expr} AS date), NULL)"


def days_until(expr: str, end_date: datetime.date) -> str:
    """Count the days from the strict yyyy-MM-dd date in `expr` to `end_date`."""
    return f"datediff(DATE '{end_date.isoformat()}', {parse_strict_date(expr)})"
