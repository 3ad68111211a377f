"""DuckDB reference queries for the screening jobs."""

from collections.abc import Sequence

from wellsift.jobs.common_sql import (
    WITH_TABLES,
    cramers_v,
    each,
    discretise_five_bins,
    unpivot,
)
from wellsift.jobs.encoding_sql import (
    MEAN_COLUMN,
    WOE_COLUMNS,
    class_statistics,
    join_encodings,
)
from wellsift.waterpoints import CATEGORIES, CORE_CATEGORIES, MEASUREMENTS


def _as_categories(
    source: str, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    binned_sql = f"SELECT class, feature, value::VARCHAR AS value FROM {discretise_five_bins(unpivot(source, numeric_cols, 'class'))}"
    return (
        f"({binned_sql} UNION ALL {unpivot(source, categorical_cols, 'class')})"
        if categorical_cols
        else f"({binned_sql})"
    )


def _correlation(x: str, y: str) -> str:
    return f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1, corr({x}, {y}), NULL)"


def _screen_features(
    source: str, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> str:
    return f"""(
        SELECT feature, cramers_v, pearson, (cramers_v < 0.1 OR abs(pearson) < 0.1) IS NOT TRUE AS keep
        FROM {cramers_v(_as_categories(source, numeric_cols, categorical_cols))}
        LEFT JOIN (SELECT feature, {_correlation("value", "class")} AS pearson
                   FROM {unpivot(source, numeric_cols, "class")} GROUP BY feature) USING (feature))"""


_UNPIVOTED_MEASURES = unpivot("labelled", MEASUREMENTS, "class")
_ENCODED_COLUMNS = [
    f"{name}_{suffix}"
    for name in CORE_CATEGORIES
    for suffix in ("woe_0", "woe_1", "woe_2", "mean_target")
]

CONTINGENCY = f"""{WITH_TABLES}
SELECT feature, value, class, count(*) AS n
FROM {_as_categories("labelled", MEASUREMENTS, CORE_CATEGORIES)} WHERE value IS NOT NULL GROUP BY ALL"""

CRAMERS_V_RANKS = f"""{WITH_TABLES}
SELECT *, (row_number() OVER (ORDER BY round(cramers_v, 9) DESC NULLS LAST, feature))::INT AS rank
FROM {cramers_v(_as_categories("labelled", MEASUREMENTS, CATEGORIES))}"""

PEARSON = f"""{WITH_TABLES}
SELECT feature, count(value) AS n, {_correlation("value", "class")} AS pearson FROM {_UNPIVOTED_MEASURES} GROUP BY feature"""

SPEARMAN = f"""{WITH_TABLES},
ranked AS (
    SELECT feature, if(value IS NULL, NULL, rank() OVER by_value + count(*) OVER by_value) / 2 AS x,
           (rank() OVER by_class + count(*) OVER by_class) / 2 AS y
    FROM {_UNPIVOTED_MEASURES}
    WINDOW by_value AS (PARTITION BY feature, value IS NULL ORDER BY value),
           by_class AS (PARTITION BY feature, value IS NULL ORDER BY class))
SELECT feature, count(x) AS n, {_correlation("x", "y")} AS spearman FROM ranked GROUP BY feature"""

KENDALL = f"""{WITH_TABLES},
cells AS (SELECT feature, value, class, count(value) AS n FROM {_UNPIVOTED_MEASURES} GROUP BY ALL),
pairs AS (
    SELECT feature, sum(a.n * b.n * sign(b.value - a.value)) AS balance, sum(a.n * b.n) AS other_class
    FROM cells a JOIN cells b USING (feature) WHERE a.class < b.class GROUP BY feature),
ties AS (
    SELECT feature, sum(tied)::BIGINT AS n, (n * n - sum(tied * tied)) / 2 AS other_value
    FROM (SELECT feature, sum(n) AS tied FROM cells GROUP BY feature, value) GROUP BY feature)
SELECT feature, n, balance / nullif(sqrt(other_value * other_class), 0) AS kendall
FROM ties LEFT JOIN pairs USING (feature)"""

SCREENING_DECISIONS = (
    f"{WITH_TABLES} FROM {_screen_features('labelled', MEASUREMENTS, CATEGORIES)}"
)

TWO_STAGE_SCREENING_DECISIONS = f"""{WITH_TABLES},
raw_screen AS MATERIALIZED {_screen_features("labelled", MEASUREMENTS, CORE_CATEGORIES)},
learnt AS MATERIALIZED {class_statistics(CORE_CATEGORIES)},
encoded AS MATERIALIZED (
    SELECT class, {each("@", MEASUREMENTS)}, {each(f"{WOE_COLUMNS}, {MEAN_COLUMN}", CORE_CATEGORIES)}
    FROM {join_encodings("labelled", CORE_CATEGORIES)})
SELECT 1 AS screen, * FROM raw_screen
UNION ALL
SELECT 2, * FROM {_screen_features("encoded", [*MEASUREMENTS, *_ENCODED_COLUMNS], [])}
WHERE regexp_replace(feature, '_(woe_.|mean_target)$', '') IN (SELECT feature FROM raw_screen WHERE keep)"""
