"""DuckDB reference queries for the categorical encoding jobs."""

from collections.abc import Sequence

from wellsift.jobs.common_sql import WITH_TABLES, each, unpivot
from wellsift.jobs.encoding import ENCODED_FEATURES, ONE_HOT_FEATURES
from wellsift.waterpoints import CATEGORIES, CORE_CATEGORIES, MEASUREMENTS


def _woe_subquery(features: Sequence[str]) -> str:
    return f"""(
        WITH counts AS (
            SELECT feature, value, good_class, bad_class,
                   count(*) FILTER (class = good_class) AS n_good, count(*) FILTER (class = bad_class) AS n_bad
            FROM {unpivot("labelled", features, "class")}, (VALUES (0, 1), (0, 2), (1, 2)) p(good_class, bad_class)
            WHERE value IS NOT NULL GROUP BY ALL),
        shares AS (
            SELECT *, n_good / nullif(sum(n_good) OVER pair, 0) AS g, n_bad / nullif(sum(n_bad) OVER pair, 0) AS b,
                   ln(nullif(g, 0) / nullif(b, 0)) AS finite
            FROM counts WINDOW pair AS (PARTITION BY feature, good_class, bad_class))
        SELECT * EXCLUDE (g, b, finite),
               coalesce(finite, CASE WHEN g > 0 THEN max(finite) OVER pair
                                     WHEN b > 0 THEN min(finite) OVER pair END, 0) AS woe,
               coalesce(woe * (g - b), 0) AS iv
        FROM shares WINDOW pair AS (PARTITION BY feature, good_class, bad_class))"""


def class_statistics(features: Sequence[str]) -> str:
    """Build a subquery (feature, value, weights, mean) of WoE values and target means over the labelled rows."""
    return f"""(
        FROM (SELECT feature, value, list(woe ORDER BY good_class, bad_class) AS weights
              FROM {_woe_subquery(features)} GROUP BY ALL)
        JOIN (SELECT feature, value, sum(class) / count(*) AS mean
              FROM {unpivot("labelled", features, "class")} GROUP BY ALL) USING (feature, value))"""


def join_encodings(source: str, features: Sequence[str]) -> str:
    """Left join `source` to the `learnt` lookup table once per feature, aliased as <feature>_entry."""
    join_template = (
        "LEFT JOIN (FROM learnt WHERE feature = '@') @_entry ON @_entry.value = @"
    )
    return f"{source} {each(join_template, features, ' ')}"


def _encoded(
    lookup_query: str,
    column_template: str,
    features: Sequence[str] = ENCODED_FEATURES,
    keep: str = "dataset, id",
) -> str:
    return f"""{WITH_TABLES}, learnt AS MATERIALIZED ({lookup_query})
    SELECT {keep}, {each(column_template, features)} FROM {join_encodings("stacked", features)}"""


WOE_COLUMNS = ", ".join(
    f"coalesce(@_entry.weights[{i + 1}], 0) AS @_woe_{i}" for i in range(3)
)
MEAN_COLUMN = "@_entry.mean AS @_mean_target"
_TRAINING_VALUES = f"{unpivot('train', ENCODED_FEATURES)} WHERE value IS NOT NULL GROUP BY feature, value"

WOE_TABLE = f"{WITH_TABLES} FROM {_woe_subquery(ENCODED_FEATURES)}"

INFORMATION_VALUES = f"""{WITH_TABLES}
SELECT feature, count(value) AS n_values, coalesce(fsum(iv), 0) AS information_value,
       (row_number() OVER (ORDER BY round(information_value, 9) DESC, feature))::INT AS rank
FROM (VALUES {each("('@')", CATEGORIES)}) f(feature)
LEFT JOIN (FROM {_woe_subquery(CATEGORIES)} WHERE bad_class = 1) USING (feature) GROUP BY feature"""

WOE_ENCODED = _encoded(class_statistics(ENCODED_FEATURES), WOE_COLUMNS)

TARGET_MEAN_ENCODED = _encoded(class_statistics(ENCODED_FEATURES), MEAN_COLUMN)

TARGET_ORDINAL_ENCODED = _encoded(
    f"""SELECT *, row_number() OVER (PARTITION BY feature ORDER BY mean, value) - 1 AS place
        FROM {class_statistics(ENCODED_FEATURES)}""",
    "@_entry.place AS @_ordinal_target",
)

ORDINAL_AND_BINARY_ENCODED = _encoded(
    f"""SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY min(id)) AS place
        FROM {_TRAINING_VALUES}""",
    """@_entry.place - 1 AS @_ordinal,
       split(lpad(bin(coalesce(@_entry.place, 0)),
                  (SELECT len(bin(count(*)))::INT FROM learnt WHERE feature = '@'), '0'), '')::INT[] AS @_binary""",
)

COUNT_ENCODED = _encoded(
    f"SELECT feature, value, count(*) AS n FROM {_TRAINING_VALUES}",
    "@_entry.n AS @_count",
)

ONE_HOT_ENCODED = f"""{WITH_TABLES},
indicated AS (
    FROM (SELECT DISTINCT feature, value FROM {unpivot("train", ONE_HOT_FEATURES)} WHERE value IS NOT NULL)
    WINDOW own AS (PARTITION BY feature) QUALIFY count(*) OVER own <> 2 OR value = max(value) OVER own),
indicators AS (
    SELECT *, feature || '_' || value || '_onehot' AS name,
           (row_number() OVER (ORDER BY list_position([{each("'@'", ONE_HOT_FEATURES)}], feature), value) - 1)::INT AS i
    FROM indicated)
SELECT dataset, id, (SELECT count(*)::INT FROM indicators) AS width,
       coalesce(list(i ORDER BY i) FILTER (i >= 0), []) AS positions,
       coalesce(list(name ORDER BY i) FILTER (i >= 0), []) AS names
FROM {unpivot("stacked", ONE_HOT_FEATURES, "dataset, id")} LEFT JOIN indicators USING (feature, value)
GROUP BY dataset, id"""

STACKED_ENCODINGS = _encoded(
    class_statistics(CORE_CATEGORIES),
    f"{WOE_COLUMNS}, {MEAN_COLUMN}",
    CORE_CATEGORIES,
    keep=f"dataset, id, {each('@', MEASUREMENTS)}",
)
