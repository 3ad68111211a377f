"""DuckDB reference queries for the profiling jobs."""

from wellsift.jobs.common_sql import WITH_TABLES, each, unpivot
from wellsift.sources.tables import RECORD_FIELDS
from wellsift.waterpoints import (
    CATEGORIES,
    COORDINATES,
    MEASUREMENT_PLACEHOLDERS,
    POSITION,
    REDUNDANT_COLUMN_PAIRS,
)

_TEXT_COLUMNS = [
    name for name, dtype in RECORD_FIELDS.items() if dtype in ("string", "boolean")
]
_NUMERIC_COLUMNS = [name for name in RECORD_FIELDS if name not in _TEXT_COLUMNS]
_COUNT_AGGREGATES = "'@' AS feature, count(x) AS n_filled, count(*) - count(x) AS n_null, count(DISTINCT x) AS n_distinct"
_NUMERIC_PROFILE = f"""
SELECT {_COUNT_AGGREGATES}, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min_value,
       quantile_cont(x::DOUBLE, 0.25) AS q25, quantile_cont(x::DOUBLE, 0.5) AS median,
       quantile_cont(x::DOUBLE, 0.75) AS q75, max(x)::DOUBLE AS max_value
FROM (SELECT if(isfinite(@::DOUBLE), @, NULL) AS x FROM waterpoints)"""
_TEXT_PROFILE = f"""
SELECT {_COUNT_AGGREGATES}, any_value(x ORDER BY n DESC, x) AS top, nullif(max(n), 0) AS top_count
FROM (SELECT @::VARCHAR AS x, count(@) OVER (PARTITION BY @) AS n FROM waterpoints)"""

COLUMN_OVERVIEW = f"""
({each(_NUMERIC_PROFILE, _NUMERIC_COLUMNS, " UNION ALL ")}) UNION ALL BY NAME ({each(_TEXT_PROFILE, _TEXT_COLUMNS, " UNION ALL ")})"""

CLASS_DISTRIBUTION = f"""{WITH_TABLES}
SELECT class, status_group, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled JOIN waterpoint_labels USING (id) GROUP BY class, status_group"""

VALUE_COUNTS = f"""{WITH_TABLES}
SELECT feature, value, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS rank
FROM {unpivot("train", CATEGORIES)} WHERE value IS NOT NULL GROUP BY feature, value"""

ZERO_COUNTS = f"""
WITH points AS (SELECT * REPLACE (if(latitude = -2e-08, 0, latitude) AS latitude) FROM waterpoints),
flags(feature, zero, known) AS (
    {each("SELECT '@', @ = 0, isfinite(@::DOUBLE) FROM points", MEASUREMENT_PLACEHOLDERS, " UNION ALL ")}
    UNION ALL
    SELECT 'position', {each("@ = 0", POSITION, " AND ")}, {each("isfinite(@::DOUBLE)", POSITION, " AND ")} FROM points)
SELECT feature, count(*) FILTER (zero) AS n_zero, count(*) FILTER (known IS NOT TRUE) AS n_null,
       n_zero / count(*) AS zero_share
FROM flags GROUP BY feature"""

COORDINATE_SPREAD = f"""{WITH_TABLES}
SELECT region, feature, count(value) AS n_known, count(*) - count(value) AS n_unknown,
       avg(value) AS mean, stddev_samp(value) AS std
FROM {unpivot("train", COORDINATES, "region")} WHERE region IS NOT NULL GROUP BY region, feature"""

REDUNDANT_COLUMN_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{retained_col}' AS kept, '{redundant_col}' AS twin, coalesce(sum(n), 0)::BIGINT AS n_rows,
           count(DISTINCT a) AS kept_values, count(DISTINCT b) AS twin_values,
           coalesce(sum(n) FILTER (place > 1), 0)::BIGINT AS n_conflicts, n_conflicts = 0 AS redundant
    FROM (SELECT {retained_col} AS a, {redundant_col} AS b, count(*) AS n, row_number() OVER (PARTITION BY a ORDER BY n DESC) AS place
          FROM waterpoints WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)"""
    for retained_col, redundant_col in REDUNDANT_COLUMN_PAIRS
)

UNSEEN_VALUES = f"""{WITH_TABLES},
trained AS (SELECT feature, value, count(*) AS n FROM {unpivot("train", CATEGORIES)} GROUP BY ALL)
SELECT feature, count(*) - count(value) AS n_null, count(value) FILTER (n IS NULL) AS n_unseen,
       count(*) FILTER (n < 25) AS n_rare, count(*) FILTER (n >= 25) AS n_kept,
       count(DISTINCT value) FILTER (n IS NULL) AS unseen_values
FROM {unpivot("scoring", CATEGORIES)} LEFT JOIN trained USING (feature, value) GROUP BY feature"""
