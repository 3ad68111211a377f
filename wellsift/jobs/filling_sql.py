"""DuckDB reference queries for the imputation jobs."""

from collections.abc import Sequence

from wellsift.jobs.common_sql import WITH_TABLES, each, unpivot
from wellsift.jobs.filling import MODE_FILL_COLUMNS
from wellsift.waterpoints import CATEGORIES, COORDINATES, SIMILARITY_LEVELS


def fill_names(source: str) -> str:
    """Build a subquery that fills missing water point names and subvillages."""
    return f"""(
        SELECT * EXCLUDE (n) REPLACE (
            coalesce(wpt_name, first(wpt_name) OVER (PARTITION BY dataset ORDER BY n DESC, wpt_name)) AS wpt_name,
            coalesce(subvillage, ward) AS subvillage)
        FROM (SELECT *, count(wpt_name) OVER (PARTITION BY dataset, wpt_name) AS n FROM {source}))"""


def fill_with_modes(source: str, columns: Sequence[str]) -> str:
    """Build a subquery that imputes `columns` with the training mode from the first grouping level that has one."""
    group_keys = each(
        "@", sorted({key for level in SIMILARITY_LEVELS for key in level})
    )
    mode_joins = " ".join(
        f"""LEFT JOIN (SELECT {level}, feature, value AS mode_{i} FROM cells
                       WHERE dataset = 'train' AND value IS NOT NULL GROUP BY {level}, feature, value
                       QUALIFY row_number() OVER (PARTITION BY {level}, feature ORDER BY count(*) DESC, value) = 1)
            USING ({level}, feature)"""
        for i, level in enumerate(map(", ".join, SIMILARITY_LEVELS))
    )
    fill_template = "max(coalesce(value, mode_0, mode_1, mode_2, mode_3)) FILTER (feature = '@') AS @"
    return f"""(
        WITH unfilled AS MATERIALIZED (FROM {source}),
        cells AS {unpivot("unfilled", columns, f"dataset, id, {group_keys}")}
        SELECT dataset, id, {each(fill_template, columns)} FROM cells {mode_joins} GROUP BY dataset, id)"""


FILLED_COORDINATES = f"""{WITH_TABLES}
SELECT dataset, id,
       {each("coalesce(@, if(region IS NULL, NULL, avg(@) OVER (PARTITION BY dataset, region))) AS @", COORDINATES)},
       gps_height, population, construction_year
FROM stacked"""

FILLED_HEIGHTS = f"""
WITH points AS MATERIALIZED ({FILLED_COORDINATES}),
overall AS (SELECT avg(gps_height) AS mean_height,
                   {each("coalesce(nullif(stddev_pop(@), 0), 1) AS @_scale", COORDINATES)}
            FROM points WHERE dataset = 'train'),
nearest AS (
    SELECT p.dataset, p.id, list_avg(min_by(
        d.gps_height, ({each("((p.@ - d.@) / @_scale) ** 2", COORDINATES, " + ")}, d.id), 5)) AS near_height
    FROM points p, points d, overall
    WHERE p.gps_height IS NULL AND p.longitude + p.latitude IS NOT NULL
      AND d.dataset = 'train' AND d.longitude + d.latitude + d.gps_height IS NOT NULL
    GROUP BY ALL)
SELECT dataset, id, coalesce(gps_height, near_height, mean_height) AS gps_height, gps_height IS NULL AS was_missing
FROM points LEFT JOIN nearest USING (dataset, id), overall"""

FILLED_NAMES = f"{WITH_TABLES} SELECT dataset, id, wpt_name, subvillage FROM {fill_names('stacked')}"

FILLED_BY_MODES = f"""{WITH_TABLES},
known AS (SELECT dataset, id, {each("if(@ IN ('Unknown', 'unknown'), NULL, @) AS @", CATEGORIES)} FROM stacked)
FROM {fill_with_modes("known", MODE_FILL_COLUMNS)}"""
