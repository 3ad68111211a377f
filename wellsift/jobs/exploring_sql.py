"""DuckDB reference queries for the exploratory analysis jobs."""

from wellsift.jobs.common_sql import (
    ALL_MEASURES_FINITE,
    RECORDED_DATE_EXPR,
    WITH_TABLES,
    each,
    unpivot,
)
from wellsift.waterpoints import MEASUREMENTS

_RAW_MEASURES_CTE = f"entered AS (SELECT id, {each('@::DOUBLE AS @', MEASUREMENTS)} FROM waterpoints WHERE {ALL_MEASURES_FINITE})"
_POINTS_CTE = """points AS (
    SELECT label AS cluster, embedding::DOUBLE[] AS point FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))"""


def _bins(num_bins: int, margin: str) -> str:
    return f"""bins AS (
        SELECT feature, bin::INT AS bin, low + bin * (high - low) / {num_bins} AS lower_edge,
               low + (bin + 1) * (high - low) / {num_bins} AS upper_edge
        FROM (SELECT feature, min(value) - {margin} AS low, max(value) + {margin} AS high FROM cells GROUP BY feature),
             range({num_bins}) numbers(bin))"""


def _cell(expr: str, num_bins: int, window: str) -> str:
    min_expr = f"min({expr}) OVER ({window})"
    max_expr = f"max({expr}) OVER ({window})"
    return f"if({min_expr} = {max_expr}, 0, least(floor({num_bins} * ({expr} - {min_expr}) / ({max_expr} - {min_expr})), {num_bins - 1}))::INT"


HISTOGRAMS = f"""
WITH {_RAW_MEASURES_CTE}, cells AS {unpivot("entered", MEASUREMENTS)}, {_bins(10, "if(min(value) = max(value), 0.5, 0)")}
SELECT feature, bin, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = 9)) AS n,
       n / (count(*) * (upper_edge - lower_edge)) AS density
FROM bins JOIN cells USING (feature) GROUP BY feature, bin, lower_edge, upper_edge"""

CLASS_HISTOGRAMS = f"""{WITH_TABLES}, {_RAW_MEASURES_CTE},
cells AS {unpivot("entered JOIN classes USING (id)", MEASUREMENTS, "class")}, {_bins(14, "0.001")}
SELECT feature, class, bin, lower_edge, upper_edge, count(*) FILTER (value >= lower_edge AND value < upper_edge) AS n,
       n / (count(*) * (upper_edge - lower_edge)) AS density
FROM bins JOIN cells USING (feature) GROUP BY feature, class, bin, lower_edge, upper_edge"""

BOX_PLOTS = f"""
WITH {_RAW_MEASURES_CTE}, cells AS {unpivot("entered", MEASUREMENTS)},
boxes AS (
    SELECT feature, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM cells GROUP BY feature),
whiskers AS (
    SELECT boxes.*, min(least(value, q1)) FILTER (value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
           max(greatest(value, q3)) FILTER (value <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM boxes JOIN cells USING (feature) GROUP BY ALL)
SELECT whiskers.*, count(*) FILTER (value < whisker_low) AS n_below, count(*) FILTER (value > whisker_high) AS n_above
FROM whiskers JOIN cells USING (feature) GROUP BY ALL"""

SCATTER_CELLS = f"""{WITH_TABLES}
SELECT feature, cell, class, count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, {_cell("value", 100, "PARTITION BY feature")} AS cell
      FROM {unpivot(f"labelled WHERE {ALL_MEASURES_FINITE}", MEASUREMENTS, "class")})
GROUP BY ALL"""

DAILY_TIMELINE = f"""{WITH_TABLES}
SELECT day, feature, count(*) AS n, min(value) AS min_value, avg(value) AS mean, max(value) AS max_value
FROM {unpivot(f"train WHERE {ALL_MEASURES_FINITE}", MEASUREMENTS, f"{RECORDED_DATE_EXPR} AS day")} WHERE day IS NOT NULL GROUP BY ALL"""

CLUSTER_MEANS = f"""WITH {_POINTS_CTE}
SELECT cluster, dimension, count(*) AS n, avg(x) AS mean
FROM (SELECT cluster, (generate_subscripts(point, 1) - 1)::INT AS dimension, unnest(point) AS x FROM points)
GROUP BY ALL"""

CLUSTER_GRID = f"""WITH {_POINTS_CTE},
placed AS (
    SELECT cluster, {_cell("point[1]", 20, "")} AS x_cell, {_cell("point[2]", 20, "")} AS y_cell,
           count(*) OVER (PARTITION BY cluster) AS cluster_size
    FROM points WHERE len(point) >= 2)
SELECT cluster, x_cell, y_cell, count(*) AS n, cluster_size,
       (dense_rank() OVER (ORDER BY cluster_size DESC, cluster))::INT AS size_rank
FROM placed GROUP BY cluster, x_cell, y_cell, cluster_size"""
