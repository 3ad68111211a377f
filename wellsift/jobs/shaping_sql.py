"""DuckDB reference queries for the numeric feature engineering jobs."""

from itertools import combinations

from wellsift.jobs.common_sql import WITH_TABLES, each, discretise_five_bins, unpivot
from wellsift.waterpoints import MEASUREMENTS

LOGS_AND_RECIPROCALS = f"""{WITH_TABLES}
SELECT id, {each("ln(@) AS @_log, 1 / @ AS @_reciprocal", MEASUREMENTS)}
FROM (SELECT id, {each("@ - least(min(@) OVER (), 1) + 1 AS @", MEASUREMENTS)} FROM train)"""

EQUAL_WIDTH_BINS = f"""{WITH_TABLES}
SELECT id, {each("max(value) FILTER (feature = '@') AS @_bin", MEASUREMENTS)}
FROM {discretise_five_bins(unpivot("train", MEASUREMENTS))} GROUP BY id"""

_SCALING_TEMPLATE = """
(@ - (SELECT avg(@) FROM train)) / (SELECT coalesce(nullif(stddev_pop(@), 0), 1) FROM train) AS @_std,
(@ - (SELECT min(@) FROM train)) / (SELECT coalesce(nullif(max(@) - min(@), 0), 1) FROM train) AS @_norm"""

SCALED_MEASURES = f"{WITH_TABLES} SELECT dataset, id, region, {each(_SCALING_TEMPLATE, MEASUREMENTS)} FROM stacked"

INTERACTION_TERMS = f"""{WITH_TABLES}
SELECT id, {each("@", MEASUREMENTS)}, {", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(MEASUREMENTS, 2))}
FROM train"""
