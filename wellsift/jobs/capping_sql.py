"""DuckDB reference queries for the outlier capping jobs."""

from wellsift.jobs.common_sql import WITH_TABLES, each
from wellsift.waterpoints import MEASUREMENTS


def _clip_measures(lower: str, upper: str) -> str:
    clipped_expr = (
        f"least(greatest(@, (SELECT {lower} FROM train)), (SELECT {upper} FROM train))"
    )
    return each(f"if(@ IS NULL, NULL, {clipped_expr}) AS @", MEASUREMENTS)


_IQR_MARGIN = "1.5 * (quantile_cont(@, 0.75) - quantile_cont(@, 0.25))"

CAPPED_BY_SIGMA = f"""{WITH_TABLES}
SELECT id, {_clip_measures("avg(@) - 3 * stddev_samp(@)", "avg(@) + 3 * stddev_samp(@)")} FROM train"""

CAPPED_BY_IQR = f"""{WITH_TABLES}
SELECT id, {_clip_measures(f"quantile_cont(@, 0.25) - {_IQR_MARGIN}", f"quantile_cont(@, 0.75) + {_IQR_MARGIN}")} FROM train"""

CAPPED_BY_PERCENTILES = f"""{WITH_TABLES}
SELECT id, 'upper' AS rule, {_clip_measures("min(@)", "quantile_cont(@, 0.99)")} FROM train
UNION ALL SELECT id, 'lower', {_clip_measures("quantile_cont(@, 0.01)", "max(@)")} FROM train
UNION ALL SELECT id, 'both', {_clip_measures("quantile_cont(@, 0.01)", "quantile_cont(@, 0.99)")} FROM train"""
