"""DuckDB reference queries for the streaming jobs' output after all uploads have been processed."""

from wellsift.jobs.common_sql import (
    CLASS_EXPR,
    RECORDED_DATE_EXPR,
    WITH_TABLES,
    cramers_v,
    each,
    unpivot,
)
from wellsift.waterpoints import COORDINATES, CORE_CATEGORIES

_GROUPED_WARD = "if(ward IS NULL OR ward IN (SELECT ward FROM train GROUP BY ward HAVING count(*) >= 25), ward, 'Rare')"

ENCODED_UPLOADS = f"""{WITH_TABLES},
regions AS (SELECT region, {each("avg(@) AS usual_@", COORDINATES)} FROM train GROUP BY region),
wards AS (SELECT {_GROUPED_WARD} AS grouped, avg(class) AS ward_mean_target FROM labelled GROUP BY grouped)
SELECT upload_id, id, (DATE '2022-12-31' - {RECORDED_DATE_EXPR})::INT AS age_days, {each("coalesce(@, usual_@) AS @", COORDINATES)},
       grouped AS ward, ward_mean_target
FROM (SELECT *, {_GROUPED_WARD} AS grouped FROM uploads)
LEFT JOIN regions USING (region) LEFT JOIN wards USING (grouped)"""

DAILY_CLASS_COUNTS = f"""{WITH_TABLES}
SELECT day, class, count(*) AS n, n / sum(n) OVER (PARTITION BY day) AS share, max(received_at) AS last_received_at
FROM (SELECT {RECORDED_DATE_EXPR} AS day, {CLASS_EXPR} AS class, received_at FROM uploads)
WHERE day IS NOT NULL AND class IS NOT NULL GROUP BY day, class"""

LATEST_SCREENING_DECISIONS = f"""{WITH_TABLES},
inspected AS (
    FROM (SELECT *, {CLASS_EXPR} AS class FROM uploads WHERE class IS NOT NULL UNION ALL BY NAME FROM labelled)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, upload_id DESC) = 1)
SELECT *, (cramers_v < 0.1) IS NOT TRUE AS keep FROM {cramers_v(unpivot("inspected", CORE_CATEGORIES, "class"))}"""
