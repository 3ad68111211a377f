"""DuckDB reference queries for the date, flag and category cleaning jobs."""

from wellsift.jobs.common_sql import RECORDED_DATE_EXPR, WITH_TABLES, each
from wellsift.sources.tables import RECORD_FIELDS
from wellsift.waterpoints import CATEGORIES, FREE_TEXT


def recode_categories_sql(source: str) -> str:
    """Build a subquery that merges synonyms and replaces 'unknown' with null."""
    return f"""(
        SELECT dataset, id, {each("if(@ IN ('Unknown', 'unknown'), NULL, @) AS @", CATEGORIES)}
        FROM (SELECT * REPLACE (
            CASE payment WHEN 'pay annually' THEN 'annually' WHEN 'pay per bucket' THEN 'per bucket'
                         WHEN 'pay when scheme fails' THEN 'on failure' WHEN 'pay monthly' THEN 'monthly'
                         ELSE payment END AS payment,
            CASE water_quality WHEN 'soft' THEN 'good' WHEN 'fluoride abandoned' THEN 'fluoride'
                               ELSE water_quality END AS water_quality,
            if(waterpoint_type = 'dam', 'other', waterpoint_type) AS waterpoint_type,
            if(region_code = '40', '60', region_code) AS region_code) FROM {source}))"""


def free_text_keys_sql(source: str) -> str:
    """Build a subquery that normalises the free-text columns to keys."""
    key_template = """if(@ IN ('Unknown', 'unknown'), NULL,
                '_' || lower(left(regexp_replace(@, '[_ /]', '', 'g'), 3)) || '_') AS @"""
    return f"""(
        SELECT * REPLACE ({each(key_template, FREE_TEXT)})
        FROM (SELECT * REPLACE (nullif(funder, '0') AS funder, nullif(nullif(installer, '0'), '-') AS installer,
                                nullif(nullif(wpt_name, '24'), '21') AS wpt_name) FROM {source}))"""


def group_rare_values_sql(source: str) -> str:
    """Build a subquery that groups rare values and nulls out columns that become constant."""
    group_rare_template = "if(@ IS NULL OR count(*) FILTER (dataset = 'train') OVER (PARTITION BY @) >= 25, @, 'Rare') AS @"
    null_constant_template = (
        "if(count(DISTINCT @) FILTER (dataset = 'train') OVER () = 1, NULL, @) AS @"
    )
    return f"""(
        SELECT dataset, id, {each(null_constant_template, CATEGORIES)}
        FROM (SELECT dataset, id, {each(group_rare_template, CATEGORIES)} FROM {source}))"""


RECORD_AGES = f"""{WITH_TABLES},
ages AS (SELECT dataset, id, (DATE '2022-12-31' - {RECORDED_DATE_EXPR})::INT AS age_days FROM stacked),
quartiles AS (SELECT dataset, quantile_cont(age_days::DOUBLE, 0.25) AS q1, quantile_cont(age_days::DOUBLE, 0.75) AS q3
              FROM ages GROUP BY dataset)
SELECT dataset, id, age_days,
       if(age_days IS NULL, NULL, least(greatest(age_days, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS age_capped
FROM ages JOIN quartiles USING (dataset)"""

_FLAG_TEMPLATE = """
SELECT dataset, id, '@' AS feature, (x = max(x) OVER own)::INT AS flag
FROM (SELECT dataset, id, if(typeof(@) = 'DOUBLE' AND @::VARCHAR LIKE '%nan', NULL, @) AS x FROM raw)
WINDOW own AS (PARTITION BY dataset) QUALIFY count(DISTINCT x) OVER own = 2"""

BINARY_FLAGS = f"""
WITH raw AS (SELECT 'train' AS dataset, * FROM waterpoints UNION ALL SELECT 'scoring', * FROM scoring_points)
{each(_FLAG_TEMPLATE, list(RECORD_FIELDS)[1:], " UNION ALL ")}"""

RECODED_CATEGORIES = f"{WITH_TABLES} FROM {recode_categories_sql('stacked')}"

FREE_TEXT_KEYS = f"{WITH_TABLES} SELECT dataset, id, {each('@', FREE_TEXT)} FROM {free_text_keys_sql('stacked')}"

RARE_VALUES_GROUPED = f"{WITH_TABLES} FROM {group_rare_values_sql('stacked')}"
