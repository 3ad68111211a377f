"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from wellsift.waterpoints import CATEGORIES, MEASUREMENTS


def each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for `@` in `template` and join the results with `separator`."""
    return separator.join(template.replace("@", str(name)) for name in names)


def unpivot(source: str, columns: Iterable[str], keep: str = "id") -> str:
    """Build a subquery that unpivots `columns` to long format (`keep`, feature, value)."""
    return (
        "("
        + each(
            f"SELECT {keep}, '@' AS feature, @ AS value FROM {source}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def _nullify_sentinels(table: str) -> str:
    return f"""SELECT * REPLACE (
        {each("if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @", ("amount_tsh", "num_private"))},
        {each("nullif(@, 0)::DOUBLE AS @", ("gps_height", "population", "construction_year"))},
        if(isfinite(longitude) AND longitude <> 0, longitude, NULL) AS longitude,
        if(isfinite(latitude) AND latitude NOT IN (0, -2e-08), latitude, NULL) AS latitude,
        {each("@::VARCHAR AS @", CATEGORIES)}) FROM {table}"""


CLASS_EXPR = """CASE status_group WHEN 'non functional' THEN 0 WHEN 'functional needs repair' THEN 1
                             WHEN 'functional' THEN 2 END"""
RECORDED_DATE_EXPR = """if(regexp_full_match(date_recorded, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_recorded >= '0001',
            try_cast(date_recorded AS DATE), NULL)"""
ALL_MEASURES_FINITE = each("isfinite(@::DOUBLE)", MEASUREMENTS, " AND ")

# Shared input CTEs, with sentinel and non-finite measurements set to null and categorical columns cast to strings.
WITH_TABLES = f"""
WITH train AS ({_nullify_sentinels("waterpoints")}),
scoring AS ({_nullify_sentinels("scoring_points")}),
uploads AS ({_nullify_sentinels("(SELECT DISTINCT * FROM survey_uploads)")}),
classes AS (SELECT id, {CLASS_EXPR} AS class FROM waterpoint_labels WHERE class IS NOT NULL),
labelled AS (SELECT * FROM train JOIN classes USING (id)),
stacked AS (SELECT 'train' AS dataset, * FROM train UNION ALL SELECT 'scoring', * FROM scoring)"""


def discretise_five_bins(source: str) -> str:
    """Build a subquery that replaces `value` in long-format `source` with one of five equal-width bins per feature."""
    bin_expr = each("(value > low + @ * (high - low) / 5)::INT", range(1, 5), " + ")
    return f"""(
        SELECT * EXCLUDE (low, high) REPLACE (if(low = high AND value IS NOT NULL, 2, {bin_expr}) AS value)
        FROM (SELECT *, min(value) OVER own AS low, max(value) OVER own AS high
              FROM {source} WINDOW own AS (PARTITION BY feature)))"""


def cramers_v(source: str) -> str:
    """Build a subquery (feature, n, n_values, cramers_v) from labelled long-format rows using Pearson's chi-square."""
    return f"""(
        WITH cells AS (FROM {source}),
        observed AS (SELECT feature, value, class, count(*) AS o FROM cells WHERE value IS NOT NULL GROUP BY ALL),
        by_value AS (SELECT feature, value, sum(o) AS of_value FROM observed GROUP BY ALL),
        by_class AS (SELECT feature, class, sum(o) AS of_class FROM observed GROUP BY ALL),
        sizes AS (SELECT feature, count(value) AS n, count(DISTINCT value) AS n_values,
                         count(DISTINCT class) FILTER (value IS NOT NULL) AS n_classes FROM cells GROUP BY ALL),
        chi AS (SELECT feature, fsum((coalesce(o, 0) - of_value * of_class / n) ** 2 / (of_value * of_class / n)) AS chi
                FROM by_value JOIN by_class USING (feature) JOIN sizes USING (feature)
                LEFT JOIN observed USING (feature, value, class) GROUP BY ALL)
        SELECT feature, n, n_values, sqrt(chi / (n * nullif(least(n_values, n_classes) - 1, 0))) AS cramers_v
        FROM sizes LEFT JOIN chi USING (feature))"""
