"""DuckDB reference queries for the ingestion jobs."""

from wellsift.jobs.common_sql import CLASS_EXPR
from wellsift.sources.tables import RECORD_FIELDS

_TYPE_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?",
    "boolean": "True|False",
}


def _parse_field(position: int, data_type: str) -> str:
    if data_type == "string":
        return f"fields[{position}]"
    cast_expr = f"try_cast(fields[{position}] AS {data_type})"
    return f"if(regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[data_type]}') AND isfinite({cast_expr}::DOUBLE), {cast_expr}, NULL)"


_PARSED_FIELDS = {
    name: _parse_field(position, data_type)
    for position, (name, data_type) in enumerate(RECORD_FIELDS.items(), start=1)
}
_HAS_PARSE_ERROR = " OR ".join(
    f"(fields[{i}] IS NOT NULL AND {sql} IS NULL)"
    for i, sql in enumerate(_PARSED_FIELDS.values(), 1)
)

PARSED_LINES = f"""
WITH split AS (
    SELECT *, [nullif(if(raw LIKE '"%',
                         replace(regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                             || regexp_extract(raw, '(?s)^"((?:[^"]|"")*)"?(.*)', 2), raw), '')
               FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM survey_csv_lines WHERE file_kind IN ('train', 'test') AND line_no > 1 AND line <> ''),
typed AS (
    SELECT line_id, delivery_id, file_kind, line_no, {", ".join(f"{sql} AS {name}" for name, sql in _PARSED_FIELDS.items())},
           CASE WHEN len(fields) <> 38 THEN 'field_count' WHEN id IS NULL THEN 'bad_id'
                WHEN {_HAS_PARSE_ERROR} THEN 'bad_value' END AS fault
    FROM split),
judged AS (
    SELECT *, coalesce(fault, if(row_number() OVER same_id = 1, 'ok', 'repeat')) AS verdict
    FROM typed WINDOW same_id AS (PARTITION BY delivery_id, file_kind, id, fault ORDER BY line_no))
SELECT line_id, delivery_id, file_kind, verdict,
       {", ".join(f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in _PARSED_FIELDS)}
FROM judged"""

ALIGNED_LABELS = f"""
WITH lines AS (
    SELECT delivery_id, file_kind, split_part(line, ',', 1) AS id_text,
           if(contains(line, ','), line[strpos(line, ',') + 1:], NULL) AS status_group,
           (row_number() OVER (PARTITION BY delivery_id, file_kind ORDER BY line_no))::INT AS position
    FROM survey_csv_lines WHERE line_no > 1 AND line <> ''),
features AS (SELECT delivery_id, position, id_text AS feature_id FROM lines WHERE file_kind = 'train'),
statuses AS (SELECT delivery_id, position, id_text AS label_id, {CLASS_EXPR} AS class FROM lines WHERE file_kind = 'labels')
SELECT delivery_id, position, feature_id, label_id, class,
       CASE WHEN feature_id IS NULL THEN 'no_features' WHEN label_id IS NULL THEN 'no_label'
            WHEN feature_id <> label_id THEN 'id_mismatch' WHEN class IS NULL THEN 'bad_class' ELSE 'ok' END AS verdict
FROM features FULL JOIN statuses USING (delivery_id, position)"""

LABEL_MATCH_RESULTS = f"""
SELECT id, region, status_group, {CLASS_EXPR} AS class,
       CASE WHEN w.id IS NULL THEN 'no_features' WHEN l.id IS NULL THEN 'no_label'
            WHEN class IS NULL THEN 'bad_class' ELSE 'ok' END AS verdict
FROM waterpoints w FULL JOIN waterpoint_labels l USING (id)"""
