"""CSV input: read well-formed files with Spark's reader and validate untrusted deliveries line by line."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from wellsift.distributed.running import renumber
from wellsift.distributed.scratch import materialise
from wellsift.functions.numbers import finite_or_null
from wellsift.functions.sql import (
    aggregate,
    literal,
    quote_identifier,
    select,
    with_columns,
)
from wellsift.functions.values import full_match
from wellsift.sources.tables import RECORD_FIELDS, SCHEMAS, Tables
from wellsift.waterpoints import class_code

# Default names of the three files in a delivery.
FILE_NAMES = {
    "waterpoints": "Train.csv",
    "waterpoint_labels": "Train labels.csv",
    "scoring_points": "Test.csv",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD_AFTER_COMMA = rf',((?:"{QUOTED_TEXT}"?)?+[^,]*+)'
QUOTED_FIELD = rf'(?s)"({QUOTED_TEXT})"?(.*)'

# Required text format for each data type; Spark's casts are more permissive.
TYPE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
    "boolean": "True|False",
}

FILE_KEY = ("delivery_id", "file_kind")
LINE_COLUMNS = ("line_id", *FILE_KEY, "line_no", "line")


@dataclass(frozen=True)
class CsvTables(Tables):
    """Reads the training, label and scoring tables from CSV files with headers. Malformed values fail the read."""

    file_names: Mapping[str, str] = field(default_factory=FILE_NAMES.copy)

    def read(self, name: str) -> DataFrame:
        """Read a table, matching columns by header name and ignoring column order and extra columns."""
        raw_df = self.spark.read.csv(
            f"{self.data_dir}/{self.file_names[name]}",
            header=True,
            escape='"',
            mode="FAILFAST",
        )
        fields = dict(declaration.split() for declaration in SCHEMAS[name].split(", "))
        return select(
            raw_df,
            [],
            {
                column: f"cast({quote_identifier(column)} AS {dtype})"
                for column, dtype in fields.items()
            },
        )


def _data_lines(lines_df: DataFrame, *file_kinds: str) -> DataFrame:
    return lines_df.filter(
        f"file_kind IN ({', '.join(map(literal, file_kinds))}) AND line_no > 1 AND line <> ''"
    )


def _fields(line: str) -> str:
    """Build SQL that splits a line into unquoted fields, null if empty. Lines without quotes take a fast path."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {literal(FIELD_AFTER_COMMA)}, 1)"
    )
    quoted_text, suffix = (
        f"regexp_extract(f, {literal(QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(f, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), f)"""
    fields_expr = f"""if(contains({line}, '"'), transform({raw_fields}, f -> {unquoted}), split({line}, ','))"""
    return f"transform({fields_expr}, text -> nullif(text, ''))"


def _is_valid(field_expr: str, dtype: str) -> str:
    """Build a SQL predicate that checks a field's strict format and range for `dtype`; false for empty fields."""
    cast_expr = finite_or_null(f"try_cast({field_expr} AS {dtype})")
    return (
        f"({cast_expr} IS NOT NULL AND {full_match(field_expr, TYPE_PATTERNS[dtype])})"
    )


def parse_records(
    lines_df: DataFrame, fields: Mapping[str, str] = RECORD_FIELDS, key: str = "id"
) -> DataFrame:
    """Validate each 'train' and 'test' data line, adding a `verdict` and, if it is 'ok', the typed fields.

    The other verdicts are 'field_count', 'bad_id', 'bad_value' and 'repeat' (the key duplicates an earlier
    valid line in the same file). Spark's CSV reader is not used because it cannot distinguish these errors.
    """
    field_exprs = {name: f"get(_fields, {index})" for index, name in enumerate(fields)}
    cast_exprs = {
        name: f"try_cast({field_exprs[name]} AS {dtype})"
        for name, dtype in fields.items()
    }
    split_df = select(
        _data_lines(lines_df, "train", "test"),
        LINE_COLUMNS,
        {"_fields": _fields("line")},
    )
    type_checks = {
        name: _is_valid(field_exprs[name], dtype)
        for name, dtype in fields.items()
        if dtype != "string"
    }
    has_invalid_value = " OR ".join(
        f"({field_exprs[name]} IS NOT NULL AND NOT {type_checks[name]})"
        for name in type_checks
    )
    error_expr = f"""CASE WHEN size(_fields) <> {len(fields)} THEN 'field_count' WHEN NOT {type_checks[key]} THEN 'bad_id'
                     WHEN {has_invalid_value} THEN 'bad_value' END"""
    validated_df = materialise(
        with_columns(split_df, {"_key": cast_exprs[key], "_fault": error_expr})
    )

    # Join back on the unique line id rather than the key to avoid skew from heavily duplicated keys.
    first_lines_df = aggregate(
        validated_df.filter("_fault IS NULL"),
        [*FILE_KEY, "_key"],
        {"line_id": "min_by(line_id, line_no)"},
    )
    flagged_df = validated_df.join(
        first_lines_df.selectExpr("line_id", "'ok' AS _first"), "line_id", "left"
    )
    verdict_exprs = {
        "verdict": "coalesce(_fault, _first, 'repeat')",
        "_fields": "if(_first IS NULL, NULL, _fields)",
    }
    return select(
        with_columns(flagged_df, verdict_exprs), [*LINE_COLUMNS, "verdict"], cast_exprs
    )


def align_labels(lines_df: DataFrame) -> DataFrame:
    """Pair each delivery's training and label data lines by position. `line_id` refers to the training line."""
    status_expr = "if(contains(line, ','), substr(line, instr(line, ',') + 1), NULL)"
    parsed_df = select(
        _data_lines(lines_df, "train", "labels"),
        [*FILE_KEY, "line_no", "line_id"],
        {"id_text": "substring_index(line, ',', 1)", "class": class_code(status_expr)},
    )
    numbered_df = with_columns(
        renumber(parsed_df, FILE_KEY, "line_no", "position"),
        {"position": "int(position + 1)"},
    )
    pivot_exprs = {
        "line_id": "max(line_id) FILTER (WHERE file_kind = 'train')",
        "feature_id": "max(id_text) FILTER (WHERE file_kind = 'train')",
        "label_id": "max(id_text) FILTER (WHERE file_kind = 'labels')",
        "class": "max(class) FILTER (WHERE file_kind = 'labels')",
    }
    verdict_expr = """CASE WHEN feature_id IS NULL THEN 'no_features' WHEN label_id IS NULL THEN 'no_label'
                      WHEN feature_id <> label_id THEN 'id_mismatch' WHEN class IS NULL THEN 'bad_class'
                      ELSE 'ok' END"""
    return with_columns(
        aggregate(numbered_df, ["delivery_id", "position"], pivot_exprs),
        {"verdict": verdict_expr},
    )


def check_label_alignment(aligned_df: DataFrame) -> DataFrame:
    """Report whether each delivery's training and label files have the same row count and the same ids in order."""
    return aggregate(
        aligned_df,
        ["delivery_id"],
        {
            "n_feature_lines": "count(feature_id)",
            "n_label_lines": "count(label_id)",
            "n_id_mismatches": "count_if(verdict = 'id_mismatch')",
            "agrees": "bool_and(feature_id <=> label_id)",
        },
    )
