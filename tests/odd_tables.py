"""Build copies of the tables with edge-case values injected. All injected text is synthetic."""

import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wellsift.sources.tables import SCHEMAS
from wellsift.waterpoints import CORE_CATEGORIES, FREE_TEXT

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "Rare",
    "None",
    "unknown",
    "UNKNOWN",
    "it's",
    "a\\b",
    "${env:X}",
    "`",
    "1:2",
    "é",
    "💧",
    "￮",
)
EDGE_CASE_DATES = (
    None,
    "2020-02-30",
    "2020-2-3",
    " 2020-02-03",
    "2020-02-03\n",
    "0000-01-01",
    "1582-10-10",
    "9999-12-31",
)
EDGE_CASE_RECORD_VALUES = {
    **dict.fromkeys(
        ("amount_tsh", "longitude", "latitude"),
        (None, math.nan, math.inf, -math.inf, -0.0, -2e-08, 9e4),
    ),
    **dict.fromkeys(
        ("gps_height", "population", "num_private", "region_code"),
        (None, 0, -5, 40, 2**31 - 1),
    ),
    **dict.fromkeys(
        (*CORE_CATEGORIES, *FREE_TEXT, "subvillage", "ward", "source_type"),
        EDGE_CASE_TEXTS,
    ),
    "date_recorded": EDGE_CASE_DATES,
}
EDGE_CASE_VALUES = {
    "waterpoints": EDGE_CASE_RECORD_VALUES,
    "scoring_points": EDGE_CASE_RECORD_VALUES,
    "survey_uploads": EDGE_CASE_RECORD_VALUES,
    "waterpoint_labels": {"status_group": (None, "", "Functional", "functional ")},
    "embeddings": {
        "label": (None, -1),
        "embedding": (None, [], [0.5], [0.5, None], [math.nan, 1.0], [0.25] * 70),
    },
    "tuning_trials": {
        "estimator": ("", "Bare", "(odd)"),
        "fold_scores": (None, [], [0.5, None], [math.inf], [0.5], [0.5, 0.5]),
        "params": (
            [],
            [None, {"name": None, "value": "1"}],
            [
                {"name": "a__b__c", "value": "1"},
                {"name": "z__b__c", "value": None},
                {"name": "__", "value": ""},
            ],
        ),
    },
}

# Assigned to about a third of each table's rows to simulate data skew.
SKEWED_VALUES = {
    "waterpoints": {
        "funder": "Hot Funder",
        "subvillage": "Hot Place",
        "longitude": 66.5,
        "latitude": -12.5,
    },
    "scoring_points": {"subvillage": "Hot Place", "ward": "Hot Unseen Ward"},
    "survey_uploads": {"id": 4},
}

# Replacements for the first three fields of a CSV line.
CSV_LINE_PREFIXES = (
    '"7","1e3",""',
    '7,0.5,"say ""when"", then"',
    '8,5,"quoted"then"text',
    '9,1,"never closed',
    "+10,1,a",
    " 11,1,a",
    "9223372036854775808,1,a",
    "12,1e999,a",
    "13,NaN,a",
    "14,1d,a",
    "14,.5,a",
    '15,-0,mid"quote',
    ",1,a",
)


def read_rows(data_dir: str, name: str) -> tuple[list[dict], pa.Schema]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.to_pylist(), table.schema


def write_rows(
    output_dir: Path, name: str, rows: list[dict], schema: pa.Schema, part: int = 0
) -> None:
    """Write one Parquet part file to the table's directory."""
    (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / f"{name}.parquet" / f"part-{part}.parquet",
    )


def _inject_edge_cases(name: str, row: dict) -> dict:
    # Seed with the row key so that duplicate rows stay identical.
    rng = Random(next(iter(row.values())))
    if rng.random() < 1 / 3:
        row |= SKEWED_VALUES.get(name, {})
    if (
        name == "survey_csv_lines"
        and row["line"]
        and 2 <= row["line_no"] < 2 + len(CSV_LINE_PREFIXES)
    ):
        row["line"] = ",".join(
            [CSV_LINE_PREFIXES[row["line_no"] - 2], *row["line"].split(",")[3:]]
        )
    choices = EDGE_CASE_VALUES.get(name, {})
    return row | {
        column: rng.choice(values)
        for column, values in choices.items()
        if rng.random() < 0.05
    }


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    for name in SCHEMAS:
        rows, schema = read_rows(data_dir, name)
        for part in range(3):
            write_rows(
                output_dir,
                name,
                [_inject_edge_cases(name, row) for row in rows[part::3]],
                schema,
                part,
            )
    return str(output_dir)


def write_sparse_tables(data_dir: str, output_dir: Path) -> str:
    overrides = {
        "population": 0,
        "num_private": 3,
        "funder": None,
        "management": None,
        "basin": "Sole",
        "permit": "no",
    }
    for name in SCHEMAS:
        rows, schema = read_rows(data_dir, name)
        rows = [row | overrides if name == "waterpoints" else row for row in rows[:7]]
        if name == "waterpoint_labels":
            statuses = (
                "functional",
                "non functional",
                "functional",
                "functional",
                "broken",
            )
            points, _ = read_rows(data_dir, "waterpoints")
            rows = [
                {"id": point["id"], "status_group": status}
                for point, status in zip(points, statuses)
            ]
        write_rows(output_dir, name, rows, schema)
    return str(output_dir)
