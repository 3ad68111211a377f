"""Helpers for querying the tables independently with DuckDB and comparing results."""

import math
import tracemalloc
from collections.abc import Callable

import duckdb
import pandas as pd
import pyarrow as pa

from wellsift.jobs.common_sql import WITH_TABLES
from wellsift.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def view(data_dir: str, name: str) -> pd.DataFrame:
    """Return the 'train', 'scoring' or 'labelled' view sorted by id, with missing measurements as NaN."""
    return (
        run_sql(data_dir, f"{WITH_TABLES} FROM {name} ORDER BY id")
        .to_pandas()
        .set_index("id")
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. The non-float columns must uniquely identify each row."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def measure_peak_memory(func: Callable[[], object]) -> tuple:
    """Call `func` and return its result with the peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
