"""Conversions between feature columns, array columns and the NumPy matrices used in tasks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.shipping import ship_package
from wellsift.functions.sql import array, quote_identifier, with_columns
from wellsift.roles import ColumnRoles


def vector(columns: Sequence[str]) -> str:
    """Return a SQL expression that assembles the columns into an array of doubles."""
    cast_exprs = (f"double({quote_identifier(name)})" for name in columns)
    return f"cast({array(cast_exprs)} AS array<double>)"


def feature_vector(roles: ColumnRoles) -> str:
    """Return a SQL expression for all numeric features as an array of doubles."""
    return quote_identifier(roles.vector) if roles.vector else vector(roles.numeric)


def as_columns(
    df: DataFrame, roles: ColumnRoles, features: Collection[str] | None = None
) -> tuple[DataFrame, ColumnRoles]:
    """Return `df` with one column for each of `features` (default: all), and the roles restricted to them."""
    selected_roles = replace(roles, vector=None).keeping(
        roles.features if features is None else features
    )
    if roles.vector:
        exprs = {
            name: f"{quote_identifier(roles.vector)}[{roles.numeric.index(name)}]"
            for name in selected_roles.numeric
        }
        df = with_columns(df, exprs).drop(roles.vector)
    return df, selected_roles


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Null elements become NaN."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def to_list_array(elements: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `elements` into consecutive Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), elements
    )


def rebatch(
    batches: Iterator[pa.RecordBatch], target_rows: float
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_evenly(
    batches: Iterator[pa.RecordBatch], n_rows: int, max_rows: int
) -> Iterator[pa.Table]:
    """Rebatch `n_rows` total rows into the fewest tables of up to `max_rows` rows. Sizes differ by at most one."""
    buffer, n_tables = [], -(-n_rows // max_rows)
    for batch in batches:
        buffer.append(batch)
        while n_tables and sum(map(len, buffer)) >= (size := -(-n_rows // n_tables)):
            table = pa.Table.from_batches(buffer)
            buffer = table[size:].to_batches()
            n_rows = n_rows - size
            n_tables = n_tables - 1
            yield table[:size]
            del table
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def with_numpy_column(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[[np.ndarray], np.ndarray],
    array_expr: str,
) -> DataFrame:
    """Add a column by applying `func` to batches of `array_expr`, passed as matrices of shape (elements, rows).

    `func` must return either one scalar per row or a matrix in the same (elements, rows) layout.
    """

    def process_batch(batch):
        result = func(to_matrix(batch).T)
        return (
            pa.array(result)
            if result.ndim == 1
            else to_list_array(result.T.ravel(), np.full(len(batch), len(result)))
        )

    ship_package(df.sparkSession)
    return df.withColumn(
        name, F.arrow_udf(process_batch, return_type)(F.expr(array_expr))
    )


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (label, ascending indices) pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))
