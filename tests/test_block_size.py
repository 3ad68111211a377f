"""Test that block storage is lossless, and compact for low-cardinality features."""

import numpy as np

from wellsift.distributed.blocks import BlockDataset
from wellsift.roles import ColumnRoles


def test_low_cardinality_features_use_about_one_byte_per_row(spark):
    names = tuple(f"x{i}" for i in range(40))
    df = spark.range(20_000).selectExpr(
        "id", *(f"id % {i + 2} / 7 AS {name}" for i, name in enumerate(names))
    )
    dataset = BlockDataset.pack(df, ColumnRoles(numeric=names), 20_000)
    assert dataset.frame.selectExpr("sum(length(payload))").first()[0] < 2 * 40 * 20_000


def test_packed_values_round_trip_exactly(spark):
    edge_case_expr = (
        "array(0D, double('-0.0'), NULL, double('inf'), 1e-300D)[int(id % 5)] AS odd"
    )
    df = spark.range(40_000).selectExpr(
        "id", "id AS n", "id % 256 AS full", "id % 257 AS beyond", edge_case_expr
    )
    dataset = BlockDataset.pack(
        df, ColumnRoles(numeric=("n", "full", "beyond", "odd")), 40_000
    )
    stacked_blocks = np.hstack(dataset.aggregate(lambda block: [(0, [block.x])])[0])
    n = np.arange(40_000)
    expected = np.array(
        [n, n % 256, n % 257, np.array([0.0, -0.0, np.nan, np.inf, 1e-300])[n % 5]]
    )
    for x in (stacked_blocks, *dataset.side_by_side([None], lambda block, _: block.x)):
        assert x[:, x[0].argsort()].tobytes() == expected.tobytes()
