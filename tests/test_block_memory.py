"""Test that a task holds about one block in memory at a time, regardless of shard size."""

import tracemalloc

import numpy as np
import pyarrow as pa

from wellsift.distributed import blocks
from wellsift.distributed.arrays import rebatch_evenly
from wellsift.distributed.blocks import BlockDataset
from wellsift.roles import ColumnRoles


def test_rebatch_evenly_consumes_input_lazily():
    batches = iter(
        [
            pa.record_batch({"n": np.arange(start, start + 4)})
            for start in range(0, 32, 4)
        ]
    )
    assert (
        next(rebatch_evenly(batches, 32, 7))["n"].to_pylist() == list(range(7))
        and len(list(batches)) == 6
    )


def test_large_shards_split_into_even_blocks_in_hash_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 50)
    dataset = BlockDataset.pack(
        spark.range(3000).selectExpr("id", "double(id) AS x"),
        ColumnRoles(numeric=("x",)),
        3000,
    )
    hashes_by_shard = dataset.aggregate(lambda block: [(block.shard, [block.hashes])])
    assert (
        sum(len(part) for parts in hashes_by_shard.values() for part in parts) == 3000
    )
    for parts in hashes_by_shard.values():
        hashes = np.sort(np.concatenate(parts))
        assert list(map(list, parts)) == list(
            map(list, np.array_split(hashes, -(-len(hashes) // 50)))
        )


def test_aggregate_limits_batch_size_and_restores_config(spark, monkeypatch):
    dataset = BlockDataset.pack(
        spark.range(10).selectExpr("id", "double(id) AS x"),
        ColumnRoles(numeric=("x",)),
        10,
    )
    limits = []
    original_to_arrow = type(dataset.frame).toArrow
    original_limit = spark.conf.get(blocks.BATCH_BYTES_CONF, None)

    def spy_to_arrow(df):
        limits.append(int(spark.conf.get(blocks.BATCH_BYTES_CONF, None)))
        return original_to_arrow(df)

    monkeypatch.setattr(type(dataset.frame), "toArrow", spy_to_arrow)
    assert dataset.aggregate(lambda block: [(0, block.x.sum())]) == {0: 45}
    assert (
        max(limits) <= blocks.BLOCK_BYTES
        and spark.conf.get(blocks.BATCH_BYTES_CONF, None) == original_limit
    )


def test_aggregate_releases_each_block_before_loading_next(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MIN_SHARDS", 1)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 5000)
    names = tuple(f"x{i}" for i in range(30))
    df = spark.range(15_000).selectExpr("id", *(f"id % 7 AS {name}" for name in names))

    def measure_peak_blocks(block):
        if block.part == 0:
            tracemalloc.start()
        elif block.part == 2:
            peak_bytes = tracemalloc.get_traced_memory()[1]
            tracemalloc.stop()
            yield 0, peak_bytes / block.x.nbytes

    assert (
        BlockDataset.pack(df, ColumnRoles(numeric=names), 15_000).aggregate(
            measure_peak_blocks
        )[0]
        < 2
    )
