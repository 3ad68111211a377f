"""Dense block storage and tree aggregation for iterative model training.

Training takes a small number of passes. In each pass, every task computes small partial aggregates
(gradients, histograms, counts) from its blocks for all models at once, and Spark tree-reduces them. Blocks are
checkpointed and passes keep no state on executors, so losing an executor only reruns its tasks.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, count
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import (
    rebatch_evenly,
    feature_vector,
    rebatch,
    to_matrix,
)
from wellsift.distributed.defaults import temporary_conf_default
from wellsift.distributed.parallel import cores
from wellsift.distributed.scratch import materialise
from wellsift.distributed.shipping import ship_package
from wellsift.distributed.sizes import max_group_rows
from wellsift.functions.sql import array, quote_identifier
from wellsift.roles import ColumnRoles

SHARD_BYTES = 128 << 20
MIN_SHARDS = 8
BLOCK_ROWS = 65_536
BLOCK_BYTES = 32 << 20
# Transpose this many rows at a time so that each chunk fits in the CPU cache.
TRANSPOSE_CHUNK_ROWS = 512

# Features with at most this many distinct values in a block are dictionary-encoded, using one byte per row.
MAX_DICTIONARY_SIZE = 256

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Maximum number of binned values (one byte each) held by a single task.
TASK_VALUES = 512 << 20

# Maximum number of partial aggregates per key received by any task or by the driver.
FAN_IN = 16

# Schema for both blocks and partial aggregates: a key, the source block or partition index, and a pickled value.
PAYLOAD_SCHEMA = "key bigint, origin bigint, payload binary"


class Block(NamedTuple):
    """A batch of rows: a (features, rows) matrix, class labels, a fold ID per repetition, and row key hashes."""

    shard: int
    part: int
    x: np.ndarray
    y: np.ndarray
    folds: np.ndarray
    hashes: np.ndarray

    def outside(self, fold: int | None) -> np.ndarray:
        """Return a mask of the rows not in `fold`. If `fold` is None, all rows are selected."""
        return (self.folds != (-1 if fold is None else fold)).all(axis=0)

    def rows(self, fold: int | None, inside: bool = False) -> np.ndarray:
        """Return the indices of the rows not in `fold`, or of those in it if `inside` is True."""
        return np.flatnonzero(self.outside(fold) != inside)

    def draws(self, *seeds: int) -> np.ndarray:
        """Return a pseudorandom number in [0, 1) for each row, determined only by its key and the seeds."""
        multiplier = np.random.default_rng(seeds).integers(
            1 << 63, dtype=np.uint64
        ) * np.uint64(2) + np.uint64(1)
        return (self.hashes.view(np.uint64) * multiplier >> np.uint64(11)) / 2**53


PartialAggregator = Callable[[Block], Iterable[tuple[int, Any]]]


def add(a: Any, b: Any) -> Any:
    """Return `a + b` for arrays or lists, recursing into tuples of the same structure."""
    return tuple(map(add, a, b)) if isinstance(a, tuple) else a + b


def _serialise_payload(key: int, origin: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "origin": [origin], "payload": [pickle.dumps(value, protocol=5)]}
    )


def _limit_arrow_batch_size(df: DataFrame) -> AbstractContextManager[None]:
    """Limit Arrow batches to about one block. Spark otherwise batches by row count, and each block is a single row."""
    return temporary_conf_default(df.sparkSession, BATCH_BYTES_CONF, BATCH_BYTES)


def _dictionary_encode(feature: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Return (dictionary, codes), comparing values bitwise, or (feature, None) if the cardinality is too high."""
    encoded = pa.array(feature.view(np.int64)).dictionary_encode()
    if len(encoded.dictionary) > MAX_DICTIONARY_SIZE:
        return feature, None
    return encoded.dictionary.to_numpy().view(float), encoded.indices.to_numpy().astype(
        np.uint8
    )


def _deserialise_block(payload: bytes | pa.Buffer) -> Block:
    """Unpickle a block and decode its features into a dense matrix."""
    block = pickle.loads(payload)
    if isinstance(block.x, np.ndarray):
        return block
    x = np.empty((len(block.x), len(block.y)))
    for feature, (values, codes) in zip(x, block.x):
        if codes is None:
            feature[:] = values
        else:
            values.take(codes, out=feature, mode="clip")
    return block._replace(x=x)


def _encode_blocks(table: pa.Table, width: int, block_rows: int) -> Iterator[tuple]:
    """Sort rows by hash and yield (encoded features, labels, folds, hashes) for evenly sized blocks."""
    hashes = table["place"].to_numpy()
    tags = to_matrix(table["tags"])
    x = np.empty((width, len(table)))
    for start in range(0, len(table), TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + TRANSPOSE_CHUNK_ROWS)
        x[:, chunk] = to_matrix(table["x"][chunk], width).T
    for rows in np.array_split(hashes.argsort(), math.ceil(len(table) / block_rows)):
        yield [_dictionary_encode(feature.take(rows)) for feature in x], tags[
            rows, 0
        ], tags[rows, 1:].T.copy(), hashes[rows]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        _deserialise_block(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def _opened(payload_table: pa.Table) -> Iterator[tuple[int, Any]]:
    """Yield deserialised (key, value) pairs, sorted by key and origin to make floating-point sums deterministic."""
    keys = payload_table["key"].to_pylist()
    payloads = list(payload_table["payload"])
    for row in np.lexsort((payload_table["origin"].to_numpy(), keys)):
        yield keys[row], pickle.loads(payloads[row].as_buffer())


def _reduce_by_key(
    values: Iterable[tuple[int, Any]], combine: Callable
) -> dict[int, Any]:
    totals = {}
    for key, value in values:
        totals[key] = combine(totals[key], value) if key in totals else value
    return totals


def _finalise_on_executors(
    partials_df: DataFrame, finish: Callable[[int, Sequence], Any]
) -> dict[int, Any]:
    """Partition the keys evenly across cores, apply `finish` to each key's values, and collect the results."""

    def finalise_group(group):
        keys, values = zip(*_opened(group))
        return pa.Table.from_batches(
            [_serialise_payload(keys[0], 0, finish(keys[0], values))]
        )

    n_partitions = cores(partials_df)
    partitioned_df = partials_df.selectExpr(
        "*", f"int(key % {n_partitions}) AS lane"
    ).repartitionById(n_partitions, "lane")
    return dict(
        _opened(
            partitioned_df.groupBy("lane", "key")
            .applyInArrow(finalise_group, PAYLOAD_SCHEMA)
            .toArrow()
        )
    )


@dataclass(frozen=True)
class BlockDataset:
    """A dataset stored as serialised blocks, with one shard per Spark partition."""

    frame: DataFrame
    n_rows: int
    n_features: int
    n_shards: int

    @classmethod
    def pack(
        cls, df: DataFrame, roles: ColumnRoles, n_rows: int, folds: Sequence[str] = ()
    ) -> BlockDataset:
        """Pack the numeric features and labels (if present) of all `n_rows` rows into blocks. Null features become NaN.

        `folds` are integer SQL expressions with disjoint values. Rows with scalar feature columns are hash-partitioned
        by key, independently of input order and cluster size. The wide rows of a model matrix are packed without a
        shuffle. In both cases a task holds about one block of rows in memory at a time.
        """
        width = len(roles.numeric)
        row_bytes = (width + 1) * 8
        n_shards = max(MIN_SHARDS, math.ceil(n_rows * row_bytes / SHARD_BYTES))
        block_rows = min(BLOCK_ROWS, math.ceil(BLOCK_BYTES / row_bytes))
        batch_rows = block_rows if roles.vector else math.inf
        label_expr = quote_identifier(roles.label) if roles.label in df.columns else "0"
        rows_df = df.selectExpr(
            f"xxhash64({quote_identifier(roles.key)}) AS place",
            f"{feature_vector(roles)} AS x",
            f"cast({array([label_expr, *folds])} AS array<smallint>) AS tags",
        )

        shard_col, shard_sizes = F.expr(f"int(pmod(place, {n_shards}))"), {}
        sharded_df = (
            rows_df if roles.vector else rows_df.repartitionById(n_shards, shard_col)
        )
        if not roles.vector and n_rows > n_shards * block_rows:
            sharded_df, shard_sizes = sharded_df.sortWithinPartitions("place"), dict(
                rows_df.groupBy(shard_col).count().collect()
            )

        def pack_shard(batches):
            shard = TaskContext.get().partitionId()
            part_ids = count()
            shard_size = shard_sizes.get(shard)
            for table in (
                rebatch_evenly(batches, shard_size, block_rows)
                if shard_size
                else rebatch(batches, batch_rows)
            ):
                for columns, part in zip(
                    _encode_blocks(table, width, block_rows), part_ids
                ):
                    yield _serialise_payload(shard, part, Block(shard, part, *columns))
                del table

        ship_package(df.sparkSession)
        with _limit_arrow_batch_size(df):
            blocks_df = materialise(sharded_df.mapInArrow(pack_shard, PAYLOAD_SCHEMA))
        return cls(blocks_df, n_rows, width, blocks_df.rdd.getNumPartitions())

    def mapped(self, transform: Callable[[np.ndarray], np.ndarray]) -> BlockDataset:
        """Apply `transform` to each block's features and materialise the result as a new dataset."""

        def transform_shard(batches):
            return (
                _serialise_payload(
                    block.shard, block.part, block._replace(x=transform(block.x))
                )
                for block in _iter_blocks(batches)
            )

        with _limit_arrow_batch_size(self.frame):
            return replace(
                self,
                frame=materialise(
                    self.frame.mapInArrow(transform_shard, PAYLOAD_SCHEMA)
                ),
            )

    def aggregate(
        self,
        aggregator: PartialAggregator,
        combine: Callable = add,
        finish: Callable[[int, Any], Any] | None = None,
    ) -> dict[int, Any]:
        """Apply `aggregator` to every block in one pass and tree-reduce its output by key. Results are sorted by key.

        `finish` maps each total to its final result on the executors. Use it when totals are too large to collect.
        """

        def aggregate_shard(batches):
            # Avoid holding a reference to a block so that each one is freed before the next is loaded.
            values = chain.from_iterable(map(aggregator, _iter_blocks(batches)))
            for key, total in _reduce_by_key(values, combine).items():
                yield _serialise_payload(key, TaskContext.get().partitionId(), total)

        def merge_group(group):
            ((key, total),) = _reduce_by_key(_opened(group), combine).items()
            return pa.Table.from_batches(
                [_serialise_payload(key, group["origin"][0].as_py() // FAN_IN, total)]
            )

        partials_df = self.frame.mapInArrow(aggregate_shard, PAYLOAD_SCHEMA)
        n_origins = self.n_shards
        while n_origins > FAN_IN:
            partials_df = partials_df.groupBy(
                "key", F.expr(f"origin DIV {FAN_IN}")
            ).applyInArrow(merge_group, PAYLOAD_SCHEMA)
            n_origins = math.ceil(n_origins / FAN_IN)
        with _limit_arrow_batch_size(self.frame):
            if finish:
                return _finalise_on_executors(
                    partials_df,
                    lambda key, values: finish(key, reduce(combine, values)),
                )
            return _reduce_by_key(_opened(partials_df.toArrow()), combine)

    @property
    def fit_one_task(self) -> bool:
        """Whether the whole dataset fits in a single task once binned."""
        return (
            self.n_rows <= max_group_rows(self.frame.sparkSession)
            and self.n_rows * self.n_features <= TASK_VALUES
        )

    def side_by_side(self, jobs: Sequence, func: Callable[[Block, Any], Any]) -> list:
        """Broadcast all rows as one block and run `func(block, job)` in one task per job. Requires `fit_one_task`."""
        if not self.fit_one_task:
            raise ValueError(
                f"{self.n_rows} rows of {self.n_features} features are too many to broadcast"
            )
        spark = self.frame.sparkSession
        blocks = (
            _deserialise_block(row.payload) for row in self.frame.toLocalIterator(True)
        )
        _, _, *columns = zip(*blocks)
        broadcast = spark.sparkContext.broadcast(
            Block(0, 0, *(np.concatenate(column, axis=-1) for column in columns))
        )

        def run_jobs(batches):
            job_ids = (
                job_id for batch in batches for job_id in batch["id"].to_pylist()
            )
            return (
                _serialise_payload(job_id, 0, func(broadcast.value, jobs[job_id]))
                for job_id in job_ids
            )

        results = (
            spark.range(len(jobs), numPartitions=len(jobs))
            .mapInArrow(run_jobs, PAYLOAD_SCHEMA)
            .toArrow()
        )
        broadcast.destroy()
        return [result for _, result in _opened(results)]
