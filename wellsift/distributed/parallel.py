"""Parallelism helpers for running independent jobs concurrently and distributing rows evenly across partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wellsift.functions.sql import quote_identifier

MAX_CONCURRENT_JOBS = 8
COPIES_PER_RUN = 65_536


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to each item concurrently and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def cores(df: DataFrame) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run at once."""
    return df.sparkSession.sparkContext.defaultParallelism


def replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Repeat each row the number of times given by column `count`, with a zero-based copy index in column `name`.

    Copies are generated in chunks across partitions, so a row with a very large count is exploded by many tasks.
    """
    last_index = f"bigint({quote_identifier(count)}) - 1"
    chunks_df = df.filter(f"{last_index} >= 0").selectExpr(
        "*", f"explode(sequence(0L, {last_index}, {COPIES_PER_RUN})) AS _run"
    )
    index_expr = f"explode(sequence(_run, least(_run + {COPIES_PER_RUN - 1}, {last_index}))) AS {quote_identifier(name)}"
    return (
        chunks_df.repartition(get_shuffle_partitions(df))
        .selectExpr("*", index_expr)
        .drop("_run")
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
