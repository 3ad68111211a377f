"""Storage for intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wellsift.distributed.defaults import limit_codegen_method_size
from wellsift.distributed.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Small row groups limit the writer's buffer size and let several tasks read one file in parallel.
ROW_GROUP_BYTES = 16 << 20

type Store = Callable[[DataFrame], DataFrame]

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir` or the context's checkpoint directory, setting the latter if it is unset.

    Only a local session may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
                )
            scratch_dir = tempfile.mkdtemp(prefix="wellsift-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the scratch directory."""
    return output_dir or f"{get_scratch_dir(spark)}/wellsift-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage and preserving its partitions."""
    get_scratch_dir(df.sparkSession)
    with limit_codegen_method_size(df.sparkSession):
        return df.checkpoint()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with limit_codegen_method_size(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. The files are kept for the lifetime of the application.

    Prefer this to `materialise` for wide tables where later passes benefit from column pruning.
    """
    folder = Folder(df.sparkSession, get_scratch_dir(df.sparkSession)).new_folder(
        "wellsift-table"
    )
    return _write_and_reload(df, folder.path_of("rows"))


@contextmanager
def temporary_store(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialise_to_parquet` whose files are deleted when the context exits."""
    with Folder(spark, get_scratch_dir(spark)).temporary("wellsift-work") as folder:
        yield lambda df: _write_and_reload(df, folder.path_of(uuid.uuid4().hex))
