"""Spark config defaults applied temporarily while the library's jobs run. They do not affect results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles methods with more bytecode than this, however often they run.
MAX_JIT_METHOD_BYTES = 8000

_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def temporary_conf_default(
    spark: SparkSession, name: str, value: int
) -> Iterator[None]:
    """Set a config unless the session already sets it, and unset it when the last such context in any thread exits."""
    with _conf_lock:
        if (
            acquired := (spark, name) in _conf_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _conf_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _conf_lock:
            if acquired:
                _conf_ref_counts[spark, name] -= 1
                if not _conf_ref_counts[spark, name]:
                    del _conf_ref_counts[spark, name]
                    spark.conf.unset(name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent whole-stage codegen from fusing wide projections into a method too large to JIT-compile."""
    return temporary_conf_default(spark, HUGE_METHOD_LIMIT_CONF, MAX_JIT_METHOD_BYTES)
