"""Size estimation and the thresholds that operators use to choose an execution strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from wellsift.functions.sql import quote_identifier

BROADCAST_BYTES_CONF = "spark.wellsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

GROUP_ROWS_CONF = "spark.wellsift.groupRows"
DEFAULT_GROUP_ROWS = 250_000


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort, search or build a tree on."""
    return int(spark.conf.get(GROUP_ROWS_CONF, str(DEFAULT_GROUP_ROWS)))


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size = _byte_size_expr("e", data_type.elementType)
        total_size = (
            f"8L * size({expr})"
            if element_size == "8L"
            else f"aggregate({expr}, 0L, (total, e) -> total + {element_size})"
        )
        return f"24L + coalesce({total_size}, 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_expr(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, StructType):
        return " + ".join(
            _byte_size_expr(f"{expr}.{quote_identifier(field.name)}", field.dataType)
            for field in data_type
        )
    return "8L"


def total_bytes_expr(df: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates the in-memory size of `df` in bytes."""
    field_sizes = " + ".join(
        _byte_size_expr(quote_identifier(field.name), field.dataType)
        for field in df.schema
    )
    return f"coalesce(sum(16L + {field_sizes}), 0)"


def with_join_hint(materialised_df: DataFrame) -> DataFrame:
    """Estimate a materialised DataFrame's size and add a broadcast join hint if it fits, otherwise a merge hint."""
    size_bytes = materialised_df.selectExpr(total_bytes_expr(materialised_df)).first()[
        0
    ]
    return materialised_df.hint(
        "broadcast"
        if fits_broadcast(materialised_df.sparkSession, size_bytes)
        else "merge"
    )
