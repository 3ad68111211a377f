"""Connected components for graphs of any size and topology."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.lookups import salted_join
from wellsift.distributed.scratch import Store
from wellsift.distributed.shipping import ship_package
from wellsift.distributed.sizes import max_group_rows


def local_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label each node 0 .. n_nodes - 1 with the smallest node in its component, given the edges (a, b)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_in_one_task(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, codes = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[local_connected_components(len(nodes), *codes)],
            }
        )


def _remap_column_values(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using the (old, new) pairs in `mapping`, leaving unmatched values unchanged."""
    joined = salted_join(df, mapping.toDF(column, "new_name"), [column])
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _random_contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Return the (node, component) mapping for one round of random-mate contraction.

    A seeded hash makes each node a source or a target, and each source merges into its smallest adjacent target.
    """
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    node_hash, other_hash = (
        f"xxhash64({endpoint}, {seed})" for endpoint in ("node", "other")
    )
    return (
        symmetric_edges.filter(f"{node_hash} < 0 AND {other_hash} >= 0")
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return (node, component) for every endpoint of the materialised edges (a, b).

    A component is identified by its smallest node. Each round of random contraction removes about a quarter of the
    nodes regardless of topology, until at most `spark.wellsift.groupRows` edges remain. A single task processes those.
    """
    ship_package(edges.sparkSession)
    mappings = []
    while edges.count() > max_group_rows(edges.sparkSession):
        mapping = store(_random_contraction_mapping(edges, len(mappings)))
        contracted = _remap_column_values(
            store(_remap_column_values(edges, "a", mapping)), "b", mapping
        )
        edges = store(
            contracted.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        mappings.append(mapping)
    labels = store(
        edges.coalesce(1).mapInArrow(
            _label_in_one_task, "node bigint, component bigint"
        )
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = store(labels.union(_remap_column_values(mapping, "component", labels)))
    roots = labels.groupBy("component").agg(
        F.least(F.min("node"), "component").alias("smallest")
    )
    members = labels.filter("node != component").union(
        roots.selectExpr("component AS node", "component")
    )
    return store(_remap_column_values(members, "component", roots))
