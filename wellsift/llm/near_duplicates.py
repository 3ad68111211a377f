"""Near-duplicate document clustering using MinHash LSH, with a star graph of candidate edges per bucket.

1. Sketch every text in a single scan. All texts with identical shingle sets collapse into one node.
2. Bucket nodes by signature band. Each node is paired only with the smallest node in its bucket (the centre), so a
   bucket of n nodes yields n - 1 candidate pairs. Verify these against the full shingle sets.
3. A star graph can miss an edge between two of its leaves, so run an exact search (`set_links`) on the nodes of
   buckets that still span multiple components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_list_array
from wellsift.distributed.lookups import LookupTable, salted_join
from wellsift.distributed.scratch import Store, materialise_to_parquet, temporary_store
from wellsift.distributed.sizes import with_join_hint
from wellsift.functions.sql import quote_identifier
from wellsift.llm.components import connected_components
from wellsift.llm.minhash import band_keys, rows_per_band, shingle_sets, signatures
from wellsift.llm.runs import lengths_to_bounds, reduce_runs, splitmix64_hash
from wellsift.llm.set_links import find_missing_links
from wellsift.llm.text import Columns, apply_text_udf

# 128-bit fingerprint of a shingle set.
SET_HASH = ["set_high", "set_low"]
LINKABLE = "n_shingles > 0 AND doc_id IS NOT NULL"


def _get_distinct_texts(
    docs: DataFrame, ids: DataFrame, duplicate_ids: DataFrame, store: Store
) -> DataFrame:
    """Return the distinct rows for `ids`. Only texts in `duplicate_ids` are shuffled for deduplication."""
    id_counts = store(ids.join(duplicate_ids, "doc_id", "left"))
    single_row_ids, multi_row_ids = (
        id_counts.filter(f"n_rows IS {state}").select("doc_id")
        for state in ("NULL", "NOT NULL")
    )
    texts = docs.join(with_join_hint(single_row_ids), "doc_id", "left_semi")
    return (
        texts
        if multi_row_ids.isEmpty()
        else texts.union(
            docs.join(with_join_hint(multi_row_ids), "doc_id", "left_semi").distinct()
        )
    )


def _link_duplicate_ids(
    sketches: DataFrame, duplicate_ids: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return edges (a, b) from each duplicate id to the nodes that represent its texts."""
    set_hashes = (
        sketches.filter(LINKABLE)
        .select("doc_id", *SET_HASH)
        .distinct()
        .join(duplicate_ids, "doc_id", "left_semi")
    )
    return (
        salted_join(set_hashes, nodes, SET_HASH, "inner")
        .selectExpr("doc_id AS a", "node AS b")
        .filter("a != b")
    )


def _assign_components(
    sketches: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    duplicate_ids: DataFrame,
    store: Store,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each sketch. Rows with the same id share a component."""
    if has_duplicate_ids := not duplicate_ids.isEmpty():
        edges = edges.union(_link_duplicate_ids(sketches, duplicate_ids, nodes))
    components = connected_components(store(edges), store)
    labelled = salted_join(sketches, nodes.join(components, "node", "left"), SET_HASH)
    fallback_expr = "doc_id"
    if has_duplicate_ids:
        id_components = components.toDF("doc_id", "component_of_id").join(
            duplicate_ids, "doc_id", "left_semi"
        )
        labelled = LookupTable.build(id_components, ["doc_id"]).attach(labelled)
        fallback_expr = "coalesce(component_of_id, doc_id)"
    component_expr = (
        f"if({LINKABLE}, coalesce(component, node), {fallback_expr}) AS component_id"
    )
    return labelled.selectExpr("doc_id", "n_shingles", component_expr)


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )

    def _sketch(self, texts: pa.Array) -> Columns:
        hashes, sizes = shingle_sets(texts, self.shingle_words)
        keys = band_keys(signatures(hashes, sizes), rows_per_band(self.percent / 100))
        high, low = (
            reduce_runs(values, lengths_to_bounds(sizes)).view(np.int64)
            for values in (hashes, splitmix64_hash(hashes))
        )
        buckets = to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))
        return {
            "n_shingles": sizes,
            "set_high": high,
            "set_low": low,
            "buckets": buckets,
        }

    def _full_sets(self, texts: pa.Array) -> Columns:
        hashes, sizes = shingle_sets(texts, self.shingle_words)
        return {"shingles": to_list_array(hashes.view(np.int64), sizes)}

    def _confirmed(
        self, candidates: DataFrame, node_shingles: DataFrame, store: Store
    ) -> DataFrame:
        """Return candidates that meet the threshold. Centre shingles are joined last to avoid shuffling copies."""
        centre_ids = with_join_hint(store(candidates.select("centre").distinct()))
        centres = node_shingles.toDF("centre", "centre_shingles").join(
            centre_ids, "centre", "left_semi"
        )
        pairs = salted_join(
            node_shingles.join(with_join_hint(candidates), "node"),
            centres,
            ["centre"],
            "inner",
            key_source=candidates,
        )
        intersection_size = "size(array_intersect(shingles, centre_shingles))"
        total_size = "size(shingles) + size(centre_shingles)"
        matches = pairs.filter(
            f"{100 + self.percent}L * {intersection_size} >= {self.percent}L * ({total_size})"
        )
        return matches.selectExpr("node AS a", "centre AS b")

    def _links(
        self, docs: DataFrame, nodes: DataFrame, duplicate_ids: DataFrame, store: Store
    ) -> DataFrame:
        """Return enough verified edges (a, b) to recover the connected components of the similarity graph."""
        memberships = nodes.select("node", F.explode("buckets").alias("bucket"))
        buckets = memberships.groupBy("bucket").agg(
            F.min("node").alias("centre"), F.count("*").alias("members")
        )
        collisions = store(
            salted_join(memberships, buckets.filter("members > 1"), ["bucket"], "inner")
        )
        candidates = store(
            collisions.filter("node != centre").select("node", "centre").distinct()
        )

        candidate_ids = candidates.selectExpr(
            "explode(array(node, centre)) AS doc_id"
        ).distinct()
        texts = _get_distinct_texts(docs, candidate_ids, duplicate_ids, store)
        shingles = apply_text_udf(
            docs.sparkSession, self._full_sets, "shingles array<bigint>"
        )["shingles"]
        node_shingles = store(
            texts.select(F.col("doc_id").alias("node"), shingles.alias("shingles"))
        )
        edges = store(self._confirmed(candidates, node_shingles, store))

        labelled = collisions.filter("members > 2").join(
            connected_components(edges, store), "node", "left"
        )
        labelled = store(
            labelled.selectExpr(
                "bucket", "node", "coalesce(component, node) AS component"
            )
        )
        split_buckets = (
            labelled.groupBy("bucket")
            .agg(F.expr("min(component) < max(component) AS split"))
            .filter("split")
        )
        unresolved_nodes = (
            salted_join(labelled, split_buckets, ["bucket"], "left_semi")
            .select("node", "component")
            .distinct()
        )
        return edges.union(
            find_missing_links(
                node_shingles.join(with_join_hint(store(unresolved_nodes)), "node"),
                self.percent,
                store,
            )
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_shingles, component_id, kept) for each input row.

        `component_id` is the smallest id in the connected component, and `kept` is true when it equals `doc_id`.
        Text that is null or has no words has no shingles or edges. Rows with the same id count as one document and
        share the edges of all their texts. A row with a null id has no edges, gets a null component, and is kept.
        """
        docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        schema = (
            "n_shingles bigint, set_high bigint, set_low bigint, buckets array<bigint>"
        )
        sketched = docs.select(
            "doc_id",
            apply_text_udf(docs.sparkSession, self._sketch, schema).alias("sketch"),
        )
        with temporary_store(docs.sparkSession) as store:
            sketches = store(sketched.select("doc_id", "sketch.*"))
            id_counts = (
                sketches.dropna(subset="doc_id")
                .groupBy("doc_id")
                .agg(F.count("*").alias("n_rows"))
            )
            duplicate_ids = store(id_counts.filter("n_rows > 1"))
            by_set_hash = sketches.filter(LINKABLE).groupBy(*SET_HASH)
            nodes = store(
                by_set_hash.agg(
                    F.min("doc_id").alias("node"), F.first("buckets").alias("buckets")
                )
            )
            edges = self._links(docs, nodes, duplicate_ids, store)
            labelled = _assign_components(
                sketches.drop("buckets"),
                nodes.drop("buckets"),
                edges,
                duplicate_ids,
                store,
            )
            return materialise_to_parquet(
                labelled.withColumn("kept", F.expr("doc_id <=> component_id"))
            )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Return the rows kept by `groups`, with all columns. For duplicate ids, keep the text that sorts first."""
        id_counts = (
            self.groups(docs).dropna(subset="doc_id").groupBy("doc_id", "kept").count()
        )
        affected_ids = materialise_to_parquet(
            id_counts.filter("NOT kept OR count > 1").drop("count")
        )
        deduplicated = docs.join(
            with_join_hint(affected_ids.select("doc_id")), "doc_id", "left_anti"
        )
        duplicate_ids = affected_ids.filter("kept").select("doc_id")
        if not duplicate_ids.isEmpty():
            duplicate_rows = docs.join(
                with_join_hint(duplicate_ids), "doc_id", "left_semi"
            ).select(F.struct("*").alias("row"))
            first_rows = duplicate_rows.groupBy("row.doc_id").agg(
                F.expr("min_by(row, struct(row.text)) AS row")
            )
            deduplicated = deduplicated.unionByName(first_rows.select("row.*"))
        return deduplicated.select(*map(quote_identifier, docs.columns))
