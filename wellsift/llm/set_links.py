"""Exact set-similarity search for links between unconnected sets, without materializing all candidate pairs.

Prefix filtering finds the candidate neighbourhoods: two similar sets must share one of their rarest few elements. This
prunes sets that only share template text. The remaining sets are compared in tiles (pairs of blocks) of bounded size.
Each tile returns only links that merge distinct components, so it emits fewer links than it has sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.lookups import salted_join
from wellsift.distributed.parallel import get_shuffle_partitions
from wellsift.distributed.scratch import Store
from wellsift.functions.sql import aggregate
from wellsift.llm.components import connected_components
from wellsift.llm.runs import lengths_to_bounds, lengths_to_run_ids, concat_ranges

# Lower and upper bounds on the target number of shingles per block. Each tile compares two blocks.
SMALLEST_BLOCK, LARGEST_BLOCK = 1 << 13, 1 << 18


def _differences_from_majority(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, element IDs) for the symmetric difference between each set and the majority set.

    The majority set holds the elements found in more than half of the sets. This delta encoding preserves pairwise
    symmetric differences and is very compact for near-duplicates.
    """
    rows = lengths_to_run_ids(pc.list_value_length(sets).to_numpy())
    _, elements, counts = np.unique(
        pc.list_flatten(sets).to_numpy(), return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(sets)
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[elements]
    is_missing = np.ones((len(sets), len(majority)), bool)
    is_missing[rows[in_majority], np.searchsorted(majority, elements[in_majority])] = (
        False
    )
    missing_rows, cols = np.nonzero(is_missing)
    return np.concatenate([rows[~in_majority], missing_rows]), np.concatenate(
        [elements[~in_majority], majority[cols]]
    )


def _find_spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Compare each set outside the tile's largest component with all others and return links that merge components."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    nodes = tile["node"].to_numpy()
    rows, elements = _differences_from_majority(tile["shingles"])
    deltas = elements[np.argsort(rows)]
    delta_sizes = np.bincount(rows, minlength=len(sizes))
    postings = rows[np.argsort(elements)]
    posting_sizes = np.bincount(elements)
    delta_bounds = lengths_to_bounds(delta_sizes)
    posting_bounds = lengths_to_bounds(posting_sizes)
    _, labels, component_sizes = np.unique(
        tile["component"].to_numpy(), return_inverse=True, return_counts=True
    )
    links = []
    for probe in np.flatnonzero(labels != component_sizes.argmax()):
        delta = deltas[delta_bounds[probe] : delta_bounds[probe + 1]]
        shared = np.bincount(
            postings[concat_ranges(posting_bounds[delta], posting_sizes[delta])],
            minlength=len(sizes),
        )
        distances = delta_sizes + delta_sizes[probe] - 2 * shared
        overlaps = (sizes + sizes[probe] - distances) // 2
        matches = np.flatnonzero(
            (100 * overlaps >= percent * (overlaps + distances))
            & (labels != labels[probe])
        )
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        links += [
            {"a": nodes[probe], "b": node} for node in nodes[matches[first_indices]]
        ]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.Table.from_pylist(links, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix (its rarest shingles), keeping only shingles that also occur in another component.

    At Jaccard threshold t, a link requires an overlap of at least t of the larger set and 2t / (1 + t) of the smaller.
    The rarest shared shingle is therefore in the long prefix of the larger set and the `short` prefix of the smaller.
    """
    shingles = sets.selectExpr("entry", "explode(shingles) AS shingle", "component")
    shingle_stats = aggregate(
        shingles,
        ["shingle"],
        {"n": "count(*)", "mixed": "min(component) < max(component)"},
    )
    shared_shingles = salted_join(
        shingles.drop("component"), shingle_stats.filter("n > 1"), ["shingle"], "inner"
    )
    ordered = aggregate(
        shared_shingles,
        ["entry"],
        {"by_n": "sort_array(collect_list(struct(n, shingle, mixed)))"},
    )
    joined = ordered.join(sets.select("entry", "node", "component", "size"), "entry")
    ranked = joined.selectExpr(
        "node",
        "component",
        "size",
        "size(by_n) AS listed",
        "posexplode(by_n) AS (place, item)",
    )
    # Shingles unique to one set sort first and are omitted from the list.
    return ranked.filter(
        f"item.mixed AND 100L * (listed - place) >= {percent} * size"
    ).selectExpr(
        "item.shingle",
        "node",
        "component",
        f"{100 + percent}L * (listed - place) >= {2 * percent} * size AS short",
    )


def _find_candidate_neighbourhoods(
    sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    prefixes = store(_prefixes(sets, percent))
    hubs = prefixes.groupBy("shingle").agg(
        F.expr("min(node) AS b"),
        F.expr("any(short) AND min(component) < max(component) AS promising"),
    )
    star_edges = salted_join(
        prefixes, hubs.filter("promising"), ["shingle"], "inner"
    ).selectExpr("node AS a", "b")
    return connected_components(
        store(star_edges.filter("a != b").distinct()), store
    ).toDF("node", "neighbourhood")


def _assign_tiles(members: DataFrame, largest_block: int) -> DataFrame:
    """Assign members to tiles, skipping block pairs within a neighbourhood's main component (already connected)."""
    # Use blocks small enough that even a single neighbourhood would yield a tile for every partition.
    balanced_size = (members.agg(F.sum("size")).first()[0] or 0) // math.isqrt(
        4 * get_shuffle_partitions(members)
    )
    block_size = min(max(balanced_size, SMALLEST_BLOCK), largest_block)
    components = members.groupBy("neighbourhood", "component").agg(
        F.sum("size").alias("size")
    )
    layouts = components.groupBy("neighbourhood").agg(
        F.expr("max(struct(size, component)).component AS main"),
        F.expr(f"ceil(max(size) / {block_size}) AS main_blocks"),
        F.expr(f"ceil((sum(size) - max(size)) / {block_size}) AS other_blocks"),
    )
    block = "if(component = main, other_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), other_blocks))"
    paired_blocks = "array_remove(sequence(0, other_blocks - 1 + if(component = main, 0, main_blocks)), block)"
    with_layout = salted_join(
        members, layouts.filter("other_blocks > 0"), ["neighbourhood"], "inner"
    )
    pair_index = "greatest(block, other) * (greatest(block, other) - 1) DIV 2 + least(block, other)"
    tiles = f"transform({paired_blocks}, other -> {pair_index}) AS tiles"
    return with_layout.withColumn("block", F.expr(block)).selectExpr(
        "entry", "neighbourhood", tiles
    )


def find_missing_links(
    sets: DataFrame, percent: int, store: Store, largest_block: int = LARGEST_BLOCK
) -> DataFrame:
    """Return links (a, b) that transitively connect all sets with a Jaccard similarity of at least `percent` percent.

    `sets` has the columns node, component and shingles. Nodes in the same component are assumed to be connected.
    """
    sets = store(
        sets.withColumns(
            {
                "entry": F.monotonically_increasing_id(),
                "size": F.size("shingles").cast("long"),
            }
        )
    )
    members = store(
        sets.drop("shingles").join(
            _find_candidate_neighbourhoods(sets, percent, store), "node"
        )
    )
    tiled = sets.join(_assign_tiles(members, largest_block), "entry")
    exploded = tiled.select(
        "neighbourhood",
        F.explode("tiles").alias("tile"),
        "node",
        "component",
        "shingles",
    )
    # Partition each neighbourhood's tiles round-robin; hashing would give some tasks several tiles and others none.
    n_partitions = get_shuffle_partitions(sets)
    with_partition_id = exploded.withColumn(
        "lane", F.expr(f"int(pmod(hash(neighbourhood) + tile, {n_partitions}))")
    )
    tiles = with_partition_id.repartitionById(n_partitions, "lane").groupBy(
        "lane", "neighbourhood", "tile"
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_links(tile, percent), "a bigint, b bigint"
    )
