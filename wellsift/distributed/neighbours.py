"""A k-nearest-neighbour join over points that may have missing dimensions.

Donors are broadcast if they fit the broadcast threshold. Otherwise the space is partitioned into cells, and oversized
cells are split again. Each query searches its home cell first to bound its radius, then only cells within that radius.
Both strategies are exact unless an error tolerance is set, and neither needs an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from wellsift.distributed.arrays import rebatch, to_list_array, to_matrix
from wellsift.distributed.kdtree import (
    KdTree,
    DistanceMetric,
    KnnSearch,
    group_by_missing_pattern,
    count_shared_dimensions,
)
from wellsift.distributed.lookups import LookupTable
from wellsift.distributed.parallel import (
    cores,
    get_shuffle_partitions,
    run_concurrently,
)
from wellsift.distributed.scratch import materialise
from wellsift.distributed.shipping import ship_package
from wellsift.distributed.sizes import fits_broadcast, max_group_rows, total_bytes_expr
from wellsift.functions.numbers import uniform_draw
from wellsift.functions.sql import aggregate, number, quote_identifier, select

# Cell boundaries come from a bounded sample of points. They affect load balancing, not the result.
SAMPLES_PER_CELL = 32
MAX_PILOT_NUMBERS = 16_000_000

# Target cell size as a fraction of a tile. This leaves headroom because the sample only estimates cell sizes.
CELL_FILL_FACTOR = 0.7
TILES_PER_CORE = 2
MIN_QUERY_COVERAGE = 0.5

# Maximum bytes of coordinates on either side of a tile, or in a batch being assigned to cells.
TILE_BYTES = 64 << 20
# A search needs about 1 KB per row even for narrow rows, so partitioned tiles also have a row limit.
TILE_ROWS = 80_000

# A cell whose donors fill more tiles than this is split again. Subcell IDs go in the bits above the parent cell ID.
OVERSIZED_CELL_TILES = 4
CELL_BITS = 32

MIXED_CELL = 0
TILE_KEYS = ("cell", "left_part", "right_part")

# Takes a partitioner and a table, and returns parallel arrays of row indices and cell IDs.
type Route = Callable[[_CellPartitioner, pa.Table], tuple[np.ndarray, np.ndarray]]


def max_tile_rows(spark: SparkSession, metric: DistanceMetric) -> int:
    """Return the maximum number of queries or donors that a task holds in memory at once."""
    return min(max_group_rows(spark), TILE_BYTES // (8 * len(metric.scales)))


@dataclass(frozen=True)
class _NeighbourMatcher:
    """Runs a k-nearest-neighbour search over Arrow tables of queries and donors within a single task."""

    metric: DistanceMetric
    k: int
    tile_rows: int
    schema: StructType

    def points(self, table: pa.Table) -> np.ndarray:
        return to_matrix(table["point"], len(self.metric.scales))

    def _neighbours(
        self,
        points: np.ndarray,
        wanted: np.ndarray,
        radius: np.ndarray,
        donors: pa.Table,
    ) -> pa.ListArray:
        search = KnnSearch(
            points, wanted, self.points(donors), self.metric, self.k, radius
        )
        is_match = search.rows >= 0
        donor_indices = search.rows[is_match]
        n_matches = is_match.sum(axis=1)
        if "payload" in donors.column_names:
            payload = donors["payload"].take(donor_indices).combine_chunks()
        else:
            payload = search.donors[donor_indices, wanted.repeat(n_matches)]
        fields = [
            search.distances[is_match],
            donors["id"].to_numpy()[donor_indices],
            payload,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["distance", "id", "payload"]), n_matches
        )

    def match(self, queries: pa.Table, donors: pa.Table) -> pa.Table:
        """Find each query's neighbours. Duplicate queries, which may dominate the table, are searched only once.

        Queries with a `radius` have been searched before, and are returned only if a donor lies within that radius.
        """
        points = self.points(queries)
        wanted = queries["wanted"].to_numpy()
        has_radius = "radius" in queries.column_names
        radius = (
            queries["radius"].to_numpy() if has_radius else np.full(len(points), np.inf)
        )
        query_keys = (
            np.column_stack([points, wanted, radius])
            .view(f"V{8 * (points.shape[1] + 2)}")
            .ravel()
        )
        _, distinct, inverse = np.unique(
            query_keys, return_index=True, return_inverse=True
        )
        neighbours = self._neighbours(
            points[distinct], wanted[distinct], radius[distinct], donors.sort_by("id")
        )
        output_rows = np.flatnonzero(
            neighbours.value_lengths().to_numpy()[inverse] >= has_radius
        )
        query_columns = queries.select(self.schema.names[:-1]).take(output_rows).columns
        return pa.table(
            [*query_columns, neighbours.take(inverse[output_rows])],
            schema=to_arrow_schema(self.schema),
        )


def _find_weak_split_dimensions(
    points: np.ndarray, metric: DistanceMetric
) -> np.ndarray:
    """Return a mask of dimensions that split poorly: they have missing values and are binary or absent in most queries.

    No dimension is flagged if the remaining ones cannot distinguish the points.
    """
    low = np.fmin.reduce(points, axis=0, initial=np.inf)
    high = np.fmax.reduce(points, axis=0, initial=-np.inf)
    is_binary = ~((points > low) & (points < high)).any(axis=0)
    is_weak = np.isnan(points).any(axis=0) & (
        is_binary | (metric.demand < MIN_QUERY_COVERAGE)
    )
    distinct_points = {
        point.tobytes() for point in points[:, ~is_weak & (metric.demand > 0)]
    }
    return is_weak & (2 * len(distinct_points) > len(points))


@dataclass(frozen=True)
class _CellPartitioner:
    """Assigns points to cells, using one k-d tree per donor missing-value pattern.

    `regions` holds (mask, tree, cell ID offset) for each pattern with enough samples to fill a cell; the other
    patterns share `MIXED_CELL`. Each query searches every tree, so weak split dimensions (`minor`) do not create
    extra patterns: they are treated as present and never split on.
    """

    regions: list[tuple[np.ndarray, KdTree, int]]
    matcher: _NeighbourMatcher
    pilots: np.ndarray
    minor: np.ndarray
    has_mixed: bool = True

    @classmethod
    def from_pilots(
        cls, samples: pa.Table, matcher: _NeighbourMatcher
    ) -> _CellPartitioner:
        points = matcher.points(samples.sort_by("id"))
        regions = []
        cell_offset = MIXED_CELL + 1
        is_weak = _find_weak_split_dimensions(points, matcher.metric)
        masked_points = np.where(is_weak, 0.0, points)
        for mask, rows in group_by_missing_pattern(masked_points):
            if len(rows) >= SAMPLES_PER_CELL:
                tree, _ = KdTree.build(
                    masked_points[rows], matcher.metric, SAMPLES_PER_CELL
                )
                regions.append((mask, tree.covering_space(), cell_offset))
                cell_offset += len(tree.left)
        return cls(regions, matcher, points, is_weak)

    def donor_cells(self, donors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        points = self.matcher.points(donors)
        cells = np.full(len(points), MIXED_CELL)
        rows_by_pattern = {
            mask.tobytes(): rows
            for mask, rows in group_by_missing_pattern(
                np.where(self.minor, 0.0, points)
            )
        }
        for mask, tree, cell_offset in self.regions:
            if (rows := rows_by_pattern.get(mask.tobytes())) is not None:
                cells[rows] = cell_offset + tree.leaf_of(points[rows])
        return np.arange(len(points)), cells

    def home_cells(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's home cell: the cell that contains it in the largest compatible donor pattern."""
        points = self.matcher.points(queries)
        wanted = queries["wanted"].to_numpy()
        cells = np.full(len(points), MIXED_CELL)
        for mask, tree, cell_offset in self.regions:
            rows = np.flatnonzero(cells == MIXED_CELL)
            rows = rows[count_shared_dimensions(points[rows], wanted[rows], mask) > 0]
            cells[rows] = cell_offset + tree.leaf_of(points[rows])
        return np.arange(len(points)), cells

    def cells_in_reach(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return all cells that could contain a donor within each query's `radius`.

        An infinite radius is replaced by the distance to the k-th nearest sampled donor.
        """
        points = self.matcher.points(queries)
        wanted = queries["wanted"].to_numpy()
        metric = self.matcher.metric
        radii = metric.reach(queries["radius"].to_numpy())
        if len(unbounded := np.flatnonzero(np.isinf(radii))):
            radii[unbounded] = KnnSearch(
                points[unbounded],
                wanted[unbounded],
                self.pilots,
                metric,
                self.matcher.k,
            ).distances[:, -1]
        candidates = [(MIXED_CELL, np.flatnonzero((radii >= 0) & self.has_mixed))]
        for mask, tree, cell_offset in self.regions:
            leaves = tree.leaves_in_reach(
                points, count_shared_dimensions(points, wanted, mask), radii, metric
            )
            candidates += [(cell_offset + leaf, rows) for leaf, rows in leaves]
        rows = np.concatenate([rows for _, rows in candidates])
        return rows, np.concatenate(
            [np.full(len(rows), cell) for cell, rows in candidates]
        )

    def further_cells(self, queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells within each query's search radius, excluding its home cell."""
        rows, cells = self.cells_in_reach(queries)
        is_other_cell = cells != self.home_cells(queries)[1][rows]
        return rows[is_other_cell], cells[is_other_cell]


def _assign_to_cells(
    df: DataFrame, partitioner: _CellPartitioner, route: Route
) -> DataFrame:
    """Emit one copy of each row per `cell` that `route` assigns it to, and materialise the result."""
    batch_size = min(
        max_tile_rows(df.sparkSession, partitioner.matcher.metric), TILE_ROWS
    )

    def assign_batches(batches):
        for table in rebatch(batches, batch_size):
            rows, cells = route(partitioner, table)
            for start in range(0, len(rows), batch_size):
                chunk = slice(start, start + batch_size)
                yield from table.take(rows[chunk]).append_column(
                    "cell", pa.array(cells[chunk])
                ).to_batches()

    return materialise(
        df.mapInArrow(assign_batches, StructType([*df.schema]).add("cell", "long"))
    )


def _cogroup_tiles(
    left: DataFrame, right: DataFrame, left_rows: int, right_rows: int | None, how: str
):
    """Cogroup both sides by cell, in tiles of roughly `left_rows` by `right_rows` rows.

    If `right_rows` is None, the right side of each cell is not split.
    """
    left_parts = aggregate(
        left, ["cell"], {"left_parts": f"ceil(count(*) / {left_rows})"}
    )
    right_parts = aggregate(
        right, ["cell"], {"right_parts": f"ceil(count(*) / {right_rows or 'count(*)'})"}
    )
    part_counts = LookupTable.build(
        left_parts.join(right_parts, "cell", how).fillna({"right_parts": 1}), ["cell"]
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        columns = list(map(quote_identifier, df.columns))
        part_expr = f"pmod(xxhash64({', '.join(columns)}), {side}_parts) AS {side}_part"
        other_parts_expr = (
            f"explode(sequence(0L, {other_side}_parts - 1)) AS {other_side}_part"
        )
        replicated_df = part_counts.attach(df).selectExpr(
            *columns, part_expr, other_parts_expr
        )
        # The search is expensive relative to its input size, so AQE must not coalesce these partitions.
        return replicated_df.repartition(
            max(get_shuffle_partitions(df), 4 * cores(df)), *TILE_KEYS
        ).groupBy(*TILE_KEYS)

    return group_by_tile(left, "left", "right").cogroup(
        group_by_tile(right, "right", "left")
    )


def _match_in_cells(
    queries: DataFrame, donors: DataFrame, matcher: _NeighbourMatcher, keep_all: bool
) -> DataFrame:
    """Search each cell, tile by tile. Queries in a cell without donors are returned only if `keep_all` is set."""
    tiles = _cogroup_tiles(
        queries,
        donors,
        matcher.tile_rows,
        matcher.tile_rows,
        "left" if keep_all else "inner",
    )
    return tiles.applyInArrow(
        lambda query_tile, donor_tile: matcher.match(query_tile, donor_tile),
        matcher.schema,
    )


def _sample_predicate(
    matcher: _NeighbourMatcher, n_donors: int | str, salt: str
) -> str:
    """Return a SQL predicate that samples enough of `n_donors` to build tile-sized cells, up to the sample size cap."""
    max_samples = MAX_PILOT_NUMBERS / len(matcher.metric.scales)
    fraction = SAMPLES_PER_CELL / (CELL_FILL_FACTOR * matcher.tile_rows)
    return f"{uniform_draw(['id'], 0, salt)} < least({number(fraction)}, {number(max_samples)} / greatest({n_donors}, 1))"


@dataclass(frozen=True)
class _SubcellSamples:
    """Oversized cells (`crowded`) and a donor sample for each (`pilots`).

    Tasks build each cell's partitioner from its sample, so no process holds all partitioners. There are fewer
    oversized cells than top-level sample points, which bounds the size of their broadcast.
    """

    crowded: DataFrame
    pilots: DataFrame
    matcher: _NeighbourMatcher

    @classmethod
    def plan(
        cls, donors: DataFrame, cell_sizes: DataFrame, matcher: _NeighbourMatcher
    ) -> _SubcellSamples | None:
        oversized_cells = cell_sizes.where(
            f"n_donors > {OVERSIZED_CELL_TILES * matcher.tile_rows}"
        )
        if oversized_cells.isEmpty():
            return None
        sampled_donors = donors.join(F.broadcast(oversized_cells), "cell").where(
            _sample_predicate(matcher, "n_donors", "subcell borders")
        )
        # Re-alias the columns so Spark can distinguish them from the donor columns in a cogroup.
        samples = materialise(
            sampled_donors.selectExpr("id AS id", "point AS point", "cell AS cell")
        )
        return cls(
            F.broadcast(materialise(samples.select("cell").distinct())),
            samples,
            matcher,
        )

    def sent_on(self, assigned_df: DataFrame, route: Route) -> DataFrame:
        """Return the rows of oversized cells, with one copy per subcell that `route` assigns them to."""
        matcher = self.matcher
        columns = [name for name in assigned_df.columns if name != "cell"]

        def assign_subcells(table, samples):
            rows, subcells = route(
                _CellPartitioner.from_pilots(samples, matcher), table
            )
            cells = (subcells + 1) << CELL_BITS | table["cell"].to_numpy()[rows]
            return (
                table.select(columns)
                .take(rows)
                .append_column("cell", pa.array(cells, pa.int64()))
            )

        oversized_df = assigned_df.join(self.crowded, "cell", "left_semi")
        schema = (
            StructType([assigned_df.schema[name] for name in columns])
            .add("cell", "long")
            .toNullable()
        )
        return _cogroup_tiles(
            oversized_df, self.pilots, matcher.tile_rows, None, "inner"
        ).applyInArrow(assign_subcells, schema)

    def refined(self, assigned_df: DataFrame, route: Route) -> DataFrame:
        """Reassign rows in oversized cells to subcells, leaving all other rows unchanged."""
        return assigned_df.join(self.crowded, "cell", "left_anti").unionByName(
            materialise(self.sent_on(assigned_df, route))
        )


def _partitioned_join(
    queries: DataFrame, donors: DataFrame, matcher: _NeighbourMatcher, n_donors: int
) -> DataFrame:
    # Only the first k donors at the same point can ever be selected. Spark applies this limit before the shuffle.
    ranked_donors = donors.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY xxhash64(point), point ORDER BY id) AS place",
    )
    donors = materialise(ranked_donors.where(f"place <= {matcher.k}").drop("place"))
    samples = donors.where(_sample_predicate(matcher, n_donors, "cell borders"))
    partitioner = _CellPartitioner.from_pilots(
        samples.select("id", "point").toArrow(), matcher
    )
    assigned_donors = _assign_to_cells(
        donors, partitioner, _CellPartitioner.donor_cells
    )
    cell_sizes = materialise(
        aggregate(assigned_donors, ["cell"], {"n_donors": "count(*)"})
    )
    partitioner = replace(
        partitioner, has_mixed=not cell_sizes.where(f"cell = {MIXED_CELL}").isEmpty()
    )

    def merge_top_k(matches: DataFrame) -> DataFrame:
        top_k_expr = (
            f"slice(sort_array(flatten(collect_list(neighbours))), 1, {matcher.k})"
        )
        return aggregate(matches, queries.columns, {"neighbours": top_k_expr})

    home_queries = _assign_to_cells(queries, partitioner, _CellPartitioner.home_cells)
    if subcells := _SubcellSamples.plan(assigned_donors, cell_sizes, matcher):
        assigned_donors = subcells.refined(
            assigned_donors, _CellPartitioner.donor_cells
        )
        home_queries = subcells.refined(home_queries, _CellPartitioner.home_cells)
    home_matches = materialise(
        merge_top_k(
            _match_in_cells(home_queries, assigned_donors, matcher, keep_all=True)
        )
    )

    radius = f"coalesce(get(neighbours, {matcher.k - 1}).distance, double('inf'))"
    bounded_queries = select(home_matches, queries.columns, {"radius": radius})
    probes = _assign_to_cells(
        bounded_queries, partitioner, _CellPartitioner.further_cells
    )
    if subcells:
        sibling_probes = subcells.sent_on(
            _assign_to_cells(bounded_queries, partitioner, _CellPartitioner.home_cells),
            _CellPartitioner.further_cells,
        )
        probes = subcells.refined(probes, _CellPartitioner.cells_in_reach).unionByName(
            materialise(sibling_probes)
        )
    return merge_top_k(
        home_matches.union(
            _match_in_cells(probes, assigned_donors, matcher, keep_all=False)
        )
    )


def _broadcast_knn_join(
    queries: DataFrame, donors: DataFrame, matcher: _NeighbourMatcher
) -> DataFrame:
    """Match queries against broadcast donors. The result is materialised so the broadcast can be destroyed."""
    broadcast_donors = queries.sparkSession.sparkContext.broadcast(
        donors.toArrow().combine_chunks()
    )

    def search_batches(batches):
        for table in rebatch(batches, matcher.tile_rows):
            yield from matcher.match(table, broadcast_donors.value).to_batches()

    matches = materialise(queries.mapInArrow(search_batches, matcher.schema))
    broadcast_donors.destroy()
    return matches


def nearest_neighbours(
    queries: DataFrame, donors: DataFrame, metric: DistanceMetric, k: int = 5
) -> DataFrame:
    """Add a `neighbours` column of up to `k` (distance, id, payload) structs, ordered by distance, then by id.

    `donors` must have a unique bigint `id` and a `point` (array<double>, null for missing dimensions). `queries`
    must have distinct rows and a `point`. If `donors` has a `payload` column, it is returned with each match.
    Otherwise each query specifies a target dimension in `wanted`: only donors with a value in that dimension
    match, and that value is the payload.
    """
    spark = queries.sparkSession
    ship_package(spark)
    has_payload = "payload" in donors.columns
    query_df = queries.selectExpr("*", "-1 AS wanted") if has_payload else queries
    donor_df = donors.selectExpr(
        "bigint(id) AS id", "point", *["payload"] * has_payload
    )
    measure_donors = donor_df.selectExpr("count(*)", total_bytes_expr(donor_df)).first
    n_queries, (n_donors, donor_bytes) = run_concurrently(
        spark, query_df.count, measure_donors
    )

    payload_type = donor_df.schema["payload"].dataType if has_payload else "double"
    neighbour_type = (
        StructType()
        .add("distance", "double")
        .add("id", "long")
        .add("payload", payload_type)
    )
    schema = (
        StructType([*query_df.schema])
        .add("neighbours", ArrayType(neighbour_type))
        .toNullable()
    )
    matcher = _NeighbourMatcher(metric, k, max_tile_rows(spark, metric), schema)
    if fits_broadcast(spark, donor_bytes):
        has_few_queries = n_queries < matcher.tile_rows * cores(query_df)
        matches = _broadcast_knn_join(
            query_df.repartition(cores(query_df)) if has_few_queries else query_df,
            donor_df,
            matcher,
        )
    else:
        # Cap the tile size so that every core gets several tiles.
        tile_rows = min(
            matcher.tile_rows,
            TILE_ROWS,
            max(n_queries, n_donors) // (TILES_PER_CORE * cores(query_df)) + k,
        )
        matches = _partitioned_join(
            query_df, donor_df, replace(matcher, tile_rows=tile_rows), n_donors
        )
    return select(matches, [*queries.columns, "neighbours"], {})
