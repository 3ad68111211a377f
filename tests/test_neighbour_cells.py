"""Test how many cells each query probes in the partitioned neighbour join, and which neighbours are returned."""

import numpy as np

from wellsift.distributed import neighbours
from wellsift.distributed.kdtree import DistanceMetric, KnnSearch
from wellsift.distributed.sizes import GROUP_ROWS_CONF
from wellsift.functions.sql import create_local_df


def test_search_radius_is_inclusive_upper_bound():
    donors = np.arange(10.0)[:, None]
    radius = np.array([1.0, 0.25, 0.0])
    search = KnnSearch(
        np.array([[4.0], [4.5], [7.0]]),
        np.full(3, -1),
        donors,
        DistanceMetric(np.ones(1)),
        4,
        radius,
    )
    assert search.rows.tolist() == [[4, 3, 5, -1], [-1, -1, -1, -1], [7, -1, -1, -1]]


def test_null_flags_cause_no_extra_probes_or_missed_neighbours(
    spark, large_table_methods, monkeypatch
):
    rng = np.random.default_rng(4)
    scales = np.array([1, 1, 99, 99, 99])
    probe_counts = []
    original_match = neighbours._match_in_cells
    points = np.hstack(
        [rng.random((12_200, 2)), rng.choice([0, 1, np.nan], (12_200, 3))]
    )
    points[points[:, :2].max(axis=1) < 0.35, 2] = np.nan

    def spy_match(queries, *args, **kwargs):
        probe_counts.append(queries.count())
        return original_match(queries, *args, **kwargs)

    spark.conf.set(GROUP_ROWS_CONF, 500)
    monkeypatch.setattr(neighbours, "cores", lambda _: 2)
    monkeypatch.setattr(neighbours, "_match_in_cells", spy_match)
    rows = [
        (i, [None if np.isnan(v) else v for v in point], 2)
        for i, point in enumerate(points)
    ]
    df = create_local_df(spark, rows, "id bigint, point array<double>, wanted int")
    results = neighbours.nearest_neighbours(
        df.filter("id >= 12000"), df.filter("id < 12000"), DistanceMetric(scales)
    ).collect()
    assert len(results) == 200 and sum(probe_counts) < 4 * 200
    for row in results:
        distances = np.nanmean(
            np.square((points[:12_000] - points[row.id]) / scales), axis=1
        )
        distances[np.isnan(points[:12_000, 2])] = np.inf
        assert [neighbour.id for neighbour in row.neighbours] == distances.argsort()[
            :5
        ].tolist()


def test_tile_size_is_capped_for_large_tables(spark, monkeypatch):
    tile_sizes = []

    def fake_partitioned_join(queries, donors, matcher, n_donors):
        tile_sizes.append(matcher.tile_rows)
        return queries.selectExpr("*", "NULL AS neighbours")

    monkeypatch.setattr(neighbours, "cores", lambda _: 2)
    monkeypatch.setattr(neighbours, "_partitioned_join", fake_partitioned_join)
    points = spark.range(2_000_000).selectExpr("id", "array(double(id)) AS point")
    neighbours.nearest_neighbours(
        points, points.selectExpr("*", "id AS payload"), DistanceMetric(np.ones(1))
    )
    assert tile_sizes == [80_000]
