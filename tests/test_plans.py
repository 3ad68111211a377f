"""Test the physical plan properties that determine performance on large tables."""

import re

import numpy as np
import pytest

from wellsift.distributed import neighbours
from wellsift.distributed.blocks import BlockDataset
from wellsift.distributed.files import Folder
from wellsift.distributed.kdtree import DistanceMetric
from wellsift.distributed.scratch import get_scratch_dir, temporary_store
from wellsift.functions.sql import create_local_df
from wellsift.jobs import (
    capping,
    encoding,
    exploring,
    filling,
    scoring,
    screening,
    search_logs,
    shaping,
    tidying,
)
from wellsift.roles import ColumnRoles


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [capping.cap_outliers_iqr, shaping.scale_measures, tidying.recorded_age_days]
)
def test_applying_fitted_statistics_does_not_shuffle(spark, small_dir, capsys, job):
    assert "Exchange" not in get_query_plan(job(spark, small_dir), capsys)


@pytest.mark.parametrize(
    "job", [encoding.woe_encode, scoring.multinomial_bayes_classify]
)
def test_small_lookups_avoid_expensive_joins_and_python_udfs(
    spark, small_dir, capsys, job
):
    assert not re.search(
        "SortMergeJoin|Python|Cartesian|NestedLoop",
        get_query_plan(job(spark, small_dir), capsys),
    )


def test_lookups_over_size_limit_are_not_broadcast(
    spark, small_dir, large_table_methods, capsys
):
    assert "Broadcast" not in get_query_plan(
        encoding.count_encode(spark, small_dir), capsys
    )


def test_scan_prunes_unused_columns(spark, small_dir, capsys):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)",
        get_query_plan(exploring.measure_histograms(spark, small_dir), capsys),
    )
    assert read_schema.count(":") == 7


def test_numeric_and_categorical_counts_use_single_join(spark, small_dir, capsys):
    assert (
        get_query_plan(screening.cramers_v_ranking(spark, small_dir), capsys).count(
            "Join type"
        )
        == 1
    )


def test_backoff_imputation_avoids_higher_order_functions(spark, small_dir, capsys):
    assert "lambdafunction" not in get_query_plan(
        filling.fill_backoff_mode(spark, small_dir), capsys
    )


def test_score_matrix_does_not_collect_all_values(spark, small_dir, capsys):
    assert "tried" not in get_query_plan(
        search_logs.sweep_score_matrix(spark, small_dir), capsys
    )


def test_packing_feature_matrix_preserves_partitioning(spark):
    df = spark.range(90, numPartitions=3).selectExpr(
        "id", "array(double(id)) AS features"
    )
    packed = BlockDataset.pack(df, ColumnRoles(("x",), vector="features"), 90)
    by_shard = packed.aggregate(lambda block: [(block.shard, sorted(block.x[0]))])
    assert by_shard == {
        shard: list(range(30 * shard, 30 * shard + 30)) for shard in range(3)
    }


def test_neighbour_tiles_respect_byte_limit(spark):
    assert (
        neighbours.max_tile_rows(spark, DistanceMetric(np.ones(1000))) * 8 * 1000
        <= neighbours.TILE_BYTES
    )


def test_queries_skip_empty_mixed_donor_cell(spark, large_table_methods, monkeypatch):
    probed_cells = set()
    original_match = neighbours._match_in_cells

    def spy_match(queries, *args, **kwargs):
        probed_cells.update(row.cell for row in queries.collect())
        return original_match(queries, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_match_in_cells", spy_match)
    points = spark.range(400).selectExpr("id", "array(sin(id), cos(3 * id)) AS point")
    assert neighbours.nearest_neighbours(
        points, points.selectExpr("*", "id AS payload"), DistanceMetric(np.ones(2))
    ).count()
    assert len(probed_cells) > 5 and neighbours.MIXED_CELL not in probed_cells


def test_oversized_cells_are_split_without_losing_neighbours(
    spark, large_table_methods, monkeypatch
):
    max_cell_sizes = []
    original_match = neighbours._match_in_cells

    def spy_match(queries, donors, *args, **kwargs):
        max_cell_sizes.append(
            donors.groupBy("cell").count().agg({"count": "max"}).first()[0]
        )
        return original_match(queries, donors, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_match_in_cells", spy_match)
    monkeypatch.setattr(neighbours, "MAX_PILOT_NUMBERS", 400)
    points = np.random.default_rng(3).random((3200, 2))
    points[::9, 1] = np.nan
    rows = [
        (i, [None if np.isnan(v) else v for v in point], i)
        for i, point in enumerate(points)
    ]
    df = create_local_df(spark, rows, "id bigint, point array<double>, payload bigint")
    results = neighbours.nearest_neighbours(
        df.filter("id >= 3000"), df.filter("id < 3000"), DistanceMetric(np.ones(2))
    ).collect()
    assert (
        len(results) == 200
        and max(max_cell_sizes) <= neighbours.OVERSIZED_CELL_TILES * 40
    )
    for row in results:
        distances = np.nanmean(np.square(points[:3000] - points[row.id]), axis=1)
        assert [neighbour.id for neighbour in row.neighbours] == distances.argsort()[
            :5
        ].tolist()


def test_temporary_store_cleans_up_only_its_own_tables(spark):
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    names_before = scratch_dir.names()
    with temporary_store(spark) as store:
        assert (
            store(spark.range(5)).count() == 5
            and len(scratch_dir.names()) == len(names_before) + 1
        )
    assert scratch_dir.names() == names_before
