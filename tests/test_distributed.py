"""Test the shared Spark utilities against brute-force results, above and below their size thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wellsift.distributed import blocks, parallel
from wellsift.distributed.blocks import BlockDataset
from wellsift.distributed.kdtree import DistanceMetric, KnnSearch
from wellsift.distributed.lookups import LookupTable, ValueTable, lookup_column_name
from wellsift.distributed.neighbours import nearest_neighbours
from wellsift.distributed.order_statistics import quantiles
from wellsift.distributed.running import renumber, with_exclusive_prefix_sums
from wellsift.functions.sql import literal, quote_identifier, create_local_df
from wellsift.roles import ColumnRoles


def test_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "\\u0041",
        "💧",
        "",
        0.1 + 0.2,
        -5e-324,
        2**62,
        None,
    ]
    row = (
        spark.range(1)
        .selectExpr(
            *(
                f"{literal(v)} AS {quote_identifier(f'a.`{i}')}"
                for i, v in enumerate(values)
            )
        )
        .first()
    )
    assert list(row) == values
    assert row["a.`0"] == values[0]


def test_quantiles_are_exact_for_clustered_duplicate_and_null_values(spark):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.01, 0.25, 0.5, 0.999, 1]
    columns = {
        "crowded": 1e6 + rng.random(30_000) * 1e-6,
        "long_tailed": rng.standard_cauchy(30_000) ** 9,
        "repeated": rng.integers(0, 3, 30_000).astype(float),
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    actual = quantiles(
        df.selectExpr("*", "double(NULL) AS empty"), [*columns, "empty"], probabilities
    )
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15
        )


def test_prefix_sums_carry_across_slices_of_skewed_group(spark, either_method):
    df = spark.range(900).selectExpr(
        "id", "if(id < 600, 0, id DIV 100) AS g", "id % 7 AS w"
    )
    totals = with_exclusive_prefix_sums(
        df, ["g"], [F.desc("id")], {"before": "w"}, largest_group=600
    ).toPandas()
    totals = totals.sort_values("id", ascending=False)
    assert (totals.before == totals.groupby("g").w.cumsum() - totals.w).all()


def test_renumbering_closes_gaps(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS g", "id * id AS counter", "id DIV 2 AS wanted"
    )
    assert all(
        row.place == row.wanted
        for row in renumber(df, ["g"], "counter", "place", slice_rows=1000).collect()
    )


def test_replicated_rows_are_numbered_across_batches(spark, monkeypatch):
    monkeypatch.setattr(parallel, "COPIES_PER_RUN", 4)
    replicated_df = parallel.replicate_rows(
        create_local_df(spark, [(0,), (1,), (10,)], "n int"), "n", "copy"
    )
    assert sorted(map(tuple, replicated_df.collect())) == [
        (1, 0),
        *((10, i) for i in range(10)),
    ]


def test_lookup_keeps_rows_with_null_and_unmatched_keys(spark, either_method):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 7 WHEN id < 290 THEN id END AS key"
    )
    lookup = LookupTable.build(
        spark.range(250).selectExpr("id AS key", "-id AS found"), ["key"]
    )
    actual = {row.id: row.found for row in lookup.attach(df).collect()}
    assert actual == {i: -7 if i < 200 else -i if i < 250 else None for i in range(300)}


def test_skewed_join_key_is_spread_across_partitions(spark, large_table_methods):
    no_aqe_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        if name.startswith(("spark.wellsift", "spark.sql.adaptive")):
            no_aqe_session.conf.set(name, value)
    df = no_aqe_session.range(8000).selectExpr("id", "if(id < 6000, 7, id) AS key")
    joined_df = LookupTable.build(
        no_aqe_session.range(8000).selectExpr("id AS key", "-id AS found"), ["key"]
    ).attach(df)
    assert (
        joined_df.select("found", F.spark_partition_id().alias("p"))
        .toPandas()
        .p.value_counts()
        .max()
        < 1500
    )


def test_value_table_handles_low_and_high_cardinality_features(spark, either_method):
    entries = [
        ("short", "1", 0.5),
        ("short", "it's", None),
        *(("long", str(i), float(i)) for i in range(100)),
    ]
    table = ValueTable.build(
        create_local_df(spark, entries, "feature string, value string, weight double")
    )
    rows = [(0, "1", "1", "1"), (1, "it's", "99", None), (2, None, "100", "x")]
    features = ["short", "long", "empty"]
    df = create_local_df(spark, rows, "id int, short string, long string, empty string")
    enriched_df = table.attach(df, features, {"weight": None}).orderBy("id")
    weights = enriched_df.select(
        [lookup_column_name(name, "weight") for name in features]
    ).collect()
    assert list(map(tuple, weights)) == [
        (0.5, 1.0, None),
        (None, 99.0, None),
        (None, None, None),
    ]


def test_multilevel_block_aggregation_is_independent_of_input_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "SHARD_BYTES", 800)
    df = spark.range(1000).selectExpr("id", "sqrt(id) AS x")
    roles = ColumnRoles(numeric=("x",))
    datasets = [
        BlockDataset.pack(input_df, roles, 1000)
        for input_df in (df, df.orderBy(F.desc("id")))
    ]
    asc_sum, desc_sum = (
        dataset.aggregate(lambda block: [(0, block.x.sum())])[0] for dataset in datasets
    )
    assert datasets[0].n_shards > blocks.FAN_IN
    assert asc_sum == desc_sum == pytest.approx(np.sqrt(np.arange(1000)).sum())


def test_neighbours_match_brute_force_with_nulls_ties_and_duplicate_points(
    spark, either_method
):
    rng = np.random.default_rng(2)
    scales = np.array([1.0, 2.0, 4.0])
    points = rng.integers(0, 12, (700, 3)).astype(float)
    points[rng.random(points.shape) < 0.2] = np.nan
    points[::3] = (5, 5, 5)
    target_dims = rng.integers(0, 3, len(points))
    rows = [
        (i, [None if np.isnan(v) else v for v in point], target_dims[i])
        for i, point in enumerate(points)
    ]
    df = create_local_df(spark, rows, "id bigint, point array<double>, wanted int")
    results = nearest_neighbours(
        df.where("id >= 500"), df.where("id < 500"), DistanceMetric(scales)
    ).collect()

    assert len(results) == 200
    for row in results:
        squared_diffs = np.ma.masked_invalid(
            np.square((points[:500] - points[row.id]) / scales)
        )
        distances = np.sqrt(squared_diffs.mean(axis=1)).filled(np.inf)
        distances[np.isnan(points[:500, row.wanted])] = np.inf
        expected_ids = [
            i
            for i in np.argsort(distances, kind="stable")[:5]
            if np.isfinite(distances[i])
        ]
        assert [neighbour.id for neighbour in row.neighbours] == expected_ids


def test_approx_knn_is_not_biased_towards_low_values_of_missing_dimension():
    donors = np.random.default_rng(5).random((20_000, 2))
    queries = donors[:2000] * [1, np.nan]
    search = KnnSearch(
        queries,
        np.ones(len(queries), int),
        donors,
        DistanceMetric(np.ones(2), absolute_error=0.1),
        k=5,
    )
    assert donors[search.rows, 1].mean() == pytest.approx(0.5, abs=0.03)
