"""Test joining wide records with their labels."""

from wellsift.functions.sql import create_local_df
from wellsift.jobs import screening
from wellsift.sources.tables import SCHEMAS, DataFrameTables


def test_large_label_table_uses_shuffled_hash_join_without_sort(
    spark, large_table_methods, capsys
):
    labels = [
        (1, "functional"),
        (1, "non functional"),
        (2, "unheard of"),
        (3, "functional"),
        (None, "functional"),
    ]
    tables = DataFrameTables(
        spark,
        "",
        {
            "waterpoint_labels": create_local_df(
                spark, labels, SCHEMAS["waterpoint_labels"]
            )
        },
    )
    records_df = create_local_df(
        spark,
        [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "d"), (None, "e")],
        "id bigint, x string",
    )
    joined_df = tables.with_classes(records_df.repartition("id"))
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        "ShuffledHashJoin" in plan
        and "Sort" not in plan
        and plan.count("Exchange") == 2
    )
    assert sorted(map(tuple, joined_df.collect())) == [
        (1, "a", 0),
        (1, "a", 2),
        (3, "c", 2),
        (3, "c", 2),
    ]


def test_screening_reuses_materialised_label_join(spark, tmp_path, monkeypatch, capsys):
    records_df = create_local_df(spark, [], SCHEMAS["waterpoints"]).unionByName(
        spark.range(20), allowMissingColumns=True
    )
    labels_df = spark.range(20).selectExpr("id", "'functional' AS status_group")
    table_dfs = {
        "waterpoints": records_df,
        "scoring_points": records_df,
        "waterpoint_labels": labels_df,
    }
    monkeypatch.setattr(
        screening, "Tables", lambda *args: DataFrameTables(*args, table_dfs)
    )
    monkeypatch.setattr(
        screening.FeatureSelector,
        "fit",
        lambda df, _: df.explain() or screening.FeatureSelector({}, "pearson"),
    )
    screening.low_significance_screen(spark, "", str(tmp_path))
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and "Join" not in plan
