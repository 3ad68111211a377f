"""Test that target encoding does not leak a fold's labels into its own features during cross-validation."""

import pytest
from wellsift.operators.encoders import CategoryEncoder
from wellsift.roles import ColumnRoles, out_of_fold_column

ROLES = ColumnRoles(categorical=("village", "kind"), n_classes=2)


@pytest.fixture(scope="module")
def coin_tosses(spark):
    """Return rows with random labels and a high-cardinality feature whose target means would leak those labels."""
    return spark.range(2000).selectExpr(
        "id",
        "string(id DIV 2) AS village",
        "string(nullif(id % 7, 0)) AS kind",
        "int(pmod(xxhash64(id, 'class'), 2)) AS class",
    )


def test_out_of_fold_encoding_matches_fit_on_other_folds(coin_tosses):
    encoder = CategoryEncoder.fit(
        coin_tosses, ROLES, ["woe", "mean_target", "ordinal_target"]
    )
    actual = (
        encoder.relearn(coin_tosses, {"id % 3": range(3)})
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    expected_df = CategoryEncoder.fit(
        coin_tosses.where("id % 3 != 1"), ROLES, encoder.encoders
    ).apply(coin_tosses)
    for name, expected in (
        expected_df.drop("class").toPandas().set_index("id").sort_index().items()
    ):
        assert actual[out_of_fold_column(name, 1)].tolist() == pytest.approx(
            expected.tolist(), nan_ok=True
        )
