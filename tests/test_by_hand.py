"""Test small, easily misinterpreted edge cases against hand-computed results."""

import math

import pytest

from wellsift.functions.sql import create_local_df
from wellsift.operators.association import correlation
from wellsift.operators.evidence import evidence_table
from wellsift.operators.impute import HierarchicalModeImputer
from wellsift.operators.scaling import add_equal_width_bins
from wellsift.roles import ColumnRoles
from wellsift.sources.csv_files import parse_records
from wellsift.sources.tables import SCHEMAS


def test_woe_is_clipped_to_finite_range_when_category_lacks_a_class(spark):
    classes_by_value = {
        "high": "0001",
        "low": "011",
        "only good": "00",
        "only bad": "1",
        "neither": "2",
    }
    rows = [
        (value, int(label))
        for value, labels in classes_by_value.items()
        for label in labels
    ]
    woe_df = evidence_table(
        create_local_df(spark, rows, "kind string, class int"),
        ColumnRoles(categorical=("kind",)),
    )
    weights = dict(
        woe_df.filter("good_class = 0 AND bad_class = 1")
        .select("value", "woe")
        .collect()
    )
    high = math.log((3 / 6) / (1 / 4))
    low = math.log((1 / 6) / (2 / 4))
    assert weights == pytest.approx(
        {"high": high, "low": low, "only good": high, "only bad": low, "neither": 0}
    )


def test_mode_imputer_falls_back_to_coarser_group_and_breaks_ties_by_lowest_value(
    spark,
):
    train_rows = [
        ("north", "a", "pump"),
        ("north", "b", "well"),
        ("north", "b", "well"),
        ("south", "c", "tap"),
    ]
    train_rows += [("south", "c", "dam")]
    expected = {
        ("north", "a"): "pump",
        ("north", "new"): "well",
        ("north", None): "well",
        ("south", "c"): "dam",
    }
    expected |= {("east", "a"): None}
    schema = "region string, ward string, kind string"
    imputer = HierarchicalModeImputer.fit(
        create_local_df(spark, train_rows, schema),
        ["kind"],
        [("region", "ward"), ("region",)],
    )
    imputed = imputer.apply(
        create_local_df(spark, [(*group_key, None) for group_key in expected], schema)
    ).collect()
    assert {(region, ward): kind for region, ward, kind in imputed} == expected


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    expected = {0.0: 0, 2.0: 0, 2.001: 1, 8.0: 3, 10.0: 4, None: None}
    binned_df = add_equal_width_bins(
        create_local_df(spark, [(x, 7.0) for x in expected], "x double, flat double"),
        ["x", "flat"],
    )
    assert dict(binned_df.select("x", "x_bin").collect()) == expected
    assert {row.flat_bin for row in binned_df.collect()} == {2}


def test_kendall_adjusts_for_ties_in_both_variables(spark):
    """Of the ten pairs, five are concordant, one is discordant, two are tied on x and two are tied on class."""
    df = create_local_df(
        spark, [(1, 0), (1, 1), (2, 0), (2, 2), (3, 2), (None, 0)], "x int, class int"
    )
    assert correlation(
        df, ColumnRoles(("x",)), "kendall"
    ).first().kendall == pytest.approx((5 - 1) / math.sqrt(8 * 8))


def test_quoted_fields_preserve_commas_and_quotes(spark):
    # Synthetic CSV lines; the last three are intentionally invalid.
    expected = {
        '1,"a, ""b""",2.5': ("ok", 'a, "b"', 2.5),
        '2,"",': ("ok", None, None),
        '3,5" pipe,"1e2"': ("ok", '5" pipe', 100.0),
        '4,"open,1': ("field_count", None, None),
        "5,x, 1": ("bad_value", None, None),
        "1,again,0": ("repeat", None, None),
    }
    lines = [
        (line_no, 1, "train", line_no, line)
        for line_no, line in enumerate(["id,name,size", *expected], start=1)
    ]
    fields = {"id": "bigint", "name": "string", "size": "double"}
    parsed = parse_records(
        create_local_df(spark, lines, SCHEMAS["survey_csv_lines"]), fields
    ).collect()
    assert {row.line: (row.verdict, row.name, row.size) for row in parsed} == expected
