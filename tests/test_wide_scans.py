"""Test that wide scans keep generated methods within the JIT size limit, even in an unconfigured session."""

from wellsift.distributed.defaults import HUGE_METHOD_LIMIT_CONF
from wellsift.operators.association import FeatureSelector
from wellsift.roles import ColumnRoles


def capture_method_limits(spark, monkeypatch, fit) -> list:
    """Run `fit` in a session with no method limit and return the limit in effect at each Cramer's V collect."""
    session, limits = spark.newSession(), []
    session.conf.unset(HUGE_METHOD_LIMIT_CONF)
    input_df = session.range(30).selectExpr(
        "id", "int(id % 3) AS class", "double(id) AS x"
    )
    original_collect = type(input_df).collect

    def spy_collect(df):
        if "cramers_v" in df.columns:
            limits.append(session.conf.get(HUGE_METHOD_LIMIT_CONF, None))
        return original_collect(df)

    monkeypatch.setattr(type(input_df), "collect", spy_collect)
    fit(input_df, ColumnRoles(numeric=("x",)))
    assert session.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None
    return limits


def test_feature_selector_limits_codegen_method_size(spark, monkeypatch):
    assert capture_method_limits(spark, monkeypatch, FeatureSelector.fit) == ["8000"]
