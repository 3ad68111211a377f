"""Test Spark config defaults that apply only while the library's jobs run."""

import pytest

from wellsift.distributed.defaults import (
    HUGE_METHOD_LIMIT_CONF,
    limit_codegen_method_size,
)
from wellsift.distributed.scratch import materialise


@pytest.mark.parametrize("own", [None, "12000"])
def test_materialise_uses_default_codegen_limit_unless_session_overrides_it(
    spark, monkeypatch, own
):
    session, observed_limits = spark.newSession(), []
    session.conf.unset(HUGE_METHOD_LIMIT_CONF)
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_CONF, own)
    df = session.range(3)
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda _: observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_CONF)),
    )
    materialise(df)
    with limit_codegen_method_size(session):
        materialise(df)
        observed_limits.append(session.conf.get(HUGE_METHOD_LIMIT_CONF))
    assert (
        observed_limits == [own or "8000"] * 3
        and session.conf.get(HUGE_METHOD_LIMIT_CONF, None) == own
    )
