"""Test that passes over a block of a wide matrix avoid unnecessary copies."""

import numpy as np
import pytest

from tests.support import measure_peak_memory
from wellsift.learning.design import DesignTransform, Moments


@pytest.fixture(scope="module")
def wide():
    x = np.random.default_rng(1).normal(size=(300, 4000))
    return np.where(x > 2, np.nan, x)


def test_fold_inputs_copy_only_selected_rows(wide):
    design = DesignTransform("", np.arange(300)[::-1], np.full(300, 7.0))
    rows = np.arange(0, 4000, 5)
    inputs, peak_bytes = measure_peak_memory(lambda: design.inputs(wide, rows))
    assert (
        np.array_equal(inputs, np.nan_to_num(wide[::-1, ::5], nan=7.0))
        and inputs.flags.c_contiguous
    )
    assert peak_bytes < wide.nbytes / 2


def test_computes_moments_without_copying_block(wide):
    moments, peak_bytes = measure_peak_memory(lambda: Moments.of(wide))
    n = np.isfinite(wide).sum(axis=1)
    expected = (
        n,
        np.nanmean(wide, axis=1),
        n * np.nanvar(wide, axis=1),
        np.nanmin(wide, 1),
        np.nanmax(wide, 1),
    )
    assert np.allclose(moments, expected, rtol=1e-12, atol=1e-15)
    assert peak_bytes < wide.nbytes / 10
