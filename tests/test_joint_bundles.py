"""Test histogram aggregation for many features derived from the same few source columns."""

from types import SimpleNamespace

import numpy as np
import pytest

from wellsift.learning import bins
from wellsift.learning.bins import BundledInputs, Layout


@pytest.mark.parametrize("n_slots, additions_a_row", [(1, 3), (4, 4), (400, 24)])
def test_bundling_correlated_features_avoids_redundant_additions(
    monkeypatch, n_slots, additions_a_row
):
    rng = np.random.default_rng(1)
    layout = Layout([32] * 24)
    n = 30_000
    sources = rng.integers(0, 300, (2, n))
    codes = np.vstack(
        [rng.integers(0, 32, (12, 300), np.uint8)[:, source] for source in sources]
    )
    stats = rng.integers(-2, 3, (2, n)).astype(float)
    rows = np.flatnonzero(rng.random(n) < 0.8)
    bundled = BundledInputs(layout, codes)
    slots = rng.integers(0, n_slots, len(rows))
    addition_counts = []
    expected = layout.left_sums(
        layout.cells(codes)[rows], stats[:, rows], slots, n_slots
    )

    def spy_add(*args, **kwargs):
        return np.add(*args, **kwargs)

    spy_add.at = lambda sums, indices, values: addition_counts.append(
        len(indices)
    ) or np.add.at(sums, indices, values)
    monkeypatch.setattr(bins, "np", SimpleNamespace(**vars(np) | {"add": spy_add}))
    assert np.array_equal(bundled.left_sums(stats, rows, slots, n_slots), expected)
    assert sum(addition_counts) <= additions_a_row * len(rows)
