"""Test that single-task boosting computes exact sums with low memory usage."""

import tracemalloc
from functools import partial

import numpy as np
import pytest

from wellsift.distributed.blocks import Block
from wellsift.learning import boosting
from wellsift.learning.bins import Bins, BundledInputs, Layout


@pytest.mark.parametrize(
    ("n_gradients", "scale"), [(1, 1), (2, 1), (3, 1), (2, 1 << 20)]
)
def test_packing_counts_with_gradients_preserves_exact_sums(n_gradients, scale):
    rng = np.random.default_rng(1)
    layout = Layout([32, 3, 4, 20])
    n = 5000
    codes = rng.integers(0, layout.sizes[:, None], (4, n)).astype(np.uint8)
    gradients = (
        rng.integers(-90_000, 60_000, (n_gradients, n))
        * scale
        / boosting.GRADIENT_QUANTISATION_LEVELS
    )
    stats = np.vstack([np.ones(n), gradients])
    rows = np.arange(0, n, 2)
    slots = rng.integers(0, 5, n // 2)
    actual = boosting._make_gradient_aggregator(BundledInputs(layout, codes), stats)(
        rows, slots, 6
    )
    assert np.array_equal(
        actual, layout.left_sums(layout.cells(codes)[rows], stats[:, rows], slots, 6)
    )


def test_wide_fit_peak_memory_is_bounded_by_binned_input_size():
    rng, n = np.random.default_rng(2), 40_000
    codes = rng.integers(0, 32, (100, n), np.uint8).repeat(3, axis=0)
    block = Block(0, 0, codes, codes[0] % 3, np.empty((0, n), int), np.arange(n))
    bins = Bins((np.arange(31) + 0.5,) * len(codes))
    builder_factory = partial(boosting._make_local_tree_builder, block)
    tracemalloc.start()
    try:
        boosting.Boosting(n_estimators=2, max_depth=3)._boost(
            builder_factory, bins, None, np.zeros(3), 0
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * codes.nbytes


def test_scores_are_updated_in_batches_without_changing_model(monkeypatch):
    rng = np.random.default_rng(3)
    n = 20_000
    batch_sizes = []
    original_derivatives = boosting._derivatives
    codes = rng.integers(0, 32, (4, n), np.uint8)
    block = Block(
        0,
        0,
        codes,
        (codes[0] // 8 + rng.integers(0, 2, n)) % 3,
        np.empty((0, n), int),
        np.arange(n),
    )
    bins = Bins((np.arange(31) + 0.5,) * len(codes))
    builder_factory = partial(boosting._make_local_tree_builder, block)
    learner = boosting.Boosting(
        n_estimators=20, max_depth=10, max_leaves=20, dropout=True
    )

    def spy_derivatives(margins, y):
        batch_sizes.append(len(y))
        return original_derivatives(margins, y)

    monkeypatch.setattr(boosting, "_derivatives", spy_derivatives)
    batched_model = learner._boost(builder_factory, bins, None, np.zeros(3), 0)
    assert max(batch_sizes) < n / 2 and sum(batch_sizes) == 20 * n
    monkeypatch.setattr(boosting, "ROWS_AT_ONCE", n)
    unbatched_model = learner._boost(builder_factory, bins, None, np.zeros(3), 0)
    assert np.array_equal(batched_model.margins(codes), unbatched_model.margins(codes))
