"""Word shingling and MinHash signatures using one-permutation hashing with optimal densification."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellsift.llm.runs import (
    lengths_to_bounds,
    is_run_start,
    lengths_to_run_ids,
    splitmix64_hash,
    window_hashes,
)
from wellsift.llm.text import Words, string_hashes

BIN_BITS = 8
BINS = 1 << BIN_BITS
# Probability that two sets exactly at the similarity threshold share no LSH band; it drops quickly above the threshold.
MISS_PROBABILITY = 1e-5


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the number of hashes per text.

    A shingle is `shingle_size` consecutive words with ASCII letters lowercased. A shorter text yields a single shingle
    unless it has no words.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(
        string_hashes(words.distinct)[words.codes],
        np.repeat(words.bounds[1:], pad_lengths),
        0,
    )
    hashes, counts = window_hashes(
        padded, lengths_to_bounds(words.lengths + pad_lengths), shingle_size
    )
    for start, stop in pairwise(lengths_to_bounds(counts).tolist()):
        hashes[start:stop].sort()
    text_indices = lengths_to_run_ids(counts)
    is_distinct = is_run_start(text_indices, hashes)
    return hashes[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


@cache
def _probe_order() -> np.ndarray:
    """Return one probe sequence (column) per bin: a pseudorandom permutation of all bins, fixed across texts."""
    return splitmix64_hash(np.arange(BINS * BINS)).reshape(BINS, BINS).argsort(axis=0)


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of `BINS` values per set.

    Two sets match in a bin with probability equal to their Jaccard similarity. Hashes are binned by their leading bits
    and each bin keeps its minimum. An empty bin copies the first originally non-empty bin in its probe sequence. Empty
    sets get all-zero signatures.
    """
    slots = lengths_to_run_ids(sizes) * BINS + (
        hashes >> np.uint64(64 - BIN_BITS)
    ).astype(np.int64)
    is_bin_min = is_run_start(slots)
    values = np.zeros(len(sizes) * BINS, np.uint64)
    is_filled = np.zeros(len(sizes) * BINS, bool)
    values[slots[is_bin_min]], is_filled[slots] = hashes[is_bin_min], True
    empty_slots = np.flatnonzero(~is_filled & np.repeat(sizes > 0, BINS))
    for probes in _probe_order():
        bin_indices = empty_slots & (BINS - 1)
        source_slots = empty_slots - bin_indices + probes[bin_indices]
        found = is_filled[source_slots]
        values[empty_slots[found]] = values[source_slots[found]]
        empty_slots = empty_slots[~found]
    return values.reshape(len(sizes), BINS)


def rows_per_band(similarity: float) -> int:
    """Return the largest band size that meets `MISS_PROBABILITY` at this similarity, to minimise false positives."""
    valid_sizes = (
        rows
        for rows in range(1, BINS + 1)
        if (1 - similarity**rows) ** (BINS // rows) <= MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def band_keys(signature_matrix: np.ndarray, band_size: int) -> np.ndarray:
    """Compute an LSH bucket key for each band of `band_size` bins in each signature."""
    n_bands = BINS // band_size
    bin_hashes = splitmix64_hash(
        signature_matrix[:, : n_bands * band_size]
        + np.arange(n_bands * band_size, dtype=np.uint64)
    )
    return (
        bin_hashes.reshape(len(signature_matrix), band_size, n_bands)
        .sum(axis=1)
        .view(np.int64)
    )
