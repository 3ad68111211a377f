"""Prefilter for text regions that may overlap an item enough to leak it. It has no false negatives.

A window containing m of an item's n words is missing n - m of them, so it contains at least k of any n - m + k. Using
the rarest words as that signature leaves few candidate windows to verify. Contiguous excerpts are matched by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from wellsift.llm.runs import (
    lengths_to_bounds,
    is_run_start,
    lengths_to_run_ids,
    splitmix64_hash,
    sorted_distinct,
    concat_ranges,
    window_hashes,
)
from wellsift.llm.text import Words

MATCHES_PER_BATCH = 1 << 18
LOW_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class ItemSignatures:
    """Distinct (item, code) pairs, sorted by item.

    A window must contain `needed` occurrences of an item's codes, including `different` distinct codes. `different` is
    less than `needed` only if the item has duplicate codes.
    """

    items: np.ndarray
    codes: np.ndarray
    needed: np.ndarray
    different: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, codes: np.ndarray, min_matches: np.ndarray
    ) -> ItemSignatures:
        pairs = np.sort(items << 32 | codes)
        is_first = is_run_start(pairs)
        duplicate_counts = np.bincount(
            pairs[~is_first] >> 32, minlength=len(min_matches)
        )
        return cls(
            pairs[is_first] >> 32,
            pairs[is_first] & LOW_BITS_MASK,
            min_matches,
            min_matches - duplicate_counts,
        )

    def _matches(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted (item, position) matches, each packed into one integer, for one batch of items at a time."""
        positions = np.flatnonzero(codes >= 0)
        inverted_index = np.sort(codes[positions].astype(np.int64) << 32 | positions)
        starts = inverted_index.searchsorted(self.codes << 32)
        counts = inverted_index.searchsorted((self.codes + 1) << 32) - starts
        item_starts = np.flatnonzero(is_run_start(self.items))
        batch_starts = item_starts[
            is_run_start(lengths_to_bounds(counts)[item_starts] // MATCHES_PER_BATCH)
        ]
        for start, stop in pairwise([*batch_starts, len(counts)]):
            match_positions = (
                inverted_index[concat_ranges(starts[start:stop], counts[start:stop])]
                & LOW_BITS_MASK
            )
            yield np.sort(
                np.repeat(self.items[start:stop], counts[start:stop]) << 32
                | match_positions
            )

    def regions(
        self, words: Words, codes: np.ndarray, widths: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text, item, start, stop) ranges of `codes` covering every window with enough signature matches."""
        for matches in self._matches(codes):
            items = matches >> 32
            end_matches = np.append(matches, np.iinfo(np.int64).max)
            end_matches = end_matches.take(
                np.arange(len(matches)) + self.needed[items] - 1, mode="clip"
            )
            in_window = end_matches - matches < widths[items]
            items, first, last = (
                items[in_window],
                matches[in_window] & LOW_BITS_MASK,
                end_matches[in_window] & LOW_BITS_MASK,
            )
            texts = words.owners[first]
            starts = np.maximum(last + 1 - widths[items], words.bounds[texts])
            stops = np.minimum(first + widths[items], words.bounds[texts + 1])
            is_start = is_run_start(items, texts) | (starts > np.roll(stops, 1))
            texts, items, starts, stops = (
                texts[is_start],
                items[is_start],
                starts[is_start],
                stops[np.roll(is_start, -1)],
            )

            low, high = (
                matches.searchsorted(items << 32 | positions)
                for positions in (starts, stops)
            )
            region_codes = sorted_distinct(
                lengths_to_run_ids(high - low) << 32
                | codes[matches[concat_ranges(low, high - low)] & LOW_BITS_MASK]
            )
            has_enough_distinct = (
                np.bincount(region_codes >> 32, minlength=len(items))
                >= self.different[items]
            )
            yield from zip(
                *(
                    column[has_enough_distinct].tolist()
                    for column in (texts, items, starts, stops)
                )
            )


@dataclass(frozen=True)
class WordFilter:
    """Finds candidate regions. `widths` is each item's window length; `excerpts` codes index into `excerpt_hashes`."""

    widths: np.ndarray
    rare_words: ItemSignatures
    excerpts: ItemSignatures
    excerpt_hashes: pd.Index
    excerpt_words: int

    @classmethod
    def of(
        cls,
        items: Words,
        rarity: np.ndarray,
        widths: np.ndarray,
        min_overlap: np.ndarray,
        excerpt_words: int,
    ) -> WordFilter:
        """Build a filter for windows containing `min_overlap` words of an item, or `excerpt_words` consecutive ones."""
        min_matches = np.maximum(min_overlap // 2, 1)
        codes_by_rarity = items.codes[np.lexsort((-rarity[items.codes], items.owners))]
        in_signature = (
            concat_ranges(0, items.lengths)
            < (items.lengths - min_overlap + min_matches)[items.owners]
        )
        rare_words = ItemSignatures.of(
            items.owners[in_signature], codes_by_rarity[in_signature], min_matches
        )
        hashes, counts = window_hashes(
            splitmix64_hash(items.codes), items.bounds, excerpt_words
        )
        codes, distinct_hashes = pd.factorize(hashes)
        excerpts = ItemSignatures.of(
            lengths_to_run_ids(counts), codes, np.ones_like(min_matches)
        )
        return cls(
            widths, rare_words, excerpts, pd.Index(distinct_hashes), excerpt_words
        )

    def regions(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield candidate (text, item, start, stop) ranges.

        `codes` is `words` encoded with the item vocabulary; out-of-vocabulary words are negative.
        """
        yield from self.rare_words.regions(words, codes, self.widths)
        hashes, _ = window_hashes(
            splitmix64_hash(codes), np.array([0, len(codes)]), self.excerpt_words
        )
        yield from self.excerpts.regions(
            words, self.excerpt_hashes.get_indexer(hashes), self.widths
        )
