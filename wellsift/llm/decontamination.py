"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

A cosine similarity search over a latent semantic index retrieves candidate passages. The windows around them are then
verified at the word level, ignoring case and punctuation, by checking their longest common subsequence with the item,
the item's answer, and long shared n-grams. Because the search is approximate, a word filter with no false negatives
scans the remaining text, and its candidates are verified in the same way.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.scratch import materialise_to_parquet, temporary_store
from wellsift.distributed.sizes import with_join_hint
from wellsift.functions.sql import create_local_df
from wellsift.llm.latent_index import PASSAGE_WORDS, LatentIndex
from wellsift.llm.runs import lengths_to_bounds, concat_ranges
from wellsift.llm.text import Columns, Words, map_chunks
from wellsift.llm.word_filter import WordFilter

LEAK_FIELDS = "doc_id bigint, text_hash bigint, item_id bigint, overlap double, cosine double, kind string, retrieved boolean"
# A window spans the item's length, padded on each side by a quarter of that length plus this many words.
MARGIN_WORDS = 16


def lcs_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one bit per item word."""
    masks: dict[int, int] = {}
    for position, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(masks.get, text)):
        matches = row & mask
        row = (row + matches | row - matches) & full_mask
    return len(item) - row.bit_count()


def has_common_ngram(item: Sequence[int], text: Sequence[int], n: int) -> bool:
    """Return whether `item` and `text` share a sequence of `n` consecutive words."""
    item_ngrams, text_ngrams = (
        zip(*(words[start:] for start in range(n))) for words in (item, text)
    )
    return not set(item_ngrams).isdisjoint(text_ngrams)


class BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    answer: list[int]

    @property
    def stretch_words(self) -> int:
        return len(self.words) + 2 * (len(self.words) // 4 + MARGIN_WORDS)


@dataclass(frozen=True)
class Decontaminator:
    """Benchmark contamination detector.

    A document leaks an item if a single window, somewhat longer than the item, contains any of the following:

    - 'copy': at least a `copy_overlap` fraction of the item's words, in order;
    - 'paraphrase': at least a `paraphrase_overlap` fraction of them in order, plus the exact answer;
    - 'excerpt': `excerpt_words` consecutive words of the item.

    At least `min_matched` words must match unless the whole item does. Items shorter than `min_item_words` words are
    too short to indicate contamination and are ignored. An item's answer is the optional `answer` column, which is
    appended to its text, and defaults to its last `closing_words` words. The benchmark is indexed sequentially in
    blocks of about `block_bytes`. The index retrieves passages whose cosine similarity to an item passage is at least
    `min_cosine`.
    """

    rank: int = 96
    fit_passages: int = 100_000
    min_cosine: float = 0.7
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    excerpt_words: int = 13
    min_matched: int = 10
    min_item_words: int = 6
    closing_words: int = 3
    block_bytes: int = 1 << 20

    def verdict(
        self, item: BenchmarkItem, window: list[int]
    ) -> tuple[float, str | None]:
        """Return the fraction of the item's words found in order in `window`, and the kind of leak, if any."""
        n_matched = lcs_length(item.words, window)
        overlap = n_matched / len(item.words)
        if n_matched < min(self.min_matched, len(item.words)):
            return overlap, None
        if overlap >= self.copy_overlap:
            return overlap, "copy"
        if overlap >= self.paraphrase_overlap and has_common_ngram(
            item.answer, window, len(item.answer)
        ):
            return overlap, "paraphrase"
        return overlap, (
            "excerpt"
            if has_common_ngram(item.words, window, self.excerpt_words)
            else None
        )

    def _best_stretch(
        self, item: BenchmarkItem, text: list[int]
    ) -> tuple[float, str, list[int]] | None:
        """Return (overlap, kind, words) for the leaking window with the highest overlap, or None if there is no leak.

        Uses branch and bound: adding words never weakens a match, so a range of windows is bisected only if its full
        span outscores the best window so far.
        """
        best = None
        stack = [(0, max(len(text) - item.stretch_words, 0))]
        while stack:
            first, last = stack.pop()
            span = text[first : last + item.stretch_words]
            overlap, kind = self.verdict(item, span)
            if not kind or (best and (overlap, kind) <= best[:2]):
                continue
            if first == last:
                best = overlap, kind, span
            else:
                middle = (first + last) // 2
                stack += [(middle + 1, last), (first, middle)]
        return best

    def _word_filter(
        self, words: Words, items: list[BenchmarkItem], term_weights: np.ndarray
    ) -> WordFilter:
        min_overlap_words = (
            min(self.copy_overlap, self.paraphrase_overlap) * words.lengths
        ).astype(np.int64)
        required_matches = np.maximum(
            min_overlap_words, np.minimum(self.min_matched, words.lengths)
        )
        window_sizes = np.array([item.stretch_words for item in items])
        return WordFilter.of(
            words, term_weights, window_sizes, required_matches, self.excerpt_words
        )

    def _retrieved(
        self, index: LatentIndex, items: list[BenchmarkItem], words: Words
    ) -> dict[tuple[int, int], list[list[int]]]:
        """Map each (row, item index) to merged [start, stop] ranges covering all windows that overlap a search hit."""
        ranges = defaultdict(list)
        bounds = words.bounds.tolist()
        for hits in index.search(words, self.min_cosine):
            for row, item_idx, offset in zip(*(column.tolist() for column in hits)):
                pair_ranges = ranges[row, item_idx]
                window_size = items[item_idx].stretch_words
                start = bounds[row] + max(offset - window_size, 0)
                stop = min(
                    bounds[row] + offset + PASSAGE_WORDS + window_size, bounds[row + 1]
                )
                if pair_ranges and start <= pair_ranges[-1][1]:
                    pair_ranges[-1][1] = stop
                else:
                    pair_ranges.append([start, stop])
        return ranges

    def _leaks_in_chunk(
        self,
        index: LatentIndex,
        word_filter: WordFilter,
        items: list[BenchmarkItem],
        chunk: pa.RecordBatch,
    ) -> Iterator[Columns]:
        words = Words.normalised(chunk["text"])
        codes = index.term_codes(words)[words.codes]
        leaks = {}

        def verify_candidate(row: int, item_idx: int, start: int, stop: int) -> None:
            if best := self._best_stretch(items[item_idx], codes[start:stop].tolist()):
                overlap, kind, window = best
                leak = overlap, kind, index.cosine(items[item_idx].words, window)
                leaks[row, item_idx] = max(leak, leaks.get((row, item_idx), ()))

        retrieved_ranges = self._retrieved(index, items, words)
        for pair, ranges in retrieved_ranges.items():
            for start, stop in ranges:
                verify_candidate(*pair, start, stop)
        retrieved_leaks = set(leaks)
        for row, item_idx, start, stop in word_filter.regions(words, codes):
            ranges = retrieved_ranges.get((row, item_idx), [])
            insert_idx = bisect(ranges, [start, math.inf])
            if not insert_idx or ranges[insert_idx - 1][1] < stop:
                verify_candidate(row, item_idx, start, stop)
        if leaks:
            doc_keys = chunk.select(["doc_id", "text_hash"]).take(
                [row for row, _ in leaks]
            )
            leak_columns = dict(
                zip(("overlap", "kind", "cosine"), zip(*leaks.values()))
            )
            leak_columns["retrieved"] = [pair in retrieved_leaks for pair in leaks]
            yield {
                **doc_keys.to_pydict(),
                "item_id": [items[item_idx].item_id for _, item_idx in leaks],
                **leak_columns,
            }

    def _items(self, block: pa.Table) -> tuple[Words, list[BenchmarkItem]]:
        words = Words.normalised(block["text"].combine_chunks())
        answer_lengths = Words.normalised(block["answer"].combine_chunks()).lengths
        valid_rows = np.flatnonzero(words.lengths >= max(self.min_item_words, 1))
        lengths = words.lengths[valid_rows]
        words = Words(
            words.distinct,
            words.codes[concat_ranges(words.bounds[valid_rows], lengths)],
            lengths_to_bounds(lengths),
        )
        items = []
        for row, (start, stop) in zip(valid_rows, pairwise(words.bounds)):
            codes = words.codes[start:stop].tolist()
            answer = codes[-(answer_lengths[row] or self.closing_words) :]
            items.append(BenchmarkItem(block["item_id"][row].as_py(), codes, answer))
        return words, items

    def _leaks_of_block(self, docs: DataFrame, block: pa.Table) -> DataFrame:
        words, items = self._items(block)
        if not items:
            return create_local_df(docs.sparkSession, [], LEAK_FIELDS)
        index = LatentIndex.fit(docs, words, self.rank, self.fit_passages)
        word_filter = self._word_filter(words, items, index.weights)
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (index, word_filter, items)
        )
        texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        leaks = map_chunks(
            texts,
            lambda chunk: self._leaks_in_chunk(*broadcast_state.value, chunk),
            LEAK_FIELDS,
        )
        materialised_leaks = materialise_to_parquet(leaks)
        broadcast_state.destroy()
        return materialised_leaks

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document row and leaked benchmark item (item_id, text), with schema `LEAK_FIELDS`.

        The result is equivalent to exhaustively checking every window of every full text against every item. Null and
        empty texts on either side never match. Items are deduplicated by text, keeping the smallest id. `retrieved`
        indicates whether the index found the leak, so its mean is the recall of the index.
        """
        answer = (
            F.expr("coalesce(string(answer), '')")
            if "answer" in benchmark.columns
            else F.lit("")
        )
        by_text = benchmark.groupBy(
            F.concat_ws(" ", "text", answer).alias("text"), answer.alias("answer")
        )
        with temporary_store(docs.sparkSession) as store:
            items = store(by_text.agg(F.min("item_id").alias("item_id")))
            n_blocks = math.ceil(
                (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
                / self.block_bytes
            )
            blocks = (
                items.filter(f"pmod(xxhash64(text), {n_blocks}) = {block_id}")
                for block_id in range(n_blocks)
            )
            return reduce(
                DataFrame.union,
                [self._leaks_of_block(docs, block.toArrow()) for block in blocks],
            )

    def _flagged(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row as a `document` struct with its leaked item count and `best` match (both null if clean)."""
        best_match = F.min_by(
            F.struct("item_id", "kind", "overlap"),
            F.struct(-F.col("overlap"), "item_id"),
        )
        by_document = (
            self.leaks(docs, benchmark).distinct().groupBy("doc_id", "text_hash")
        )
        summary = materialise_to_parquet(
            by_document.agg(F.count("*").alias("n_items"), best_match.alias("best"))
        )
        hashed_docs = docs.select(
            F.struct("*").alias("document"), F.xxhash64("text").alias("own_hash")
        )
        return hashed_docs.join(
            with_join_hint(summary),
            F.expr("document.doc_id <=> doc_id AND own_hash = text_hash"),
            "left",
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's doc_id, contaminated and n_items, plus the item_id, kind and overlap of its best match.

        The best match has the highest overlap, with ties broken by smallest item id. Duplicate rows and null ids are
        reported like any other row. With an empty benchmark, no document is contaminated.
        """
        return self._flagged(docs.select("doc_id", "text"), benchmark).selectExpr(
            "document.doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "best.kind",
            "coalesce(best.overlap, 0) AS overlap",
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all columns unchanged."""
        return (
            self._flagged(docs, benchmark).filter("best IS NULL").select("document.*")
        )
