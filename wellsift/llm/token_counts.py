"""Token counting for byte-level BPE vocabularies, without producing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wellsift.llm.text import WordCache, Words, apply_text_udf


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, using its characters as the initial symbols.

    The symbols form a linked list, and a heap yields the lowest-ranked adjacent pair, leftmost first. Stale entries,
    whose symbols have changed since they were pushed, are skipped. Runs in O(n log n) for a word of n symbols.
    """
    get_rank = ranks.get
    # The trailing None is a sentinel that never merges. At index -1 it also precedes the first symbol.
    symbols: list[str | None] = [*word, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        n_merges += 1
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
    return n_merges


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        )
    )


class TokenCounter:
    """Computes token counts that match the `tokenizers` library for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)

    def _count(self, text: str) -> int:
        segments = self._specials.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for symbols, _ in self._splitter.pre_tokenize_str(segment):
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(lambda words: pa.array(map(self._count, words), pa.int64()))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Relies on no token spanning a word and the whitespace after it."""
        words = Words.with_leading_space(texts)
        return words.totals(self._memo(words.distinct))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for every row, in one scan without a shuffle.

    Each special token in a text counts as one token, and none are added. Null and empty texts have zero bytes and
    tokens. Texts are never truncated; duplicate rows and null ids are counted like any other row.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer_file))
    token_counts = apply_text_udf(
        docs.sparkSession,
        lambda texts: {"n_tokens": counter.value.counts(texts)},
        "n_tokens bigint",
    )
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_counts["n_tokens"].alias("n_tokens")
    )
