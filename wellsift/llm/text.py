"""Executor-side text processing: split Arrow batches into bounded chunks and dictionary-encode their words.

A chunk has several times fewer distinct words than total words. Operators therefore run expensive computations once
per distinct word and map the results back to each occurrence with array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellsift.distributed.shipping import ship_package
from wellsift.llm.runs import (
    lengths_to_bounds,
    lengths_to_run_ids,
    reduce_runs,
    splitmix64_hash,
    sorted_distinct,
    concat_ranges,
    window_hashes,
)

CHUNK_BYTES = 2 << 20
# Fixed overhead added to each row's size, which caps the row count in a chunk of very short texts.
ROW_BYTES = 256
SPARK_HASH_SEED = 42
# Word code used to pad the window of a short text. It indexes a lookup table's last row, which is reserved for it.
PADDING = -1

NOT_LETTERS = r"[^\p{L}\p{M}]+"
NOT_LETTERS_OR_DIGITS = r"[^\p{L}\p{M}\p{N}]+"

type Columns = Mapping[str, np.ndarray | pa.Array | list]


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of consecutive rows with about `CHUNK_BYTES` of text each. A single text is never split.

    Unused Arrow memory is released after each chunk; otherwise the pool would retain it while NumPy allocates more.
    """
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy() + ROW_BYTES
    n_chunks = round(sizes.sum() / CHUNK_BYTES)
    splits = (
        np.flatnonzero(
            np.diff(lengths_to_bounds(sizes)[:-1] * n_chunks // max(sizes.sum(), 1))
        )
        + 1
    )
    for start, stop in pairwise([0, *splits.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def apply_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], Columns], fields: str
) -> Column:
    """Apply `function` to chunks of the `text` column and return a struct column of `fields`.

    Null texts are passed as empty strings.
    """
    return_type = StructType.fromDDL(fields)
    schema = to_arrow_schema(return_type)

    def process_batch(texts):
        results = (
            function(pc.fill_null(texts[rows], "")) for rows in chunk_slices(texts)
        )
        return pa.concat_arrays(
            [_as_batch(result, schema).to_struct_array() for result in results]
        )

    ship_package(spark)
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for every filter and field that uses it.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()("text")


def map_chunks(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[Columns]], fields: str
) -> DataFrame:
    """Flat-map `function` over chunks of a DataFrame with a `text` column. Null texts are passed as empty strings."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def process_partition(batches):
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                yield from (
                    _as_batch(result, schema) for result in function(batch[rows])
                )

    ship_package(df.sparkSession)
    return df.fillna({"text": ""}).mapInArrow(process_partition, fields)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets of each string within it."""
    bounds = lengths_to_bounds(pc.binary_length(strings).to_numpy())
    if not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    _, offsets, data = strings.buffers()
    start = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(strings.type) else np.int32
    )[strings.offset]
    return np.frombuffer(data, np.uint8)[start : start + bounds[-1]], bounds


def as_strings(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, bit-identical to Spark's `xxhash64`."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SPARK_HASH_SEED)),
        np.uint64,
        len(strings),
    )


def hash_character_ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all character n-grams of length `size`, and the n-gram count per word.

    Each word is padded with a space at both ends, except for unigrams, where a lone space carries no information.
    """
    pad = " " * (size > 1)
    padded = pad + (2 * pad).join(as_strings(words)) + pad
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return window_hashes(
        splitmix64_hash(code_points),
        lengths_to_bounds(pc.utf8_length(words).to_numpy() + 2 * len(pad)),
        size,
    )


class Windows(NamedTuple):
    """The word codes, source text index and start offset of each window. `bounds` delimits each text's windows."""

    codes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of several texts. Text `i` consists of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def _encode(cls, words: pa.Array, bounds: np.ndarray) -> Words:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), bounds
        )

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> Words:
        """Encode one list of strings per text, dropping empty strings."""
        words = word_lists.flatten()
        bounds = lengths_to_bounds(word_lists.value_lengths().to_numpy())
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            bounds = lengths_to_bounds(non_empty)[bounds]
        return cls._encode(words, bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalised(
        cls, texts: pa.Array, separator: str = NOT_LETTERS_OR_DIGITS
    ) -> Words:
        """Lowercase texts and split them on whitespace and the `separator` regex."""
        raw = cls.between_spaces(texts)
        cleaned = cls.between_spaces(
            pc.replace_substring_regex(pc.utf8_lower(raw.distinct), separator, " ")
        )
        lengths = cleaned.lengths[raw.codes]
        codes = cleaned.codes[concat_ranges(cleaned.bounds[raw.codes], lengths)]
        return cls(cleaned.distinct, codes, lengths_to_bounds(lengths)[raw.bounds])

    @classmethod
    def with_leading_space(cls, texts: pa.Array) -> Words:
        """Split texts wherever ASCII whitespace follows a non-whitespace character, preserving every byte."""
        data, bounds = utf8_bytes(texts)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 9A, E2 80, E2 81 or E3 80.
        lag2, lag3 = (
            data[np.maximum(splits - lag, 0)].astype(np.int32) for lag in (2, 3)
        )
        splits = splits[
            (lag2 != 0xC2)
            & ~np.isin(lag3 << 8 | lag2, (0xE19A, 0xE280, 0xE281, 0xE380))
        ]
        offsets = sorted_distinct(np.concatenate([splits, bounds]))
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return cls._encode(words, np.searchsorted(offsets, bounds))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text index of each word occurrence."""
        return lengths_to_run_ids(self.lengths)

    def totals(self, values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        values = np.asarray(values)
        return reduce_runs(
            values.astype(np.result_type(values, np.int64))[self.codes], self.bounds
        )

    def windows(self, size: int, stride: int) -> Windows:
        """Return sliding windows of `size` words, `stride` words apart, covering each text.

        The last window is aligned to the end of the text. Empty texts have no windows.
        """
        max_start = np.maximum(self.lengths - size, 0)
        counts = np.where(self.lengths > 0, -(-max_start // stride) + 1, 0)
        text_ids = lengths_to_run_ids(counts)
        starts = np.minimum(concat_ranges(0, counts) * stride, max_start[text_ids])
        codes = sliding_window_view(np.pad(self.codes, (0, size)), size)[
            self.bounds[text_ids] + starts
        ]
        codes[np.arange(size) >= self.lengths[text_ids, None]] = PADDING
        return Windows(codes, text_ids, starts, lengths_to_bounds(counts))

    def once_per_text(self) -> Words:
        """Deduplicate the words within each text."""
        pairs = sorted_distinct(self.owners << 32 | self.codes)
        return Words(
            self.distinct,
            pairs & 0xFFFFFFFF,
            np.searchsorted(pairs, np.arange(len(self.bounds)) << 32),
        )


class WordCache:
    """Caches the results of an expensive per-word function in arrays limited to about `max_bytes`.

    Frequent words appear early, so a full cache stops adding entries instead of evicting them. It is reset once the
    input has drifted so far that the hit rate on distinct words falls below 25%.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 28 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._start_afresh()

    def _start_afresh(self) -> None:
        self._words, self._results = pa.array([""]), self._compute([""])
        self._hashes, self._entries = string_hashes(self._words), np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of the distinct `words`, computing only the cache misses."""
        order = (hashes := string_hashes(words)).argsort()
        words = words.take(order).cast(pa.string())
        hashes = hashes[order]
        positions = self._hashes.searchsorted(hashes)
        entries = self._entries.take(positions, mode="clip")
        is_miss = np.asarray(pc.not_equal(self._words.take(entries), words))
        computed = self._compute(as_strings(words.filter(is_miss)))
        results = pa.concat_arrays([self._results.take(entries[~is_miss]), computed])

        if (
            sum(
                part.nbytes
                for part in (self._words, self._results, self._hashes, self._entries)
            )
            < self._max_bytes
        ):
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
            self._entries = np.insert(
                self._entries,
                positions[is_miss],
                len(self._words) + np.arange(len(computed)),
            )
            self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
            self._results = pa.concat_arrays([self._results, computed])
        elif 4 * len(computed) > 3 * len(words):
            self._start_afresh()
        return results.take(np.concatenate([order[~is_miss], order[is_miss]]).argsort())
