"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces plus a remainder. Pieces are hash-partitioned
into pools, which Spark sorts by descending length. Each piece is then assigned to the best-fitting open sequence in its
pool.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellsift.distributed.arrays import to_list_array
from wellsift.distributed.shipping import ship_package
from wellsift.llm.runs import lengths_to_bounds, lengths_to_run_ids, concat_ranges
from wellsift.llm.text import Columns, WordCache, Words, as_strings, map_chunks

# Token ids are serialised to binary as little-endian uint32, the layout that data loaders memory-map.
TOKEN_DTYPE = np.dtype("<u4")
POOL_DOCUMENTS = 8192
WORDS_PER_CALL = 512


class WordEncoder:
    """Encodes text using a `tokenizers` file, caching token ids so that each distinct word is tokenised once."""

    # The tokenizer must produce the same ids for this text whether it is encoded whole or word by word.
    PROBE = "One of the  words,\n\n isn't 12 (é)\tin the end. "

    def __init__(self, tokenizer_file: str):
        self._spec = Path(tokenizer_file).read_text(encoding="utf-8")
        words = Words.with_leading_space(pa.array([self.PROBE]))
        per_word_ids = self._encode_words(
            as_strings(words.distinct.take(words.codes))
        ).flatten()
        if (
            per_word_ids.to_pylist()
            != self._tokenizer.encode(self.PROBE, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the tokens of {tokenizer_file} depend on neighbouring words"
            )

    def __getstate__(self) -> dict:
        return {"_spec": self._spec}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        token_ids, word_indices = [], [np.empty(0, int)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoding.ids
            word_indices.append(start + np.array(encoding.word_ids, int))
        return to_list_array(
            np.array(token_ids, TOKEN_DTYPE),
            np.bincount(np.concatenate(word_indices), minlength=len(words)),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and the offsets that delimit each text."""
        words = Words.with_leading_space(texts)
        encoded = self._memo(words.distinct).take(words.codes)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)


class OpenSequences:
    """Tracks a pool's partially filled sequences in a segment tree indexed by free space.

    A leaf stores its own index if any sequence has exactly that much free space. An internal node stores the maximum
    of its subtree.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one if none fits, and return (sequence, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not suit sequences of {self._capacity}"
            )
        if self._tree[1] >= length:
            free_space = self._tightest(length)
            sequence = self._by_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence = self._opened
            self._opened += 1
        if free_space > length:
            self._by_room[free_space - length].append(sequence)
            self._refresh(free_space - length)
        return sequence, self._capacity - free_space


def tokenise_and_split_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces (doc_id, start, length, doc_tokens, ids)."""
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(tokenizer_file))

    def tokenise_and_split(chunk: pa.RecordBatch) -> Iterator[Columns]:
        token_ids, bounds = encoder.value.encode(chunk["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        rows = lengths_to_run_ids(piece_counts)
        starts = concat_ranges(0, piece_counts) * capacity
        piece_lengths = np.minimum(doc_lengths[rows] - starts, capacity)
        offsets = (lengths_to_bounds(piece_lengths) * TOKEN_DTYPE.itemsize).astype(
            np.int32
        )
        yield {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths[rows],
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)],
            ),
        }

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(docs.select("doc_id", "text"), tokenise_and_split, schema)


def count_pools(docs: DataFrame, pool_documents: int = POOL_DOCUMENTS) -> int:
    """Return the number of packing pools. Each document adds at most one partially filled sequence."""
    return max(1, math.ceil(docs.count() / pool_documents))


def pack_pieces(pieces: DataFrame, capacity: int, n_pools: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces (doc_id, start, length), preserving any other columns.

    Only pool ids and lengths are sent to the Python UDF, which tracks just the free space in open sequences. Pool
    assignment and sort order depend only on the pieces, so task retries produce the same placements. Sequence ids are
    unique but not consecutive.
    """

    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_pool_id, sequences = None, None
        for pool_ids, lengths in batches:
            placements = []
            for pool_id, length in zip(pool_ids.to_pylist(), lengths.to_pylist()):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    sequences = OpenSequences(capacity)
                sequence, offset = sequences.place(length)
                placements.append(
                    {"sequence_id": sequence * n_pools + pool_id, "offset": offset}
                )
            yield pa.array(placements)

    ship_package(pieces.sparkSession)
    pool_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools)).cast("int")
    pooled = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), pool_id.alias("pool")
    )
    sorted_pieces = pooled.repartitionById(n_pools, "pool").sortWithinPartitions(
        "pool", F.desc("piece.length"), "piece"
    )
    # Placement depends on earlier rows. A nondeterministic UDF stops the optimiser moving filters or dropping the sort.
    placement_udf = F.arrow_udf(
        assign_sequences, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    return sorted_pieces.withColumn(
        "place", placement_udf("pool", "piece.length")
    ).select("piece.*", "place.*")


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Tokenise and pack documents, returning (doc_id, start, length, doc_tokens, ids, sequence_id, offset) per piece.

    Every token belongs to exactly one piece, and the pieces in a sequence are contiguous from offset 0. Null or empty
    text yields only the end token. Duplicate rows and null ids get no special handling. Empty input yields no pieces.
    """
    pieces = tokenise_and_split_documents(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(pieces, capacity, count_pools(docs, pool_documents))


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, input_ids and `segments` (offset, length, doc_id, start).

    A sequence is padded to `capacity` unless its length is a power of two.
    """

    def deserialise_token_ids(values):
        blobs = values.to_pylist()
        token_ids = np.frombuffer(b"".join(blobs), TOKEN_DTYPE).astype(np.int32)
        return to_list_array(
            token_ids, np.array([len(blob) // TOKEN_DTYPE.itemsize for blob in blobs])
        )

    ship_package(packed.sparkSession)
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = F.arrow_udf(deserialise_token_ids, "array<int>")(
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    )
    pad_length = F.expr(f"int(if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(token_ids, F.array_repeat(F.lit(pad_id), pad_length)).alias(
            "input_ids"
        ),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )
