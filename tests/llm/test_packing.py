"""Test sequence packing against a linear best-fit search and by round-tripping token ids."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from wellsift.llm.corpus import tokenizer_path
from wellsift.llm.jobs import PACKING_TOKENIZER, packing_plan
from wellsift.llm.packing import (
    TOKEN_DTYPE,
    OpenSequences,
    WordEncoder,
    assemble_sequences,
    pack,
)

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
FRAGMENTS = (
    " ",
    "\n",
    "'s",
    "The",
    "Σ",
    "́",
    "7",
    "!",
    " ",
    "\x00",
    "<|endoftext|>",
    "<|startoftext|>",
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return WordEncoder(tokenizer_file)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )


@hypothesis_settings
@given(
    st.sampled_from([1, 7, 16]).flatmap(
        lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size)))
    )
)
def test_place_selects_best_fit_sequence(case):
    capacity, lengths = case
    sequences = OpenSequences(capacity)
    remaining_capacity = defaultdict(lambda: capacity)
    for length in lengths:
        best_fit = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=capacity,
        )
        sequence, offset = sequences.place(length)
        assert remaining_capacity[sequence] == best_fit == capacity - offset
        remaining_capacity[sequence] -= length


def test_tokens_round_trip_through_packed_sequences(spark, tokenizer_file, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(60))]
    packed = pack(
        with_conflicting_columns(documents(spark, texts)),
        tokenizer_file,
        48,
        end_id=1,
        pool_documents=20,
    )
    segments_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed, 48, pad_id=0).collect():
        lengths = [segment.length for segment in sequence.segments]
        assert [segment.offset for segment in sequence.segments] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert len(sequence.input_ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 48
        )
        assert not any(sequence.input_ids[sequence.n_tokens :])
        for offset, length, doc_id, start in sequence.segments:
            segments_by_doc[doc_id][start] = sequence.input_ids[
                offset : offset + length
            ]
    for doc_id, text in enumerate(texts):
        ids = [*library_ids(text), 1]
        assert segments_by_doc[doc_id] == {
            start: ids[start : start + 48] for start in range(0, len(ids), 48)
        }


def test_placements_are_independent_of_partitioning_with_ties_duplicates_and_null_ids(
    spark, tokenizer_file
):
    rows = [(i % 9 or None, generate_text(i % 20, 6)) for i in range(200)]
    input_dfs = (
        frame(spark, rows).coalesce(1),
        frame(spark, rows[::-1]).repartition(5),
    )
    first, second = (
        collect_sorted_rows(pack(docs, tokenizer_file, 64, 1, pool_documents=50))
        for docs in input_dfs
    )
    assert first == second and len(first) == len({row[-2:] for row in first}) == 200


def test_downstream_filters_and_aggregations_preserve_placements(spark, tokenizer_file):
    packed = pack(
        documents(spark, (generate_text(seed, seed % 17) for seed in range(200))),
        tokenizer_file,
        64,
        1,
    )
    placements = collect_sorted_rows(packed, "doc_id", "sequence_id", "offset")
    assert (
        collect_sorted_rows(
            packed.where("doc_id >= 150"), "doc_id", "sequence_id", "offset"
        )
        == placements[150:]
    )
    assert (
        collect_sorted_rows(packed.groupBy("doc_id").max("sequence_id", "offset"))
        == placements
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        assemble_sequences(
            pack(documents(spark, []), tokenizer_file, 8, 1), 8, 0
        ).collect()
        == []
    )


def test_job_has_correct_checksums_and_low_padding(spark, medium_dir, library_ids):
    segments = packing_plan(spark, medium_dir).toPandas()
    ids = {
        row["doc_id"]: [*library_ids(row["text"]), 1]
        for row in run_sql(medium_dir, "FROM documents").to_pylist()
    }
    for segment in segments.itertuples():
        token_ids = np.array(ids[segment.doc_id], TOKEN_DTYPE)
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(token_ids[segment.start :][: segment.length]),
            len(token_ids),
        )
    sequence_lengths = segments.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == sum(map(len, ids.values()))
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
