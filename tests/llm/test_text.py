"""Test dictionary-encoded text against plain string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from wellsift.llm import text
from wellsift.llm.text import PADDING, WordCache, Words, chunk_slices, string_hashes

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
text_lists = st.lists(st.text("ab É\n\t.  漢", max_size=30), min_size=1, max_size=6)


def as_lists(words: Words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@hypothesis_settings
@given(text_lists)
def test_splits_words_on_ascii_whitespace(texts):
    assert as_lists(Words.between_spaces(pa.array(["cut off", *texts])[1:])) == list(
        map(split_words, texts)
    )


@hypothesis_settings
@given(text_lists)
def test_split_with_leading_whitespace_is_lossless(texts):
    assert (
        list(
            map(
                "".join,
                as_lists(Words.with_leading_space(pa.array(["cut off", *texts])[1:])),
            )
        )
        == texts
    )


def test_normalisation_lowercases_and_strips_punctuation():
    assert as_lists(Words.normalised(pa.array(["L'ÉTÉ, -- 42nd!", "?", ""]))) == [
        ["l", "été", "42nd"],
        [],
        [],
    ]


def test_windows_cover_every_word_and_pad_short_texts():
    windows = Words.between_spaces(pa.array(["a b c d e f", "", "a"])).windows(3, 2)
    assert windows.codes.tolist() == [
        [0, 1, 2],
        [2, 3, 4],
        [3, 4, 5],
        [0, PADDING, PADDING],
    ]
    assert (windows.text.tolist(), windows.start.tolist()) == (
        [0, 0, 0, 2],
        [0, 2, 3, 0],
    )


def test_chunks_cover_all_rows_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(text, "CHUNK_BYTES", 1000)
    texts = pa.array(["a" * 5000, None, "b", "c" * 900, "d"])
    chunks = [texts[row_slice].to_pylist() for row_slice in chunk_slices(texts)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()


def test_string_hashes_match_spark_xxhash64(spark):
    expected = spark.sql("SELECT xxhash64('été'), xxhash64(repeat('long', 20))").first()
    assert string_hashes(pa.array(["été", "long" * 20])).view(
        np.int64
    ).tolist() == list(expected)


def test_full_cache_retains_entries_until_vocabulary_changes():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int64()),
        max_bytes=1000,
    )
    old_words, new_words = ([letter * n for n in range(1, 60)] for letter in "ab")
    for words in (
        old_words,
        [*old_words, "x"],
        [*old_words, "x"],
        [],
        new_words,
        new_words,
        new_words,
    ):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert [cache_misses.count(word) for word in "axb"] == [1, 2, 2]
