"""Test token counts against the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from wellsift.llm.corpus import tokenizer_path
from wellsift.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from wellsift.llm.token_counts import TokenCounter, count_merges, count_tokens

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\t",
    "'s",
    "'",
    "the",
    "é",
    "7",
    "!",
    " ",
    " ",
    "\x1f",
    "<|endoftext|>",
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(COUNTING_TOKENIZER))


def test_merges_lowest_rank_pair_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == count_merges("a", {("a", "a"): 0}) == 0


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_tokenizers_library(counter, library_count, texts):
    assert counter.counts(pa.array(texts)).tolist() == list(map(library_count, texts))


def test_handles_edge_case_and_duplicate_rows(spark, library_count):
    rows = [*enumerate(EDGE_CASE_TEXTS), (7, EDGE_CASE_TEXTS[7]), (None, "no id")]
    counts_df = count_tokens(
        with_conflicting_columns(frame(spark, rows)), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        (i, len((text or "").encode()), library_count(text)) for i, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_path(COUNTING_TOKENIZER)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(tokenizer_path(PACKING_TOKENIZER))


def test_job_counts_all_documents_in_one_scan(spark, corpus_dir, library_count, capsys):
    counts_df = document_token_counts(spark, corpus_dir)
    expected = {
        row["doc_id"]: library_count(row["text"])
        for row in run_sql(corpus_dir, "FROM documents").to_pylist()
    }
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens", "over_limit") == sorted(
        (i, n, n > 512) for i, n in expected.items()
    )
    plan = get_query_plan(document_token_counts(spark, corpus_dir), capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
