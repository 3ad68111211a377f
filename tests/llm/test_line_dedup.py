"""Test line deduplication against Python and SQL reference implementations."""

import random
import re
from collections import defaultdict

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    frame,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wellsift.distributed.scratch import materialise_to_parquet
from wellsift.llm import line_dedup
from wellsift.llm.jobs import repeated_line_report
from wellsift.llm.jobs_sql import REPEATED_LINES
from wellsift.llm.line_dedup import WHITE_SPACE, drop_repeated_lines, build_keep_bitmaps


def reference_dedup(
    rows: list[tuple], min_length: int, min_documents: int
) -> list[tuple]:
    def normalise(line: str) -> str:
        return ascii_lower(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(-1 if doc_id is None else doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < min_length
            or len(ids) < min_documents
            or doc_id == max(ids)
        )

    return sort_rows(
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in rows
    )


def test_matches_reference_with_skewed_lines_edge_cases_and_duplicate_rows(
    spark, either_method
):
    rng = random.Random(1)
    line_pool = (
        ["a hot line"] * 150
        + [" A HOT line\r", "É line", "é line", "tiny", ""]
        + [f"line {n}" for n in range(400)]
    )
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.choice([1, 3, 140]))) for _ in range(40)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (20, texts[5]),
        (20, texts[9]),
        (None, texts[2]),
        (None, "a hot line"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    result = drop_repeated_lines(docs, min_length=6, min_documents=3)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == reference_dedup(rows, 6, 3)
    assert collect_sorted_rows(result.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )


def test_thresholds_count_code_points_and_distinct_documents(spark):
    multibyte_line = "漢" * 39
    shared_line = "y" * 40
    rare_line = "z" * 40
    texts = [f"{multibyte_line}\n{shared_line}\n{shared_line}"] * 5 + [
        "\n".join([rare_line] * 9)
    ] * 4
    result = dict(drop_repeated_lines(documents(spark, texts)).collect())
    assert result == dict(enumerate([multibyte_line] * 4 + texts[4:]))


def test_bitmaps_only_include_blocks_with_dropped_lines(spark):
    shared_line = "s" * 40
    docs = documents(spark, ["\n" * 127 + shared_line, *[shared_line] * 4, "untouched"])
    bitmaps = dict(build_keep_bitmaps(docs).select("doc_id", "keep").collect())
    assert bitmaps == {0: {1: 2**63 - 1}, 1: {0: ~1}, 2: {0: ~1}, 3: {0: ~1}}


def test_range_partitions_hashes_once_and_splits_hot_keys(spark, capsys):
    docs = documents(spark, (f"{'hot' * 20}\n{i:040}" for i in range(2000)))
    occurrences = line_dedup._occurrences(docs, 40)
    hot_hashes = materialise_to_parquet(line_dedup._find_hot_hashes(occurrences, 32))
    assert collect_sorted_rows(
        hot_hashes, "hot_owner.doc_id", "hot_documents", "slices"
    ) == [(1999, 2000, 16)]
    plan = get_query_plan(
        line_dedup._find_duplicate_occurrences(occurrences, hot_hashes, 5), capsys
    )
    assert (
        re.findall(r"Exchange (\w+)partitioning", plan) == ["range"]
        and plan.count("Sort [") == 1
    )


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, corpus_dir, capsys):
    report = repeated_line_report(spark, corpus_dir)
    assert_same_rows(report.toArrow(), run_sql(corpus_dir, REPEATED_LINES))
    assert not re.search("Python|Arrow|SortMergeJoin", get_query_plan(report, capsys))
