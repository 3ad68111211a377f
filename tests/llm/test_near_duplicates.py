"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    frame,
    generate_text,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from wellsift.distributed.scratch import temporary_store
from wellsift.distributed.sizes import GROUP_ROWS_CONF
from wellsift.functions.sql import create_local_df
from wellsift.llm.components import connected_components
from wellsift.llm.jobs import near_duplicate_groups
from wellsift.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from wellsift.llm.minhash import shingle_sets, signatures
from wellsift.llm.near_duplicates import NearDuplicates
from wellsift.llm.set_links import find_missing_links


def reference_shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_similar_pairs(
    sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * (n := len(a & b)) >= threshold_pct * (len(a) + len(b) - n)
    ]


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [12, 60, 3000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    errors = []
    for seed in range(40):
        texts = [generate_text(seed, n_words), generate_text(seed, n_words * 3 // 4)]
        (a, b), (signature_a, signature_b) = map(reference_shingles, texts), signatures(
            *shingle_sets(pa.array(texts), 5)
        )
        errors.append((signature_a == signature_b).mean() - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


def test_groups_match_brute_force_for_large_buckets_near_threshold(spark):
    rng = random.Random(2)
    base_text = generate_text(1, 130)
    template = generate_text(2, 100)
    variants = [
        apply_random_edits(base_text, rng.choice([1, 2, 2, 3]), rng) for _ in range(250)
    ]
    templated_texts = [
        f"{template} {generate_text(100 + n, 5 + n % 30)}" for n in range(90)
    ]
    sliding_windows = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts = [
        *variants,
        *templated_texts,
        *sliding_windows,
        *[generate_text(4, 50)] * 150,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    sets = list(map(reference_shingles, texts))
    expected = reference_connected_components(
        len(texts), reference_similar_pairs(sets, 85)
    )
    groups = NearDuplicates(percent=85).groups(
        with_conflicting_columns(documents(spark, texts))
    )
    assert collect_sorted_rows(groups) == [
        (i, len(sets[i]), expected[i], expected[i] == i) for i in range(len(texts))
    ]


def test_small_blocks_yield_same_components_as_brute_force(spark):
    rng = random.Random(3)
    sets = [set(rng.sample(range(24), rng.randint(15, 19))) for _ in range(120)]
    sets += [
        set(range(100, 117)),
        set(range(100, 120)),
        set(range(200, 216)),
        set(range(200, 219)),
    ]
    rows = [(node, node, sorted(shingles)) for node, shingles in enumerate(sets)]
    nodes_df = create_local_df(
        spark, rows, "node bigint, component bigint, shingles array<bigint>"
    )
    with temporary_store(spark) as store:
        edges = find_missing_links(nodes_df, 85, store, largest_block=300).collect()
    expected = reference_connected_components(
        len(sets), reference_similar_pairs(sets, 85)
    )
    assert reference_connected_components(len(sets), edges) == expected and expected[
        -4:
    ] == [120, 120, 122, 123]


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    node_ids = random.Random(4).sample(range(400), 400)
    path_edges = zip(node_ids[:150], node_ids[1:150])
    star_edges = ((node_ids[150], leaf) for leaf in node_ids[151:300])
    edges = [*path_edges, *star_edges, *zip(node_ids[300:350], node_ids[350:])]
    spark.conf.set(GROUP_ROWS_CONF, 120)
    try:
        with temporary_store(spark) as store:
            labels = collect_sorted_rows(
                connected_components(
                    create_local_df(spark, edges, "a bigint, b bigint"), store
                )
            )
    finally:
        spark.conf.unset(GROUP_ROWS_CONF)
    assert labels == list(enumerate(reference_connected_components(400, edges)))


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(
    spark, large_table_methods
):
    a, b = generate_text(1, 90), generate_text(2, 90)
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (None, b), (4, None), (5, None)]
    docs = with_conflicting_columns(frame(spark, rows))
    deduplicated = NearDuplicates().keep_one_of_each(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, b),
        (1, a),
        (3, b),
        (4, None),
        (5, None),
    ]


def test_treats_rows_with_same_id_as_one_document(spark):
    a = generate_text(1, 90)
    b = generate_text(2, 90)
    c = generate_text(3, 90)
    rows = [
        (1, a),
        (2, b),
        (5, a),
        (5, b),
        *[(5, c)] * 3,
        (5, None),
        (6, f"{c} more"),
        (7, generate_text(4, 90)),
        (7, ""),
    ]
    groups = NearDuplicates().groups(frame(spark, rows)).drop("n_shingles")
    assert collect_sorted_rows(groups) == [
        (i, 7 if i == 7 else 1, i in (1, 7)) for i, _ in rows
    ]


def test_handles_empty_input(spark):
    assert NearDuplicates().keep_one_of_each(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir).toArrow(),
        run_sql(corpus_dir, NEAR_DUPLICATE_GROUPS),
    )
