"""Test decontamination against exact SVD and brute-force search. Benchmark items and leaks are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    generate_text,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from wellsift.functions.sql import create_local_df
from wellsift.llm.corpus import SCHEMAS, read_table
from wellsift.llm.decontamination import Decontaminator, BenchmarkItem, lcs_length
from wellsift.llm.jobs import benchmark_contamination
from wellsift.llm.latent_index import PASSAGE_WORDS, singular_vectors

short_lists = st.lists(st.integers(0, 4), max_size=80)


def terms(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def perturb_words(
    words: list[str], edit_rate: float, noise_words: list[str], rng: random.Random
) -> list[str]:
    """Apply a random substitution, deletion or insertion at each position with probability `edit_rate`."""
    edits = (
        lambda word: [rng.choice(noise_words)],
        lambda word: [],
        lambda word: [word, rng.choice(noise_words)],
    )
    return [
        new_word
        for word in words
        for new_word in (
            rng.choice(edits)(word) if rng.random() < edit_rate else [word]
        )
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(short_lists, short_lists)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        table[i + 1, j + 1] = max(
            table[i, j] + (a[i] == b[j]), table[i, j + 1], table[i + 1, j]
        )
    assert lcs_length(a, b) == table[-1, -1]


def test_randomised_svd_spans_leading_singular_subspace(spark):
    rng = np.random.default_rng(1)
    passages = rng.integers(0, 10, (3000, PASSAGE_WORDS)) + 10 * rng.integers(
        0, 6, (3000, 1)
    )
    weights = np.append(rng.uniform(1, 2, 60), [1, 0]).astype(np.float32)
    passages_df = create_local_df(
        spark,
        ((codes, 1.0) for codes in passages.tolist()),
        "codes array<bigint>, mass double",
    )
    matrix = np.diag(weights[:60])[passages].sum(axis=1) / np.linalg.norm(
        weights[passages], axis=1, keepdims=True
    )
    overlap = np.linalg.svd(matrix, full_matrices=False).Vh[:6] @ singular_vectors(
        passages_df, weights, 6
    )
    assert np.linalg.svdvals(overlap) == pytest.approx(1, abs=1e-3)


def test_index_recall_against_brute_force_search(spark, medium_dir):
    rng = random.Random(2)
    decontaminator = Decontaminator()
    items = {
        row["item_id"]: terms(row["text"])
        for row in run_sql(medium_dir, "FROM benchmark").to_pylist()
    }
    texts = list(
        map(
            terms,
            run_sql(medium_dir, "FROM documents ORDER BY doc_id")["text"].to_pylist()[
                :300
            ],
        )
    )
    noise_words = [word for text in texts for word in text]
    for text in texts[:200]:
        position = rng.randint(0, len(text))
        text[position:position] = perturb_words(
            rng.choice(list(items.values())), rng.uniform(0.05, 0.4), noise_words, rng
        )

    def contains_leak(text: list[str], words: list[str]) -> bool:
        item = BenchmarkItem(None, words, words[-3:])
        starts = range(0, len(text), 4)
        windows = (text[start : start + len(words) * 3 // 2 + 4] for start in starts)
        return bool(decontaminator.verdict(item, text)[1]) and any(
            decontaminator.verdict(item, window)[1] for window in windows
        )

    expected = {
        (i, item_id)
        for i, text in enumerate(texts)
        for item_id in items
        if contains_leak(text, items[item_id])
    }
    leaks = decontaminator.leaks(
        documents(spark, map(" ".join, texts)),
        read_table(spark, medium_dir, "benchmark"),
    )
    actual = set(collect_sorted_rows(leaks, "doc_id", "item_id"))
    assert (
        len(expected) > 170
        and len(actual & expected) >= 0.95 * len(expected)
        and len(actual - expected) <= 3
    )


def test_cosine_search_has_90_percent_recall_and_fallback_scan_finds_remaining_leaks(
    spark,
):
    rng = random.Random(5)
    noise_words = generate_text(1, 500).split()
    items = [generate_text(9000 + n, 25 + n).split() for n in range(30)]
    injected_leaks = (
        " ".join(perturb_words(items[n % 30], rng.uniform(0, 0.4), noise_words, rng))
        for n in range(150)
    )
    docs = documents(
        spark,
        (
            f"{generate_text(n, 60)} {leak} {generate_text(n + 500, 40)}"
            for n, leak in enumerate(injected_leaks)
        ),
    )
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), SCHEMAS["benchmark"]
    )
    leaks, scan_only_leaks = (
        Decontaminator(**options).leaks(docs, benchmark)
        for options in ({}, {"min_cosine": 2.0})
    )
    assert leaks.where("retrieved").count() >= 0.9 * leaks.count() > 100
    assert scan_only_leaks.where("retrieved").isEmpty()
    columns = ("doc_id", "item_id", "overlap", "kind")
    assert collect_sorted_rows(leaks, *columns) == collect_sorted_rows(
        scan_only_leaks, *columns
    )


def test_detects_all_paraphrases_with_scattered_substitutions(spark):
    rng = random.Random(3)
    items = [(n, generate_text(5000 + n, 20 + n % 40)) for n in range(200)]
    texts = []
    for n, item in items:
        words = item.split()
        for position in rng.sample(
            range(len(words) - 3), rng.randint(len(words) // 3 + 1, len(words) // 2)
        ):
            words[position] = f"x{n}a{position}"
        texts.append(
            (
                n,
                " ".join(
                    [
                        *(f"x{n}b{i}" for i in range(n % 50)),
                        *words,
                        *(f"y{i}" for i in range(n % 7)),
                    ]
                ),
            )
        )
    leaks = Decontaminator().leaks(
        frame(spark, texts), create_local_df(spark, items, SCHEMAS["benchmark"])
    )
    assert leaks.where(
        "doc_id = item_id AND kind = 'paraphrase' AND overlap BETWEEN 0.5 AND 0.7"
    ).count() == len(texts)


def test_leaks_match_brute_force_sliding_window_search(spark):
    rng = random.Random(4)
    decontaminator = Decontaminator()
    noise_words = generate_text(1, 500).split()
    items = [
        generate_text(6000 + n, length).split()
        for n, length in enumerate((6, 9, 14, 21, 30, 45, 70))
    ]
    texts = [generate_text(n, rng.randint(0, 120)).split() for n in range(150)]
    for text in texts * 2:
        position = rng.randint(0, len(text))
        words = rng.choice(items)
        text[position:position] = rng.choice(
            [
                words[2:15],
                *[perturb_words(words, rng.uniform(0, 0.9), noise_words, rng)] * 4,
            ]
        )
    expected = []
    for (doc_id, text), (item_id, words) in product(enumerate(texts), enumerate(items)):
        item, window_size = (
            BenchmarkItem(item_id, words, words[-3:]),
            len(words) + len(words) // 4 * 2 + 32,
        )
        verdicts = (
            decontaminator.verdict(item, text[start : start + window_size])
            for start in range(len(text))
        )
        if matches := [verdict for verdict in verdicts if verdict[1]]:
            expected.append((doc_id, item_id, *max(matches)))
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), SCHEMAS["benchmark"]
    )
    leaks = decontaminator.leaks(documents(spark, map(" ".join, texts)), benchmark)
    assert {kind for *_, kind in expected} == {"copy", "paraphrase", "excerpt"}
    assert (
        collect_sorted_rows(leaks, "doc_id", "item_id", "overlap", "kind") == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_classifies_leaks_with_edge_case_rows(spark, block_bytes):
    question = generate_text(7001, 30).split()
    long_item = generate_text(7002, 80).split()
    paraphrase = " ".join(
        [*question[:10], *generate_text(7003, 7).split(), *question[22:]]
    )
    items = [
        (1, " ".join(question), "forty two"),
        (2, " ".join(long_item), None),
        (3, " ".join(long_item), None),
    ]
    items += [
        (4, None, None),
        (5, "", ""),
        (6, "ba de", None),
        *((n, generate_text(n, 25), None) for n in range(8000, 8009)),
    ]
    benchmark = with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string, answer string")
    )
    contaminated_rows = [
        (100, f"{generate_text(1, 30_000)} {', '.join(question).upper()}: Forty-two."),
        (101, f"{generate_text(2, 50)} {paraphrase} forty two {generate_text(3, 50)}"),
        *[
            (
                102,
                f"{generate_text(4, 50)} {' '.join(long_item[30:48])} {generate_text(5, 50)}",
            )
        ]
        * 2,
        (None, " ".join(long_item)),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (101, f"{generate_text(2, 50)} {paraphrase} eleven {generate_text(3, 50)}"),
        (None, generate_text(6, 50)),
    ]
    docs = with_conflicting_columns(frame(spark, [*contaminated_rows, *clean_rows]))
    decontaminator = Decontaminator(block_bytes=block_bytes)
    report = decontaminator.report(docs, benchmark)
    assert report.count() == len(contaminated_rows) + len(clean_rows)
    assert collect_sorted_rows(
        report.where("contaminated"), "doc_id", "n_items", "item_id", "kind"
    ) == [
        (None, 1, 2, "copy"),
        (100, 1, 1, "copy"),
        (101, 1, 1, "paraphrase"),
        *[(102, 1, 2, "excerpt")] * 2,
    ]
    assert collect_sorted_rows(
        decontaminator.keep_clean(docs, benchmark)
    ) == collect_sorted_rows(with_conflicting_columns(frame(spark, clean_rows)))


@pytest.mark.parametrize("shortest", [6, 8, 12])
def test_detects_all_copies_of_short_items_surrounded_by_rare_words(spark, shortest):
    items = [(n, generate_text(3000 + n, shortest + n % 18)) for n in range(90)]
    texts = [
        (
            4 * n + shift,
            " ".join(
                [
                    *(f"x{n}a{i}" for i in range(12 + shift)),
                    item,
                    *(f"x{n}b{i}" for i in range(12)),
                ]
            ),
        )
        for n, item in items
        for shift in range(4)
    ]
    leaks = Decontaminator().leaks(
        frame(spark, texts), create_local_df(spark, items, SCHEMAS["benchmark"])
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "overlap") == [
        (doc_id, doc_id // 4, 1.0) for doc_id, _ in texts
    ]


def test_handles_empty_inputs(spark):
    benchmark = create_local_df(
        spark, [(None, generate_text(1, 20))], SCHEMAS["benchmark"]
    )
    decontaminator = Decontaminator()
    assert decontaminator.report(documents(spark, []), benchmark).collect() == []
    assert (
        decontaminator.keep_clean(
            documents(spark, [generate_text(1, 20)]), benchmark.where("false")
        ).count()
        == 1
    )


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    contaminated_ids_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text) ORDER BY ALL"
    expected = run_sql(medium_dir, contaminated_ids_sql)["doc_id"].to_pylist()
    report = benchmark_contamination(spark, medium_dir).toPandas()
    assert (
        len(report) == 1000
        and expected
        and sorted(report.doc_id[report.contaminated]) == expected
    )
