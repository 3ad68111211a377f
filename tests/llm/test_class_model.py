"""Test the class-based language model against reference counts, probability invariants and a known grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    frame,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from wellsift.llm.class_model import SMOOTHING, ClassModel
from wellsift.llm.jobs import language_model_scores
from wellsift.llm.text import Words

GRAMMAR = (
    ("a", "the", "one"),
    ("red", "old", "shy", "big"),
    ("cat", "dog", "hen", "owl"),
    ("ran", "sat", "hid"),
)
SENTENCES = [
    " ".join(words)
    for words in random.Random(1).choices(list(product(*GRAMMAR)), k=400)
]


def get_word_classes(model: ClassModel, vocabulary: list[str]) -> np.ndarray:
    words = Words.between_spaces(pa.array([" ".join(vocabulary)]))
    frequent_words = model.scorer.frequent
    return model.scorer.classes[
        frequent_words.units(words, frequent_words.ranks(words))[:-1]
    ]


def test_exchange_clustering_recovers_parts_of_speech(spark):
    model = ClassModel.fit(documents(spark, SENTENCES), n_classes=5)
    class_ids = [
        set(get_word_classes(model, list(pos_words)).tolist()) for pos_words in GRAMMAR
    ]
    assert sorted(map(sorted, class_ids)) == [[0], [1], [2], [3]]
    scores = collect_sorted_rows(
        model.score(documents(spark, ["the old owl sat", "owl the sat old"])),
        "doc_id",
        "score",
    )
    assert (
        scores[0][1] == pytest.approx(-math.log10(3 * 4 * 4 * 3), abs=0.3)
        and scores[1][1] < -10
    )


def test_trigram_context_resolves_bigram_ambiguity_and_resets_per_document(spark):
    texts = ["left then up", "right then down", "left then down", "left then up"]
    train_docs = documents(spark, texts[:2] * 200)
    docs = documents(spark, texts).coalesce(1)
    models = (ClassModel.fit(train_docs, n_classes=6, order=order) for order in (2, 3))
    bigram, trigram = (
        dict(collect_sorted_rows(model.score(docs), "doc_id", "score"))
        for model in models
    )
    assert (
        bigram[0] == pytest.approx(bigram[2])
        and trigram[0] == trigram[3] > trigram[2] + 1
    )


def test_next_token_probabilities_sum_to_one(spark):
    model = ClassModel.fit(documents(spark, SENTENCES), n_classes=8, clustered_words=6)
    counts = Counter(" ".join(SENTENCES).split())
    scorer = model.scorer
    p_known = 10 ** scorer.steps[..., get_word_classes(model, list(counts))] @ (
        np.array(list(counts.values())) + SMOOTHING
    )
    p_unknown = SMOOTHING * (10 ** scorer.steps[..., scorer.classes[6:-1]]).sum(axis=-1)
    p_end = 10 ** scorer.steps[..., -1] * (len(SENTENCES) + SMOOTHING)
    assert p_known + p_unknown + p_end == pytest.approx(1)


def test_scores_are_independent_of_in_memory_vocabulary_size(spark):
    rows = [
        *enumerate([*SENTENCES, *EDGE_CASE_TEXTS]),
        (3, SENTENCES[3]),
        (None, "unseen words"),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    train_docs = frame(spark, rows[:-1])
    models = [
        ClassModel.fit(train_docs, 4, clustered_words=3, words_in_tasks=size)
        for size in (10**7, 200)
    ]
    in_memory_scores, joined_scores = (
        model.score(docs).orderBy("doc_id").toPandas() for model in models
    )
    assert len(models[1].scorer.frequent.keys) < 50 and len(in_memory_scores) == len(
        rows
    )
    assert np.isfinite(in_memory_scores.drop(columns="doc_id")).all(axis=None)
    assert joined_scores.to_numpy() == pytest.approx(
        in_memory_scores.to_numpy(), nan_ok=True
    )


def test_handles_empty_inputs(spark):
    model = ClassModel.fit(documents(spark, []))
    (row,) = model.score(documents(spark, ["two words"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -20 < row.score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_job_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_docs(
    spark, corpus_dir
):
    doc_rows = run_sql(corpus_dir, "FROM documents").to_pylist()
    tokens = {
        row["doc_id"]: [*split_words(ascii_lower(row["text"] or "")), None]
        for row in doc_rows
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    scores = language_model_scores(spark, corpus_dir).toPandas()
    assert (
        sorted(scores.doc_id) == sorted(tokens)
        and set(scores.doc_id[scores.held_out]) == held_out_ids
    )
    for row in scores.itertuples():
        token_counts = np.array([counts[token] for token in tokens[row.doc_id]])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10((token_counts + 0.1) / (total + 0.1 * (len(counts) + 1))).sum()
        )
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.8
