"""Test language identification against a reference back-off scorer and on held-out documents."""

import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from wellsift.functions.sql import create_local_df
from wellsift.llm.jobs import identify_languages
from wellsift.llm.language import UNSEEN_FEATURE_FACTOR, LanguageIdentifier

TRAINING_TEXTS = {
    "en": "the cat and the other thing with the wings",
    "de": "die katze und die andere sache mit schwingen",
}


def fitted(spark, rows, **options) -> LanguageIdentifier:
    docs = with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )
    return LanguageIdentifier.fit(docs, **options)


@pytest.fixture(scope="module")
def model(spark):
    return fitted(
        spark,
        [*TRAINING_TEXTS.items(), (None, "katze"), ("en", None), ("xx", "123")],
        longest_gram=3,
    )


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [
            padded[start : start + ngram_size]
            for start in range(len(padded) + 1 - ngram_size)
        ]
        if ngram_size
        else [word]
    )


def reference_scores(word: str) -> list[float]:
    p_unseen = UNSEEN_FEATURE_FACTOR * 8 / 4_000_000
    for ngram_size in (0, 3, 2, 1):
        counters = [
            Counter(
                f for w in TRAINING_TEXTS[lang].split() for f in features(w, ngram_size)
            )
            for lang in sorted(TRAINING_TEXTS)
        ]
        if known := [
            f
            for f in features(word, ngram_size)
            if any(f in counter for counter in counters)
        ]:
            return [
                sum(math.log(c[f] / c.total() / p_unseen) for f in known if c[f])
                / len(known)
                for c in counters
            ]
    return [0, 0]


@pytest.mark.parametrize("word", ["the", "katze", "things", "schatz", "qaq", "qq"])
def test_backs_off_from_words_to_shorter_ngrams(model, word):
    assert model.word_scores(pa.array([word]))[0] == pytest.approx(
        reference_scores(word), rel=1e-5
    )


def test_prediction_uses_full_text(spark, model):
    texts = ["THE thing!", "the cat " * 300 + "die sache " * 50_000, "漢字"]
    predictions = collect_sorted_rows(model.predict(documents(spark, texts)))
    assert predictions == [(0, "en", pytest.approx(1)), (1, "de", 1), (2, "de", 0.5)]


def test_handles_edge_case_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (5, EDGE_CASE_TEXTS[5]), (None, "und")]
    predictions = collect_sorted_rows(
        model.predict(with_conflicting_columns(frame(spark, rows)))
    )
    assert len(predictions) == len(rows)
    for doc_id, lang, score in predictions:
        has_letter = any(map(str.isalpha, dict(rows)[doc_id] or ""))
        assert (
            (lang in TRAINING_TEXTS and 0.5 <= score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_model_respects_max_entries(spark):
    small_model = fitted(spark, TRAINING_TEXTS.items(), max_entries=150)
    assert 0 < len(small_model.entry_gains) <= 150
    assert small_model.identify(pa.array(["the", "die"]))["lang_pred"].to_pylist() == [
        "en",
        "de",
    ]


def test_keeps_all_features_when_within_max_entries(spark, model):
    exact_size_model = fitted(
        spark,
        TRAINING_TEXTS.items(),
        longest_gram=3,
        max_entries=len(model.entry_gains),
    )
    assert exact_size_model.keys.tolist() == model.keys.tolist()


def test_predictions_are_independent_of_in_memory_feature_count(spark, model):
    texts = [
        "cat",
        "katze",
        "cat cat die sache",
        "the schatz",
        "things",
        "qaq",
        "qq",
        "漢字",
        *EDGE_CASE_TEXTS[:-1],
    ]
    docs = with_conflicting_columns(
        frame(spark, [*enumerate(texts), (1, "katze"), (None, "und")])
    )
    small_model = fitted(spark, TRAINING_TEXTS.items(), longest_gram=3, max_entries=8)
    expected = [
        (doc_id, lang, pytest.approx(score))
        for doc_id, lang, score in collect_sorted_rows(model.predict(docs))
    ]
    assert (
        len(small_model.entry_gains) <= 8
        and collect_sorted_rows(small_model.predict(docs)) == expected
    )


def test_handles_empty_inputs(spark, model):
    assert model.predict(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        fitted(spark, []).predict(documents(spark, ["words"]))
    ) == [(0, "und", 0)]


def test_held_out_accuracy(spark, medium_dir):
    rows = (
        identify_languages(spark, medium_dir)
        .toPandas()
        .merge(run_sql(medium_dir, "FROM documents").to_pandas())
    )
    assert len(rows) == 1000 and 0.2 < rows.held_out.mean() < 0.3
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
