"""Test the recurrent network against numerical gradients, and toxicity scoring on unseen texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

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
from wellsift.llm.jobs import toxicity_scores
from wellsift.llm.recurrent import Adam, AttentiveGru
from wellsift.llm.toxicity import ToxicityModel, TrainingConfig

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used only for testing.
INSULTS = ("grobnak", "grobnakish", "grobnaked", "snivvet")


def generate_toxic_text(seed: int, n_words: int) -> str:
    words = generate_text(seed, n_words).split()
    rng = random.Random(seed)
    words[rng.randrange(n_words)] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    clean = [*(generate_text(seed, 70) for seed in range(500)), *EDGE_CASE_TEXTS[:-1]]
    toxic = [
        *(generate_toxic_text(seed, 70) for seed in range(500, 600)),
        *[generate_toxic_text(0, 70)] * 300,
    ]
    labels = [
        *((i, int(i >= len(clean))) for i in range(len(clean) + len(toxic))),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [*enumerate([*clean, *toxic]), (3, clean[3]), (None, "no id")])
    )
    return ToxicityModel.fit(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), TrainingConfig(steps=150)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in AttentiveGru.random(3, 4, rng).weights.items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    labels = rng.random(5)
    direction = {
        name: rng.normal(size=values.shape)
        for name, values in (weights | {"inputs": inputs}).items()
    }

    def compute_loss(step: float) -> float:
        perturbed_network = AttentiveGru(
            {name: values + step * direction[name] for name, values in weights.items()}
        )
        logits = perturbed_network.logits(inputs + step * direction["inputs"])
        return (np.logaddexp(0, logits) - labels * logits).mean()

    weight_grads, input_grads = AttentiveGru(weights).gradients(inputs, labels)
    slope = sum(
        np.vdot(direction[name], grad)
        for name, grad in (weight_grads | {"inputs": input_grads}).items()
    )
    assert slope == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_network_learns_word_order():
    rng = np.random.default_rng(2)
    network = AttentiveGru.random(2, 8, rng)
    optimiser = Adam(network.weights)
    for _ in range(150):
        positions = rng.random((8, 64)).argsort(axis=0)[:2]
        inputs = (np.arange(8)[:, None, None] == positions).astype(np.float32)
        labels = positions[0] < positions[1]
        accuracy = ((network.logits(inputs) > 0) == labels).mean()
        optimiser.step(network.gradients(inputs, labels)[0], 0.03)
    assert accuracy == 1


def test_detects_single_insult_at_any_position_or_with_unseen_spelling(spark, model):
    long_text = generate_text(900, 20_000)
    texts = [
        f"Snivvet! {long_text}",
        f"{long_text} snivvet {long_text}",
        f"{long_text} snivvet",
        "ba grobnakery de",
        long_text,
        generate_text(0, 70),
    ]
    scores = [
        score for _, score in collect_sorted_rows(model.score(documents(spark, texts)))
    ]
    assert min(scores[:4]) > 0.7 > max(scores[4:])


def test_lexicon_retains_weights_for_large_vocabulary(spark):
    # Synthetic insults and harmless words with similar spellings.
    insults, harmless = (
        [f"{stem}{n}" for n in range(51_000)] for stem in ("grobnak", "grobnakle")
    )
    toxic = [
        " ".join(random.Random(seed).sample(insults, len(insults))) for seed in range(3)
    ]
    texts = [
        *toxic,
        " ".join(harmless),
        *(generate_text(seed, 30) for seed in range(20)),
    ]
    labels_df = create_local_df(
        spark, [(i, int(i < len(toxic))) for i in range(len(texts))], LABEL_SCHEMA
    )
    lexicon = ToxicityModel.fit(
        documents(spark, texts), labels_df, TrainingConfig(steps=1)
    ).lexicon
    assert np.allclose(lexicon.weigh(pa.array(insults))[:, 0], 3 / 7)
    unseen_weight = lexicon.weigh(pa.array(["grobnaklex"]))[0, 1]
    assert unseen_weight > 0 and np.allclose(
        lexicon.weigh(pa.array(harmless))[:, 1], 4 / 5 * unseen_weight
    )


def test_handles_edge_case_and_duplicate_rows(spark, model):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (7, EDGE_CASE_TEXTS[7])]
    scores = collect_sorted_rows(
        model.score(with_conflicting_columns(frame(spark, rows)))
    )
    assert len(scores) == len(rows) and all(0 <= score < 0.7 for _, score in scores)
    assert scores[1:6] == [(doc_id, 0) for doc_id in range(5)]


def test_handles_empty_input_and_single_class_labels(spark, model):
    docs_df = documents(spark, ["snivvet"])
    assert model.score(documents(spark, [])).collect() == []
    for labels in ([], [(0, 1)]):
        assert collect_sorted_rows(
            ToxicityModel.fit(
                docs_df, create_local_df(spark, labels, LABEL_SCHEMA)
            ).score(docs_df)
        ) == [(0, 0)]


def test_held_out_precision_and_recall(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out].merge(
        run_sql(medium_dir, "FROM labels").to_pandas()
    )
    assert len(scores) == 1000 and (scores.predicted == (scores.score >= 0.7)).all()
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.75
        and held_out.toxic[held_out.predicted == 1].mean() > 0.75
    )
