"""Toxicity scoring with a bidirectional recurrent network applied to overlapping windows of a text.

A word's input features are its embedding, the mean embedding of its character trigrams, and the lexicon evidence for
the word and its character n-grams. A text's score is the maximum over its windows, so one insult in a long text is not
averaged away. Training uses the same max pooling: the loss is computed on each document's highest-scoring window.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.scratch import Store, temporary_store
from wellsift.distributed.sizes import with_join_hint
from wellsift.llm.corpus import sample_labels, get_consistent_labels
from wellsift.llm.minhash import shingle_sets
from wellsift.llm.recurrent import Adam, AttentiveGru, sigmoid
from wellsift.llm.runs import lengths_to_bounds, reduce_runs, concat_ranges
from wellsift.llm.text import (
    Columns,
    Words,
    hash_character_ngrams,
    apply_text_udf,
    string_hashes,
)
from wellsift.llm.toxic_lexicon import FOLDS, ToxicLexicon

WINDOW, STRIDE = 24, 12
WINDOWS_PER_BATCH = 1024
HIDDEN_SIZE = 8
EMBEDDING_DIM = 6
BUCKETS = 1 << 15
# Evidence is in [0, 1]; scaling it up lets it influence the gates from the first training step.
EVIDENCE_SCALE = 4
WORD_INPUTS = [*range(EMBEDDING_DIM), 2 * EMBEDDING_DIM]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `max_per_label` documents per label and `max_bytes` of total text."""

    max_per_label: int = 2000
    max_bytes: int = 24 << 20
    steps: int = 500
    clean_per_step: int = 20
    toxic_per_step: int = 12
    rate: float = 0.02
    embedding_rate: float = 0.05
    word_dropout: float = 0.2
    label_noise: float = 0.03
    seed: int = 0

    def believed(self, labels: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is toxic, given its logit and its noisy label.

        Training on these soft targets instead of the raw labels keeps the embeddings from memorising mislabelled texts.
        """
        return sigmoid(
            logits
            + (2 * labels - 1) * np.log((1 - self.label_noise) / self.label_noise)
        )


class SubwordIndices(NamedTuple):
    """Embedding table indices for a batch of words: one per word, plus `n_grams` for its character trigrams."""

    words: np.ndarray
    grams: np.ndarray
    n_grams: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> SubwordIndices:
        ngrams, counts = hash_character_ngrams(words, 3)
        return cls(
            *(
                hashes.view(np.int64) & (BUCKETS - 1)
                for hashes in (string_hashes(words), ngrams)
            ),
            counts,
        )


@dataclass(frozen=True)
class WindowClassifier:
    """A window-level classifier consisting of the GRU and its word and trigram embeddings."""

    network: AttentiveGru
    word_embeddings: np.ndarray
    gram_embeddings: np.ndarray

    def inputs(self, indices: SubwordIndices, evidence: np.ndarray) -> np.ndarray:
        """Build the feature matrix: one row per word, plus a final row of zeros for padding."""
        ngram_sums = reduce_runs(
            self.gram_embeddings.take(indices.grams, axis=0),
            lengths_to_bounds(indices.n_grams),
        )
        features = (
            self.word_embeddings[indices.words],
            ngram_sums / indices.n_grams[:, None],
            EVIDENCE_SCALE * evidence,
        )
        return np.pad(np.hstack(features, dtype=np.float32), ((0, 1), (0, 0)))

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            logits[batch] = self.network.logits(
                inputs.take(windows[batch].T, axis=0).transpose(0, 2, 1)
            )
        return logits

    def _move_embeddings(self, indices: SubwordIndices, updates: np.ndarray) -> None:
        np.add.at(self.word_embeddings, indices.words, updates[:, :EMBEDDING_DIM])
        ngram_updates = (
            updates[:, EMBEDDING_DIM : 2 * EMBEDDING_DIM] / indices.n_grams[:, None]
        )
        np.add.at(
            self.gram_embeddings,
            indices.grams,
            np.repeat(ngram_updates, indices.n_grams, axis=0),
        )

    @classmethod
    def train(
        cls, examples: pa.Table, lexicon: ToxicLexicon, training: TrainingConfig
    ) -> WindowClassifier:
        """Train a classifier on (text, label, fold) rows covering both labels."""
        rng = np.random.default_rng(training.seed)
        embeddings = np.zeros((2, BUCKETS, EMBEDDING_DIM), np.float32)
        model = cls(
            AttentiveGru.random(2 * EMBEDDING_DIM + 2, HIDDEN_SIZE, rng), *embeddings
        )
        optimiser = Adam(model.network.weights)
        words = Words.normalised(examples["text"].combine_chunks())
        labels = examples["label"].to_numpy()
        folds = examples["fold"].to_numpy()
        evidence = np.stack(
            [lexicon.weigh(words.distinct, fold) for fold in range(FOLDS)], axis=1
        )
        clean_rows = np.flatnonzero(labels == 0)
        toxic_rows = np.flatnonzero(labels == 1)
        strata = (
            (clean_rows, training.clean_per_step),
            (toxic_rows, training.toxic_per_step),
        )
        for step in range(training.steps):
            batch = np.concatenate([rng.choice(rows, size) for rows, size in strata])
            lengths = words.lengths[batch]
            # A word's evidence differs by fold, so the batch vocabulary is keyed by (word, fold).
            pairs = words.codes[
                concat_ranges(words.bounds[batch], lengths)
            ] * FOLDS + np.repeat(folds[batch], lengths)
            pairs, codes = np.unique(pairs, return_inverse=True)
            batch_words = Words(
                words.distinct.take(pairs // FOLDS), codes, lengths_to_bounds(lengths)
            )
            inputs = model.inputs(
                SubwordIndices.of(batch_words.distinct),
                evidence[pairs // FOLDS, pairs % FOLDS],
            )
            # Word dropout: keep only the character-level features of some words to simulate unseen spellings.
            inputs[
                np.ix_(rng.random(len(inputs)) < training.word_dropout, WORD_INPUTS)
            ] = 0
            windows = batch_words.windows(WINDOW, STRIDE)
            logits = model.logits(inputs, windows.codes)
            top_indices = np.lexsort((-logits, windows.text))[windows.bounds[:-1]]
            top_windows = windows.codes[top_indices]
            targets = training.believed(labels[batch], logits[top_indices])

            gradients, grad_inputs = model.network.gradients(
                inputs[top_windows.T].transpose(0, 2, 1), targets
            )
            lr_decay = 1 - step / training.steps
            non_padding = top_windows >= 0
            optimiser.step(gradients, lr_decay * training.rate)
            updates = (
                -lr_decay
                * training.embedding_rate
                * grad_inputs.transpose(2, 0, 1)[non_padding]
            )
            model._move_embeddings(
                SubwordIndices.of(batch_words.distinct.take(top_windows[non_padding])),
                updates,
            )
        return model


def _compute_minhash_key(texts: pa.Array) -> Columns:
    hashes, sizes = shingle_sets(texts, 3)
    return {
        "family": reduce_runs(hashes, lengths_to_bounds(sizes), np.minimum).view(
            np.int64
        )
    }


def _deduplicate_examples(
    texts: DataFrame, labels: DataFrame, store: Store
) -> DataFrame:
    """Return (doc_id, label, fold) for one document per MinHash key and label, dropping near-duplicates.

    Otherwise every word in a heavily duplicated toxic text would look toxic.
    """
    labelled = texts.join(
        with_join_hint(store(get_consistent_labels(labels, "toxic"))), "doc_id"
    )
    with_minhash = labelled.withColumn(
        "family",
        apply_text_udf(texts.sparkSession, _compute_minhash_key, "family bigint")[
            "family"
        ],
    )
    deduplicated = with_minhash.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    return store(
        deduplicated.selectExpr(
            "doc_id", "label", f"int(pmod(family, {FOLDS})) AS fold"
        )
    )


def _collect_sample(
    texts: DataFrame, examples: DataFrame, training: TrainingConfig, store: Store
) -> pa.Table:
    """Collect a stratified sample of full texts, dropping the longest if a label exceeds half of `max_bytes`."""
    clean, toxic = (
        sample_labels(
            examples.filter(f"label = {y}"), training.max_per_label, training.seed
        )
        for y in (0, 1)
    )
    sample = store(texts.join(F.broadcast(clean.union(toxic)), "doc_id").distinct())
    sizes = sample.groupBy("label", "doc_id").agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    running_totals = sizes.selectExpr(
        "doc_id", "sum(size) OVER (PARTITION BY label ORDER BY size, doc_id) AS total"
    )
    capped_sample = sample.join(
        F.broadcast(running_totals.filter(2 * F.col("total") <= training.max_bytes)),
        "doc_id",
        "left_semi",
    )
    return capped_sample.toArrow().sort_by(
        [(name, "ascending") for name in ("doc_id", "text", "fold")]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic lexicon and a window classifier. Both are None if the training sample did not cover both labels."""

    lexicon: ToxicLexicon | None = None
    reader: WindowClassifier | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit the model on (doc_id, toxic) labels, ignoring null or conflicting labels and texts without words.

        The lexicon is aggregated in Spark over all labelled documents. The network is trained on a bounded sample
        configured by `training`.
        """
        texts = docs.select("doc_id", "text").filter(
            F.col("text").rlike(r"[\p{L}\p{N}]")
        )
        with temporary_store(docs.sparkSession) as store:
            examples = _deduplicate_examples(texts, labels, store)
            sample = _collect_sample(texts, examples, training, store)
            if len(sample["label"].unique()) < 2:
                return cls()
            base_rate = examples.agg(F.avg("label")).first()[0]
            labelled = texts.join(with_join_hint(examples), "doc_id").drop("doc_id")
            lexicon = ToxicLexicon.count(labelled, base_rate, store)
        return cls(lexicon, WindowClassifier.train(sample, lexicon, training))

    def score_texts(self, texts: pa.Array) -> Columns:
        if self.reader is None:
            return {"score": np.zeros(len(texts))}
        words = Words.normalised(texts)
        windows = words.windows(WINDOW, STRIDE)
        inputs = self.reader.inputs(
            SubwordIndices.of(words.distinct), self.lexicon.weigh(words.distinct)
        )
        return {
            "score": reduce_runs(
                sigmoid(self.reader.logits(inputs, windows.codes)),
                windows.bounds,
                np.maximum,
            )
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) with the maximum window probability for every row, in one scan without a shuffle.

        Null texts and texts without words score 0, as do all texts if the model is untrained. Texts are never
        truncated; duplicate rows and null ids are scored like any other row.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        scores = apply_text_udf(
            docs.sparkSession,
            lambda texts: model.value.score_texts(texts),
            "score double",
        )
        return docs.select("doc_id", scores["score"].alias("score"))
