"""Latent semantic indexing (LSI) for retrieving passages similar to those in a set of reference items.

Texts are split into overlapping passages, TF-IDF weighted using corpus-wide frequencies, and projected onto the top
singular vectors of the passage-term matrix. The matrix only has columns for the item vocabulary, since no other word
can increase the cosine similarity to an item. Out-of-vocabulary words still contribute to a passage's norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_list_array, to_matrix
from wellsift.distributed.scratch import temporary_store
from wellsift.llm.runs import is_run_start, sorted_distinct, concat_ranges
from wellsift.llm.text import Columns, Words, map_chunks

PASSAGE_WORDS = 12
# The strides are coprime, so a copy of an item contains a passage that aligns exactly with one of the item's passages.
TEXT_STRIDE, ITEM_STRIDE = 4, 3
# Sentinel codes for out-of-vocabulary words and padding. Vocabulary terms are numbered from 0.
OTHER_WORD, NO_WORD = -2, -1

OVERSAMPLING = 16
POWER_ITERATIONS = 2
SVD_TASKS = 8
PASSAGES_PER_BATCH = 1024


def _term_codes(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return the term code of each distinct word, followed by the padding code."""
    codes = pc.fill_null(
        pc.index_in(words.distinct, vocabulary.cast(words.distinct.type)), OTHER_WORD
    )
    return np.append(codes.to_numpy(), NO_WORD)


def _compute_idf_weights(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the IDF weight of each term code, computed over all passages, and the total passage count."""

    def count_term_passages(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = Words.normalised(chunk["text"])
        counts = -(-words.lengths // PASSAGE_WORDS)
        starts = np.repeat(words.bounds[:-1], counts) + PASSAGE_WORDS * concat_ranges(
            0, counts
        )
        passages = Words(
            words.distinct, words.codes, np.append(starts, len(words.codes))
        ).once_per_text()
        codes = _term_codes(words, vocabulary)
        frequencies = np.append(np.bincount(passages.codes), len(starts))
        yield {
            "code": codes[codes != OTHER_WORD],
            "n": frequencies[codes != OTHER_WORD],
        }

    table = (
        map_chunks(texts, count_term_passages, "code bigint, n bigint")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    frequencies = np.zeros(len(vocabulary) + 1, np.int64)
    frequencies[table["code"].to_numpy()] = table["n"].to_numpy()
    weights = 1 + np.log((1 + frequencies[NO_WORD]) / (1 + frequencies[:-1]))
    return np.append(weights, [np.median(weights), 0]).astype(np.float32), int(
        frequencies[NO_WORD]
    )


def _project(passages: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Project each passage into the latent space by summing its term vectors."""
    total = vectors.take(passages[:, 0], axis=0)
    for codes in passages.T[1:]:
        total += vectors.take(codes, axis=0)
    return total


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-20))[:, None]
    )


def _gram_product(
    passages_df: DataFrame, weights: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute X'MX @ `basis` from (codes, mass) rows, where X holds unit TF-IDF vectors and M is diag(mass)."""
    broadcast_basis = passages_df.sparkSession.sparkContext.broadcast(
        np.pad(basis, ((0, 2), (0, 0))) * weights[:, None]
    )

    def compute_partial_product(batches):
        total = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            for start in range(0, len(batch), PASSAGES_PER_BATCH):
                chunk = batch.slice(start, PASSAGES_PER_BATCH)
                passages = to_matrix(chunk["codes"])
                scale = chunk["mass"].to_numpy() / (weights[passages] ** 2).sum(axis=1)
                projections = _project(passages, broadcast_basis.value) * scale[:, None]
                order = np.argsort(passages, axis=None)
                starts = np.flatnonzero(is_run_start(codes := passages.ravel()[order]))
                total[codes[starts]] += np.add.reduceat(
                    projections[order // PASSAGE_WORDS], starts
                )
        yield pa.record_batch({"total": [total.astype(np.float32).tobytes()]})

    partials = (
        passages_df.coalesce(SVD_TASKS)
        .mapInArrow(compute_partial_product, "total binary")
        .toArrow()["total"]
    )
    broadcast_basis.unpersist()
    product = sum(
        np.frombuffer(partial.as_buffer(), np.float32) for partial in partials
    ).reshape(len(weights), -1)
    return (product * weights[:, None])[:-2]


def singular_vectors(
    passages_df: DataFrame, weights: np.ndarray, rank: int, seed: int = 0
) -> np.ndarray:
    """Compute the top right singular vectors of the materialised passage matrix by randomised subspace iteration."""
    n_terms = len(weights) - 2
    basis = np.random.default_rng(seed).standard_normal(
        (n_terms, min(rank + OVERSAMPLING, n_terms)), np.float32
    )
    for _ in range(POWER_ITERATIONS):
        basis = np.linalg.qr(_gram_product(passages_df, weights, basis)).Q
    rotation = np.linalg.eigh(
        basis.T @ _gram_product(passages_df, weights, basis)
    ).eigenvectors
    return basis @ rotation[:, ::-1][:, :rank]


class PassageHits(NamedTuple):
    """Passages that match an item, as parallel arrays of text index, item index and start position in the text."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class LatentIndex:
    """LSI index over item passages. `vectors` holds the IDF-weighted latent vector of each term code."""

    items: Words
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, items: Words, rank: int, sample_size: int
    ) -> LatentIndex:
        """Fit IDF weights on the whole corpus, and the SVD on the item passages plus about `sample_size` passages
        from randomly sampled documents. The item passages and the sample get the same total weight.
        """
        texts = docs.select("text")
        weights, n_passages = _compute_idf_weights(texts, items.distinct)
        fraction = min(1.0, sample_size / max(n_passages, 1))

        def to_columns(codes: np.ndarray, row_weight: float) -> Columns:
            code_lists = to_list_array(
                codes.ravel(), np.full(len(codes), PASSAGE_WORDS)
            )
            return {"codes": code_lists, "mass": np.full(len(codes), row_weight)}

        def split_into_passages(chunk: pa.RecordBatch) -> Iterator[Columns]:
            words = Words.normalised(chunk["text"])
            codes = _term_codes(words, items.distinct)[
                words.windows(PASSAGE_WORDS, PASSAGE_WORDS).codes
            ]
            yield to_columns(codes, 1 / max(fraction * n_passages, 1))

        is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < fraction * (1 << 40)
        corpus_rows = map_chunks(
            docs.filter(is_sampled).select("text"),
            split_into_passages,
            "codes array<bigint>, mass double",
        )
        item_passages = items.windows(PASSAGE_WORDS, ITEM_STRIDE).codes
        item_rows = docs.sparkSession.createDataFrame(
            pa.table(to_columns(item_passages, 1 / len(item_passages)))
        )
        with temporary_store(docs.sparkSession) as store:
            basis = singular_vectors(store(corpus_rows.union(item_rows)), weights, rank)
        return cls(items, weights, np.pad(basis, ((0, 2), (0, 0))) * weights[:, None])

    def term_codes(self, words: Words) -> np.ndarray:
        return _term_codes(words, self.items.distinct)

    @cached_property
    def _targets(self) -> tuple[np.ndarray, np.ndarray]:
        """The unit latent vector and item index of each item passage."""
        windows = self.items.windows(PASSAGE_WORDS, ITEM_STRIDE)
        return _normalise_rows(_project(windows.codes, self.vectors)), windows.text

    def _shares(self, passages: np.ndarray) -> np.ndarray:
        """Return each passage's vocabulary coverage: the ratio of its in-vocabulary norm to its full norm."""
        squared_weights = self.weights[passages] ** 2
        return np.sqrt(
            np.einsum("ij,ij->i", squared_weights, passages >= 0)
            / squared_weights.sum(axis=1)
        )

    def search(self, words: Words, min_cosine: float) -> Iterator[PassageHits]:
        """Compare all text passages with all item passages and yield matches that score at least `min_cosine`.

        Hits are yielded in batches, ordered by text and then by passage position.
        """
        (item_vectors, item_indices), windows = self._targets, words.windows(
            PASSAGE_WORDS, TEXT_STRIDE
        )
        passages = self.term_codes(words)[windows.codes]
        coverage = self._shares(passages)
        # Coverage is an upper bound on the score, so skip projecting passages below the threshold.
        candidates = np.flatnonzero(coverage >= min_cosine)
        batch_size = int(
            np.clip(PASSAGES_PER_BATCH**2 // len(item_indices), 1, PASSAGES_PER_BATCH)
        )
        for start in range(0, len(candidates), batch_size):
            rows = candidates[start : start + batch_size]
            cosines = (
                _normalise_rows(_project(passages[rows], self.vectors))
                * coverage[rows, None]
            ) @ item_vectors.T
            hit_rows, hit_cols = np.divmod(
                np.flatnonzero(cosines >= min_cosine), len(item_indices)
            )
            if len(hit_rows):
                hit_rows, hit_items = np.divmod(
                    sorted_distinct(rows[hit_rows] << 32 | item_indices[hit_cols]),
                    1 << 32,
                )
                yield PassageHits(
                    windows.text[hit_rows], hit_items, windows.start[hit_rows]
                )

    def _passages(self, codes: list[int], stride: int) -> np.ndarray:
        words = Words(self.items.distinct, np.array(codes), np.array([0, len(codes)]))
        return words.windows(PASSAGE_WORDS, stride).codes

    def cosine(self, item_codes: list[int], span_codes: list[int]) -> float:
        """Return the maximum cosine similarity between passages of an item and of a text span, given as term codes.

        The latent-space similarity is scaled by the text passage's vocabulary coverage (see `_shares`).
        """
        item_passages = self._passages(item_codes, ITEM_STRIDE)
        text_passages = self._passages(span_codes, TEXT_STRIDE)
        coverage = self._shares(text_passages)
        item_vectors, text_vectors = (
            _normalise_rows(_project(codes, self.vectors))
            for codes in (item_passages, text_passages)
        )
        return float(((text_vectors * coverage[:, None]) @ item_vectors.T).max())
