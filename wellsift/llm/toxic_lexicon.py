"""A lexicon of words and character n-grams associated with the toxic label, built from all labelled documents.

Its evidence scores are input features of the toxicity network. They are also computed out-of-fold to avoid target
leakage: the network trains on scores that exclude the document's own label, just as they do at inference time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_matrix
from wellsift.distributed.scratch import Store
from wellsift.functions.sql import aggregate, array, number
from wellsift.llm.runs import lengths_to_bounds, lengths_to_run_ids, reduce_runs
from wellsift.llm.text import (
    Columns,
    Words,
    hash_character_ngrams,
    map_chunks,
    apply_text_udf,
    string_hashes,
)

FOLDS = 4
# Evidence columns 0 .. FOLDS - 1 each hold out that fold; this column uses all documents.
ALL_FOLDS = FOLDS
NGRAM_SIZE = 6
# The smoothing prior, in pseudo-documents at the base rate, and the thresholds for a feature to count as toxic.
PRIOR_DOCUMENTS = 4
MIN_TOXIC_DOCUMENTS = 2
MIN_EVIDENCE = 0.2

COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(FOLDS)
]
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_COUNT_SUMS = {name: f"sum({name})" for name in COUNT_COLUMNS}


def _count_documents(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.normalised(chunk["text"]).once_per_text()
    column_ids = (chunk["label"].to_numpy() * FOLDS + chunk["fold"].to_numpy())[
        words.owners
    ]
    counts = np.bincount(
        words.codes * len(COUNT_COLUMNS) + column_ids,
        minlength=len(words.distinct) * len(COUNT_COLUMNS),
    )
    yield {
        "text": words.distinct,
        **dict(zip(COUNT_COLUMNS, counts.reshape(-1, len(COUNT_COLUMNS)).T)),
    }


def _count_ngrams(chunk: pa.RecordBatch) -> Iterator[Columns]:
    hashes, counts = hash_character_ngrams(chunk["text"], NGRAM_SIZE)
    (codes, keys), word_ids = pd.factorize(hashes.view(np.int64)), lengths_to_run_ids(
        counts
    )
    yield {
        "key": keys,
        **{
            name: np.bincount(codes, chunk[name].to_numpy()[word_ids]).astype(np.int64)
            for name in COUNT_COLUMNS
        },
    }


def _evidence_sql(held_out_fold: int, base_rate: float) -> str:
    """Build the SQL for a feature's smoothed toxic rate, rescaled from [base_rate, 1] to [0, 1].

    Features below the thresholds get a negative score instead, approaching -1 as more clean documents contain them.
    """
    clean, toxic = (
        " + ".join(f"{label}_{k}" for k in range(FOLDS) if k != held_out_fold)
        for label in ("clean", "toxic")
    )
    total = f"({toxic} + {clean} + {PRIOR_DOCUMENTS})"
    excess = (
        f"(({toxic}) - ({clean}) * {number(base_rate / (1 - base_rate))}) / {total}"
    )
    return f"if({toxic} >= {MIN_TOXIC_DOCUMENTS} AND {excess} >= {MIN_EVIDENCE}, {excess}, -({clean}) / {total})"


@dataclass(frozen=True)
class ToxicLexicon:
    """Word and character n-gram hashes, each with a row of evidence scores indexed by held-out fold.

    The last row is the default for unknown keys.
    """

    keys: np.ndarray
    evidence: np.ndarray

    @classmethod
    def _of(cls, table: pa.Table) -> ToxicLexicon:
        evidence = np.vstack(
            [to_matrix(table["evidence"], FOLDS + 1), np.zeros(FOLDS + 1)],
            dtype=np.float32,
        )
        return cls(table["key"].to_numpy(), evidence)

    @classmethod
    def count(cls, examples: DataFrame, base_rate: float, store: Store) -> ToxicLexicon:
        """Build the lexicon from (text, label, fold) rows covering both labels.

        Keeps every toxic word and n-gram, and every word containing a toxic n-gram. A clean word's evidence only
        down-weights that of its n-grams, so no other word can affect the result of `weigh`.
        """
        partial_counts = map_chunks(
            examples, _count_documents, f"text string, {_COUNT_FIELDS}"
        )
        word_counts = store(aggregate(partial_counts, ["text"], _COUNT_SUMS))
        ngram_counts = aggregate(
            map_chunks(word_counts, _count_ngrams, f"key bigint, {_COUNT_FIELDS}"),
            ["key"],
            _COUNT_SUMS,
        )
        evidence_expr = f"cast({array(_evidence_sql(fold, base_rate) for fold in range(FOLDS + 1))} AS array<float>) AS evidence"
        is_toxic = F.array_max("evidence") > 0
        toxic_ngrams = (
            ngram_counts.selectExpr("key", evidence_expr).where(is_toxic).toArrow()
        )
        broadcast_index = examples.sparkSession.sparkContext.broadcast(
            pd.Index(toxic_ngrams["key"].to_numpy())
        )

        def contains_toxic_ngram(texts: pa.Array) -> Columns:
            hashes, counts = hash_character_ngrams(texts, NGRAM_SIZE)
            is_match = broadcast_index.value.get_indexer(hashes.view(np.int64)) >= 0
            return {
                "suspect": reduce_runs(
                    is_match, lengths_to_bounds(counts), np.logical_or
                )
            }

        flagged = word_counts.withColumn(
            "spelling",
            apply_text_udf(
                examples.sparkSession, contains_toxic_ngram, "suspect boolean"
            ),
        )
        word_evidence = flagged.selectExpr(
            "xxhash64(text) AS key", evidence_expr, "spelling.suspect"
        )
        lexicon_words = (
            word_evidence.where(is_toxic | F.col("suspect")).drop("suspect").toArrow()
        )
        broadcast_index.destroy()
        return cls._of(
            pa.concat_tables(
                [lexicon_words, toxic_ngrams], promote_options="permissive"
            )
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys.view(np.uint64))

    def weigh(self, words: pa.Array, held_out_fold: int = ALL_FOLDS) -> np.ndarray:
        """Return each word's evidence and its highest n-gram evidence, which is down-weighted for known clean words."""
        ngrams, counts = hash_character_ngrams(words, NGRAM_SIZE)
        word_scores, ngram_scores = (
            self.evidence[self._index.get_indexer(keys), held_out_fold]
            for keys in (string_hashes(words), ngrams)
        )
        subword_scores = reduce_runs(
            ngram_scores, lengths_to_bounds(counts), np.maximum
        ) * np.minimum(1 + word_scores, 1)
        return np.column_stack([word_scores, subword_scores]).clip(min=0)
