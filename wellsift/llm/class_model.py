"""A class-based n-gram language model: P(word | history) = P(class | previous classes) P(word | class).

All words in the training texts are counted. Frequent words are clustered individually and the rest by suffix bucket,
so every word has a class, even an unseen one. Counts of frequent words are broadcast; counts of rare words grow with
the corpus, so they stay in a table and are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_list_array
from wellsift.distributed.lookups import salted_join
from wellsift.distributed.scratch import materialise_to_parquet, temporary_store
from wellsift.llm.runs import reduce_runs, splitmix64_hash
from wellsift.llm.text import (
    Columns,
    Words,
    map_chunks,
    apply_text_udf,
    string_hashes,
    utf8_bytes,
)
from wellsift.llm.word_classes import fit_word_classes, build_neighbour_lists

# Pseudocount added to every word, and to one unknown word per suffix bucket.
SMOOTHING = 0.1
# Weight of the next lower-order distribution as a prior, in pseudocounts per class.
PRIOR_PER_CLASS = 1
MAX_TRANSITIONS = 1 << 24
SUFFIX_BUCKETS = 256
# The end-of-text token is counted as the empty word, in its own suffix bucket.
END_OF_TEXT = SUFFIX_BUCKETS


def _words(texts: pa.Array) -> Words:
    return Words.between_spaces(pc.ascii_lower(texts))


def _bucket_by_suffix(words: pa.Array) -> np.ndarray:
    """Assign each word to a bucket by hashing its last two bytes."""
    data, offsets = utf8_bytes(words)
    suffixes = (
        data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int64) << 8
        | data[offsets[1:] - 1]
    )
    return (splitmix64_hash(suffixes) % np.uint64(SUFFIX_BUCKETS)).astype(np.int64)


def _count_words(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = _words(chunk["text"])
    yield {
        "word": words.distinct,
        "ending": _bucket_by_suffix(words.distinct),
        "n": np.bincount(words.codes),
    }
    yield {"word": [""], "ending": [END_OF_TEXT], "n": [len(chunk)]}


@dataclass(frozen=True)
class Vocabulary:
    """The hashes and counts of the words held in task memory, most frequent first.

    Classes are assigned to units: the first `n_clustered` words, then the suffix buckets, then the end-of-text token.
    """

    keys: np.ndarray
    counts: np.ndarray
    n_clustered: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @property
    def n_units(self) -> int:
        return self.n_clustered + SUFFIX_BUCKETS + 1

    def ranks(self, words: Words) -> np.ndarray:
        """Return the frequency rank of each distinct word, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(string_hashes(words.distinct).view(np.int64))

    def units(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Map every token to its unit, appending the end-of-text token to each text."""
        units = np.where(
            (ranks >= 0) & (ranks < self.n_clustered),
            ranks,
            self.n_clustered + _bucket_by_suffix(words.distinct),
        )
        return np.insert(units[words.codes], words.bounds[1:], self.n_units - 1)

    def count_grams(
        self, texts: DataFrame, symbols: np.ndarray, order: int
    ) -> DataFrame:
        """Return n-gram counts (gram, n) over all texts, with each unit mapped to its symbol; see `_encode_ngrams`."""

        def count_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
            words = _words(chunk["text"])
            ngrams = _encode_ngrams(
                symbols[self.units(words, self.ranks(words))], order
            )
            yield dict(zip(("gram", "n"), np.unique(ngrams, return_counts=True)))

        return (
            map_chunks(texts, count_chunk, "gram bigint, n bigint")
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
        )


def _encode_ngrams(sequence: np.ndarray, order: int) -> np.ndarray:
    """Encode the n-gram ending at each position as an integer, with one digit per symbol.

    The highest symbol terminates every text and is also used as left padding.
    """
    end_symbol = sequence[-1]
    codes = sequence.copy()
    shifted = sequence
    is_text_start = np.roll(sequence, 1) == end_symbol
    for lag in range(1, order):
        shifted = np.where(is_text_start, end_symbol, np.roll(shifted, 1))
        codes += shifted * (end_symbol + 1) ** lag
    return codes


@dataclass(frozen=True)
class ClassScorer:
    """The part of the model that is broadcast to executors.

    `steps[..., c]` is log10(P(c | previous classes) / smoothed count of class c).
    """

    frequent: Vocabulary
    classes: np.ndarray
    steps: np.ndarray

    FIELDS = "n_tokens bigint, n_known bigint, log_counts double, log_steps double, rare array<string>"

    def partial_scores(self, texts: pa.Array) -> Columns:
        """Sum the log word counts and transition scores of each text, treating `rare` words as unseen."""
        words = _words(texts)
        ranks = self.frequent.ranks(words)
        transition_scores = self.steps.take(
            _encode_ngrams(
                self.classes[self.frequent.units(words, ranks)], self.steps.ndim
            )
        )
        n_known = words.totals(ranks >= 0)
        return {
            "n_tokens": words.lengths + 1,
            "n_known": n_known,
            "log_counts": words.totals(
                np.log10(np.append(self.frequent.counts, 0)[ranks] + SMOOTHING)
            ),
            "log_steps": reduce_runs(
                transition_scores, words.bounds + np.arange(len(words.bounds))
            ),
            "rare": to_list_array(
                words.distinct.take(words.codes[(ranks < 0)[words.codes]]),
                words.lengths - n_known,
            ),
        }


def _log_transition_scores(
    transitions: np.ndarray, class_masses: np.ndarray
) -> np.ndarray:
    """Compute `ClassScorer.steps`, smoothing each order towards the one below and the lowest towards class priors."""
    masses = np.where(class_masses > 0, class_masses, 1)
    probs = masses / class_masses.sum()
    prior_weight = PRIOR_PER_CLASS * len(masses)
    for n_marginalised in reversed(range(transitions.ndim - 1)):
        counts = transitions.sum(axis=tuple(range(n_marginalised)))
        probs = (counts + prior_weight * probs) / (
            counts.sum(axis=-1, keepdims=True) + prior_weight
        )
    return np.log10(probs / masses)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `n_tokens` and `n_types` count total and distinct training tokens, including end-of-text."""

    scorer: ClassScorer
    rare_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = 64,
        clustered_words: int = 4096,
        order: int = 3,
        sweeps: int = 12,
        words_in_tasks: int = 2_000_000,
    ) -> ClassModel:
        """Fit on all texts, lowercasing A-Z and splitting on ASCII whitespace. Null text is treated as empty.

        Classes are fitted on bigrams, then class transitions are counted over n-grams of length `order`. Only words
        with a relative frequency of at least 1 / `words_in_tasks` are broadcast, so there are at most that many.
        """
        if order < 2 or n_classes**order > MAX_TRANSITIONS:
            raise ValueError(
                f"the order must be 2 or more, with at most {MAX_TRANSITIONS} sequences of classes"
            )
        spark = docs.sparkSession
        texts = docs.select("text")
        chunk_counts = map_chunks(
            texts, _count_words, "word string, ending int, n bigint"
        )
        counts = materialise_to_parquet(
            chunk_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        )
        tokens, types = np.zeros((2, SUFFIX_BUCKETS + 1), np.int64)
        for bucket, n_tokens, n_types in (
            counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
        ):
            tokens[bucket], types[bucket] = n_tokens, n_types

        is_frequent = F.col("n") >= math.ceil(tokens.sum() / words_in_tasks)
        frequent_words = (
            counts.where(is_frequent)
            .where("word != ''")
            .selectExpr("xxhash64(word) AS key", "ending", "n")
        )
        table = frequent_words.toArrow().sort_by(
            [("n", "descending"), ("key", "ascending")]
        )
        keys, buckets, frequencies = (column.to_numpy() for column in table.columns)
        n_clustered = min(clustered_words, len(keys))
        clustered = Vocabulary(
            keys[:n_clustered], frequencies[:n_clustered], n_clustered
        )

        n_units = clustered.n_units
        encoded_bigrams = clustered.count_grams(texts, np.arange(n_units), 2)
        bigrams = encoded_bigrams.selectExpr(
            f"int(gram DIV {n_units}) AS first", f"int(gram % {n_units}) AS second", "n"
        )
        with temporary_store(spark) as store:
            classes = fit_word_classes(
                store(build_neighbour_lists(bigrams)), n_units, n_classes, sweeps
            )
        ngram_counts = (
            column.to_numpy()
            for column in clustered.count_grams(texts, classes, order).toArrow().columns
        )
        transitions = np.bincount(*ngram_counts, n_classes**order).reshape(
            [n_classes] * order
        )

        word_masses = clustered.counts + SMOOTHING
        bucket_masses = (
            tokens
            + SMOOTHING * (types + 1)
            - np.bincount(buckets[:n_clustered], word_masses, SUFFIX_BUCKETS + 1)
        )
        bucket_masses[END_OF_TEXT] = tokens[END_OF_TEXT] + SMOOTHING
        transition_scores = _log_transition_scores(
            transitions,
            np.bincount(
                classes, np.concatenate([word_masses, bucket_masses]), n_classes
            ),
        )
        scorer = ClassScorer(
            Vocabulary(keys, frequencies, n_clustered), classes, transition_scores
        )
        return cls(
            scorer,
            counts.where(~is_frequent),
            int(tokens[END_OF_TEXT]),
            int(tokens.sum()),
            int(types.sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, n_tokens, n_known (seen in training), base_score, score and perplexity for every row.

        `score` is the log10 probability of the text, including the end-of-text token. `base_score` is the same under
        the unigram model (count + 0.1) / (n_tokens + 0.1 (n_types + 1)). Null or empty text is scored as the
        end-of-text token alone. Duplicate rows and null ids are scored like any other row, and a model fitted on an
        empty corpus still gives finite scores.
        """
        spark = docs.sparkSession
        scorer = spark.sparkContext.broadcast(self.scorer)
        partial_scores = apply_text_udf(
            spark, lambda texts: scorer.value.partial_scores(texts), ClassScorer.FIELDS
        )
        df = docs.select(
            "doc_id",
            partial_scores.alias("sums"),
            F.monotonically_increasing_id().alias("row"),
        )
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("rare_gain")
            + math.log10(self.n_texts + SMOOTHING)
        )
        score = log_counts + F.col("log_steps")
        base_score = log_counts - F.col("n_tokens") * math.log10(
            self.n_tokens + SMOOTHING * (self.n_types + 1)
        )
        with temporary_store(spark) as store:
            df = store(df.select("row", "doc_id", "sums.*"))
            rare_words = df.select("row", F.explode("rare").alias("word"))
            matched = salted_join(
                rare_words, self.rare_counts.select("word", "n"), ["word"], "inner"
            ).groupBy("row")
            gains = matched.agg(
                F.expr("count(*) rare_known"),
                F.expr(f"sum(log10(1 + n / {SMOOTHING}D)) rare_gain"),
            )
            scores = (
                df.drop("rare")
                .join(gains, "row", "left")
                .select(
                    "doc_id",
                    "n_tokens",
                    (
                        F.col("n_known")
                        + F.zeroifnull("rare_known")
                        + int(self.n_texts > 0)
                    ).alias("n_known"),
                    base_score.alias("base_score"),
                    score.alias("score"),
                    F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
                )
            )
            return materialise_to_parquet(scores)
