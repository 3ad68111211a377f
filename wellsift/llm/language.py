"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word is scored by the
mean log frequency of its known character n-grams, using the largest n with a match. A text's score is the sum of its
word scores.

No features are pruned. All are broadcast if they fit; otherwise the rarest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_list_array
from wellsift.distributed.lookups import salted_join
from wellsift.distributed.scratch import Store, materialise_to_parquet, temporary_store
from wellsift.distributed.sizes import with_join_hint
from wellsift.llm.runs import is_run_start, lengths_to_run_ids, concat_ranges
from wellsift.llm.text import (
    NOT_LETTERS,
    Columns,
    Words,
    hash_character_ngrams,
    map_chunks,
    apply_text_udf,
    string_hashes,
)

UNDETERMINED = "und"
WHOLE_WORD = 0
# Smoothing: a feature unseen in a language gets the lowest observed frequency multiplied by this factor.
UNSEEN_FEATURE_FACTOR = 0.1
# Small corpora have no rare features, so the lowest frequency is capped at this value times the number of tables.
RARE_SHARE = 1 / 4_000_000


def _features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the whole-word or character n-gram hashes, and the index of the source word for each hash."""
    if size == WHOLE_WORD:
        return string_hashes(words).view(np.int64), np.arange(len(words))
    hashes, counts = hash_character_ngrams(words, size)
    return hashes.view(np.int64), lengths_to_run_ids(counts)


def _group_by_language(
    chunk: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    return (
        (lang, chunk.filter(pc.equal(chunk["lang"], lang)))
        for lang in chunk["lang"].unique()
    )


def _count_words(chunk: pa.RecordBatch) -> Iterator[Columns]:
    for lang, rows in _group_by_language(chunk):
        words = Words.normalised(rows["text"], NOT_LETTERS)
        yield {
            "lang": pa.repeat(lang, len(words.distinct)),
            "text": words.distinct,
            "n": np.bincount(words.codes),
        }


def _count_features(longest_gram: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    for lang, rows in _group_by_language(chunk):
        for size in range(longest_gram + 1):
            hashes, word_idx = _features(rows["text"], size)
            codes, keys = pd.factorize(hashes)
            counts = np.bincount(codes, rows["n"].to_numpy()[word_idx]).astype(np.int64)
            yield {
                "lang": pa.repeat(lang, len(keys)),
                "size": np.full(len(keys), size),
                "key": keys,
                "n": counts,
            }


def _list_features(size: int, chunk: pa.RecordBatch) -> Iterator[Columns]:
    hashes, word_idx = _features(chunk["text"], size)
    yield {"text": chunk["text"].take(word_idx), "key": hashes}


def _keep_top_features(entries: DataFrame, max_entries: int, store: Store) -> DataFrame:
    """Return up to `max_entries` entries for the most frequent features, keeping all or none of each one's entries."""
    features = store(
        entries.groupBy("key").agg(
            F.count("*").alias("n"), F.floor(16 * F.max("gain")).alias("level")
        )
    )
    level_counts = sorted(
        features.groupBy("level").agg(F.sum("n")).collect(), reverse=True
    )
    cutoff_level, _ = level_counts[
        np.searchsorted(np.cumsum([n for _, n in level_counts]), max_entries, "right")
    ]
    return entries.join(
        features.where(F.col("level") > cutoff_level).hint("merge"), "key", "left_semi"
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\p{L}"))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier backed by a sparse feature-by-language matrix in CSR layout.

    The entries for `keys[i]` are at `bounds[i]:bounds[i + 1]`. An entry's gain is its log frequency minus that of an
    unseen feature. If the arrays hold only some of the features, `all_entries` is the full materialised table
    (key, language, gain).
    """

    languages: tuple[str, ...]
    longest_gram: int
    keys: np.ndarray
    bounds: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray
    all_entries: DataFrame | None = None

    @classmethod
    def fit(
        cls, docs: DataFrame, longest_gram: int = 5, max_entries: int = 4_000_000
    ) -> LanguageIdentifier:
        """Fit the model on word and n-gram counts from all rows with non-null `text` and `lang`.

        Builds one frequency table per language and feature type. At most `max_entries` entries are broadcast; this
        limit does not affect predictions.
        """
        partial_counts = map_chunks(
            docs.select("lang", "text").dropna(),
            _count_words,
            "lang string, text string, n long",
        )
        word_counts = partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))
        features = map_chunks(
            word_counts,
            partial(_count_features, longest_gram),
            "lang string, size long, key long, n long",
        )
        with temporary_store(docs.sparkSession) as store:
            feature_counts = store(
                features.groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))
            )
            totals = store(
                feature_counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
            )
            languages = sorted(
                lang for (lang,) in totals.select("lang").distinct().collect()
            )
            frequencies = feature_counts.join(
                with_join_hint(totals), ["lang", "size"]
            ).selectExpr("key", "lang", "n / total AS share")
            n_entries, min_freq = frequencies.agg(F.count("*"), F.min("share")).first()
            unseen_freq = UNSEEN_FEATURE_FACTOR * min(
                min_freq or 1, max(totals.count(), 1) * RARE_SHARE
            )
            lang_id = (
                F.array_position(F.lit(languages).cast("array<string>"), F.col("lang"))
                - 1
            )
            gain = F.log(F.col("share") / unseen_freq)
            entries = frequencies.select(
                "key",
                lang_id.cast("int").alias("language"),
                gain.cast("float").alias("gain"),
            )
            all_entries = (
                materialise_to_parquet(entries) if n_entries > max_entries else None
            )
            broadcast_entries = (
                entries
                if all_entries is None
                else _keep_top_features(all_entries, max_entries, store)
            )
            keys, lang_ids, gains = (
                column.to_numpy()
                for column in broadcast_entries.toArrow().sort_by("key").columns
            )
        pa.default_memory_pool().release_unused()
        bounds = np.flatnonzero(np.append(is_run_start(keys), True)).astype(np.int32)
        return cls(
            tuple(languages),
            longest_gram,
            keys[bounds[:-1]],
            bounds,
            lang_ids,
            gains,
            all_entries,
        )

    @property
    def _sizes(self) -> tuple[int, ...]:
        return WHOLE_WORD, *range(self.longest_gram, 0, -1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix of shape (words, languages), using only the in-memory features."""
        n_languages = len(self.languages)
        scores = np.zeros((len(words), n_languages))
        unscored = np.arange(len(words))
        for size in self._sizes:
            hashes, word_idx = _features(words.take(unscored), size)
            feature_idx = self._index.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            lengths = self.bounds[feature_idx + 1] - self.bounds[feature_idx]
            entry_idx = concat_ranges(self.bounds[feature_idx], lengths)
            flat_idx = (
                np.repeat(word_idx, lengths) * n_languages
                + self.entry_languages[entry_idx]
            )
            sums = np.bincount(
                flat_idx, self.entry_gains[entry_idx], len(unscored) * n_languages
            ).reshape(-1, n_languages)
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            scores[unscored] = sums / np.maximum(match_counts, 1)[:, None]
            unscored = unscored[match_counts == 0]
        return scores

    def identify(self, texts: pa.Array) -> Columns:
        """Return the predicted language and score for each text, using only the in-memory features."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words.normalised(texts, NOT_LETTERS)
        totals = np.column_stack(
            [words.totals(scores) for scores in self.word_scores(words.distinct).T]
        )
        confidence = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = _has_letter(texts)
        lang_ids = np.where(has_letter, totals.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_ids),
            "score": confidence * has_letter,
        }

    def _partial_totals(self, texts: pa.Array) -> Columns:
        """Sum each text's per-language scores over words in the in-memory vocabulary, and list its remaining words."""
        words = Words.normalised(texts, NOT_LETTERS)
        in_vocab = (
            self._index.get_indexer(_features(words.distinct, WHOLE_WORD)[0]) >= 0
        )
        scores = np.zeros((len(in_vocab), len(self.languages)))
        scores[in_vocab] = self.word_scores(words.distinct.filter(in_vocab))
        totals = np.column_stack([words.totals(column) for column in scores.T])
        return {
            "has_letter": _has_letter(texts),
            "totals": to_list_array(
                totals.ravel(), np.full(len(texts), len(self.languages))
            ),
            "others": to_list_array(
                words.distinct.take(words.codes[~in_vocab[words.codes]]),
                words.totals(~in_vocab),
            ),
        }

    def _combined_gains(self, agg_func: Callable[[Column], Column]) -> Column:
        gains = (
            agg_func(F.zeroifnull(F.col("gains")[lang_id]))
            for lang_id in range(len(self.languages))
        )
        return F.array(*gains).alias("gains")

    def _joined_word_scores(self, unscored: DataFrame, store: Store) -> DataFrame:
        """Score distinct words by joining them to the full feature table.

        Returns (text, gains) with one gain per language. Words with no known feature are omitted.
        """
        gains_by_language = F.map_from_entries(
            F.collect_list(F.struct("language", "gain"))
        )
        feature_gains = store(
            self.all_entries.groupBy("key").agg(gains_by_language.alias("gains"))
        )
        scored = []
        for size in self._sizes:
            features = map_chunks(
                unscored, partial(_list_features, size), "text string, key long"
            )
            matched = salted_join(features, feature_gains, ["key"], "inner")
            scored.append(
                store(matched.groupBy("text").agg(self._combined_gains(F.avg)))
            )
            unscored = store(
                unscored.join(scored[-1].hint("merge"), "text", "left_anti")
            )
            if unscored.isEmpty():
                break
        return reduce(DataFrame.union, scored)

    def _predict_by_join(self, docs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        schema = "has_letter boolean, totals array<double>, others array<string>"
        broadcast_model = spark.sparkContext.broadcast(replace(self, all_entries=None))
        partial_totals = apply_text_udf(
            spark, lambda texts: broadcast_model.value._partial_totals(texts), schema
        )
        rows = docs.select(
            "doc_id",
            partial_totals.alias("sums"),
            F.monotonically_increasing_id().alias("row"),
        )
        totals = F.expr(
            "coalesce(zip_with(totals, gains, (held, joined) -> held + joined), totals)"
        )
        best_language = F.element_at(
            F.lit(list(self.languages)),
            F.expr("int(array_position(totals, array_max(totals)))"),
        )
        confidence = F.expr(
            "1 / aggregate(totals, 0D, (odds, total) -> odds + exp(total - array_max(totals)))"
        )
        with temporary_store(spark) as store:
            rows = store(rows.select("row", "doc_id", "sums.*"))
            unscored_words = rows.select("row", F.explode("others").alias("text"))
            word_scores = self._joined_word_scores(
                store(unscored_words.select("text").distinct()), store
            )
            gains = (
                salted_join(unscored_words, word_scores, ["text"], "inner")
                .groupBy("row")
                .agg(self._combined_gains(F.sum))
            )
            doc_scores = (
                rows.drop("others")
                .join(gains.hint("merge"), "row", "left")
                .withColumn("totals", totals)
            )
            predictions = doc_scores.select(
                "doc_id",
                F.when(F.col("has_letter"), best_language)
                .otherwise(UNDETERMINED)
                .alias("lang_pred"),
                F.when(F.col("has_letter"), confidence).otherwise(0.0).alias("score"),
            )
            return materialise_to_parquet(predictions)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, lang_pred, score) for each row's full text, in a single scan if all features are broadcast.

        The score is the probability of the top language under a uniform prior; ties are broken alphabetically. Null
        texts and texts without letters get 'und' and 0, as do all texts if the model is empty. Duplicate rows and null
        ids are treated like any other row.
        """
        if self.all_entries is not None:
            return self._predict_by_join(docs)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        prediction = apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.identify(texts),
            "lang_pred string, score double",
        )
        return docs.select("doc_id", prediction.alias("found")).select(
            "doc_id", "found.*"
        )
