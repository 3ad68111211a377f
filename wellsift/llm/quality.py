"""Document quality filtering using interpretable threshold rules on text statistics, learnt from labelled data."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.parallel import cores
from wellsift.distributed.scratch import temporary_store
from wellsift.distributed.sizes import max_group_rows, with_join_hint
from wellsift.llm.corpus import get_consistent_labels
from wellsift.llm.decision_list import ROWS_AT_ONCE, DecisionList
from wellsift.llm.runs import (
    is_run_start,
    reduce_runs,
    splitmix64_hash,
    concat_ranges,
    window_hashes,
)
from wellsift.llm.text import Columns, Words, apply_text_udf, utf8_bytes

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
PUNCTUATION = b"!,.:;?"
REPEAT_WINDOW = 3
# Maximum number of labelled documents whose features are collected to the driver; larger sets stay on the executors.
MAX_COLLECTED = 50_000

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_punctuation",
    "n_distinct_words",
    "n_upper_words",
    "n_letterless_words",
)

# Features available to rules, as (numerator, denominator). Ratios make thresholds comparable across text lengths.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _count_ascii(strings: pa.Array, characters: bytes) -> np.ndarray:
    data, bounds = utf8_bytes(strings)
    return reduce_runs(np.bincount(list(characters), minlength=256)[data], bounds)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are part of an n-gram repeated within that text."""
    hashes, counts = window_hashes(
        splitmix64_hash(words.owners << 32 | words.codes), words.bounds, REPEAT_WINDOW
    )
    sorted_hashes = np.sort(hashes)
    starts = concat_ranges(words.bounds[:-1], counts)[
        pd.Index(hashes).isin(sorted_hashes[~is_run_start(sorted_hashes)])
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(counts))


def text_counts(texts: pa.Array) -> Columns:
    """Compute the `COUNTS` statistics for each text. Words are split on ASCII whitespace; blank lines are ignored."""
    words = Words.between_spaces(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.distinct))
    n_lines = lines.totals(has_word)
    return {
        "n_words": words.lengths,
        "word_chars": words.totals(pc.utf8_length(words.distinct)),
        "n_symbols": words.totals(_count_ascii(words.distinct, SYMBOLS)),
        "n_dup_lines": n_lines - lines.once_per_text().totals(has_word),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_digits": words.totals(_count_ascii(words.distinct, DIGITS)),
        "n_punctuation": words.totals(_count_ascii(words.distinct, PUNCTUATION)),
        "n_distinct_words": words.once_per_text().lengths,
        "n_upper_words": words.totals(pc.utf8_is_upper(words.distinct)),
        "n_letterless_words": words.totals(
            pc.invert(pc.match_substring_regex(words.distinct, r"\p{L}"))
        ),
    }


def compute_quality_features(docs: DataFrame) -> DataFrame:
    """Return each input row as a `document` struct, with its `COUNTS` and `FEATURES` (0 if the text has no words)."""
    counts = apply_text_udf(
        docs.sparkSession, text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    with_counts = docs.select(
        F.struct("*").alias("document"), counts.alias("counts")
    ).select("document", "counts.*")
    return with_counts.withColumns(
        {
            name: F.expr(f"{num} / greatest({denom}, 1)")
            for name, (num, denom) in FEATURES.items()
        }
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality filter with two fixed base rules (minimum length, maximum repetition), then learnt rejection rules."""

    learnt: DecisionList
    min_words: int = 50
    max_repeated_percent: int = 50

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityRules:
        """Fit rejection rules on all labels (doc_id, quality), where 0 is low quality and 1 is high quality.

        If there are no low-quality examples, only the base rules apply.
        """
        with temporary_store(docs.sparkSession) as store:
            valid_labels = store(get_consistent_labels(labels, "quality"))
            features = compute_quality_features(
                docs.select("doc_id", "text").join(
                    with_join_hint(valid_labels), "doc_id"
                )
            )
            deduplicated = features.groupBy("document.doc_id", "document.label").agg(
                F.min(F.struct(*FEATURES)).alias("row")
            )
            examples = deduplicated.select("doc_id", "label", "row.*")
            n_labels = valid_labels.count()
            if n_labels > min(MAX_COLLECTED, max_group_rows(docs.sparkSession)):
                training_df = store(
                    examples.repartition(
                        max(cores(docs), math.ceil(n_labels / ROWS_AT_ONCE)), "doc_id"
                    )
                )
                return cls(
                    DecisionList.learn_from_table(
                        training_df, list(FEATURES), "label = 0", "doc_id", seed=seed
                    )
                )
            table = examples.toArrow().sort_by("doc_id")
        feature_arrays = {name: table[name].to_numpy() for name in FEATURES}
        return cls(
            DecisionList.learn(
                feature_arrays, table["label"].to_numpy() == 0, seed=seed
            )
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        base_failed = f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeated_percent} * n_words"
        results = compute_quality_features(docs).withColumns(
            {"base_failed": F.expr(base_failed), "rule": F.expr(self.learnt.sql())}
        )
        return results.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, `COUNTS`, base_failed, kept and the first matching learnt `rule` (if any) for each row.

        Statistics are computed on the full text in a single scan with no shuffle. Null or empty text has no words and
        fails the base rules. Duplicate rows and null ids are evaluated like any other row.
        """
        results = self._verdicts(docs.select("doc_id", "text"))
        return results.select("document.doc_id", *COUNTS, "base_failed", "kept", "rule")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the quality rules (see `judge`), with all columns unchanged."""
        return self._verdicts(docs).where("kept").select("document.*")
