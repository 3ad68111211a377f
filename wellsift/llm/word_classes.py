"""Exchange clustering: find the word classes that maximise the likelihood of a class bigram model on the corpus.

The word bigrams stay in Spark. Each sweep aggregates, for every word, how often it precedes and follows each class. The
result has a fixed shape, (n_words, 2 * n_classes), and gives the exact gain from moving a word to another class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.arrays import to_list_array, to_matrix
from wellsift.llm.runs import lengths_to_run_ids

# Convergence threshold: stop when a sweep gains no more than this many nats per token.
TOLERANCE = 1e-4


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(transitions: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood from the class bigram counts."""
    return _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()


def build_neighbour_lists(bigrams: DataFrame) -> DataFrame:
    """Group bigram counts (first, second, n) into one row per word and side: successors (0) or predecessors (1)."""
    stacked_df = bigrams.selectExpr(
        "stack(2, first, 0, second, second, 1, first) AS (word, side, other)", "n"
    )
    grouped_df = stacked_df.groupBy("word", "side").agg(
        F.collect_list(F.struct("other", "n")).alias("neighbours")
    )
    return grouped_df.select("word", "side", "neighbours.other", "neighbours.n")


def _class_contexts(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return one row per word: its successor counts by class, followed by its predecessor counts by class."""

    def sum_counts_by_class(neighbour_ids, counts):
        flat_indices = (
            lengths_to_run_ids(pc.list_value_length(neighbour_ids).to_numpy())
            * n_classes
            + classes[neighbour_ids.flatten().to_numpy()]
        )
        sums = np.bincount(
            flat_indices, counts.flatten().to_numpy(), len(neighbour_ids) * n_classes
        )
        return to_list_array(
            pa.array(sums, pa.float64()), np.full(len(neighbour_ids), n_classes)
        )

    table = neighbours.select(
        "word", "side", F.arrow_udf(sum_counts_by_class, "array<double>")("other", "n")
    ).toArrow()
    contexts = np.zeros((len(classes), 2, n_classes))
    contexts[table["word"].to_numpy(), table["side"].to_numpy()] = to_matrix(
        table[2], n_classes
    )
    return contexts.reshape(len(classes), -1)


def _sum_by_class(contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    totals = np.zeros((contexts.shape[1] // 2, contexts.shape[1]))
    np.add.at(totals, classes, contexts)
    return totals


def _run_exchange_sweep(contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Greedily reassign each word except the last to the class with the highest likelihood gain."""
    classes, totals = classes.copy(), _sum_by_class(contexts, classes)[:-1]
    word_counts = contexts.sum(axis=1) / 2
    class_counts = totals.sum(axis=1) / 2
    for word in np.flatnonzero(word_counts[:-1]):
        context = contexts[word]
        word_count = word_counts[word]
        totals[classes[word]] -= context
        class_counts[classes[word]] -= word_count
        nonzero_indices = np.flatnonzero(context)
        base_totals = totals[:, nonzero_indices]
        gains = (
            _x_log_x(base_totals + context[nonzero_indices]) - _x_log_x(base_totals)
        ).sum(axis=1)
        classes[word] = (
            gains - 2 * (_x_log_x(class_counts + word_count) - _x_log_x(class_counts))
        ).argmax()
        totals[classes[word]] += context
        class_counts[classes[word]] += word_count
    return classes


def fit_word_classes(
    neighbours: DataFrame, n_words: int, n_classes: int, max_sweeps: int
) -> np.ndarray:
    """Return the class of each word after at most `max_sweeps` sweeps over materialised neighbour lists.

    The last word is the text boundary token, and the last class is reserved for it. A sweep uses the neighbours'
    class assignments from the start of that sweep, so it is only accepted if the true likelihood improves.
    """
    candidate_classes = np.append(
        np.arange(n_words - 1) % (n_classes - 1), n_classes - 1
    )
    best_classes = candidate_classes
    best_log_likelihood = -np.inf
    for remaining_sweeps in range(max_sweeps, -1, -1):
        contexts = _class_contexts(neighbours, candidate_classes, n_classes)
        transitions = _sum_by_class(contexts, candidate_classes)[:, :n_classes]
        gain = log_likelihood(transitions) - best_log_likelihood
        if gain > 0:
            best_classes = candidate_classes
            best_log_likelihood = log_likelihood(transitions)
        if not remaining_sweeps or gain <= TOLERANCE * transitions.sum():
            break
        candidate_classes = _run_exchange_sweep(contexts, candidate_classes)
    return best_classes
