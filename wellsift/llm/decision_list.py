"""Decision lists of threshold rules, learnt by sequential covering with reduced-error pruning.

Training needs only per-feature histograms of row and positive counts, filtered by a set of conditions. In-memory
training uses one bin per distinct value. Spark training aggregates the counts over the full table into narrow bins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellsift.distributed.arrays import rebatch
from wellsift.distributed.shipping import ship_package
from wellsift.functions.sql import aggregate, quote_identifier
from wellsift.llm.runs import is_run_start

GROWING_SHARE = 2 / 3
# Stop sequential covering after this many consecutive attempts fail to produce an acceptable rule.
EARLY_STOPPING_ROUNDS = 3
MAX_CONDITIONS = 4
# Cost of a false positive relative to a false negative.
FALSE_MATCH_COST = 3

# On Spark, values that differ only in these low bits share a bin, giving a relative bin width under 0.4%.
IGNORED_BITS = 44
ROWS_AT_ONCE = 250_000
RANGE_FIELDS = (
    "question bigint, cell bigint, low double, high double, n bigint, hits double"
)

type Measurements = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: Measurements) -> np.ndarray:
        return (rows[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. Its string form is a valid SQL predicate over the feature columns."""

    conditions: tuple[Condition, ...]

    def covers(self, rows: Measurements) -> np.ndarray:
        return np.logical_and.reduce(
            [condition.holds(rows) for condition in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


class RangeHistogram(NamedTuple):
    """Bins in ascending order, each with a row count (`n`) and a positive count (`hits`)."""

    low: np.ndarray
    high: np.ndarray
    n: np.ndarray
    hits: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, target: np.ndarray) -> RangeHistogram:
        values, codes, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        return cls(values, values, counts, np.bincount(codes, target))

    @property
    def pruning(self) -> RangeHistogram:
        """The pruning-set bin. Only meaningful for the result of a query without a feature."""
        return RangeHistogram(*(column[self.low == 0] for column in self))

    @property
    def worth(self) -> float:
        return self.hits.sum() - FALSE_MATCH_COST * (self.n - self.hits).sum()


class HistogramQuery(NamedTuple):
    """A histogram request over the uncovered rows that satisfy `conditions`. With a `feature`, it bins that feature
    over the growing set. Without one, it bins rows by split: growing (1) or pruning (0).
    """

    conditions: tuple[Condition, ...]
    feature: str | None = None


type Ask = Callable[[Sequence[HistogramQuery]], dict[HistogramQuery, RangeHistogram]]


def _compute_histograms(
    rows: Measurements,
    target: np.ndarray,
    is_growing: np.ndarray,
    rules: Sequence[Rule],
    questions: Sequence[HistogramQuery],
) -> Iterator[RangeHistogram]:
    uncovered = reduce(
        np.logical_and,
        (~rule.covers(rows) for rule in rules),
        np.ones(len(target), bool),
    )
    for conditions, feature in questions:
        values, eligible = (
            (is_growing.astype(float), uncovered)
            if feature is None
            else (rows[feature], uncovered & is_growing)
        )
        covered = reduce(
            np.logical_and,
            (condition.holds(rows) for condition in conditions),
            eligible,
        )
        yield RangeHistogram.of(values[covered], target[covered])


def _aggregate_histograms(
    examples: DataFrame, rules: Sequence[Rule], questions: Sequence[HistogramQuery]
) -> dict[HistogramQuery, RangeHistogram]:
    """Compute all requested histograms in one pass over a table of features, `_target` and `_growing`.

    The number of bins is bounded regardless of table size.
    """

    def compute_partial_histograms(batches):
        for table in rebatch(batches, ROWS_AT_ONCE):
            rows = {name: table[name].to_numpy() for name in table.column_names}
            for query_idx, hist in enumerate(
                _compute_histograms(
                    rows, rows["_target"], rows["_growing"], rules, questions
                )
            ):
                if len(hist.n):
                    starts = np.flatnonzero(
                        is_run_start(
                            bin_ids := (hist.low + 0.0).view(np.int64) >> IGNORED_BITS
                        )
                    )
                    edges = hist.low[starts], np.maximum.reduceat(hist.high, starts)
                    sums = np.add.reduceat(hist.n, starts), np.add.reduceat(
                        hist.hits, starts
                    )
                    columns = [
                        np.full(len(starts), query_idx),
                        bin_ids[starts],
                        *edges,
                        *sums,
                    ]
                    yield pa.record_batch(
                        columns, names=["question", "cell", *RangeHistogram._fields]
                    )

    agg_exprs = {
        "low": "min(low)",
        "high": "max(high)",
        "n": "sum(n)",
        "hits": "sum(hits)",
    }
    table = aggregate(
        examples.mapInArrow(compute_partial_histograms, RANGE_FIELDS),
        ["question", "cell"],
        agg_exprs,
    ).toArrow()
    table = table.sort_by([("question", "ascending"), ("low", "ascending")])
    offsets = table["question"].to_numpy().searchsorted(np.arange(1, len(questions)))
    return dict(
        zip(
            questions,
            map(
                RangeHistogram,
                *(
                    np.split(table[name].to_numpy(), offsets)
                    for name in RangeHistogram._fields
                ),
            ),
        )
    )


def _simplest_threshold_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _best_condition(histograms: Mapping[str, RangeHistogram]) -> Condition | None:
    """Return the condition with the highest FOIL gain on the covered rows, breaking ties by widest relative gap."""
    best, best_score = None, (0.0, np.inf)
    for feature, hist in histograms.items():
        total_positives = hist.hits.sum()
        total_rows = hist.n.sum()
        if len(hist.n) < 2 or not total_positives:
            continue
        left_positives = np.cumsum(hist.hits)[:-1]
        left_rows = np.cumsum(hist.n)[:-1]
        for above, n_positives, n_rows in (
            (False, left_positives, left_rows),
            (True, total_positives - left_positives, total_rows - left_rows),
        ):
            gains = n_positives * np.log(
                np.maximum(n_positives, 1) * total_rows / (n_rows * total_positives)
            )
            split_idx = gains.argmax()
            gap = hist.high[split_idx], hist.low[split_idx + 1]
            score = (
                gains[split_idx],
                (gap[1] - gap[0]) / (hist.high[-1] - hist.low[0]),
            )
            if score > best_score:
                best = Condition(feature, above, _simplest_threshold_between(*gap))
                best_score = score
    return best


def _grow(get_histograms: Ask, features: Sequence[str]) -> list[tuple[Condition, ...]]:
    """Grow one conjunction per starting feature, greedily adding conditions while the gain is positive."""
    conjunctions, candidates = dict.fromkeys(features, ()), {
        root: [root] for root in features
    }
    while candidates:
        histograms = get_histograms(
            [
                HistogramQuery(conjunctions[root], feature)
                for root in candidates
                for feature in candidates[root]
            ]
        )
        extended = []
        for root, next_features in candidates.items():
            if condition := _best_condition(
                {
                    feature: histograms[conjunctions[root], feature]
                    for feature in next_features
                }
            ):
                conjunctions[root] += (condition,)
                extended.append(root)
        candidates = {
            root: features
            for root in extended
            if len(conjunctions[root]) < MAX_CONDITIONS
        }
    return [conditions for conditions in conjunctions.values() if conditions]


def _learn_next_rule(
    get_histograms: Ask, features: Sequence[str]
) -> tuple[Rule, RangeHistogram] | None:
    """Grow one rule per feature, prune each to its best prefix, and select the highest score per condition.

    Several short rules, each targeting one kind of defect, generalise better than one long rule that mixes them.
    """
    rule_prefixes = [
        [
            HistogramQuery(conditions[:length])
            for length in range(1, len(conditions) + 1)
        ]
        for conditions in _grow(get_histograms, features)
    ]
    if not rule_prefixes:
        return None
    coverage = get_histograms(
        [prefix for prefixes in rule_prefixes for prefix in prefixes]
    )
    pruned = [
        max(prefixes, key=lambda prefix: coverage[prefix].pruning.worth)
        for prefixes in rule_prefixes
    ]
    best = max(
        pruned, key=lambda prefix: coverage[prefix].worth / len(prefix.conditions)
    )
    return Rule(best.conditions), coverage[best]


def _run_sequential_covering(
    split_uncovered: Callable[[tuple[Rule, ...]], Ask],
    features: Sequence[str],
    n_positives: int,
    min_precision: float,
    min_rows: float,
) -> tuple[Rule, ...]:
    """Learn rules until all positives are covered or early stopping triggers.

    Each call to `split_uncovered` draws a new growing/pruning split of the rows not covered by the given rules.
    """
    rules, failures = (), 0
    while failures < EARLY_STOPPING_ROUNDS and n_positives:
        failures += 1
        if not (candidate := _learn_next_rule(split_uncovered(rules), features)):
            continue
        rule, coverage = candidate
        meets_precision = all(
            hist.hits.sum() >= min_precision * hist.n.sum()
            for hist in (coverage, coverage.pruning)
        )
        if meets_precision and coverage.n.sum() >= max(2, min_rows):
            rules = (*rules, rule)
            n_positives = n_positives - coverage.hits.sum()
            failures = 0
    return rules


@dataclass(frozen=True)
class DecisionList:
    """Rules for a single class, in evaluation order."""

    rules: tuple[Rule, ...]

    @classmethod
    def learn(
        cls,
        rows: Measurements,
        target: np.ndarray,
        min_precision: float = 0.8,
        min_support: float = 0.001,
        seed: int = 0,
    ) -> DecisionList:
        """Learn rules that cover the rows where `target` is true, using in-memory arrays.

        Each rule is grown on two thirds of the uncovered rows and pruned on the rest. It is accepted if it reaches
        `min_precision` both on the pruning set and on all uncovered rows, and covers at least a `min_support` fraction
        of all rows (minimum two).
        """
        rng = np.random.default_rng(seed)

        def split_uncovered(rules: tuple[Rule, ...]) -> Ask:
            is_growing = rng.random(len(target)) < GROWING_SHARE
            return lambda questions: dict(
                zip(
                    questions,
                    _compute_histograms(rows, target, is_growing, rules, questions),
                )
            )

        return cls(
            _run_sequential_covering(
                split_uncovered,
                list(rows),
                target.sum(),
                min_precision,
                min_support * len(target),
            )
        )

    @classmethod
    def learn_from_table(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        target: str,
        key_col: str,
        min_precision: float = 0.8,
        min_support: float = 0.001,
        seed: int = 0,
    ) -> DecisionList:
        """Learn rules as in `learn`, using all rows of a materialised DataFrame that contains no nulls.

        Each attempted rule takes up to five passes. `target` is a Boolean SQL expression. Rows are split by a hash of
        `key_col`, so the result does not depend on partitioning.
        """
        ship_package(examples.sparkSession)
        (n_rows, n_positives), attempts = (
            examples.selectExpr("count(*)", f"count_if({target})").first(),
            count(),
        )
        columns = [
            *(
                f"double({quote_identifier(name)}) AS {quote_identifier(name)}"
                for name in features
            ),
            f"{target} AS _target",
        ]

        def split_uncovered(rules: tuple[Rule, ...]) -> Ask:
            hash_fraction = f"pmod(xxhash64({quote_identifier(key_col)}, {seed}, {next(attempts)}), {1 << 40}) / {1 << 40}"
            return partial(
                _aggregate_histograms,
                examples.selectExpr(
                    *columns, f"{hash_fraction} < {GROWING_SHARE} AS _growing"
                ),
                rules,
            )

        return cls(
            _run_sequential_covering(
                split_uncovered,
                features,
                n_positives,
                min_precision,
                min_support * n_rows,
            )
        )

    def sql(self) -> str:
        """Return a SQL expression that evaluates to the text of the first matching rule, or null if none matches."""
        branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE {branches} END" if self.rules else "cast(NULL AS string)"
