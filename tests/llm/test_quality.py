"""Test quality statistics against SQL and hand-computed values, and evaluate fitted rules on held-out rows."""

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    frame,
    get_query_plan,
    generate_text,
    collect_sorted_rows,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wellsift.functions.sql import create_local_df
from wellsift.llm.corpus import in_fold, read_table
from wellsift.llm.decision_list import DecisionList
from wellsift.llm.jobs import quality_verdicts
from wellsift.llm.jobs_sql import QUALITY_STATISTICS
from wellsift.llm.quality import QualityRules, text_counts

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_text_counts_match_hand_computed_values():
    counts = text_counts(pa.array(["a b c é# a b c\n \n \nx\nx\nx \nA b c", "a b c"]))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [counts[name].tolist() for name in names] == [
        [13, 3],
        [14, 3],
        [1, 0],
        [1, 0],
        [6, 0],
    ]


def test_sequential_covering_recovers_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(5)
    train_data, test_data = (dict(zip("abcd", rng.random((4, 4000)))) for _ in range(2))

    def get_true_labels(rows):
        return (rows["a"] > 0.9) | (rows["b"] <= 0.3) & (rows["c"] > 0.6)

    model = DecisionList.learn(
        train_data, get_true_labels(train_data) ^ (rng.random(4000) < 0.03)
    )
    predictions = (
        spark.createDataFrame(pa.table(test_data))
        .selectExpr("*", f"{model.sql()} AS rule")
        .toPandas()
    )
    assert sorted(len(rule.conditions) for rule in model.rules) == [1, 2]
    assert (predictions.rule.notna() == get_true_labels(predictions)).mean() > 0.99
    assert (
        predictions.rule[model.rules[0].covers(predictions)] == str(model.rules[0])
    ).all()


def test_handles_edge_case_rows_and_labels(spark, capsys):
    good_texts = [generate_text(seed, 80) for seed in range(30)]
    uppercase_texts = [generate_text(seed, 80).upper() for seed in range(30, 45)]
    rows = [
        *enumerate([*good_texts, *uppercase_texts, *EDGE_CASE_TEXTS[:-1]]),
        (3, good_texts[3]),
        (None, good_texts[4]),
    ]
    labels = [
        *((i, int(i < 30)) for i in range(5, 40)),
        (0, 0),
        (0, 1),
        (1, None),
        (None, 0),
        (6, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(frame(spark, rows))
    rules = QualityRules.fit(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    assert collect_sorted_rows(rules.keep(docs)) == collect_sorted_rows(
        docs.where("doc_id IS NULL OR doc_id < 30")
    )
    assert rules.judge(docs).count() == len(rows)
    assert get_query_plan(rules.keep(docs), capsys).count("ArrowEvalPython") == 1


def test_applies_only_base_rules_without_labels(spark):
    rules = QualityRules.fit(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert rules.judge(documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        rules.keep(
            documents(spark, [generate_text(1, 49), generate_text(1, 50), "ha " * 99])
        ),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    rules = QualityRules.fit(docs, labels.where(~in_fold(0, 3)))
    held_out = rules.judge(docs).join(labels.where(in_fold(0, 3)), "doc_id").toPandas()
    assert (held_out.rule.isna() == (held_out.quality == 1)).mean() > 0.97


def test_job_statistics_match_reference_sql(spark, corpus_dir):
    verdicts = quality_verdicts(spark, corpus_dir)
    assert_same_rows(
        verdicts.drop("kept", "rule").toArrow(), run_sql(corpus_dir, QUALITY_STATISTICS)
    )
    assert verdicts.where("kept AND base_failed").isEmpty()


def test_fit_uses_all_labels_when_too_many_to_collect(
    spark, large_table_methods, monkeypatch
):
    texts = [
        generate_text(n, 80).upper() if n % 4 == 0 else generate_text(n, 80)
        for n in range(120)
    ]
    docs = documents(spark, texts)
    labels = create_local_df(
        spark, [(n, int(n % 4 > 0)) for n in range(120)], LABEL_SCHEMA
    )
    row_counts = []
    original_learn = DecisionList.learn_from_table

    def learn_spy(examples, *args, **kwargs):
        row_counts.append(examples.count())
        return original_learn(examples, *args, **kwargs)

    monkeypatch.setattr(DecisionList, "learn_from_table", learn_spy)
    assert collect_sorted_rows(QualityRules.fit(docs, labels).keep(docs), "doc_id") == [
        (n,) for n in range(120) if n % 4
    ]
    assert row_counts == [120]


def test_learn_from_table_uses_all_rows_to_select_threshold(spark):
    feature_expr = (
        "CASE WHEN id < 3000 THEN 100 WHEN id < 3012 THEN 12 ELSE id % 10 END AS a"
    )
    examples = spark.range(60_000, numPartitions=3).selectExpr(
        "id", feature_expr, "id < 3012 AS poor"
    )
    (rule,) = DecisionList.learn_from_table(examples, ["a"], "poor", "id").rules
    assert examples.where(f"({rule}) <> poor").isEmpty()
