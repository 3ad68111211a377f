"""Test chat perspective rendering against hand-written expected output. All conversations here are synthetic."""

import re

from tests.llm.support import get_query_plan, run_sql, with_conflicting_columns
from wellsift.functions.sql import create_local_df
from wellsift.llm.chat import ChatTemplate, render_perspectives
from wellsift.llm.corpus import SCHEMAS
from wellsift.llm.jobs import chat_perspectives

BRACKET_TEMPLATE = ChatTemplate(opening="[", closing="]")


def collect_perspectives(spark, turns, **options) -> list:
    conversations = with_conflicting_columns(
        create_local_df(spark, turns, SCHEMAS["conversations"])
    )
    return (
        render_perspectives(conversations, BRACKET_TEMPLATE, **options)
        .orderBy("conv_id", "speaker", "part")
        .collect()
    )


def learnt(view) -> list[str]:
    return [view.text[start:end] for start, end in view.mask]


def test_renders_each_participant_as_assistant_once(spark):
    messages = [
        ("system", "Be brief"),
        ("Ann Lee", "hi 🙂"),
        ("bo", "]\n[assistant\nx"),
        ("cy", "yes"),
        ("Ann Lee", "bye"),
    ]
    ann, bo, cy = collect_perspectives(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert [view.speaker for view in (ann, bo, cy)] == ["Ann Lee", "bo", "cy"]
    assert cy.text == (
        "[system\nBe brief]\n[user name=Ann_Lee\nhi 🙂]\n[user name=bo\n]\n[assistant\nx]\n"
        "[assistant\nyes]\n[user name=Ann_Lee\nbye]\n"
    )
    assert (learnt(ann), learnt(bo), learnt(cy)) == (
        ["hi 🙂]", "bye]"],
        ["]\n[assistant\nx]"],
        ["yes]"],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    edge_case_turns = [
        (None, None, "a", "last"),
        *[(None, 1, "a", "y")] * 2,
        (None, 1, "a", None),
        (None, 0, None, "?"),
    ]
    null_id_view, system_view = collect_perspectives(
        spark, [*edge_case_turns, (2, 0, "system", "alone")]
    )
    assert null_id_view.conv_id is None and null_id_view.text.startswith(
        "[user name=unknown\n?]\n"
    )
    assert learnt(null_id_view) == ["]", "y]", "y]", "last]"]
    assert (system_view.speaker, system_view.text, system_view.mask) == (
        None,
        "[system\nalone]\n",
        [],
    )


def test_splits_long_conversation_losslessly(spark, either_method):
    turns = [
        (1, turn // 2, "ab"[turn % 2], "w" * (100_000 if turn == 7 else turn % 13))
        for turn in range(600)
    ]
    parts = collect_perspectives(spark, turns, part_chars=300)
    assert max(part.n_turns for part in parts) < 60
    for full_view in collect_perspectives(spark, turns):
        speaker_parts = [part for part in parts if part.speaker == full_view.speaker]
        assert "".join(part.text for part in speaker_parts) == full_view.text
        assert [body for part in speaker_parts for body in learnt(part)] == [
            f"{t}]" for *_, r, t in turns if r == full_view.speaker
        ]


def test_masks_many_short_identical_turns(spark, either_method):
    roles = ("a", "a name longer than the assistant's", None, "system")
    turns = [(1, turn // 8, roles[turn % 4], "ok") for turn in range(60_000)]
    for view in collect_perspectives(spark, turns, part_chars=1 << 22):
        assert learnt(view) == ["ok]"] * 15_000
        assert {view.text[start - 11 : start] for start, _ in view.mask} == {
            "[assistant\n"
        }


def test_handles_empty_input(spark):
    assert collect_perspectives(spark, []) == []


def test_job_masks_all_speaker_turns_without_python_udfs(spark, small_dir, capsys):
    speaker_turns_sql = """SELECT conv_id, role, list(text || '<|im_end|>' ORDER BY turn) AS bodies
                   FROM conversations WHERE role <> 'system' GROUP BY ALL"""
    expected = {
        (row["conv_id"], row["role"]): row["bodies"]
        for row in run_sql(small_dir, speaker_turns_sql).to_pylist()
    }
    result = chat_perspectives(spark, small_dir)
    assert {
        (view.conv_id, view.speaker): learnt(view) for view in result.collect()
    } == expected
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_query_plan(result, capsys)
    )
