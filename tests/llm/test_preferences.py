"""Preference pairs. The conversations are made up for the tests."""

from __future__ import annotations

from propspark.llm.preferences import preference_examples

SCHEMA = "conv_id long, turn int, role string, text string"


def examples(spark, chosen, rejected):
    rows = preference_examples(spark.createDataFrame(chosen, SCHEMA), spark.createDataFrame(rejected, SCHEMA)).collect()
    return {r.conv_id: r for r in rows}


def test_common_turns_are_rendered_once(spark):
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi 👩")]
    r = examples(spark, [*start, (1, 2, "assistant", "Hello!"), (1, 3, "user", "Bye")], [*start, (1, 2, "assistant", "No.")])[1]
    assert r.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi 👩<|im_end|>\n"
    assert r.shared_turns == 2
    assert r.chosen == "<|im_start|>assistant\nHello!<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    assert [r.chosen[s.start : s.end] for s in r.chosen_spans] == ["Hello!"]
    assert [r.rejected[s.start : s.end] for s in r.rejected_spans] == ["No."]


def test_odd_conversations(spark):
    found = examples(
        spark,
        [(1, 0, "user", "same"), (1, 0, "user", "same"), (2, 0, None, None), (3, 1, "user", "x"), (4, 0, "user", "a")],
        [(1, 0, "user", "same"), (2, 0, "user", ""), (4, 0, "user", "a"), (4, 1, "assistant", "b"), (5, 0, "user", "y")])
    assert {i: (r.shared_turns, r.chosen != "", r.rejected != "") for i, r in found.items()} == {
        1: (1, False, False), 2: (1, False, False), 3: (0, True, False), 4: (1, False, True), 5: (0, False, True)}


def test_empty_tables(spark):
    assert examples(spark, [], []) == {}
