"""Preference pairs as training text: one prompt, two completions with loss masks.

The turns that the chosen and the rejected conversation share at their start
are rendered once as the prompt. Each side's remaining turns follow as its
completion, with the spans a model should learn from. Only DataFrame functions
are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.select(
        F.col("conv_id"),
        F.struct(
            F.lit(side).alias("side"), F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text")).alias("turn"))


def preference_examples(chosen: DataFrame, rejected: DataFrame, *, learn_role: str = "assistant") -> DataFrame:
    """Pair the conversations of two tables (conv_id, turn, role, text) by ``conv_id``.

    One row per conversation: ``prompt`` (the longest common run of first
    turns), ``shared_turns``, and for each side the completion text and its
    ``_spans``: start and end character of every text written by
    ``learn_role``, the end exclusive. Turns are ordered by number, nulls
    first, then role and text; a row that occurs twice counts once. A null
    role is a user's and a null text empty. A conversation missing on one side
    has an empty completion there.
    """
    sides = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected")).groupBy("conv_id").agg(
        F.sort_array(F.collect_set("turn")).alias("turns"))  # one conversation at a time
    split = sides.select("conv_id", *(
        F.expr(f"transform(filter(turns, t -> t.side = '{side}'), t -> struct(t.role, t.text))").alias(side)
        for side in ("chosen", "rejected")))
    # The first place where the sides differ; a missing turn differs from any.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = split.withColumn(
        "shared_turns", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int"))

    head = f"concat('{START}', t.role, '\\n')"
    turn = f"concat({head}, t.text, '{END}\\n')"
    rendered = lambda turns: f"array_join(transform({turns}, t -> {turn}), '')"

    def completion(side: str) -> list:
        rest = f"slice({side}, shared_turns + 1, size({side}))"
        spans = (
            f"aggregate({rest}, struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans), (a, t) -> "
            f"struct(a.at + length({turn}) AS at, IF(t.role = '{learn_role}', array_append(a.spans, struct("
            f"a.at + length({head}) AS start, a.at + length({head}) + length(t.text) AS end)), a.spans) AS spans), a -> a.spans)")
        return [F.expr(rendered(rest)).alias(side), F.expr(spans).alias(f"{side}_spans")]

    return shared.select(
        "conv_id", F.expr(rendered("slice(chosen, 1, shared_turns)")).alias("prompt"), "shared_turns",
        *completion("chosen"), *completion("rejected"))
