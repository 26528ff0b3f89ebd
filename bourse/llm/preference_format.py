"""Preference pairs as a shared prompt and two masked completions.

The chosen and the rejected conversation of a pair usually begin alike. Their
longest common run of first turns is rendered once, as the prompt; what follows
in each is its completion. Only the assistant's words in a completion are to be
learned: the other turns and the role lines are masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"), turn["text"], F.lit("<|im_end|>\n"))


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def _completion(turns: Column) -> Column:
    """Segments in order, each with its text and whether it is learned."""
    def parts(turn: Column) -> Column:
        head = F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))
        body = F.concat(turn["text"], F.lit("<|im_end|>\n"))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("learn")),
                       F.struct(body.alias("text"), (turn["role"] == "assistant").alias("learn")))
    return F.flatten(F.transform(turns, parts))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation that both tables hold: conv_id, common_turns, prompt, chosen, rejected.

    Both tables have conv_id, turn, role and text. The completions are arrays of (text, learn); joined
    in order, prompt and completion texts are the whole conversation. Turns are equal when role and text
    are; null role or text counts as empty, and turns with equal numbers are ordered by role and text.
    Equal conversations have empty completions, and conversations with no common turn an empty prompt.
    """
    pairs = _turns(chosen, "a").join(_turns(rejected, "b"), "conv_id")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = pairs.withColumn("common", F.when(differs > 0, differs - 1).otherwise(F.size("a")))
    rest = {c: F.slice(c, F.col("common") + 1, F.size(c)) for c in "ab"}
    return pairs.select(
        "conv_id", F.col("common").alias("common_turns"),
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("common")), render), "").alias("prompt"),
        _completion(rest["a"]).alias("chosen"), _completion(rest["b"]).alias("rejected"))
