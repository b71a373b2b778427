"""Logged conversations collapsed to their longest snapshots and rendered for training.

Chat logs often store a conversation again after every exchange, so most rows are beginnings
of longer ones. Every conversation gets a rolling hash of each of its beginnings; one whose
whole equals the beginning of another is dropped by an anti-join, and of equal conversations
the smallest id stays. What is left is written in one marked-up text per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _prefix_hashes(turns: Column) -> Column:
    """For each beginning of ``turns``: its length and two independent rolling hashes."""
    def roll(done: Column, turn: Column) -> Column:
        last = F.element_at(done, -1)
        return F.concat(done, F.array(F.struct(
            (last["n"] + 1).alias("n"),
            F.xxhash64(last["a"], turn["role"], turn["text"], turn["blank"]).alias("a"),
            F.xxhash64(turn["text"], last["b"], turn["role"], turn["blank"]).alias("b"))))

    start = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("a"),
                             F.lit(1).cast("long").alias("b")))
    return F.slice(F.aggregate(turns, start, roll), 2, F.greatest(F.size(turns), F.lit(1)))


def longest_snapshots(turns: DataFrame) -> DataFrame:
    """Conversations of ``turns(conv_id, turn, role, text)`` that no other one continues.

    Returns (conv_id, turns), turns being an array of (role, text) in order. Turns are ordered by
    number, then role and text; repeated rows count once. Rows with a NULL conv_id belong to one
    conversation, and NULL roles and texts are values like any other. Other columns are ignored.
    """
    turn = F.struct("turn", "role", "text", (F.col("text").isNull().cast("int")
                                             + 2 * F.col("role").isNull().cast("int")).alias("blank"))
    grouped = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns")))
    whole = stored(grouped.withColumn("starts", _prefix_hashes(F.col("turns"))), "conversations")
    continued = (whole.select(F.explode(F.expr("slice(starts, 1, size(starts) - 1)")).alias("start"))
                      .distinct())
    ends = whole.groupBy(F.element_at("starts", -1).alias("start")).agg(
        F.min(F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id")).alias("first"))
    kept = ends.join(continued, "start", "left_anti").select(F.col("first.conv_id").alias("_kept"))
    return (whole.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi")
                 .select("conv_id", F.transform("turns", lambda t: F.struct(
                     t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) with every turn between markers, headed by its role.

    Markers that occur inside a turn are broken by a space, so that no text can end its own turn.
    A NULL role is written as "unknown", a NULL text as an empty turn.
    """
    def safe(text: Column) -> Column:
        return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))

    written = F.transform("turns", lambda t: F.concat(
        F.lit(OPEN), safe(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"),
        safe(t["text"]), F.lit(CLOSE + "\n")))
    return conversations.select("conv_id", F.size("turns").alias("n_turns"),
                                F.array_join(written, "").alias("text"))


def render_by_role(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) with every turn after a marker that is named for its role.

    A turn reads ``<|role|>``, a line feed, its text, ``<|end|>`` and a line feed. In roles and texts
    every "<|" gets a space inside, so no text can pose as a turn. Needs turns without NULLs.
    """
    def safe(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    written = F.transform("turns", lambda t: F.concat(
        F.lit("<|"), safe(t["role"]), F.lit("|>\n"), safe(t["text"]), F.lit("<|end|>\n")))
    return conversations.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                                F.array_join(written, "").alias("text"))
