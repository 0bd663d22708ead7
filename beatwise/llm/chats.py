"""Rendering logged conversations once each.

Chat services often log a conversation again after every turn. Each turn gets two 64-bit hashes of
its position, role and text; their running exclusive-or identifies every prefix of a conversation.
A conversation whose full hash is a proper prefix of another one is an earlier snapshot and is
dropped, and of equal conversations the one with the smallest id stays. What is left is rendered as
training text.

Odd rows: exact repeats of a turn count once; a NULL role or text renders as empty. Nothing tells
which turns without a conversation id belong together, so each of them is a text of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conversation_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the distinct turns of each conversation in order."""
    turn = F.struct("turn", "role", "text")
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias("turns"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that no longer one starts with, one id for equal ones."""
    said = (conversations.select("conv_id", F.size("turns").alias("n"), F.posexplode("turns").alias("pos", "t"))
            .select("conv_id", "n", (F.col("pos") + 1).alias("pos"),
                    F.xxhash64("pos", "t.role", F.lit(0), "t.text").alias("_a"),
                    F.xxhash64(F.lit(1), "pos", "t.role", F.lit(0), "t.text").alias("_b")))
    so_far = Window.partitionBy("conv_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = said.select("conv_id", "n", "pos", F.bit_xor("_a").over(so_far).alias("h1"),
                           F.bit_xor("_b").over(so_far).alias("h2"))
    keys = ["pos", "h1", "h2"]
    whole = (prefixes.where("pos = n").groupBy(*keys).agg(F.min("conv_id").alias("conv_id")))
    return whole.join(prefixes.where("pos < n").select(*keys).distinct(), keys, "left_anti").select("conv_id")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("\n"))


def render_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, text``: each maximal conversation as one text with role markers.

    Turns without a ``conv_id`` are rendered one by one and all stay, repeated ones too.
    """
    conversations = conversation_turns(turns.where("conv_id IS NOT NULL"))
    kept = maximal_conversations(conversations).withColumnRenamed("conv_id", "_kept")
    part = F.transform("turns", lambda t: _rendered(t["role"], t["text"]))
    whole = (conversations.join(kept, F.col("conv_id") == F.col("_kept"), "left_semi")
             .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(part, "").alias("text")))
    single = turns.where("conv_id IS NULL").select("conv_id", F.lit(1).cast("long").alias("n_turns"),
                                                   _rendered(F.col("role"), F.col("text")).alias("text"))
    return whole.union(single)
