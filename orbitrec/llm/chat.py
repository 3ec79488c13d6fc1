"""Rendering logged conversations for training, each only once and at full length.

A chat service often logs a conversation again after every turn, so short logs
are the beginnings of longer ones. Each beginning gets a hash that rolls over
its turns; a conversation whose own hash is that of a longer one's beginning is
dropped, and of equal conversations the one with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.session import cut_lineage


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order, with the hash of the conversation up to each of them."""
    rows = (
        turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    # With a turn's place in its hash, the exclusive or of all hashes depends on their order.
    placed = rows.withColumn("place", F.row_number().over(order)).selectExpr(
        "*", "xxhash64(place, role is null, role, text is null, text) as one", "xxhash64(text, role, place) as two"
    )
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id",
        "place",
        "role",
        "text",
        F.bit_xor("one").over(so_far).alias("one"),
        F.bit_xor("two").over(so_far).alias("two"),
        F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull().alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``turns`` of the conversations that no other one continues or repeats.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, place, role,
    text`` with places from 1. Repeated rows count once, turns without a number
    come last, and rows without a ``conv_id`` are left out.
    """
    rows = cut_lineage(_numbered(turns), "turns")
    beginning = ["place", "one", "two"]
    whole = rows.where("last").groupBy(*beginning).agg(F.min("conv_id").alias("conv_id"))
    longer = rows.where("not last").select(*beginning).distinct()
    kept = whole.join(longer, beginning, "left_anti").select("conv_id")
    return rows.select("conv_id", "place", "role", "text").join(kept, "conv_id", "left_semi")


def render_chat(turns: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id, n_turns, chat``.

    Takes what ``maximal_conversations`` returns. Each turn stands between
    ``<|im_start|>`` with its role and ``<|im_end|>``; the same marks within a text
    are broken up with a space, so that no text can pose as a turn. A null role
    is written ``unknown`` and a null text is empty.
    """
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    turn = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), said, F.lit("<|im_end|>\n")
    )
    spoken = F.array_sort(F.collect_list(F.struct("place", turn.alias("spoken"))))
    return (
        turns.groupBy("conv_id")
        .agg(spoken.alias("turns"))
        .select("conv_id", F.size("turns").alias("n_turns"), F.array_join("turns.spoken", "").alias("chat"))
    )
