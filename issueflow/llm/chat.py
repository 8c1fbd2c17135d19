"""Collapse logged conversation snapshots and render those that remain.

A chat service that logs the whole history on every reply leaves each
conversation many times, every one a prefix of the next. A rolling hash of all
turns up to each position identifies prefixes; a conversation whose full hash
is a proper prefix of a longer one is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issueflow.operators.numbering import positions_in_many_groups
from issueflow.session import cut_lineage

BLOCK_TURNS = 512


def number_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """conversation, place (from 1), role, text and prefix: a hash of all turns up to this one.

    The running hash is the exclusive-or of placed turn hashes: first within blocks
    of turns, then over whole blocks, so no task holds a very long conversation.
    """
    rows = (
        turns.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
        .distinct()
        .withColumn("late", F.col("turn").isNull())
        .withColumn("said", F.xxhash64("role", "text", F.col("role").isNull(), F.col("text").isNull()))
    )
    placed = positions_in_many_groups(rows, ["conversation"], [F.col(c) for c in ("late", "turn", "said")], "place").select(
        "conversation", "place", "role", "text",
        F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block"),
        *[F.xxhash64(F.lit(k), "place", "role", "text", F.col("role").isNull(), F.col("text").isNull()).alias(f"h{k}") for k in (1, 2)],
    )
    placed = cut_lineage(placed, "turns")
    earlier = Window.partitionBy("conversation").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("conversation", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2")).select(
        "conversation", "block",
        *[F.coalesce(F.bit_xor(f"b{k}").over(earlier), F.lit(0)).alias(f"before{k}") for k in (1, 2)],
    )
    within = Window.partitionBy("conversation", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(blocks, ["conversation", "block"]).select(
        "conversation", "place", "block", "role", "text",
        F.struct("place", *[F.bit_xor(f"h{k}").over(within).bitwiseXOR(F.col(f"before{k}")).alias(f"p{k}") for k in (1, 2)]).alias("prefix"),
    )


def render_maximal(turns: DataFrame, **columns: str) -> DataFrame:
    """conv_id, part, turns and text: every maximal conversation as ChatML-style text.

    A conversation is dropped if all its turns, by role and text, begin a longer
    one; of equal conversations the smallest id stays. Turns are ordered by number,
    null last, then by hash; repeated rows count once, and rows without a
    conversation id are left out. Null roles and texts render as empty, and a text
    can't open or close a turn: its markers are broken up. Parts hold 512 turns at
    most and concatenate in order. Other columns are ignored; an empty table gives
    an empty result.
    """
    numbered = cut_lineage(number_turns(turns, **columns), "prefixes")
    lengths = numbered.groupBy("conversation").agg(F.max("place").alias("length"))
    sized = numbered.select("conversation", "place", "prefix").join(lengths, "conversation")
    whole = sized.where("place = length").groupBy("prefix").agg(F.min("conversation").alias("conversation"))
    begun = sized.where("place < length").select("prefix").distinct()
    maximal = whole.join(begun, "prefix", "left_anti").select("conversation")
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit("<|im_start|>"), plain(F.col("role")), F.lit("\n"), plain(F.col("text")), F.lit("<|im_end|>\n"))
    return (
        numbered.join(maximal, "conversation")
        .groupBy("conversation", "block")
        .agg(F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
        .select(
            F.col("conversation").alias("conv_id"), F.col("block").cast("int").alias("part"),
            F.size("lines").alias("turns"), F.array_join("lines.line", "").alias("text"),
        )
    )
