"""Logged conversations rendered as training text.

A chat log often stores a conversation again after each turn, so the same
opening appears in many snapshots.  A conversation that is the beginning of a
longer one, or a copy of one with a smaller id, adds nothing and is dropped.

Each turn is hashed with its position, role and text.  The exclusive-or of the
hashes up to a turn is the digest of the conversation so far; it rolls on with
one step per turn.  An anti-join of whole-conversation digests against the
digests of all proper beginnings leaves the maximal conversations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGEST = ["digest_a", "digest_b", "n_turns"]


def _turns(conversations: DataFrame) -> DataFrame:
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.distinct().withColumn("n_turns", F.row_number().over(order))
    hashed = placed.withColumns({"_a": F.xxhash64("n_turns", "role", "text"),
                                 "_b": F.xxhash64("text", F.lit("second"), "role", "n_turns")})
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return hashed.select("conv_id", "n_turns", "role", "text",
                         F.bit_xor("_a").over(so_far).alias("digest_a"), F.bit_xor("_b").over(so_far).alias("digest_b"),
                         F.lead(F.lit(1)).over(order).isNull().alias("is_last"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of conversations that no other one contains as its beginning.

    Of equal conversations the smallest id stays.  Repeated rows count once; turns are
    ordered by turn, role and text, a null turn first.  Rows without a conv_id belong
    to no conversation and are left out.
    """
    turns = _turns(conversations)
    whole = turns.where("is_last").groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    beginnings = turns.where("not is_last").select(*DIGEST).distinct()
    return whole.join(beginnings, DIGEST, "left_anti").select("conv_id", "n_turns", "n_copies")


def chat_texts(conversations: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """The maximal conversations, each as one text with its turns marked by role.

    Markers that occur inside a turn are split by a space, so that no turn can pass for another.
    """
    def plain(c: str):
        return F.replace(F.replace(F.col(c), F.lit(opening), F.lit(f"{opening[0]} {opening[1:]}")),
                         F.lit(closing), F.lit(f"{closing[0]} {closing[1:]}"))

    line = F.concat(F.lit(opening), plain("role"), F.lit("\n"), plain("text"), F.lit(f"{closing}\n"))
    rendered = (_turns(conversations).select("conv_id", F.struct("n_turns", line.alias("line")).alias("t"))
                .join(maximal_conversations(conversations).withColumnRenamed("conv_id", "_id"), F.col("conv_id") == F.col("_id"))
                .groupBy("conv_id", "n_turns", "n_copies").agg(F.array_sort(F.collect_list("t")).alias("turns")))
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join("turns.line", "").alias("text"))
