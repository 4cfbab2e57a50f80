"""Chat transcripts for training, with cumulative snapshots collapsed.

Logs often hold a conversation several times, saved again after every turn.
Every turn gets a rolling hash of the conversation so far; a conversation whose
last hash occurs inside a longer one is a snapshot of it and is dropped before
the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxlens.operators.components import stored

#: Turn numbers that are ordered together. Longer conversations spread over several tasks.
SPAN = 512
#: Spans that share the turns without a number of one conversation.
UNNUMBERED_SPANS = 4096


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with ``place`` (1, 2, ...) and ``a, b``: hashes of all turns up to this one.

    A hash is the exclusive or of the hashes of (place, role, text), so spans of
    a conversation are hashed side by side and then put together. Repeated rows
    count once. Turns without a number come last, in an order that depends only
    on their roles and texts; they are spread over spans by hash.
    """
    unnumbered = F.lit((1 << 62) // SPAN) + F.pmod(F.xxhash64("role", "text"), F.lit(UNNUMBERED_SPANS))
    rows = turns.distinct().withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), unnumbered))
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text")
    starts = rows.groupBy("conv_id", "span").agg(F.count(F.lit(1)).alias("n")).select("conv_id", "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    placed = rows.withColumn("place", F.row_number().over(within)).join(starts, ["conv_id", "span"]).withColumn("place", F.col("place") + F.col("start")).drop("start")
    # A missing role or text differs from an empty one.
    content = [F.col("place"), F.col("role").isNull(), F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    placed = placed.withColumn("a", F.xxhash64(F.lit(1), *content)).withColumn("b", F.xxhash64(F.lit(2), *content))
    sums = placed.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    past = sums.select("conv_id", "span", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"past_{c}") for c in "ab"))
    running = Window.partitionBy("conv_id", "span").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rolled = placed.withColumn("a", F.bit_xor("a").over(running)).withColumn("b", F.bit_xor("b").over(running)).join(past, ["conv_id", "span"])
    return rolled.select("conv_id", "turn", "role", "text", "place", F.col("a").bitwiseXOR(F.col("past_a")).alias("a"), F.col("b").bitwiseXOR(F.col("past_b")).alias("b"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no beginning of a longer one; of equal ones, the smallest id."""
    sizes = turns.groupBy("conv_id").agg(F.max("place").alias("turns"))
    marked = turns.select("conv_id", "place", "a", "b").join(sizes, "conv_id")
    whole = marked.where("place = turns").groupBy("place", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    beginnings = marked.where("place < turns").select("place", "a", "b").distinct()
    return whole.join(beginnings, ["place", "a", "b"], "left_anti").select("conv_id")


def render_conversations(conversations: DataFrame, turns_per_part: int = SPAN, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, part, n_turns, text``: every maximal conversation in chat markup.

    A turn is ``<|role|>``, its text and ``<|end|>``, each on lines of their own.
    Markup inside a text is broken up, so a text cannot start a turn. A missing
    role is ``user`` and a missing text empty. A conversation of more than
    ``turns_per_part`` turns continues in further parts. Rows without a
    ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    turns = stored(numbered_turns(turns.where("conv_id is not null")), "turns")
    plain = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    rendered = F.concat(F.lit("<|"), plain(F.coalesce("role", F.lit("user"))), F.lit("|>\n"), plain(F.coalesce("text", F.lit(""))), F.lit("\n<|end|>\n"))
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id", F.floor((F.col("place") - 1) / turns_per_part).cast("int").alias("part"))
        .agg(F.count(F.lit(1)).alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", rendered.alias("text")))).alias("turns"))
        .select("conv_id", "part", "n_turns", F.array_join(F.col("turns.text"), "").alias("text"))
    )
