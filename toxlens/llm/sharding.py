"""Shards of nearly equal bytes that keep equal texts together.

Texts are laid out in the order of their hash, cut into a fixed number of
cells, each a run of whole groups of equal texts. The smallest shard capacity
that still fits all cells, in order, into the given number of shards is found
by binary search, and the row of cells is cut under it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxlens.operators.components import stored

#: Cells of the hash order: 2 ** CELL_BITS. Only their sizes reach the driver.
CELL_BITS = 16
#: Parts of a shard in which rows are numbered side by side.
LANES = 1024


def fits(ends: list[int], first: int, shards: int, capacity: int) -> bool:
    """Whether the cells from ``first`` on fit into ``shards`` shards of ``capacity``, each filled as far as it goes."""
    for _ in range(shards):
        if first == len(ends):
            return True
        first = bisect_right(ends, (ends[first - 1] if first else 0) + capacity)
    return first == len(ends)


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut the row of ``sizes`` into ``shards`` runs so that the largest is as small as can be.

    Returns the first place of every run but the first. Under the least
    capacity, each run ends as near to an even share of what is left as the
    rest allows, so one large group does not leave later shards empty.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return [0] * (shards - 1)
    low, high = max(sizes), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(ends, 0, shards, middle):
            high = middle
        else:
            low = middle + 1
    cuts, first = [], 0
    for left in range(shards - 1, 0, -1):
        done = ends[first - 1] if first else 0
        share = done + (ends[-1] - done) / (left + 1)
        most = bisect_right(ends, done + low)
        cut = min(bisect_left(ends, share) + 1, most)
        if cut > first + 1 and share - ends[cut - 2] < ends[cut - 1] - share:
            cut -= 1
        first = cut if fits(ends, cut, left, low) else most
        cuts.append(first)
    return cuts


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    A row's ``size`` is its text in UTF-8 bytes plus ``overhead``. Equal texts
    share a shard; null counts as the empty text. No shard exceeds the least
    possible largest one by more than one cell. ``slot`` numbers the rows of a
    shard from 0 without gaps, in no particular order.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + overhead).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(content), 64 - CELL_BITS).cast("int").alias("cell"),
        ),
        "sizes",
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size")).orderBy("cell").collect()
    cuts = minimax_cuts([c["size"] for c in cells], shards)
    bounds = [cells[c]["cell"] if c < len(cells) else 1 << CELL_BITS for c in cuts]
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("cell"))) if bounds else F.lit(0)
    placed = rows.withColumn("shard", shard).withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).cast("int"))

    # One row per shard and lane, whatever the number of documents.
    lanes = placed.groupBy("shard", "lane").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lanes.select("shard", "lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "lane").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "lane"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).alias("slot"))
    )
