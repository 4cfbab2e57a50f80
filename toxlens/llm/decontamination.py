"""Search for benchmark items inside documents, by containment.

An item is a few dozen words and a document may be thousands, so their MinHash
signatures would never agree. The items are therefore partitioned by size, and
the documents are read once per size class in windows of twice that size. An
item lies in one of these windows as a whole and makes up a fair part of it,
so they share signature coordinates almost surely. Candidates are confirmed by
the exact share of the item's shingles that the whole document holds.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.llm.near_duplicates import CODES, circulant_signature, permuted, shingles, shuffled
from toxlens.llm.rows import append_columns, free_name
from toxlens.operators.components import stored

WORD = re.compile(r"\w+")
#: Signature coordinates. A window and an item at containment 0.8 agree in one with probability 0.19 or more.
COORDINATES = 64
#: Most items, and most bytes of their text, that are searched for in one pass over the documents.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 32_000_000
ITEMS = "array<struct<item_id: bigint, containment: double>>"


def word_codes(text: str | None) -> np.ndarray:
    """Code of each word of ``text``: lower-case letters, digits and underscores."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))


class ItemIndex:
    """Signatures of one block of items, by shingle width and size class.

    Items with fewer than ``words`` words are one shingle of that many words.
    Items without words are found nowhere.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], words: int, least: float) -> None:
        self.least = least
        self.ids: list[int | None] = []
        self.sets: list[np.ndarray] = []
        found: dict[int, dict[int, list[np.ndarray]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            codes = word_codes(text)
            if len(codes):
                width = min(words, len(codes))
                own = np.unique(shingles(codes, width))
                size = (len(own) - 1).bit_length()
                signature = circulant_signature(own, COORDINATES)
                found[width][size].append(np.stack([self.keys(signature, np.arange(COORDINATES)), np.full(COORDINATES, len(self.ids), np.uint64)]))
                self.ids.append(item)
                self.sets.append(own)
        self.classes: dict[int, dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for width, sizes in found.items():
            self.classes[width] = {}
            for size, parts in sizes.items():
                keys, owners = np.concatenate(parts, axis=1)
                order = np.argsort(keys, kind="stable")
                seen = np.zeros(1 << min(25, int(len(keys) * 32).bit_length()), bool)
                seen[self.slots(keys, len(seen))] = True
                self.classes[width][size] = keys[order], owners[order].astype(np.int64), seen

    @staticmethod
    def keys(values: np.ndarray, coordinate: np.ndarray) -> np.ndarray:
        return values.astype(np.uint64) | coordinate.astype(np.uint64) << np.uint64(32)

    @staticmethod
    def slots(keys: np.ndarray, size: int) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - size.bit_length())).astype(np.int64)

    def windows(self, codes: np.ndarray, width: int):
        """Candidates as ``(first word, last word, item)`` places: windows and items that share a coordinate."""
        every = shuffled(shingles(codes, width))
        classes = self.classes[width]
        top = max(classes)
        coordinate = np.arange(COORDINATES, dtype=np.uint32)[:, None]
        # Pieces overlap by one window of the largest class.
        reach = 2 << top
        piece = max(4096, 4 * reach)
        for begin in range(0, max(1, len(every) - reach), piece - reach):
            part = every[begin : begin + piece]
            if not len(part):
                return
            least = permuted(part[None, :] + coordinate)
            for size in range(top + 1):
                if size:
                    if least.shape[1] % 2:
                        least = np.pad(least, ((0, 0), (0, 1)), constant_values=np.iinfo(np.uint32).max)
                    least = np.minimum(least[:, ::2], least[:, 1::2])
                if size in classes:
                    pairs = np.minimum(least[:, :-1], least[:, 1:]) if least.shape[1] > 1 else least
                    keys, owners, seen = classes[size]
                    own = self.keys(pairs, coordinate)
                    k, at = np.nonzero(seen[self.slots(own, len(seen))])
                    own = own[k, at]
                    low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
                    for a, b, place in zip(low[high > low].tolist(), high[high > low].tolist(), at[high > low].tolist()):
                        first = begin + (place << size)
                        for item in set(owners[a:b].tolist()):
                            yield first, first + (2 << size) + width, item

    def search(self, texts: list[str | None]) -> list[list[tuple[int | None, float]]]:
        """Items that each text contains, with the share of their shingles found in the whole text."""
        codes = [word_codes(t) for t in texts]
        ends = np.cumsum([len(c) for c in codes])
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        out: list[list[tuple[int | None, float]]] = [[] for _ in texts]
        for width in self.classes:
            # The texts are read as one; what lies across two of them is not confirmed in either.
            candidates = set()
            for first, last, item in self.windows(flat, width):
                a, b = np.searchsorted(ends, (first, last), side="right")
                candidates.update((text, item) for text in range(a, min(b + 1, len(texts))))
            own, last = None, -1
            for text, item in sorted(candidates):
                if text != last:
                    own, last = np.unique(shingles(codes[text], width)), text
                share = np.isin(self.sets[item], own, assume_unique=True).mean()
                if share >= self.least:
                    out[text].append((self.ids[item], float(share)))
        return out


def with_items(docs: DataFrame, index: Broadcast, text: str, output: str) -> DataFrame:
    """``docs`` with ``output``: the items of one ``ItemIndex`` that each text contains, by id, null last."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def start():
        def work(texts):
            found = [m for k in range(0, len(texts), 64) for m in index.value.search(texts[k : k + 64])]
            return [pa.array([[{"item_id": i, "containment": c} for i, c in sorted(m, key=lambda f: (f[0] is None, f[0] or 0, f[1]))] for m in found], kind)]

        return work

    return append_columns(docs, text, f"`{output}` {ITEMS}", start)


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8, item_id: str = "item_id", text: str = "text", output: str = "items") -> DataFrame:
    """``docs`` with ``output``: the benchmark items that each text contains, with their containment.

    An item counts as contained when at least ``least`` of its distinct
    ``words``-word shingles occur in the text, wherever they stand. Case and
    punctuation do not matter. The items are searched for in blocks of bounded
    size, each in one pass over ``docs``. One block needs no shuffle; of several,
    one is in memory at a time, and what it finds is stored. Null and empty texts
    contain nothing. Items with a null id are searched for too and returned with
    a null ``item_id``. An input column named like ``output`` is replaced.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).distinct()
    rows, size = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    own = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    index = lambda block: ItemIndex([tuple(r) for r in wanted.where(own == block).orderBy("id", "text").collect()], words, least)
    if blocks == 1:
        return with_items(docs, spark.sparkContext.broadcast(index(0)), text, output)

    # What a text contains depends on the text alone, so its digest carries the finds of each block.
    key, finds = free_name(docs, "key"), None
    for block in range(blocks):
        shared = spark.sparkContext.broadcast(index(block))
        found = with_items(docs.select(F.col(text).alias("text")), shared, "text", "found").where(F.size("found") > 0)
        found = stored(found.groupBy(F.md5("text").alias(key)).agg(F.any_value("found").alias("found")), "leaks")
        shared.destroy()
        finds = found if finds is None else finds.union(found)
    unnamed_last = lambda m: F.struct(m["item_id"].isNull().alias("unnamed"), m["item_id"].alias("item_id"), m["containment"].alias("containment"))
    ordered = F.array_sort(F.transform(F.flatten(F.collect_list("found")), unnamed_last))
    finds = finds.groupBy(key).agg(F.transform(ordered, lambda m: F.struct(m["item_id"].alias("item_id"), m["containment"].alias("containment"))).alias(output))
    joined = docs.drop(output).withColumn(key, F.md5(text)).join(finds, key, "left").drop(key)
    return joined.withColumn(output, F.coalesce(output, F.array().cast(ITEMS)))
