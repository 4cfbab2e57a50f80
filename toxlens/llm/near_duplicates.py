"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

Two random permutations give all signature coordinates: the first shuffles the
shingles, the second is applied again and again, each time shifted by one more
place. Bands of coordinates put similar documents into shared buckets. Links
are confirmed on the full shingle sets, in two steps:

1. each document is compared with the smallest document of its buckets, which
   settles most groups with a few comparisons per document;
2. buckets that still hold several components are compared in full if they are
   small. In a large one, each document is compared with the smallest again, and
   what the two do not share decides who else can be alike (see
   ``differences``). These documents form new, smaller buckets.

Every pair that shares a bucket ends up in one component, compared, or shown to
be unlike without comparing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from toxlens.operators.components import connected_components, stored
from toxlens.llm.rows import append_columns, in_parts

#: Most documents, and most shingles of all of them together, that are compared with each other in one task.
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000
#: Most work of such a comparison: the square of the number of documents times their shingles.
BLOCK_WORK = 2.5e11
#: Pairs with one document that a task compares before another task gets a copy of it.
PAIRS = 1000

Signature = Callable[[np.ndarray, int], np.ndarray]


class WordCodes(dict):
    """64-bit code of each word, kept for words seen before."""

    LIMIT = 200_000

    def __missing__(self, word: str | bytes) -> int:
        data = word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass")
        code = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")
        if len(self) < self.LIMIT:
            self[word] = code
        return code


CODES = WordCodes()


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Code of the ``size`` words that start at each place of ``codes``, as far as there are as many."""
    count = max(0, len(codes) - size + 1)
    mixed = np.full(count, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ codes[k : count + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct codes of the ``words``-word shingles of ``text``.

    A-Z count as a-z; words end at ASCII white space. A text with fewer words
    is one shingle; a text without words has none.
    """
    # bytes.lower and bytes.split know ASCII letters and white space only, as wanted here.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(CODES.__getitem__, tokens), np.uint64, len(tokens))
    return np.unique(shingles(codes, min(words, len(codes)))) if len(codes) else codes


def shuffled(codes: np.ndarray) -> np.ndarray:
    """The first permutation: places of shingle codes among the 32-bit integers."""
    return (codes * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)


def permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers (each step can be undone)."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def circulant_signature(codes: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates: coordinate k is the minimum under the second permutation shifted k places."""
    first = shuffled(codes)
    out = np.empty(size, np.uint32)
    step = max(1, 65_536 // len(first))
    for k in range(0, size, step):
        shifts = np.arange(k, min(size, k + step), dtype=np.uint32)
        out[k : k + step] = permuted(first[None, :] + shifts[:, None]).min(axis=1)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of the signature; equal keys mean equal bands of the same number."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T.astype(np.uint64):
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of places in ``sets`` that are alike and join different ``labels``, only as many as it takes."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.r_[True, flat[1:] != flat[:-1]]
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1  # shingles of one document only add nothing in common
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    either = sizes[:, None] + sizes[None, :] - common
    labels, found = labels.copy(), []
    for i, j in np.argwhere(np.triu((100 * common >= percent * either) & (labels[:, None] != labels[None, :]), 1)).tolist():
        if labels[i] != labels[j]:
            labels[labels == labels[j]] = labels[i]
            found.append((i, j))
    return found


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection holds at least ``percent`` % of the union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def differences(codes: np.ndarray, head: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int, int]:
    """Whether ``codes`` and ``head`` are alike, the shingles that only one of them holds, and how many of these are keys.

    Call these shingles D. The D of two documents, taken from the same head,
    tell how the two differ from each other: in what only one D holds. A document
    that is unlike the head and alike to another one therefore shares much of
    its D with that one. If the D of all documents are put in one order, the two
    have one of their first shingles in common, so only these are keys. The last
    two numbers say how many: for any partner, and for partners unlike the head.
    A document that is like the head has only partners unlike it.
    """
    found = np.concatenate((np.setdiff1d(codes, head, assume_unique=True), np.setdiff1d(head, codes, assume_unique=True)))
    n, low, high = len(found), 100 - percent, 100 + percent
    beyond = high * n - low * (len(codes) + len(head))
    second = n - max(0, (high * n - low * (len(codes) - len(head))) // (2 * high))
    first = n + 1 - max(1, -(-beyond // 200)) if beyond > 0 else second
    return beyond <= 0, found, max(0, first), max(0, min(first, second))


def signatures(docs: DataFrame, sign: Signature, doc_id: str, text: str, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, content`` (digest of the shingle set) and ``keys`` (one per band) of every row."""

    def start():
        def work(texts):
            sizes, digests, keys = [], [], []
            for t in texts:
                s = shingle_set(t, words)
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                keys.append(band_keys(sign(s, bands * rows), bands) if len(s) else None)
            return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]

        return work

    rows_in = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return append_columns(rows_in, "text", "n_shingles long, content binary, keys array<long>", start).drop("text")


def compared_pairs(pairs: DataFrame, texts: DataFrame, added: str, compare: Callable[[np.ndarray, np.ndarray], tuple], words: int) -> DataFrame:
    """``pairs`` (``a, b``) with the columns ``added``, which ``compare`` makes of both shingle sets.

    Many pairs may have one ``b``. They are dealt out with a copy of its text for every ``PAIRS`` of them.
    """
    counts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PAIRS).cast("int").alias("copies"))
    heads = counts.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").select(
        "b", "text_b", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    )
    dealt = pairs.join(counts, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("copies")).cast("int").alias("copy"))
    both = dealt.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(heads, ["b", "copy"])
    schema = StructType.fromDDL(f"a long, b long, {added}")
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple = (None, None)
        for batch in in_parts(batches):
            found = []
            for a, b, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                if last[0] != text_b:  # the join brings the pairs of one head together
                    last = (text_b, shingle_set(text_b, words))
                found.append((a, b, *compare(shingle_set(text_a, words), last[1])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*found) if found else [[]] * len(kinds), kinds)], schema=kinds)

    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, schema)


def alike_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full shingle sets are alike."""
    return compared_pairs(pairs, texts, "alike boolean", lambda a, b: (alike(a, b, percent),), words).where("alike").select("a", "b")


def compared_with_heads(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` of a document ``a`` and the head ``b`` of its bucket, with their ``differences``."""

    def compare(a: np.ndarray, b: np.ndarray) -> tuple:
        like, found, first, second = differences(a, b, percent)
        return like, found.view(np.int64), first, second

    return compared_pairs(pairs, texts, "alike boolean, keys array<long>, any_partner int, unlike_partner int", compare, words)


def mixed_buckets(members: DataFrame) -> DataFrame:
    """``members`` (``bucket, node, label, size, distance``) of buckets with several labels, and whether each is ``small``.

    Of buckets with the same members, one is kept.
    """
    size = F.count(F.lit(1)), F.sum("size")
    kept = (
        members.groupBy("bucket")
        .agg(
            F.min("label").alias("low"),
            F.max("label").alias("high"),
            size[0].alias("n"),
            ((size[0] <= BLOCK) & (size[1] <= BLOCK_SHINGLES) & (size[0].cast("double") * size[0] * size[1] <= BLOCK_WORK)).alias("small"),
            F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
            F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("check"),
        )
        .where("low <> high")
        .groupBy("n", "members", "check")
        .agg(F.min(F.struct("bucket", "small")).alias("kept"))
        .select("kept.*")
    )
    return stored(members.join(kept, "bucket"), "mixed-buckets")


def links_in_small_buckets(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of different labels, from comparing all of a bucket."""

    def compare(group: pa.Table) -> pa.Table:
        sets = [shingle_set(t, words) for t in group["text"].to_pylist()]
        nodes = group["node"].to_numpy()
        found = spanning_links(sets, group["label"].to_numpy(), percent)
        a, b = np.array(found or np.zeros((0, 2)), np.int64).T
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return members.select("bucket", "node", "label").join(texts, "node").groupBy("bucket").applyInArrow(compare, "a long, b long")


def buckets_by_difference(compared: DataFrame, labels: DataFrame) -> DataFrame:
    """New buckets of the documents that may still be alike, after each was compared with the head of its bucket.

    Rare differences come first, so that those which most copies of a text share
    are seldom keys. A bucket needs two documents unlike the head, or one of them
    and a document like the head that can be its partner.
    """
    counts = compared.select("b", F.explode("keys").alias("key")).groupBy("b", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
    common = counts.groupBy("b").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).getField("key").alias("common"))
    last = F.coalesce("common", F.array().cast("array<long>"))
    ordered = F.concat(F.array_except("keys", last), F.array_intersect(last, "keys"))
    distance = F.size("keys").alias("distance")
    keyed = compared.join(common, "b", "left").select("a", "b", "alike", "unlike_partner", distance, F.posexplode(F.slice(ordered, F.lit(1), F.col("any_partner"))).alias("at", "key"))
    keyed = keyed.select(F.xxhash64("b", "key").alias("bucket"), F.col("a").alias("node"), "distance", "alike", (F.col("at") < F.col("unlike_partner")).alias("partner"))
    open_ones = (
        keyed.groupBy("bucket")
        .agg(F.count_if(~F.col("alike")).alias("unlike"), F.count_if("alike").alias("like"), F.count_if(F.col("partner") & ~F.col("alike")).alias("partners"))
        .where("partners > 1 or (unlike > 0 and like > 0)")
        .select("bucket")
    )
    return keyed.join(open_ones, "bucket").groupBy("bucket", "node").agg(F.min("distance").alias("distance")).join(labels, "node")


def merged_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node, label, size``) after ``links`` joined some of the components."""
    known = labels.where("node <> label").select(F.col("node").alias("a"), F.col("label").alias("b"))
    found = connected_components(links.union(known))
    return stored(labels.join(found, "node", "left").select("node", F.coalesce("component", "label").alias("label"), "size"), "labels")


def links_in_mixed_buckets(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents that share a bucket but no label yet.

    ``members`` has one row per ``bucket`` and ``node``, with the ``label`` of the
    document's component and its number of shingles, ``size``. A bucket's head is
    done with once all others were compared with it, so buckets shrink until
    they are small or empty. Links found on the way join components at once, which
    closes the buckets that now hold a single one. The next head is the document
    nearest to the last: an original is nearer to each of its copies than these
    are to each other, so it soon links them.
    """
    labels = members.select("node", "label", "size").distinct()
    members = members.withColumn("distance", F.lit(0))
    found = []
    while True:
        members = mixed_buckets(members)
        links = links_in_small_buckets(members.where("small"), texts, words, percent)
        large = members.where("not small")
        if large.isEmpty():
            found.append(links)
            break
        heads = large.groupBy("bucket").agg(F.min(F.struct("distance", "node")).getField("node").alias("b"))
        pairs = large.join(heads, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
        compared = stored(compared_with_heads(pairs, texts, words, percent), "compared")
        found.append(stored(links.union(compared.where("alike").select("a", "b")), "links"))
        labels = merged_labels(labels, found[-1])
        members = buckets_by_difference(compared, labels)
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def group_alike(docs: DataFrame, sign: Signature, words: int, percent: int, bands: int, rows: int, doc_id: str, text: str) -> DataFrame:
    """``near_duplicates`` with the signature function ``sign``."""
    signed = stored(signatures(docs, sign, doc_id, text, words, bands, rows), "signatures")
    distinct = signed.where("n_shingles > 0 and doc_id is not null").groupBy("content", "keys").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size"))
    rows_of_buckets = distinct.select("node", "size", F.explode("keys").alias("bucket"))
    heads = rows_of_buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    buckets = stored(rows_of_buckets.join(heads, "bucket"), "buckets")
    live = buckets.select("node").distinct()
    texts = stored(docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")).join(live, "node"), "texts")

    pairs = buckets.where("node <> head").groupBy("node").agg(F.array_distinct(F.array(F.min("head"), F.max("head"))).alias("heads"))
    links = stored(alike_pairs(pairs.select(F.col("node").alias("a"), F.explode("heads").alias("b")), texts, words, percent), "links")
    labelled = buckets.join(connected_components(links), "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("label"), "size")
    more = stored(links_in_mixed_buckets(labelled, texts, words, percent), "links")
    found = connected_components(links.union(more))

    # Copies of one shingle set follow their smallest document.
    copies = distinct.select("content", "node").join(found, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "content")
        .join(copies, "content", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
            F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 32, rows: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` % of
    their union. ``component_id`` is the smallest ``doc_id`` reachable over links
    and ``kept`` marks it. ``bands`` and ``rows`` set how surely a pair at the
    threshold shares a bucket: it is missed with probability
    ``(1 - similarity ** rows) ** bands``.

    Texts without words are linked with nothing. Rows that share a ``doc_id``
    are one document. A row with a null ``doc_id`` takes part in no group: its
    component is null and it is kept.
    """
    return group_alike(docs, circulant_signature, words, percent, bands, rows, doc_id, text)
