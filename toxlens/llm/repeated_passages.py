"""Removal of passages that occur more than once in a corpus, by suffix arrays.

A passage is any string of ``length`` bytes that also starts anywhere else. No
suffix array of a whole corpus fits a task, so the windows of ``length`` bytes
are first dealt into groups that equal windows always share: the key of a
window is the least hash among the shorter strings inside it. Neighbouring
windows mostly share it too and travel as one span of text. Only spans whose
key occurs elsewhere are cut out, one copy of each, and sorted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxlens.operators.components import stored
from toxlens.llm.rows import free_name, in_parts
from toxlens.llm.suffixes import repeated_windows

#: Bytes of spans with one key that go to a suffix array. An array covers less than twice as many.
CHUNK = 300_000
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.array([chr(b).isspace() and b < 128 for b in range(256)])
WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")


def rolling_hashes(data: bytes, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes at every place; ``size`` is 8 times a power of two."""
    words = np.ndarray((len(data) - 7,), np.uint64, data, 0, (1,))
    h = words * ODD
    h ^= h >> np.uint64(32)
    step = 8
    while step < size:
        h = h[:-step] * np.uint64(0xD6E8FEB86659FD93) + h[step:]
        h ^= h >> np.uint64(29)
        h *= ODD
        step *= 2
    h ^= h >> np.uint64(32)
    return h


def inner_size(length: int) -> int:
    """Size of the strings whose hashes key a window: 8 times a power of two, a third of it at most."""
    size = 8
    while size * 6 <= length:
        size *= 2
    return size


def key_places(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the inner strings of ``data``, and where the least one of each window begins.

    Equal windows have theirs at the same distance, whatever surrounds them.
    """
    h = rolling_hashes(data, inner_size(length))
    windows, width = len(data) - length + 1, length - inner_size(length) + 1
    # The upper half of the hash decides, then the first place.
    marked = h >> np.uint64(32) << np.uint64(32) | np.arange(len(h), dtype=np.uint64)
    blocks = np.full(-(-len(h) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(h)] = marked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows])
    return h, (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def keyed_spans(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``data`` with one key: first window, window after the last, key, places of the key."""
    if len(data) < length:
        return tuple(np.zeros((4, 0), np.int64))
    h, place = key_places(data, length)
    moves = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    keys = h[place[moves]]
    new = np.r_[True, keys[1:] != keys[:-1]]
    first = moves[new]
    places = np.diff(np.r_[np.flatnonzero(new), len(moves)])
    return first, np.r_[first[1:], len(place)], keys[new].view(np.int64), places


def narrow_pieces(data: bytes, length: int, width: int) -> Iterator[tuple[int, bytes, bytes]]:
    """``data`` in runs of up to ``width`` windows: first window, the bytes that key it, and its text.

    Windows belong together by their distance to the place of their key, so equal
    windows fall into pieces with equal keys. The key is what the windows of a
    whole piece have in common.
    """
    _, place = key_places(data, length)
    cell = (place - np.arange(len(place))) // width
    cuts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (cell[1:] != cell[:-1])]).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(place)]):
        start = int(place[a] - cell[a] * width)
        yield a, data[start : start + length - width + 1], data[a : b + length - 1]


def spans_of(docs: DataFrame, length: int) -> DataFrame:
    """The keyed spans of every row of ``docs`` (``place, text``), with a digest of their bytes."""
    schema = pa.schema([("place", pa.binary()), ("first", pa.int32()), ("last", pa.int32()), ("key", pa.int64()), ("places", pa.int32()), ("digest", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            columns: list[list] = [[] for _ in schema]
            for place, text in zip(batch["place"].to_pylist(), batch["text"].to_pylist()):
                data = (text or "").encode()
                first, last, key, places = keyed_spans(data, length)
                digests = [hashlib.blake2b(data[a : b + length - 1], digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())]
                for column, values in zip(columns[1:], (first, last, key, places)):
                    column.append(values)
                columns[0] += [place] * len(first)
                columns[5] += digests
                if len(columns[5]) > 100_000:
                    yield packed(columns)
                    columns = [[] for _ in schema]
            if columns[5]:
                yield packed(columns)

    def packed(columns: list[list]) -> pa.RecordBatch:
        arrays = [pa.array(c if f.type == pa.binary() else np.concatenate(c), f.type, safe=False) for c, f in zip(columns, schema)]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    return docs.mapInArrow(cut, "place binary, first int, last int, key long, places int, digest binary")


RANGES = "digest binary, start int, stop int"


def covered(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges that the windows starting at ``windows`` (ascending) cover together."""
    if not len(windows):
        return windows, windows
    gap = np.diff(windows) > length
    return windows[np.r_[True, gap]], windows[np.r_[gap, True]] + length


def repeated_in_spans(spans: DataFrame, length: int) -> DataFrame:
    """Byte ranges of each span covered by repeated windows, from suffix arrays over spans of equal keys.

    ``spans`` has one row per distinct span: ``key, digest, copies, data``. The
    windows of a span that occurs twice are all repeated; it is sorted once, for
    the windows that others share with it.
    """

    def sort(rows: list[tuple]) -> Iterator[tuple]:
        data = b"".join(r[3] for r in rows)
        sizes = np.array([len(r[3]) for r in rows])
        begins = np.cumsum(sizes) - sizes
        starts = np.arange(len(data))[np.repeat(begins + sizes - length, sizes) >= np.arange(len(data))]
        found = repeated_windows(data, starts, length)
        cuts = np.searchsorted(found, np.r_[begins, len(data)])
        for k, (_, digest, copies, text) in enumerate(rows):
            own = found[cuts[k] : cuts[k + 1]] - begins[k]
            for a, b in zip(*covered(own, length)) if copies < 2 else [(0, len(text))]:
                yield digest, int(a), int(b)

    def sort_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[1] == rows[-1][1]:
                    continue  # repeated rows of a table give the same span twice
                if size > CHUNK and row[0] != rows[-1][0]:
                    out += sort(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
            yield ranges(out)
        if rows:
            yield ranges(sort(rows))

    def ranges(found) -> pa.RecordBatch:
        digest, start, stop = zip(*found) if (found := list(found)) else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["digest", "start", "stop"])

    ordered = spans.select("key", "digest", "copies", "data").repartition("key").sortWithinPartitions("key", "digest")
    return ordered.mapInArrow(sort_all, RANGES)


def union(ranges: list[dict]) -> list[tuple[int, int]]:
    """The runs of bytes that ``ranges`` (ascending by start) cover together."""
    out: list[tuple[int, int]] = []
    for part in ranges:
        if out and part["start"] <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], part["stop"])
        else:
            out.append((part["start"], part["stop"]))
    return out


def merged(ranges: DataFrame) -> DataFrame:
    """``ranges`` with overlapping and touching ones of a span put together, so that pieces do not multiply."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, *r) for d, parts in zip(batch["digest"].to_pylist(), batch["ranges"].to_pylist()) for r in union(parts)]
            digest, start, stop = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(start, pa.int32()), pa.array(stop, pa.int32())], names=["digest", "start", "stop"])

    grouped = ranges.groupBy("digest").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("ranges"))
    return grouped.mapInArrow(merge, RANGES)


def repeated_in_wide_groups(spans: DataFrame, length: int, width: int = 16) -> DataFrame:
    """The same for keys whose distinct spans are too large together for one suffix array.

    Their spans are cut into narrow pieces, whose keys leave far fewer that
    differ. Where even these are many, as around the edge of a passage found
    everywhere, every window becomes a piece of its own, and equal pieces are
    simply counted.
    """

    kinds = pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lambda data: hashlib.blake2b(data, digest_size=16).digest()
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["span", "first", "key", "digest", "copies", "data"])
        rows: list[tuple] = []
        for batch in in_parts(batches, rows=100):
            for span, copies, data in zip(*(batch[c].to_pylist() for c in ("digest", "copies", "data"))):
                seen = set()  # text that repeats itself gives many equal pieces; one of them carries the bytes
                for first, key, text in narrow_pieces(data, length, width):
                    digest = short(text)
                    rows.append((span, first, short(key), digest, copies, None if digest in seen else text))
                    seen.add(digest)
                    if len(rows) == 10_000:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    whole = spans.select("digest", "copies", "data").dropDuplicates(["digest"])
    pieces = stored(whole.mapInArrow(cut, "span binary, first int, key binary, digest binary, copies long, data binary"), "pieces")
    distinct = pieces.groupBy("key", "digest").agg(F.sum("copies").alias("copies"), F.any_value("data", True).alias("data"))
    keys = distinct.groupBy("key").agg(F.sum("copies").alias("n"), (F.sum(F.length("data")) > (CHUNK if width > 1 else 1 << 62)).alias("wide")).where("n > 1").drop("n")
    found = repeated_in_all_groups(stored(distinct.join(keys, "key"), "texts"), length, 1)
    return merged(pieces.join(found, "digest").select(F.col("span").alias("digest"), (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop")))


def repeated_in_all_groups(spans: DataFrame, length: int, width: int = 16) -> DataFrame:
    """Repeated byte ranges of ``spans``, by suffix arrays where ``wide`` is false and by narrow pieces elsewhere."""
    found = repeated_in_spans(spans.where("not wide"), length)
    wide = spans.where("wide")
    return found if wide.isEmpty() else found.union(repeated_in_wide_groups(wide, length, width))


def short_passages(text: str, words: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte, and byte after the last, of every ``words`` whole words of ``text`` that take less than ``length`` bytes."""
    # White space outside ASCII becomes as many plain spaces as it has bytes.
    data = (text if text.isascii() else WIDE_SPACE.sub(lambda m: " " * len(m[0].encode()), text)).encode()
    inside = np.r_[False, ~SPACE[np.frombuffer(data, np.uint8)], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[: max(0, len(edges) - 2 * words + 2) : 2], edges[2 * words - 1 :: 2]
    short = last - first < length
    return first[short], last[short]


def repeated_short_passages(docs: DataFrame, words: int, length: int) -> DataFrame:
    """``place, range`` of every ``words`` whole words that take less than ``length`` bytes and occur more than once.

    Few places of ordinary text have words that short, so each is a row and equal ones are counted.
    """
    names = ["place", "start", "stop", "digest"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            for place, text in zip(batch["place"].to_pylist(), batch["text"].to_pylist()):
                first, last = short_passages(text or "", words, length)
                data = (text or "").encode() if len(first) else b""
                for k in range(0, len(first), 100_000):
                    a, b = first[k : k + 100_000], last[k : k + 100_000]
                    digests = [hashlib.blake2b(data[i:j], digest_size=16).digest() for i, j in zip(a.tolist(), b.tolist())]
                    arrays = [pa.array([place] * len(a), pa.binary()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(digests, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays, names=names)

    found = stored(docs.mapInArrow(cut, "place binary, start int, stop int, digest binary"), "short-passages")
    repeated = found.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest")
    return found.join(repeated, "digest").select("place", F.struct("start", "stop").alias("range"))


def repeated_ranges(docs: DataFrame, length: int, words: int | None = None) -> DataFrame:
    """``place, ranges``: the byte ranges that repeated passages cover, for each row of ``docs`` (``place, text``) with any."""
    spans = stored(spans_of(docs, length), "spans")
    keys = spans.groupBy("key").agg(F.sum("places").alias("n")).where("n > 1").select("key")
    spans = stored(spans.join(keys, "key"), "spans")
    distinct = spans.groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("place", "first", "last")).alias("at"))
    variants = distinct.groupBy("key").agg((F.sum(F.col("at.last") - F.col("at.first") + length - 1) > CHUNK).alias("wide"))
    cut = F.substring(F.col("text").cast("binary"), F.col("at.first") + 1, F.col("at.last") - F.col("at.first") + length - 1)
    texts = distinct.join(variants, "key").withColumn("place", F.col("at.place")).join(docs, "place").select("key", "digest", "copies", "wide", cut.alias("data"))
    found = repeated_in_all_groups(stored(texts, "texts"), length)
    ranges = spans.join(found, "digest").select(
        "place", F.struct((F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop")).alias("range")
    )
    if words:
        ranges = ranges.union(repeated_short_passages(docs, words, length))
    return ranges.groupBy("place").agg(F.array_sort(F.collect_set("range")).alias("ranges"))


def kept_text(kept: str = "kept", n_removed: str = "n_removed") -> Column:
    """The bytes left by ``without_repeated_passages`` as text; what is left of a character that was cut apart goes."""
    whole = F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))
    return F.when(F.col(n_removed) > 0, whole).otherwise(F.col(kept).cast("string"))


def without_repeated_passages(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text", words: int | None = None) -> DataFrame:
    """``docs`` with ``kept``, its text in UTF-8 without repeated passages, and what went.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else in the table goes, in all places. With ``words``, so does every string
    of that many whole words, however short they are. Strings are judged on the input and
    never reach from one row into the next. Adds ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept`` (binary; it may begin inside
    a character). A null text counts as empty. Input columns named like an added
    one are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    place, ranges = free_name(docs, "place"), free_name(docs, "ranges")
    # Rows with equal id and text may share a place: they lose the same bytes.
    keyed = docs.withColumn(place, F.unhex(F.md5(F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(":"), F.coalesce(text, F.lit(""))))))
    found = repeated_ranges(keyed.select(F.col(place).alias("place"), F.col(text).alias("text")), length, words)
    joined = keyed.join(found.select(F.col("place").alias(place), F.col("ranges").alias(ranges)), place, "left").drop(place)

    at = [c.lower() for c in joined.columns]
    text_at, ranges_at = at.index(text.lower()), at.index(ranges.lower())

    names = [*docs.columns, *added]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for value, parts in zip(batch.column(text_at).to_pylist(), batch.column(ranges_at).to_pylist()):
                data, runs = (value or "").encode(), union(parts or [])
                kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
                rows.append((len(data), len(data) - len(kept), len(runs), kept))
            n_bytes, n_removed, n_spans, texts = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [c for i, c in enumerate(batch.columns) if i != ranges_at]
                + [pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(texts, pa.binary())],
                names=names,
            )

    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return joined.mapInArrow(remove, schema)
