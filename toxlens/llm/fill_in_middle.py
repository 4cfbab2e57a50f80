"""Training texts for filling in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and the middle
moves to the end, so that a model learns to write it from what surrounds it.
Texts are read from compressed frames: only the frames that a cut goes through
are opened to move the pieces, and the others are passed on as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.llm.rows import append_columns, free_name
from toxlens.llm.text_frames import FramedText

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", frames: str = "frames", seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``docs`` holds texts in the column ``frames``, as ``with_frames`` makes them
    with ``marks=MARKS``.
    ``n`` is the number of lines. ``output`` lists zstandard frames that follow
    each other; every mark is one of its own (see ``output_text``). ``form`` is

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle,
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` % of the others,
    * ``plain``: the text unchanged, if it is empty, holds a mark itself or is not among the ``percent`` % to cut.

    A digest of ``seed`` and ``doc_id`` decides where a text is cut and its
    form, so rows with equal id and text are equal in the output; a null id
    counts as the empty string. The lengths in code points are null for plain
    texts. Input columns named like an added one are replaced.
    """
    joined = free_name(docs, "drawn")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    marks = [m.encode() for m in MARKS]

    def start():
        tools = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        prefix_mark, suffix_mark, middle_mark = (tools[0].compress(m) for m in marks)

        def arrange(row: dict) -> tuple:
            text = FramedText(row["frames"] or [], *tools)
            n = text.units[-1]
            h = [int(row["draw"][k : k + 8], 16) for k in (0, 8, 16, 24)]
            if not n or h[2] % 100 >= percent or any(f["marked"] for f in text.frames):
                return n, "plain", None, None, [f["data"] for f in text.frames]
            ends = (0, 0, 0), *(text.cut(u) for u in sorted((h[0] % (n + 1), h[1] % (n + 1)))), text.cut(n)
            prefix, middle, suffix = (text.between(a, b) for a, b in zip(ends, ends[1:]))
            chars = ends[1][2], ends[2][2] - ends[1][2]
            if h[3] % 100 < suffix_first:
                return n, "spm", *chars, [suffix_mark, *suffix, prefix_mark, *prefix, middle_mark, *middle]
            return n, "psm", *chars, [prefix_mark, *prefix, suffix_mark, *suffix, middle_mark, *middle]

        kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())
        return lambda rows: [pa.array(column, kind) for column, kind in zip(zip(*map(arrange, rows)) if rows else [[]] * 5, kinds)]

    rows = docs.withColumn(joined, F.struct(F.col(frames).alias("frames"), draw.alias("draw"))).drop(frames)
    return append_columns(rows, joined, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output array<binary>", start).drop(joined)


def in_order(output: list[bytes], form: str, decompress) -> Iterator[bytes]:
    """The pieces of the original text, rebuilt from ``output`` and ``form``, one frame at a time."""
    if form == "plain":
        yield from map(decompress, output)
        return
    places, order = {}, "PSM" if form == "psm" else "SPM"
    marks = dict(zip("PSM", (m.encode() for m in MARKS)))
    longest = max(map(len, output[:1]))  # a mark's frame is no longer than the first one, which is a mark
    for k, frame in enumerate(output):
        if len(places) < 3 and len(frame) <= longest and decompress(frame) == marks[order[len(places)]]:
            places[order[len(places)]] = k
    ends = {a: places[b] for a, b in zip(order, order[1:])} | {"M": len(output)}
    for piece in "PMS":
        yield from map(decompress, output[places[piece] + 1 : ends[piece]])


def with_digests(arranged: DataFrame) -> DataFrame:
    """``arranged`` with ``output_sha256`` and ``restored_sha256``: of the new text, and of the original rebuilt from it.

    Frames are opened one by one, so a text is never whole in memory. Input
    columns with these names are replaced.
    """
    both = free_name(arranged, "arranged")

    def start():
        decompress = zstandard.ZstdDecompressor().decompress

        def digest(pieces: Iterator[bytes]) -> str:
            total = hashlib.sha256()
            for piece in pieces:
                total.update(piece)
            return total.hexdigest()

        return lambda rows: [
            pa.array([digest(map(decompress, r["output"])) for r in rows], pa.string()),
            pa.array([digest(in_order(r["output"], r["form"], decompress)) for r in rows], pa.string()),
        ]

    return append_columns(arranged.withColumn(both, F.struct("output", "form")), both, "output_sha256 string, restored_sha256 string", start).drop(both)


def output_text(arranged: DataFrame, output: str = "text") -> DataFrame:
    """``arranged`` with its frames opened and joined into one text, in a column named ``output``."""

    def start():
        decompress = zstandard.ZstdDecompressor().decompress
        return lambda rows: [pa.array([b"".join(map(decompress, r)).decode("utf-8", "surrogatepass") for r in rows], pa.string())]

    return append_columns(arranged, "output", f"`{output}` string", start).drop("output")
