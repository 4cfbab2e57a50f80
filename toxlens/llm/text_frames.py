"""Texts stored as independent compressed frames, so that a place inside a long text is reached without the rest.

A frame holds whole lines and knows how many lines and characters the text has
up to its end. Frames that follow each other are again a valid zstandard stream.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from toxlens.llm.rows import append_columns

FRAMES = "array<struct<data: binary, units: bigint, chars: bigint, marked: boolean>>"


def characters(data: bytes) -> int:
    """Code points of a UTF-8 string."""
    return len(data.decode("utf-8", "surrogatepass"))


def frames_of(text: str, size: int, marks: list[bytes], compress) -> list[dict]:
    """``text`` in frames of about ``size`` bytes that end at the end of a line; a long line stays whole."""
    data = text.encode("utf-8", "surrogatepass")
    found, begin, units, chars = [], 0, 0, 0
    while begin < len(data):
        end = data.find(b"\n", begin + size - 1) + 1 or len(data)
        piece = data[begin:end]
        units += piece.count(b"\n") + (piece[-1:] != b"\n")
        chars += characters(piece)
        found.append({"data": compress(piece), "units": units, "chars": chars, "marked": any(m in piece for m in marks)})
        begin = end
    return found


def with_frames(docs: DataFrame, text: str = "text", output: str = "frames", size: int = 65_536, marks: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with its text replaced by compressed frames, in a column named ``output``.

    Every frame has its ``data`` and the lines (``units``) and code points
    (``chars``) of the text up to its end. ``marked`` tells whether one of the
    strings ``marks``, which must not hold a line end, occurs in it. Null and empty
    texts have no frames.
    """

    def start():
        compress = zstandard.ZstdCompressor(level=1).compress
        wanted = [m.encode() for m in marks]
        kind = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64()), ("marked", pa.bool_())]))
        return lambda texts: [pa.array([frames_of(t or "", size, wanted, compress) for t in texts], kind)]

    return append_columns(docs, text, f"`{output}` {FRAMES}", start).drop(text)


class FramedText:
    """One stored text. ``cut`` finds places in it, ``between`` gives the frames of a stretch."""

    def __init__(self, frames: list[dict], compressor: zstandard.ZstdCompressor, decompressor: zstandard.ZstdDecompressor) -> None:
        self.frames = frames
        self.compress, self.decompress = compressor.compress, decompressor.decompress
        self.units = [0, *(f["units"] for f in frames)]
        self.chars = [0, *(f["chars"] for f in frames)]

    def cut(self, unit: int) -> tuple[int, int, int]:
        """Where line number ``unit`` begins: its frame, the byte in it, and the code points before."""
        k = bisect_right(self.units, unit) - 1
        if self.units[k] == unit:
            return k, 0, self.chars[k]
        data, at = self.decompress(self.frames[k]["data"]), 0
        for _ in range(unit - self.units[k]):
            at = data.index(b"\n", at) + 1
        return k, at, self.chars[k] + characters(data[:at])

    def between(self, start: tuple[int, int, int], stop: tuple[int, int, int]) -> Iterator[bytes]:
        """The frames from ``start`` to ``stop``. Only those that are cut are compressed anew."""
        (first, a, _), (last, b, _) = start, stop
        if first == last:
            if a < b:
                yield self.compress(self.decompress(self.frames[first]["data"])[a:b])
            return
        yield self.compress(self.decompress(self.frames[first]["data"])[a:]) if a else self.frames[first]["data"]
        yield from (f["data"] for f in self.frames[first + 1 : last])
        if b:
            yield self.compress(self.decompress(self.frames[last]["data"])[:b])
