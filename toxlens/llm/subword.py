"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

All words of a batch lie in flat numpy arrays of symbols. A round finds the
best-ranked pair of each word with a segmented minimum, merges its occurrences
from the left, and closes the gaps; words without a known pair leave. The
round count is that of the most often merged word, not the number of words.
Words met before come from a bounded cache.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from toxlens.llm.rows import append_columns, slices

SPACE = "▁"
NONE = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """Merged symbol of each pair of symbols, as a hash table in numpy arrays."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self.bits = max(4, int(len(left) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        self.probes = 0
        while len(keys):
            self.probes += 1
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged symbol of each pair, NONE where there is none."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        found = np.where(self.keys[slots] == keys, self.values[slots], NONE)
        left_over = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] >= 0))
        for _ in range(self.probes - 1):
            if not len(left_over):
                break
            slots[left_over] = (slots[left_over] + 1) & ((1 << self.bits) - 1)
            here = self.keys[slots[left_over]]
            hit = here == keys[left_over]
            found[left_over[hit]] = self.values[slots[left_over[hit]]]
            left_over = left_over[~hit & (here >= 0)]
        return found


class PieceEncoder:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    Symbols are numbered by merge rank: the pieces in order of falling score,
    then every character as its code point above them. ``encode`` gives the ids
    that the sentencepiece library gives, with begin and end ids.
    """

    def __init__(self, model: bytes, cache_size: int = 250_000) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(size)]
        if not any(sp.is_byte(i) for i in range(size)):
            raise ValueError("the model has no byte fallback")
        if any(sp.is_unused(i) for i in range(size)):
            raise ValueError("models with unused pieces are not supported")
        score = np.array([sp.get_score(i) for i in range(size)])
        ids = np.array([i for i in np.argsort(-score, kind="stable") if not special[i]])
        pieces = [sp.id_to_piece(int(i)) for i in ids]
        rank = {p: r for r, p in enumerate(pieces)}
        self.base = len(pieces)
        self.ids = ids.astype("<u4")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.char_rank = {p: r for p, r in rank.items() if len(p) == 1}
        symbol = lambda s: rank.get(s, self.base + ord(s) if len(s) == 1 else None)
        pairs = [
            (a, b, r)
            for p, r in rank.items()
            for cut in range(1, len(p))
            if (a := symbol(p[:cut])) is not None and (b := symbol(p[cut:])) is not None
        ]
        left, right, merged = np.array(pairs or [(0, 0, 0)], np.int32)[: len(pairs)].T
        self.pairs = PairTable(left, right, merged)
        #: Whether a symbol is part of later merges only; then all its occurrences in a word may merge at once.
        self.calm = np.ones(self.base, bool)
        for side in (left, right):
            early = side[(side < self.base) & (merged < side)]
            self.calm[early] = False
        #: Pieces hold the space mark only at their start, so words can be encoded one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))

    def words(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can reach across."""
        normal = self.library.normalize(text)
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", normal) if self.by_word else [normal] * bool(normal)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        distinct, back = np.unique(codes, return_inverse=True)
        ranks = np.array([self.char_rank.get(chr(c), self.base + c) for c in distinct.tolist()], np.int32)
        symbols = ranks[back]
        word = np.arange(len(words))
        sizes = np.array([len(w) for w in words])
        out: list[bytes] = [b""] * len(words)
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(sizes) - 1] = True
        found = np.full(len(symbols), NONE)
        inner = np.flatnonzero(~last)
        found[inner] = self.pairs.find(symbols[inner], symbols[inner + 1])
        while len(word):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(found, starts)
            done = best == NONE
            if done.any():
                keep = np.repeat(~done, sizes)
                for k, ids in zip(word[done].tolist(), self._ids(symbols[~keep], sizes[done])):
                    out[k] = ids
                symbols, found = symbols[keep], found[keep]
                word, sizes, best = word[~done], sizes[~done], best[~done]
                if not len(word):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(found == np.repeat(best, sizes))
            # Of pairs that overlap in a row, every second one merges, from the left.
            place = np.arange(len(hits))
            row = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) != 1], place, 0))
            leftmost = np.r_[True, np.diff(np.repeat(np.arange(len(word)), sizes)[hits]) != 0]
            hits = hits[leftmost | self.calm[found[hits]] & ((place - row) % 2 == 0)]
            symbols[hits] = found[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            sizes = sizes - np.add.reduceat(~keep, starts)
            at = (np.cumsum(keep) - 1)[hits]
            symbols, found = symbols[keep], found[keep]
            ends = np.zeros(len(symbols), bool)
            ends[np.cumsum(sizes) - 1] = True
            changed = np.zeros(len(symbols), bool)
            changed[at] = changed[at[at > 0] - 1] = True
            found[changed] = NONE
            stale = np.flatnonzero(changed & ~ends)
            found[stale] = self.pairs.find(symbols[stale], symbols[stale + 1])
        return out

    def _ids(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Ids of finished words; a character outside the vocabulary gives its UTF-8 bytes' ids."""
        flat = self.ids[np.minimum(symbols, self.base - 1)].tobytes()
        ends = np.cumsum(sizes)
        out = [flat[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(symbols >= self.base), side="right")).tolist():
            word = symbols[ends[k] - sizes[k] : ends[k]].tolist()
            ids = [[int(self.ids[s])] if s < self.base else [self.bytes[b] for b in chr(s - self.base).encode()] for s in word]
            out[k] = np.array([i for part in ids for i in part], "<u4").tobytes()
        return out

    def encode(self, texts: list[str], block: int = 200_000) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers.

        New words are merged together, about ``block`` characters at a time."""
        cut = [self.words(t) for t in texts]
        if len(self.cache) > self.cache_size:
            self.cache.clear()
        fresh = list({w for words in cut for w in words if w not in self.cache})
        known = self.cache
        todo: list[str] = []
        chars = 0
        for w in fresh:
            todo.append(w)
            chars += len(w)
            if chars >= block:
                known.update(zip(todo, self.merge(todo)))
                todo, chars = [], 0
        known.update(zip(todo, self.merge(todo)) if todo else ())
        return [b"".join((self.begin, *map(known.__getitem__, words), self.end)) for words in cut]

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text that each row of ids stands for."""
        return [self.library.decode(np.frombuffer(i, "<u4").tolist()) for i in ids]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder_for(model: bytes) -> PieceEncoder:
    """One encoder per model and Python process, so its word cache outlives a task."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(model)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with its text as SentencePiece ids, and the text that these stand for.

    Adds ``ids`` (array of int, begin and end included) and ``decoded``.
    ``model_path`` is read where the job starts and its bytes travel with the
    tasks. Null counts as the empty text, which is the begin and end ids alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(open(model_path, "rb").read())

    def start():
        encoder = encoder_for(model.value)

        def work(texts):
            rows = [i for part in slices(texts) for i in encoder.encode(part)]
            decoded = pa.array(encoder.decode(rows), pa.string())
            flat = np.frombuffer(b"".join(rows), "<i4")
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), decoded]

        return work

    return append_columns(docs, text, "ids array<int>, decoded string", start)


def round_trip(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """``docs`` with digests of its encoded and decoded text.

    Adds ``n_tokens`` (ids, begin and end included), ``ids_sha256`` (of the ids
    as little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8). Null counts as the empty text.
    """
    model = docs.sparkSession.sparkContext.broadcast(open(model_path, "rb").read())

    def start():
        encoder = encoder_for(model.value)
        digest = lambda b: hashlib.sha256(b).hexdigest()

        def work(texts):
            n, ids, decoded = [], [], []
            for part in slices(texts):
                rows = encoder.encode(part)
                n += [len(r) // 4 for r in rows]
                ids += map(digest, rows)
                decoded += [digest(t.encode()) for t in encoder.decode(rows)]
            return [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]

        return work

    return append_columns(docs, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)
