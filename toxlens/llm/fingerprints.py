"""Document fingerprints: MinHash signatures that tell how much of two texts is the same.

Every place of a fingerprint is the least value that one hash function of a
universal family takes over the text's word shingles. Two texts agree in a
place with the probability that their shingle sets' Jaccard similarity names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxlens.llm.near_duplicates import group_alike, shingle_set
from toxlens.llm.rows import append_columns

#: Places of a fingerprint. The likeness of two is off by 0.04 on average at most.
PLACES = 128
#: Factors (odd) and offsets of the hash functions x -> (a * x + b) mod 2**64 div 2**32.
FACTORS, OFFSETS = np.random.default_rng(2024).integers(0, 1 << 63, (2, PLACES), np.uint64) * np.uint64(2) + np.array([[1], [0]], np.uint64)


def universal_signature(codes: np.ndarray, size: int = PLACES) -> np.ndarray:
    """The least value of each of the first ``size`` hash functions over the shingles ``codes``."""
    x = codes >> np.uint64(32)
    out = np.empty(size, np.uint32)
    step = max(1, 65_536 // len(x))
    for k in range(0, size, step):
        values = FACTORS[k : min(size, k + step), None] * x + OFFSETS[k : min(size, k + step), None]
        out[k : k + step] = values.min(axis=1) >> np.uint64(32)
    return out


def fingerprint(text: str | None, words: int) -> bytes:
    """The lower 16 bits of each place; all zero for a text without words."""
    codes = shingle_set(text, words)
    return universal_signature(codes).astype("<u2").tobytes() if len(codes) else bytes(2 * PLACES)


def fingerprint_texts(docs: DataFrame, text: str = "text", output: str = "fingerprint", words: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of every whole text (256 bytes) in ``output``.

    Equal texts have equal fingerprints. A-Z count as a-z and words end at
    ASCII white space. A text with fewer than ``words`` words is one shingle;
    null, empty and blank texts share one fingerprint. An input column named
    ``output`` is replaced.
    """
    return append_columns(docs, text, f"`{output}` binary", lambda: lambda texts: [pa.array([fingerprint(t, words) for t in texts], pa.binary())])


def likeness(a: str, b: str) -> Column:
    """Share of places (0 to 1) in which two fingerprints agree: an estimate of their texts' Jaccard similarity."""
    place = lambda fingerprint, k: F.substring(fingerprint, 2 * k + 1, F.lit(2))
    agree = F.aggregate(F.sequence(F.lit(0), F.lit(PLACES - 1)), F.lit(0), lambda n, k: n + (place(a, k) == place(b, k)).cast("int"))
    return agree / F.lit(float(PLACES))


def alike_documents(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 32, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``: the groups of near copies.

    Bands of the signature are joined to find candidates, and links are
    confirmed by the exact Jaccard similarity of the full shingle sets, at least
    ``percent`` %. Odd rows are treated as in ``near_duplicates``.
    """
    return group_alike(docs, universal_signature, words, percent, bands, PLACES // bands, doc_id, text)
