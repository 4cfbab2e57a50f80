"""Text quality scores from a hashed word n-gram logistic regression.

A text's features are its words and word pairs, hashed into a fixed number of
weights. Rare words carry no weight of their own, so words are also seen by
kind: capitals, digits, runs of symbols, and a word equal to one of the two
before it. The weights are learnt with follow-the-regularised-leader updates
on a bounded sample of labelled rows; a score is one sparse dot product.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxlens.llm.rows import append_columns

TOKEN = re.compile(r"\w+|[^\w\s]+")


class TokenCodes(dict):
    """Hash of each token's lower-case form, or of its kind; kept for tokens seen before."""

    LIMIT = 200_000

    def __missing__(self, token: str) -> int:
        if token.isdigit():
            form = "<digits>"
        elif len(token) > 1 and token.isupper():
            form = "<capitals>"
        else:
            form = token.lower()
        code = zlib.crc32(form.encode("utf-8", "surrogatepass"))
        if len(self) < self.LIMIT:
            self[token] = code
        return code


REPEATED = np.uint64(zlib.crc32(b"<repeated>"))
CODES = TokenCodes()


def ngram_features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of ``text`` and their values.

    A value is the square root of the n-gram's share, so every text has length
    one, whatever its number of words. An empty text has no features.
    """
    tokens = TOKEN.findall(text)
    words = np.fromiter(map(CODES.__getitem__, tokens), np.uint64, len(tokens))
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0)
    repeated = np.r_[False, words[1:] == words[:-1]]
    repeated[2:] |= words[2:] == words[:-2]
    words[repeated] = REPEATED
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] + np.uint64(1)
    mixed = np.concatenate((words, pairs)) * np.uint64(0xD6E8FEB86659FD93)
    at, count = np.unique((mixed >> np.uint64(64 - bits)).astype(np.int64), return_counts=True)
    return at, np.sqrt(count / count.sum())


@dataclass
class NgramModel:
    """Weights of the hashed n-grams and the intercept."""

    weights: np.ndarray
    intercept: float
    bits: int

    def score(self, text: str | None) -> float:
        """Probability of label 1; the intercept alone decides for an empty text."""
        at, value = ngram_features(text or "", self.bits)
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[at] @ value))))


def fit_ftrl(texts: list[str | None], labels: list[int], bits: int = 18, epochs: int = 15, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.001, l2: float = 0.01) -> NgramModel:
    """Follow-the-regularised-leader (proximal) logistic regression over ``texts`` in the order given.

    ``alpha`` and ``beta`` set the per-weight learning rate, ``l1`` and ``l2``
    the penalties. The last place of the state holds the intercept, which is
    not penalised. Without texts every score is one half.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        free = at == size
        shrink = np.where(free, 0, l1)
        pull = z[at]
        return np.where(np.abs(pull) <= shrink, 0, (np.sign(pull) * shrink - pull) / ((beta + np.sqrt(n[at])) / alpha + np.where(free, 0, l2)))

    rows = [(np.r_[at, size], np.r_[value, 1.0]) for at, value in (ngram_features(t or "", bits) for t in texts)]
    for _ in range(epochs):
        for (at, value), label in zip(rows, labels):
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient**2
    w = weights(np.arange(size + 1))
    return NgramModel(w[:size].astype(np.float32), float(w[size]), bits)


def fold(doc_id: str):
    """Fold 0, 1 or 2 of a document: the CRC-32 of its id as text, modulo 3."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, sample_rows: int, sample_bytes: int = 64_000_000, doc_id: str = "doc_id", text: str = "text"
) -> tuple[list[str | None], list[int]]:
    """Texts and 0/1 labels of at most ``sample_rows`` labelled documents outside fold 1, with ``sample_bytes`` of text in all.

    The sample is the labelled documents with the smallest hash of their id, as
    far as their texts fit. Only their ids are broadcast and only their texts are
    collected, so its size does not grow with the tables. An id counts once,
    however many rows have it, with its smallest label and text. Rows with a null
    id or label are left out.
    """
    chosen = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & (fold("id") != 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample_rows)
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    so_far = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).over(Window.orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0))
    rows = (
        texts.withColumn("place", F.xxhash64("id"))
        .withColumn("so_far", so_far)
        .where(F.col("so_far") <= sample_bytes)
        .select("place", "id", "label", "text")
        .toArrow()
        .sort_by([("place", "ascending"), ("id", "ascending")])
    )
    return rows.column("text").to_pylist(), rows.column("label").to_pylist()


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4_000, doc_id: str = "doc_id", text: str = "text") -> NgramModel:
    """The n-gram model fitted on a ``labelled_sample`` of ``docs``."""
    return fit_ftrl(*labelled_sample(docs, labels, label, sample_rows, doc_id=doc_id, text=text))


def score_quality(docs: DataFrame, model: NgramModel, text: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with ``output``: the probability that a text is good. An input column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        return lambda texts: [pa.array([model.score(t) for t in texts], pa.float64())]

    return append_columns(docs, text, f"`{output}` double", start)
