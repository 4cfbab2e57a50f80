"""Document quality rules: counts over the words, and line labels from a conditional random field.

A linear-chain conditional random field marks every line as content or
boilerplate. The best label sequence of a document is found by Viterbi
decoding; the share of its words that lie in content lines decides whether the
document is kept.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from toxlens.llm.near_duplicates import CODES, shingles
from toxlens.llm.rows import append_columns

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
END = re.compile(r"[.!?:;\"')\]]$")


def rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows of ``text``.

    Words end at ASCII white space. A line counts as repeated when it has a word
    and equals an earlier line. A word counts once, however many repeated windows
    hold it, the first of them included.
    """
    words = text.encode("utf-8", "surrogatepass").split()  # bytes.split knows ASCII white space only
    chars = len(text) - sum(map(text.count, SPACES))
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
        elif line.strip(SPACES):
            seen.add(line)
    windows = shingles(np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words)), 3)
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words) + 1, np.int64)
    if len(windows):
        at = np.flatnonzero(count[place] > 1)
        inside[at] += 1
        inside[at + 3] -= 1
    return len(words), chars, sum(map(text.count, SYMBOLS)), again, int((np.cumsum(inside)[:-1] > 0).sum())


FEATURES = 9


def line_features(text: str) -> tuple[list[int], np.ndarray]:
    """Word count and features of every line of ``text`` that has a word."""
    sizes, rows, seen = [], [], set()
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n = len(words)
        symbols = sum(map(line.count, SYMBOLS))
        rows.append((
            1.0,
            math.log(n) / 4,
            min(1.0, 4 * symbols / n),
            sum(map(str.isupper, words)) / n,
            1 - len(set(words)) / n,
            1.0 if line in seen else 0.0,
            1.0 if END.search(words[-1]) else 0.0,
            sum(map(str.isdigit, words)) / n,
            1.0 if n < 5 else 0.0,
        ))
        sizes.append(n)
        seen.add(line)
    return sizes, np.array(rows).reshape(-1, FEATURES)


@dataclass
class LineField:
    """Weights of a two-label chain: a line's score for content, and the score of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray

    def labels(self, features: np.ndarray) -> list[int]:
        """The most probable labels of a line sequence (1: content), by Viterbi decoding."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        zero, one, came = 0.0, 0.0, []
        for place, score in enumerate((features @ self.weights).tolist()):
            if place:
                from_zero, from_one = one + s10 < zero + s00, one + s11 >= zero + s01
                zero, one = (zero + s00 if from_zero else one + s10), (one + s11 if from_one else zero + s01)
                came.append((0 if from_zero else 1, 1 if from_one else 0))
            one += score
        if not len(features):
            return []
        out = [1 if one >= zero else 0]
        for before in reversed(came):
            out.append(before[out[-1]])
        return out[::-1]


def marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per line, and the expected number of each step, by the forward-backward sums."""
    n = len(scores)
    emit = np.stack([np.ones(n), np.exp(np.clip(scores, -30, 30))], axis=1)
    move = np.exp(steps)
    ahead, back = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = emit[0] / emit[0].sum()
    for t in range(1, n):
        ahead[t] = (ahead[t - 1] @ move) * emit[t]
        ahead[t] /= ahead[t].sum()
    for t in range(n - 2, -1, -1):
        back[t] = move @ (emit[t + 1] * back[t + 1])
        back[t] /= back[t].sum()
    each = ahead * back
    pairs = ahead[:-1, :, None] * move[None] * (emit[1:] * back[1:])[:, None, :]
    return each[:, 1] / each.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit_line_field(texts: list[str | None], good: list[int], epochs: int = 12, rate: float = 0.3, penalty: float = 1e-3, documents: int = 8) -> LineField:
    """Fit the field by stochastic gradient steps on its conditional likelihood.

    The lines of a good document are content, those of a bad one boilerplate.
    ``documents`` of them in a row make one sequence, so the field also learns
    how the two follow each other. Without texts every line is content.
    """
    weights, steps = np.zeros(FEATURES), np.zeros((2, 2))
    lines = [(f, np.full(len(f), y)) for t, y in zip(texts, good) if len(f := line_features(t or "")[1])]
    sequences = [tuple(map(np.concatenate, zip(*lines[k : k + documents]))) for k in range(0, len(lines), documents)]
    sums = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(epochs):
        for features, labels in sequences:
            content, moves = marginals(features @ weights, steps)
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            up = features.T @ (labels - content) / len(labels) - penalty * weights, (seen - moves) / len(labels) - penalty * steps
            for value, slope, total in zip((weights, steps), up, sums):
                total += slope**2
                value += rate * slope / np.sqrt(total)
    return LineField(weights, steps)


def apply_quality_rules(docs: DataFrame, field: LineField, least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with the rule counts, ``base_failed``, ``kept`` and ``content_share``.

    ``base_failed`` marks texts with fewer than ``least_words`` words or with more
    than ``most_repeated`` % of them in repeated three-word windows. Other texts
    are kept when at least ``least_content`` of their words lie in content lines.
    A null text has no words and fails. Input columns named like an added one are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        field = shared.value

        def work(texts):
            rows = []
            for value in texts:
                value = value or ""
                n, chars, symbols, lines, repeated = rule_counts(value)
                failed = n < least_words or 100 * repeated > most_repeated * n
                sizes, features = line_features(value)
                content = sum(s for s, y in zip(sizes, field.labels(features)) if y)
                share = content / sum(sizes) if sizes else 0.0
                rows.append((n, chars, symbols, lines, repeated, failed, not failed and share >= least_content, share))
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.float64()]
            return [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)]

        return work

    added = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return append_columns(docs, text, added, start)
