from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import repeated_passages as passages
from toxlens.llm.suffixes import repeated_windows, suffix_order


def test_suffix_order_equals_plain_sorting():
    pick = random.Random(1)
    for alphabet in (b"a", b"ab", b"abcd", bytes(range(256))):
        for _ in range(50):
            text = bytes(pick.choices(alphabet, k=pick.randint(0, 150)))
            assert suffix_order(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_windows_by_counting():
    text, length = b"abcabcab-abca" * 3 + b"zz", 4
    starts = np.arange(len(text) - length + 1)
    count = Counter(text[i : i + length] for i in starts)
    assert repeated_windows(text, starts, length).tolist() == [i for i in starts if count[text[i : i + length]] > 1]


def expected(rows, length):
    """What is left of every text after marking each repeated string of ``length`` bytes."""
    data = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    out = []
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if count[b[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((i, len(b), int(gone.sum()), runs, bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])))
    return out


@pytest.mark.parametrize("chunk", [300_000, 1000, 1])
def test_removal_equals_marking_every_repeated_string(spark, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    shared = prose(9, 60)
    rows = odd_documents() + [(100 + i, prose(30 + i, 20) + shared + prose(60 + i, 20)) for i in range(12)]
    got = passages.without_repeated_passages(documents(spark, rows), length=100)
    assert got.columns[:7] == documents(spark, []).columns
    have = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()), key=lambda r: (str(r[0]), r[1:]))
    assert have == sorted(expected(rows, 100), key=lambda r: (str(r[0]), r[1:]))


def test_short_passages_by_counting_words():
    pick = random.Random(6)
    for _ in range(300):
        text = "".join(pick.choices("abé漢 \n\u00a0\u3000", k=pick.randint(0, 60)))
        words = [(len(text[: m.start()].encode()), len(text[: m.end()].encode())) for m in re.finditer(r"\S+", text)]
        want = [(a, b) for (a, _), (_, b) in zip(words, words[3:]) if b - a < 15]
        assert list(zip(*(x.tolist() for x in passages.short_passages(text, 4, 15)))) == want


def test_passages_of_enough_short_words_go(spark):
    pick = random.Random(5)
    enough, fewer = (" ".join(pick.choice("abcdefgh") + pick.choice("ijklmnop") for _ in range(n)) for n in (51, 50))
    rows = [(1, f"Alpha {enough} ends."), (2, f"Beta {enough} stops."), (3, f"Gamma {fewer} ends."), (4, f"Delta {fewer} stops.")]
    got = passages.without_repeated_passages(documents(spark, rows), length=240, words=51)
    assert {r.doc_id: r.kept.decode() for r in got.collect()} == dict(rows) | {1: "Alpha  ends.", 2: "Beta  stops."}


def test_empty_table(spark):
    assert passages.without_repeated_passages(documents(spark, [])).collect() == []
    assert passages.without_repeated_passages(documents(spark, []), words=51).collect() == []
