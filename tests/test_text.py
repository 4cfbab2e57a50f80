"""Cleaners, tokens, stop words and lengths on hand-made strings."""

from __future__ import annotations

import pytest

from toxlens.functions import text as T

# (input, clean_text, profile_text); the mention and e-mail strings are made up for the test.
CASES = [
    (None, "", None),
    ("123 !!!", "", ""),
    ("RT @sam_1: Nice DAY!! http://t.co/x1 #Sun", "rt nice day sun", "rt nice day sun"),
    ("awwww so cute", "a so cute", "a so cute"),
    ("www and http", "www and http", "www and http"),
    ("I don't &amp; won't", "i don t amp won t", "i don t amp won t"),
    ("mail a@b.com", "mail a com", "mail a com"),
    ("@josé_x hi", "hi", "hi"),
    ("café über", "caf ber", "caf ber"),
    ("http://x\xa0next", "next", "next"),
    ("foo#bar", "foo bar", "foobar"),
    ("HTTP://X.CO ok", "ok", "http x co ok"),
    ("wwwhttp://x y", "www y", "www y"),
    ("one\ntwo\tthree", "one two three", "one two three"),
    ("İx", "i x", "x"),
]


def test_cleaners(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, t string")
    rows = df.select("i", T.clean_text("t").alias("c"), T.clean_text_profile("t").alias("p")).orderBy("i").collect()
    for r, (raw, clean, profile) in zip(rows, CASES):
        assert r["c"] == clean, raw
        assert r["p"] == profile, raw


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("",), ("rt the amp not no didn don s t cat cat",), ("The And Of",)], "c string")
    rows = df.select(T.tokenize("c").alias("tok"), T.remove_stop_words(T.tokenize("c")).alias("f")).collect()
    assert rows[0]["tok"] == [""] and rows[0]["f"] == [""]
    assert rows[1]["f"] == ["rt", "amp", "didn", "cat", "cat"]
    assert rows[2]["f"] == []
    assert len(T.english_stop_words()) == 181


def test_lengths(spark):
    df = spark.createDataFrame(
        [(None,), ("",), ("  \t ",), ("a\xa0b  c\n",), ("😀👍🏽 x",)], "t string"
    )
    rows = df.select(T.char_length("t").alias("n"), T.word_count("t").alias("w")).collect()
    assert [r["n"] for r in rows] == [None, 0, 4, 7, 5]
    assert [r["w"] for r in rows] == [None, 0, 0, 3, 2]


def test_binarize(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,), (7,)], "c int")
    assert [r[0] for r in df.select(T.binarize_label("c")).collect()] == [1, 0, 0, None, 0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_term_bag_matches_counter(spark, seed):
    import random
    from collections import Counter

    rnd = random.Random(seed)
    words = ["a", "b", "c", "", "zz", "b"]
    docs = [[rnd.choice(words) for _ in range(rnd.randint(0, 30))] for _ in range(50)] + [None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, t array<string>")
    out = T.with_term_bag(df, "t").select("i", "bag").collect()
    for r in out:
        want = Counter(docs[r["i"]] or [])
        assert {e["term"]: e["n"] for e in r["bag"]} == dict(want)
        assert [e["term"] for e in r["bag"]] == sorted(want)


def test_cleaner_output_alphabet(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        for r in df.select(T.clean_text("t").alias("c")).collect():
            c = r["c"]
            assert c == c.strip() and "  " not in c
            assert all(ch == " " or "a" <= ch <= "z" for ch in c)

    check()


def test_cleaner_runs_once_per_row(spark):
    from toxlens.operators import corpus as C

    df = spark.createDataFrame([(1, "a"), (2, "")], "row_no long, tweet string")
    plan = C.keep_non_empty(C.with_clean_text(df))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 4
    assert [r[0] for r in C.keep_non_empty(C.with_clean_text(df)).select("row_no").collect()] == [1]
