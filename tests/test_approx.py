"""Approximate and sampled queries stay within their stated bounds of the
exact answers; logistic outputs agree with their own scored rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from tests.registry import job
from toxlens.functions import text as T
from toxlens.sources import tables


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def _corpus_rows(spark, data):
    c = tables.read_corpus(spark, data)
    return c.select(
        "row_no", "class", T.char_length("tweet").alias("n_chars"), T.clean_text("tweet").alias("clean"),
        T.remove_stop_words(T.tokenize(T.clean_text("tweet"))).alias("ft"),
    ).collect()


def test_approx_top_terms_bounds(spark, data):
    rows = _corpus_rows(spark, data)
    counts = Counter(w for r in rows for w in r.ft if w != "")
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = job("approx_top_terms")(spark, data).collect()
    assert len(got) == 20
    returned = {r.term for r in got}
    for r in got:
        assert abs(r.approx_n - counts[r.term]) <= 0.001 * total
        assert counts[r.term] >= c20 - 0.002 * total
    for term, c in counts.items():
        if c > c20 + 0.002 * total:
            assert term in returned


def test_approx_length_quantiles_bounds(spark, data):
    values = sorted(r.n_chars for r in _corpus_rows(spark, data) if r.n_chars is not None)
    n = len(values)
    got = sorted(job("approx_length_quantiles")(spark, data).collect())
    assert [r.p for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    prev = -1
    for r in got:
        assert r.value in set(values)
        below = sum(1 for v in values if v < r.value)
        at_or_below = sum(1 for v in values if v <= r.value)
        assert below <= r.p * n + 0.001 * n
        assert at_or_below >= r.p * n - 0.001 * n
        assert r.value >= prev
        prev = r.value


def test_approx_distinct_texts_bounds(spark, data):
    exact: dict = {}
    for r in _corpus_rows(spark, data):
        if r.clean:
            label = None if r["class"] is None else int(r["class"] == 0)
            exact.setdefault(label, set()).add(r.clean)
    got = {r.label: r.approx_distinct for r in job("approx_distinct_texts")(spark, data).collect()}
    assert set(got) == set(exact)
    for label, texts in exact.items():
        assert got[label] == pytest.approx(len(texts), rel=0.02)


def test_approx_auc_close_to_exact(spark, data):
    exact = job("roc_auc")(spark, data).first().auc
    approx = job("approx_roc_auc")(spark, data).first().approx_auc
    assert approx == pytest.approx(exact, rel=0.01)


def test_approx_distinct_accounts_bounds(spark, data):
    posts = tables.read_table(spark, data, "incoming_posts").select("account_id", "posted_at").collect()
    exact: dict = {}
    for r in posts:
        exact.setdefault(r.posted_at.date(), set()).add(r.account_id)
    got = {r.day: r.approx_accounts for r in job("stream_approx_distinct_accounts")(spark, data).collect()}
    assert set(got) == set(exact)
    for day, accounts in exact.items():
        assert got[day] == pytest.approx(len(accounts), rel=0.05)


def test_bernoulli_sample_bounds(spark, data):
    docs = {r.row_no: r.label for r in job("class_weights")(spark, data).collect()}
    got = job("bernoulli_sample")(spark, data).collect()
    ids = [r.row_no for r in got]
    assert len(ids) == len(set(ids)) and set(ids) <= set(docs)
    for label in set(docs.values()):
        n = sum(1 for v in docs.values() if v == label)
        kept = sum(1 for r in got if r.label == label)
        assert abs(kept - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_comparison_matches_scored_rows(spark, data):
    scored = job("score_test_set")(spark, data)
    comparison = {r.model: r for r in job("compare_models")(spark, data).collect()}
    rows = scored.collect()
    for model in ("Naive Bayes", "Logistic Regression"):
        mine = [r for r in rows if r.model == model]
        tp = sum(1 for r in mine if r.label == 1 and r.prediction == 1)
        fp = sum(1 for r in mine if r.label == 0 and r.prediction == 1)
        fn = sum(1 for r in mine if r.label == 1 and r.prediction == 0)
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else 0.0
        assert comparison[model].f1 == pytest.approx(round(f1, 4), abs=1e-9)
        assert all(r.prediction == int(r.score > 0.5) for r in mine)
    best = job("best_model")(spark, data).first()
    top = max(comparison.values(), key=lambda r: (r.f1, [-ord(ch) for ch in r.model]))
    assert best.model == top.model


def test_new_post_verdicts_are_consistent(spark, data):
    got = job("classify_new_posts")(spark, data).collect()
    posts = tables.read_table(spark, data, "incoming_posts").select("post_id").distinct().count()
    assert len(got) == posts == len({r.post_id for r in got})
    for r in got:
        assert r.confidence >= 0.5
        assert r.label_name == ("HATE SPEECH" if r.prediction == 1 else "NOT HATE SPEECH")
