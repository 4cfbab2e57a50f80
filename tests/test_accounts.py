"""Groups and influence of accounts against plain versions on small made-up graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from toxlens.operators import features as FE
from toxlens.operators import profile as P
from toxlens.plans import accounts, inference


def test_groups_by_following_shared_texts(spark):
    pick = random.Random(2)
    rows = [(f"t{pick.randint(0, 60)}", pick.randint(1, 90)) for _ in range(110)] + [("only mine", 500), ("only mine", 500)] + [("all", k) for k in range(1000, 3000)]
    texts, group = defaultdict(set), {}
    for text, account in rows:
        texts[text].add(account)
    find = lambda a: a if group.setdefault(a, a) == a else find(group[a])
    for own in texts.values():
        for a in own:
            low, high = sorted((find(a), find(min(own))))
            group[high] = low
    shared = defaultdict(int)
    for own in texts.values():
        for a in own if len(own) > 1 else ():
            shared[a] += 1
    got = accounts.account_groups(spark.createDataFrame(rows, "text_key string, account_id long")).collect()
    assert {(r.account_id, r.group_id, r.n_shared) for r in got} == {(a, find(a), n) for a, n in shared.items()}


def test_influence_solves_its_equation(spark):
    pick = random.Random(9)
    counts = {(pick.randint(0, 30), pick.randint(0, 40)): pick.randint(1, 4) for _ in range(120)}
    rows = [(b, a, n) for (b, a), n in counts.items() if a != b]
    got = {r.account_id: r.influence for r in accounts.influence(spark.createDataFrame(rows, "by long, to long, n long")).collect()}
    ids = sorted({x for b, a, _ in rows for x in (a, b)})
    n = len(ids)
    move = np.zeros((n, n))
    for b, a, k in rows:
        move[ids.index(a), ids.index(b)] += k
    sent = move.sum(axis=0)
    move[:, sent > 0] /= sent[sent > 0]
    move[:, sent == 0] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    assert set(got) == set(ids) and np.allclose([got[i] for i in ids], want, rtol=1e-6) and np.isclose(sum(got.values()), 1)
    assert accounts.influence(spark.createDataFrame([], "by long, to long, n long")).collect() == []


def test_influence_counts_flagged_posts(spark, sf0001):
    rows = accounts.account_influence(spark, sf0001).collect()
    assert np.isclose(sum(r.influence for r in rows), 1) and min(r.influence for r in rows) > 0 and sum(r.n_flagged for r in rows) > 0


def test_subtotals_equal_their_own_groups(spark, sf0001):
    cube = accounts.flag_rate_cube(spark, sf0001).collect()
    posts = inference.scored_posts(spark, sf0001)
    count = lambda *by: sorted((tuple(r)[:-1], r["count"]) for r in posts.groupBy(*by).count().collect()) if by else [((), posts.count())]
    lang = F.coalesce(F.lower(F.trim("lang")), F.lit("")).alias("lang")
    assert sorted(((r.lang or "",), r.n_posts) for r in cube if r.totalled == "day") == count(lang)
    assert [((), r.n_posts) for r in cube if r.totalled == "all"] == count()
    assert sum(r.n_posts for r in cube if r.totalled is None) == sum(r.n_posts for r in cube if r.totalled == "lang") == posts.count()


def test_planted_topics_are_found_again(spark):
    pick = random.Random(1)
    themes = [[f"{name}{k}" for k in range(8)] for name in ("sea", "sky", "oak")]  # made-up words
    terms = [t for theme in themes for t in theme]
    rows = [(pick.choices(themes[k % 3], k=12),) for k in range(600)]
    counted = FE.count_vectorizer(terms).transform(spark.createDataFrame(rows, "filtered_tokens array<string>")).checkpoint()
    runs = [sorted((r.topic, r["rank"], r.term) for r in P.topics(counted, terms, k=3, words=8, max_iter=60).collect()) for _ in range(2)]
    found = {frozenset(t for topic, _, t in runs[0] if topic == k) for k in range(3)}
    assert found == {frozenset(theme) for theme in themes} and runs[0] == runs[1]


def test_influence_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans = []

    def stored(df, name):
        plans.append((name, df._jdf.queryExecution().executedPlan().toString()))
        return kept(df, name)

    kept = accounts.stored
    monkeypatch.setattr(accounts, "stored", stored)
    accounts.influence(spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2)], "by long, to long, n long"))
    rounds = [plan for name, plan in plans if name == "influence"]
    assert rounds and not any("Broadcast" in plan for plan in rounds)
