"""Reports for moderators, checked against plain Python over the scored posts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from toxlens.plans import inference
from toxlens.plans.flow import get_flow
from toxlens.streaming import jobs


@pytest.fixture(scope="module")
def posts(spark, sf0001):
    return {r.post_id: r for r in inference.scored_posts(spark, sf0001).collect()}


def test_account_reply_flags(spark, sf0001, posts):
    replies = [(r.account_id, posts[r.reply_to].prediction) for r in posts.values() if r.reply_to in posts]
    flagged = Counter(account for account, y in replies if y == 1)
    want = {(a, n, flagged[a]) for a, n in Counter(a for a, _ in replies).items()}
    assert {tuple(r) for r in inference.account_reply_flags(spark, sf0001).collect()} == want


def test_reply_threads(spark, sf0001, posts):
    near = defaultdict(set)
    for r in posts.values():
        if r.reply_to in posts:
            near[r.post_id].add(r.reply_to)
            near[r.reply_to].add(r.post_id)
    want, seen = set(), set()
    for start in sorted(near):
        thread, todo = set(), [start]
        while todo:
            post = todo.pop()
            if post not in seen:
                seen.add(post)
                thread.add(post)
                todo += near[post]
        if len(thread) > 1:
            rows = [posts[p] for p in thread]
            want.add((start, len(rows), len({r.account_id for r in rows}), sum(r.prediction for r in rows)))
    assert {tuple(r) for r in inference.reply_thread_totals(spark, sf0001).collect()} == want


def test_contributions_add_up_to_the_log_odds(spark, sf0001, posts):
    model = get_flow(spark, sf0001).naive_bayes()
    total = defaultdict(float)
    for r in inference.explain_flagged_posts(spark, sf0001).collect():
        total[r.post_id] += r.contribution
    assert total and all(posts[p].prediction == 1 for p in total)
    chain = get_flow(spark, sf0001).chain("naive_bayes")
    raw = chain.transform(inference.tables.read_posts(spark, sf0001, "text")).where("prediction = 1").select("post_id", "rawPrediction").collect()
    for r in raw:
        if r.post_id in total:
            assert total[r.post_id] + model.pi[1] - model.pi[0] == pytest.approx(r.rawPrediction[1] - r.rawPrediction[0], abs=1e-6)


def test_verdict_drift_per_day(spark, sf0001, posts):
    days = defaultdict(list)
    for r in posts.values():
        if r.received_at - r.posted_at <= dt.timedelta(hours=48):
            days[r.posted_at.astimezone(dt.timezone.utc).date()].append(r)
    got = {r.day: r for r in jobs.stream_verdict_drift(spark, sf0001).collect()}
    assert set(got) == set(days)
    for day, rows in days.items():
        assert got[day].n_posts == len(rows)
        assert got[day].flag_rate == pytest.approx(sum(r.prediction for r in rows) / len(rows))
        assert got[day].mean_score == pytest.approx(sum(r.score for r in rows) / len(rows))
