"""Streams over accounts: the same results in one batch, in many, and by plain rules; wrong clocks lose nothing."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from toxlens.streaming import accounts as A
from toxlens.streaming import jobs
from toxlens.streaming.posts import run_available

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
WORDS = ["kadu", "memo", "tiska", "holu", "venar"]


@pytest.fixture(scope="module")
def arrivals(tmp_path_factory):
    """A made-up corpus and its posts in five files in order of arrival: late and repeated ones, replies, and one dated 20 days ahead."""
    folder, pick = tmp_path_factory.mktemp("posts"), random.Random(4)
    corpus = [(k, 3, 0, 0, 3, k % 3, " ".join(pick.choices(WORDS, k=5)) + (" grub" if k % 3 == 0 else "")) for k in range(300)]
    kinds = [pa.int64(), *[pa.int32()] * 5, pa.string()]
    names = ["row_no", "count", "hate_speech", "offensive_language", "neither", "class", "tweet"]
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*corpus), kinds)], names=names), folder / "tweet_corpus.parquet")
    posts = []
    for k in range(1200):
        written = T0 + dt.timedelta(seconds=k * 1700 + pick.randint(0, 999))
        late = pick.choice([0, 0, 0, 0, 3, 40, 300, 2000, 3500])
        text = None if k % 50 == 0 else " ".join(pick.choices(WORDS, k=4)) + (" grub" if pick.random() < 0.4 else "")
        posts.append([k, pick.choice([1, 1, 1, 2, 3, k % 40]), written, written + dt.timedelta(minutes=late), "en", pick.choice([None, k - pick.randint(1, 30)]), text])
    posts[100][2] = posts[100][3] + 20 * DAY
    posts[101][5], posts[150][5] = 100, 100
    posts.sort(key=lambda p: p[3])
    kinds = [pa.int64(), pa.int64(), *[pa.timestamp("us", tz="UTC")] * 2, pa.string(), pa.int64(), pa.string()]
    names = ["post_id", "account_id", "posted_at", "received_at", "lang", "reply_to", "text"]
    Path(folder / "incoming_posts.parquet").mkdir()
    for part in range(5):
        rows = posts[part * 240 : part * 240 + 240] + posts[part * 200 : part * 200 + 9]
        pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names), folder / "incoming_posts.parquet" / f"{part}.parquet")
    return str(folder)


def verdicts(spark, folder):
    rows = jobs._classified(spark, folder, f"{folder}/all-{random.random()}", None, [*jobs.VERDICT_COLUMNS, "reply_to"]).collect()
    return [r for r in rows if r.received_at - r.posted_at <= 2 * DAY]


@pytest.mark.parametrize("name", ["stream_hourly_flag_rate", "stream_hot_account_alerts", "stream_verdict_drift"])
def test_a_wrong_clock_loses_no_posts(spark, arrivals, name):
    job = getattr(jobs, name)
    one, five = job(spark, arrivals).collect(), job(spark, arrivals, max_files=1).collect()
    assert_same_rows(one, five)
    if name == "stream_verdict_drift":
        assert sum(r.n_posts for r in five) == len(verdicts(spark, arrivals))


def test_replies_by_looking_up_each(spark, arrivals):
    posts = {r.post_id: r for r in verdicts(spark, arrivals)}
    want = []
    for r in posts.values():
        to = posts.get(r.reply_to)
        if to and to.prediction == 1 and dt.timedelta(0) <= r.posted_at - to.posted_at <= DAY:
            want.append((r.post_id, r.account_id, r.reply_to, (r.posted_at - to.posted_at).total_seconds()))
    assert len(want) > 50
    for files in (None, 1):
        assert_same_rows(jobs.stream_reply_delay(spark, arrivals, max_files=files).collect(), want)


def test_sessions_by_gaps(spark, arrivals):
    own, want = defaultdict(list), []
    for r in sorted(verdicts(spark, arrivals), key=lambda r: r.posted_at):
        if own[r.account_id] and r.posted_at - own[r.account_id][-1][-1].posted_at < dt.timedelta(minutes=30):
            own[r.account_id][-1].append(r)
        else:
            own[r.account_id].append([r])
    for account, found in own.items():
        want += [(account, s[0].posted_at, s[-1].posted_at, len(s), sum(r.prediction for r in s)) for s in found]
    assert max(w[3] for w in want) > 2
    for files in (None, 1):
        assert_same_rows(jobs.account_sessions(spark, arrivals, max_files=files).collect(), want)


def test_a_pause_of_half_an_hour_ends_a_session(spark):
    half = dt.timedelta(minutes=30)
    times = [T0, T0 + half, T0 + 2 * half - dt.timedelta(microseconds=1)]
    rows = spark.createDataFrame([(1, t, t, 0) for t in times], "account_id long, posted_at timestamp, received_at timestamp, prediction int")
    assert sorted(r.n_posts for r in A.sessions(rows).collect()) == [1, 2]


def test_strikes_by_the_plain_rule(spark, arrivals):
    live, want = defaultdict(list), []
    for r in sorted(verdicts(spark, arrivals), key=lambda r: (r.posted_at, r.post_id)):
        if r.prediction == 1:
            live[r.account_id] = [t for t in live[r.account_id] if r.posted_at - t < 7 * DAY] + [r.posted_at]
            if len(live[r.account_id]) == 3:
                live[r.account_id] = []
                want.append((r.account_id, r.post_id, r.posted_at))
    assert len(want) > 20
    for files in (None, 1):
        assert_same_rows(jobs.stream_account_strikes(spark, arrivals, max_files=files).collect(), want)


def test_a_restart_goes_on_where_the_stream_stopped(spark, arrivals, scratch_dir):
    folder = Path(scratch_dir) / "data"
    (folder / "incoming_posts.parquet").mkdir(parents=True)
    copy = lambda name: (folder / name).write_bytes((Path(arrivals) / name).read_bytes())
    copy("tweet_corpus.parquet")
    for part in range(5):
        copy(f"incoming_posts.parquet/{part}.parquet")
        if part in (1, 4):
            got = {name: getattr(jobs, name)(spark, str(folder), out_dir=f"{scratch_dir}/{name}").collect() for name in ("account_sessions", "stream_account_strikes", "stream_reply_delay")}
    for name, rows in got.items():
        assert_same_rows(rows, getattr(jobs, name)(spark, arrivals).collect())


def test_accounts_share_their_state(spark, scratch_dir):
    strikes = spark.range(400).selectExpr(
        "id AS post_id", "id AS account_id", "timestamp_seconds(1790000000 + id) AS posted_at", "timestamp_seconds(1790000000 + id) AS received_at", "1 AS prediction"
    )
    strikes.write.parquet(f"{scratch_dir}/verdicts")
    found = A.suspensions(jobs._verdict_stream(strikes, f"{scratch_dir}/verdicts"))
    query = run_available(found.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/checkpoint"))
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress]
    # One state for every single account would be 400.
    assert 0 < max(states) < 400
