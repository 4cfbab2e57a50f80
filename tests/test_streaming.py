"""Streaming jobs: restarts, replays, and agreement with the batch jobs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from toxlens.plans import inference
from toxlens.plans.verdicts import merge_verdicts
from toxlens.sources import tables
from toxlens.streaming import jobs
from toxlens.streaming import posts as S

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _posts(ids, account=1, lag_minutes=1):
    # Made-up posts for the test.
    rows = {
        "post_id": [int(i) for i in ids],
        "account_id": [account] * len(ids),
        "posted_at": [T0 + dt.timedelta(minutes=int(i)) for i in ids],
        "received_at": [T0 + dt.timedelta(minutes=int(i) + lag_minutes) for i in ids],
        "lang": ["en"] * len(ids),
        "reply_to": [None] * len(ids),
        "text": [None if i % 5 == 0 else f"post number {i}" for i in ids],
    }
    schema = pa.schema([
        ("post_id", pa.int64()), ("account_id", pa.int64()), ("posted_at", pa.timestamp("us", tz="UTC")),
        ("received_at", pa.timestamp("us", tz="UTC")), ("lang", pa.string()), ("reply_to", pa.int64()), ("text", pa.string()),
    ])
    return pa.table(rows, schema=schema)


def test_dedupe_survives_restart_and_replays(spark, scratch_dir):
    src = Path(scratch_dir) / "src"
    src.mkdir()
    out = f"{scratch_dir}/out"
    pq.write_table(_posts(range(0, 10)), src / "a.parquet")
    pq.write_table(_posts(list(range(10, 20)) + [3, 4, 4]), src / "b.parquet")
    stream = S.dedupe_posts(S.post_stream(spark, str(src), "*.parquet", max_files_per_trigger=1))
    S.append_to_table(stream, f"{out}/posts", f"{out}/ck")
    first = spark.read.parquet(f"{out}/posts").count()
    assert first == 20
    # A restart with a new file holding replays of already emitted posts and new ones.
    pq.write_table(_posts([0, 1, 19, 20, 21, 21]), src / "c.parquet")
    stream = S.dedupe_posts(S.post_stream(spark, str(src), "*.parquet", max_files_per_trigger=1))
    S.append_to_table(stream, f"{out}/posts", f"{out}/ck")
    result = spark.read.parquet(f"{out}/posts")
    assert result.count() == 22
    assert result.select("post_id").distinct().count() == 22
    assert result.where(F.col("text").isNull()).count() == 5


def test_running_totals_changelog_is_idempotent(spark, scratch_dir):
    src = Path(scratch_dir) / "src"
    src.mkdir()
    out = f"{scratch_dir}/out"
    pq.write_table(_posts(range(0, 6), account=1), src / "a.parquet")
    pq.write_table(_posts(range(6, 9), account=2), src / "b.parquet")

    def run():
        stream = S.dedupe_posts(S.post_stream(spark, str(src), "*.parquet", max_files_per_trigger=1))
        agg = stream.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
        S.upsert_changes(agg, f"{out}/t", f"{out}/ck")
        return {r.account_id: r.n for r in S.read_latest(spark, f"{out}/t", ["account_id"], ["n"]).collect()}

    assert run() == {1: 6, 2: 3}
    pq.write_table(_posts([0, 1, 9, 10], account=1), src / "c.parquet")
    assert run() == {1: 8, 2: 3}


def test_stream_verdicts_equal_batch_scores(spark, sf0001):
    streamed = jobs.stream_classify_posts(spark, sf0001)
    batch = inference.scored_posts(spark, sf0001).select(*streamed.columns)
    assert_same_rows(streamed.collect(), batch.collect())


def test_hourly_rate_equals_batch_definition(spark, sf0001):
    got = jobs.stream_hourly_flag_rate(spark, sf0001)
    scored = inference.scored_posts(spark, sf0001)
    want = S.hourly_flag_counts(S.on_time(scored))
    assert_same_rows(got.collect(), want.collect())


def test_late_counts_equal_batch_definition(spark, sf0001):
    got = jobs.stream_late_post_counts(spark, sf0001)
    want = S.late_post_counts(tables.read_posts(spark, sf0001))
    assert_same_rows(got.collect(), want.collect())


def test_merge_verdicts_upserts(spark, scratch_dir):
    table = f"{scratch_dir}/verdicts"
    cols = "post_id bigint, account_id bigint, posted_at timestamp, received_at timestamp, score double, prediction int"
    t = dt.datetime(2026, 10, 1, 12)
    b1 = spark.createDataFrame([(1, 1, t, t, 0.1, 0), (2, 1, t, t, 0.9, 1)], cols)
    b2 = spark.createDataFrame([(2, 1, t, t, 0.2, 0), (3, 2, t + dt.timedelta(days=1), t, 0.7, 1)], cols)
    merge_verdicts(spark, table, b1)
    merge_verdicts(spark, table, b1)
    merge_verdicts(spark, table, b2)
    out = merge_verdicts(spark, table, b2)
    got = {r.post_id: r.score for r in out.collect()}
    assert got == {1: 0.1, 2: 0.2, 3: 0.7}


def test_emitted_and_flushed_hours_cover_each_hour_once(spark, scratch_dir):
    src = Path(scratch_dir) / "src"
    src.mkdir()
    # Three arrival files, each a few hours of made-up posts, one replayed.
    pq.write_table(_posts(range(0, 240, 7)), src / "a.parquet")
    pq.write_table(_posts(list(range(240, 480, 7)) + [7, 14]), src / "b.parquet")
    pq.write_table(_posts(range(480, 720, 7)), src / "c.parquet")
    out = f"{scratch_dir}/out"

    def flagged(df):
        return df.withColumn("prediction", (F.col("post_id") % 2).cast("int"))

    stream = S.on_time(S.watermarked_posts(S.post_stream(spark, str(src), "*.parquet", max_files_per_trigger=1)))
    mark = S.append_to_table(S.hourly_flag_counts(flagged(stream)), f"{out}/hours", f"{out}/ck")
    emitted = spark.read.parquet(f"{out}/hours")
    assert mark is not None and emitted.count() > 0
    batch = flagged(S.on_time(spark.read.parquet(str(src)).dropDuplicates(["post_id"])))
    got = S.with_open_windows(emitted, batch, lambda rows: rows, S.hourly_flag_counts, mark)
    want = S.hourly_flag_counts(batch)
    assert got.count() == got.select("window_start").distinct().count()
    assert_same_rows(got.collect(), want.collect())


def test_bounded_dedupe_state(spark, scratch_dir):
    src = Path(scratch_dir) / "src"
    src.mkdir()
    pq.write_table(_posts(list(range(0, 30)) + [1, 2, 3]), src / "a.parquet")
    pq.write_table(_posts([4, 5, 30, 31]), src / "b.parquet")
    stream = S.dedupe_posts(S.post_stream(spark, str(src), "*.parquet", max_files_per_trigger=1), horizon="1 day")
    S.append_to_table(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck")
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == 32 == out.select("post_id").distinct().count()


def test_merging_a_batch_again_writes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/verdicts"
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(k, k % 3, at + dt.timedelta(days=k % 2), at + dt.timedelta(days=2), 0.25, 0) for k in range(10)]
    schema = "post_id long, account_id long, posted_at timestamp, received_at timestamp, score double, prediction int"
    files = lambda: sorted(str(f) for f in Path(table).rglob("*.parquet"))
    merge_verdicts(spark, table, spark.createDataFrame(rows, schema))
    before = files()
    assert merge_verdicts(spark, table, spark.createDataFrame(rows, schema)).count() == 10
    assert files() == before
    changed = [(*rows[0][:4], 0.75, 1)]
    assert {r.post_id: r.prediction for r in merge_verdicts(spark, table, spark.createDataFrame(changed, schema)).collect()} == {k: int(k == 0) for k in range(10)}
    assert len(set(before) & set(files())) > 0
