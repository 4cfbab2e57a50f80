"""Streaming jobs over a data folder's ``incoming_posts`` table.

Each job reads the posts as a file stream, runs until everything available is
processed (a restart with the same ``out_dir`` resumes from its checkpoint),
and returns the job's output table read back from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from toxlens.functions.time import utc_day
from toxlens.plans.inference import score_posts
from toxlens.sources import tables
from toxlens.sources.storage import fresh_path, is_folder
from toxlens.streaming import accounts as A
from toxlens.streaming import posts as S

POSTS_FILE = "incoming_posts.parquet"
VERDICT_COLUMNS = ["post_id", "account_id", "posted_at", "received_at"]


def _source(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """The posts table as a stream: a folder of part files, or one file beside the other tables."""
    path = tables.table_path(data_dir, "incoming_posts")
    if is_folder(spark, path):
        return S.post_stream(spark, path, max_files_per_trigger=max_files)
    return S.post_stream(spark, data_dir, POSTS_FILE, max_files)


def stream_dedupe_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each post passes downstream exactly once, with all its columns."""
    out = out_dir or fresh_path(spark, "stream_dedupe_posts")
    S.append_to_table(S.dedupe_posts(_source(spark, data_dir, max_files)), f"{out}/posts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/posts")


def _classified(spark: SparkSession, data_dir: str, out: str, max_files: int | None, keep: list[str]) -> DataFrame:
    """The verdict table in ``out``, brought up to date, with the columns ``keep`` of each post."""
    posts = S.dedupe_posts(_source(spark, data_dir, max_files))
    S.append_to_table(score_posts(spark, data_dir, posts, keep=keep), f"{out}/verdicts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/verdicts")


def stream_classify_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """One naive Bayes verdict per post, appended to a verdict table."""
    return _classified(spark, data_dir, out_dir or fresh_path(spark, "stream_classify_posts"), max_files, VERDICT_COLUMNS)


def _verdict_stream(verdicts: DataFrame, path: str) -> DataFrame:
    """The verdict table at ``path`` as a stream that waits 48 hours for delayed posts."""
    stream = verdicts.sparkSession.readStream.schema(verdicts.schema).parquet(path)
    return stream.where(S.plausible_clock()).withWatermark("posted_at", "48 hours 5 minutes")


def _on_time_scores(spark: SparkSession, data_dir: str) -> Callable[[DataFrame], DataFrame]:
    return lambda posts: score_posts(spark, data_dir, S.on_time(posts), keep=["post_id", "account_id", "posted_at"])


def stream_hourly_flag_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Posts and flagged posts per UTC hour of writing, on-time posts only;
    each hour is emitted once when the watermark closes it."""
    out = out_dir or fresh_path(spark, "stream_hourly_flag_rate")
    score = _on_time_scores(spark, data_dir)
    stream = score(S.watermarked_posts(_source(spark, data_dir, max_files)))
    mark = S.append_to_table(S.hourly_flag_counts(stream), f"{out}/hours", f"{out}/checkpoint")
    return S.with_open_windows(spark.read.parquet(f"{out}/hours"), tables.read_posts(spark, data_dir), score, S.hourly_flag_counts, mark)


def stream_hot_account_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """One alert per account and UTC hour with at least five flagged on-time posts."""
    out = out_dir or fresh_path(spark, "stream_hot_account_alerts")
    score = _on_time_scores(spark, data_dir)
    stream = score(S.watermarked_posts(_source(spark, data_dir, max_files)))
    mark = S.append_to_table(S.hot_account_windows(stream), f"{out}/alerts", f"{out}/checkpoint")
    return S.with_open_windows(spark.read.parquet(f"{out}/alerts"), tables.read_posts(spark, data_dir), score, S.hot_account_windows, mark)


def stream_late_post_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per UTC day of writing: posts, posts later than two hours, worst lag."""
    out = out_dir or fresh_path(spark, "stream_late_post_counts")
    agg = S.late_post_counts(S.dedupe_posts(_source(spark, data_dir, max_files)))
    S.upsert_changes(agg, f"{out}/days", f"{out}/checkpoint")
    return S.read_latest(spark, f"{out}/days", ["day"], ["n_posts", "n_late", "max_lag_seconds"])


def stream_account_flag_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Running per-account totals of posts and flagged posts, upserted by account."""
    out = out_dir or fresh_path(spark, "stream_account_flag_totals")
    posts = S.dedupe_posts(_source(spark, data_dir, max_files))
    scored = score_posts(spark, data_dir, posts, keep=["post_id", "account_id", "posted_at"])
    return S.upsert_table(S.account_flag_totals(scored), f"{out}/accounts", f"{out}/checkpoint", key="account_id")


def stream_approx_distinct_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Estimated distinct posting accounts per UTC day of writing."""
    out = out_dir or fresh_path(spark, "stream_approx_distinct_accounts")
    agg = S.distinct_accounts_per_day(_source(spark, data_dir, max_files))
    S.upsert_changes(agg, f"{out}/days", f"{out}/checkpoint")
    return S.read_latest(spark, f"{out}/days", ["day"], ["approx_accounts"])


def stream_verdict_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Share of flagged posts and mean score per UTC day of writing, to notice
    when the model drifts away from what is posted.

    Reads the verdict table of :func:`stream_classify_posts` as a stream. A day
    is emitted once, when no post of up to 48 hours' delay can still arrive.
    """
    out = out_dir or fresh_path(spark, "stream_verdict_drift")
    verdicts = stream_classify_posts(spark, data_dir, f"{out}/classified", max_files)
    days = S.daily_verdicts(_verdict_stream(verdicts, f"{out}/classified/verdicts"))
    mark = S.append_to_table(days, f"{out}/days", f"{out}/checkpoint")
    final = S.with_open_windows(spark.read.parquet(f"{out}/days"), verdicts, lambda rows: rows, S.daily_verdicts, mark, span=dt.timedelta(days=1))
    return final.select(utc_day("window_start").alias("day"), "n_posts", "flag_rate", "mean_score")


def stream_reply_delay(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """How soon flagged posts draw replies: every reply within 24 hours, with its delay.

    Both sides come from the verdict table, read as a stream. A pair is emitted
    once both posts have arrived, in whatever order.
    """
    out = out_dir or fresh_path(spark, "stream_reply_delay")
    verdicts = _classified(spark, data_dir, f"{out}/classified", max_files, [*VERDICT_COLUMNS, "reply_to"])
    stream = lambda: _verdict_stream(verdicts, f"{out}/classified/verdicts")
    S.append_to_table(A.replies_to_flagged(stream(), stream()), f"{out}/replies", f"{out}/checkpoint")
    matched = spark.read.parquet(f"{out}/replies")
    ahead, others = verdicts.where(~S.plausible_clock()), verdicts.where(S.plausible_clock())
    if ahead.isEmpty():
        return matched
    return matched.unionByName(A.replies_to_flagged(ahead, verdicts)).unionByName(A.replies_to_flagged(others, ahead))


def account_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each account's posts cut into sessions at pauses of 30 minutes or more, with the flagged posts in each.

    A session is emitted once no delayed post can still extend it or join it to
    another. Those that the end of the input leaves open are computed from the
    stored verdicts: all posts after the account's last emitted session.
    """
    out = out_dir or fresh_path(spark, "account_sessions")
    verdicts = _classified(spark, data_dir, f"{out}/classified", max_files, VERDICT_COLUMNS)
    with A.sessions_merged_early(spark):
        S.append_to_table(A.sessions(_verdict_stream(verdicts, f"{out}/classified/verdicts")), f"{out}/sessions", f"{out}/checkpoint")
    emitted = spark.read.parquet(f"{out}/sessions")
    return A.with_open_sessions(emitted, verdicts)


def stream_account_strikes(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Accounts suspended for three flagged posts within seven days.

    Strikes wait in state until no delayed post can come before them, so they
    count in the order of writing. Strikes that still wait when the input ends are
    judged from the stored verdicts.
    """
    out = out_dir or fresh_path(spark, "stream_account_strikes")
    verdicts = _classified(spark, data_dir, f"{out}/classified", max_files, VERDICT_COLUMNS)
    mark = S.append_to_table(A.suspensions(_verdict_stream(verdicts, f"{out}/classified/verdicts")), f"{out}/suspensions", f"{out}/checkpoint")
    return A.with_waiting_strikes(spark.read.parquet(f"{out}/suspensions"), verdicts, mark)
