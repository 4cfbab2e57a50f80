"""Account behaviour over the stream of verdicts: replies to flagged posts, sessions, strikes.

Every function takes posts with their verdicts (``post_id, account_id,
posted_at, received_at, prediction``). Posts received more than 48 hours after
they were written don't count. The streams carry a watermark that waits for
these 48 hours, and what is still open when a bounded input ends is computed
from the stored verdicts by the same rules.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from toxlens.functions.time import lag_seconds
from toxlens.streaming.posts import on_time, plausible_clock

LONGEST_DELAY_SECONDS = 48 * 3600
#: One microsecond less than half an hour: Spark joins posts that are exactly one gap apart.
PAUSE = "29 minutes 59.999999 seconds"
STRIKES, LIFETIME_SECONDS = 3, 7 * 86_400
EARLY_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def counted(verdicts: DataFrame) -> DataFrame:
    """Posts that arrived within 48 hours."""
    return on_time(verdicts, LONGEST_DELAY_SECONDS)


def replies_to_flagged(replies: DataFrame, posts: DataFrame, copies: int = 8) -> DataFrame:
    """``post_id, account_id, reply_to, delay_seconds`` of ``replies`` to flagged ``posts``, written within 24 hours of them.

    A post may draw a large share of all replies. Flagged posts are therefore
    dealt out in ``copies``, and each reply meets one of them.
    """
    answers = counted(replies).where(F.col("reply_to").isNotNull()).select(
        "post_id", "account_id", "reply_to", "posted_at", F.pmod(F.xxhash64("post_id"), F.lit(copies)).cast("int").alias("copy")
    )
    flagged = counted(posts).where(F.col("prediction") == 1).select(
        F.col("post_id").alias("flagged_id"), F.col("posted_at").alias("flagged_at"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("flagged_copy")
    )
    within = "reply_to = flagged_id AND copy = flagged_copy AND posted_at >= flagged_at AND posted_at <= flagged_at + INTERVAL 24 HOURS"
    return answers.join(flagged, F.expr(within)).select("post_id", "account_id", "reply_to", lag_seconds("posted_at", "flagged_at").alias("delay_seconds"))


def sessions(verdicts: DataFrame) -> DataFrame:
    """``account_id, session_start, session_end, n_posts, n_flagged``: posts less than 30 minutes apart are one session."""
    grouped = counted(verdicts).groupBy("account_id", F.session_window("posted_at", PAUSE)).agg(
        F.min("posted_at").alias("session_start"),
        F.max("posted_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
    )
    return grouped.drop("session_window")


@contextmanager
def sessions_merged_early(spark: SparkSession) -> Iterator[None]:
    """Streams started inside merge sessions before the shuffle, so that a busy account sends few rows."""
    before = spark.conf.get(EARLY_MERGE, None)
    spark.conf.set(EARLY_MERGE, "true")
    try:
        yield
    finally:
        spark.conf.unset(EARLY_MERGE) if before is None else spark.conf.set(EARLY_MERGE, before)


def with_open_sessions(emitted: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``emitted`` sessions and those of all posts that come after their account's last one.

    Accounts with posts dated ahead of their arrival, which never entered the
    stream, are cut into sessions anew.
    """
    ahead = verdicts.where(~plausible_clock()).select("account_id").distinct()
    if not ahead.isEmpty():
        emitted = emitted.join(ahead, "account_id", "left_anti")
    last = emitted.groupBy("account_id").agg(F.max("session_end").alias("last"))
    later = verdicts.join(last, "account_id", "left").where(F.col("last").isNull() | (F.col("posted_at") > F.col("last")))
    return emitted.unionByName(sessions(later.drop("last")))


def suspends(at: int, live: list[int]) -> bool:
    """Whether a strike at ``at`` (in microseconds) suspends its account; ``live``, the account's live strikes, is kept up to date."""
    live[:] = [t for t in live if at - t < LIFETIME_SECONDS * 1_000_000] + [at]
    if len(live) < STRIKES:
        return False
    live.clear()
    return True


SUSPENSIONS = "account_id bigint, post_id bigint, suspended_at timestamp"


def strikes_of(verdicts: DataFrame) -> DataFrame:
    """``account_id, at, post_id, posted_at`` of flagged posts that count; ``at`` is the time of writing in microseconds."""
    return counted(verdicts).where(F.col("prediction") == 1).select("account_id", F.unix_micros("posted_at").alias("at"), "post_id", "posted_at")


def as_table(found: list[tuple[int, int, int]]) -> pd.DataFrame:
    """Suspensions (account, time in microseconds, post) as rows of the result."""
    accounts, times, posts = zip(*found) if found else ((), (), ())
    return pd.DataFrame({
        "account_id": pd.Series(accounts, dtype="int64"),
        "post_id": pd.Series(posts, dtype="int64"),
        "suspended_at": pd.to_datetime(pd.Series(times, dtype="int64"), unit="us", utc=True),
    })


def suspensions(verdicts: DataFrame, groups: int = 1024) -> DataFrame:
    """``account_id, post_id, suspended_at`` for every third live strike in a watermarked stream.

    Accounts are dealt into ``groups`` that share a state, since a call for every
    single account takes far longer than judging its strikes. The state holds the
    strikes that a delayed post could still precede and the live ones. A timer
    wakes the group when its next strike is final or all live ones of an account
    have expired, so silent accounts leave no state behind.
    """

    def judge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, live = [], defaultdict(list)
        if state.exists:
            times, posts, accounts, live_times, live_accounts = state.get
            waiting = list(zip(times, posts, accounts))
            for at, account in zip(live_times, live_accounts):
                live[account].append(at)
        for frame in frames:
            waiting += zip(frame["at"].tolist(), frame["post_id"].tolist(), frame["account_id"].tolist())
        waiting.sort()
        mark = state.getCurrentWatermarkMs()
        final = bisect_left(waiting, (mark * 1000,))
        found = [(account, at, post) for at, post, account in waiting[:final] if suspends(at, live[account])]
        waiting = waiting[final:]
        expired = mark * 1000 - LIFETIME_SECONDS * 1_000_000
        kept = [(at, account) for account, strikes in live.items() for at in strikes if at > expired]
        if waiting or kept:
            state.update((*([row[k] for row in waiting] for k in range(3)), *([row[k] for row in kept] for k in range(2))))
            last = {account: at for at, account in kept}
            wake = min([at for at, _, _ in waiting[:1]] + [at + LIFETIME_SECONDS * 1_000_000 for at in last.values()])
            state.setTimeoutTimestamp(max(mark, wake // 1000) + 1)
        elif state.exists:
            state.remove()
        if found:
            yield as_table(found)

    kept = "times array<bigint>, posts array<bigint>, accounts array<bigint>, live_times array<bigint>, live_accounts array<bigint>"
    dealt = strikes_of(verdicts).withColumn("group", F.pmod(F.xxhash64("account_id"), F.lit(groups)).cast("int"))
    return dealt.groupBy("group").applyInPandasWithState(judge, SUSPENSIONS, kept, "append", GroupStateTimeout.EventTimeTimeout)


def suspensions_so_far(verdicts: DataFrame) -> DataFrame:
    """The same from stored verdicts. Strikes are read in order, so an account of any size needs no more memory than another."""

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, live = None, []
        for frame in frames:
            found = []
            for account, at, post in zip(frame["account_id"].tolist(), frame["at"].tolist(), frame["post_id"].tolist()):
                if account != last:
                    last, live = account, []
                if suspends(at, live):
                    found.append((account, at, post))
            yield as_table(found)

    ordered = strikes_of(verdicts).drop("posted_at").repartition("account_id").sortWithinPartitions("account_id", "at", "post_id")
    return ordered.mapInPandas(judge, SUSPENSIONS)


def with_waiting_strikes(emitted: DataFrame, verdicts: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """``emitted`` suspensions and those by strikes that the stream's final ``watermark`` has not reached.

    Only accounts with such strikes, or with posts dated ahead of their arrival,
    are judged again from their first strike on.
    """
    if watermark is None:
        return suspensions_so_far(verdicts)
    waiting = strikes_of(verdicts).where(F.col("posted_at") >= F.lit(watermark)).select("account_id")
    ahead = strikes_of(verdicts.where(~plausible_clock())).select("account_id")
    again = waiting.union(ahead).distinct()
    return emitted.join(again, "account_id", "left_anti").unionByName(suspensions_so_far(verdicts.join(again, "account_id", "left_semi")))
