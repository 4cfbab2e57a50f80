"""Structured Streaming jobs over the incoming post stream.

The source is a folder that receives Parquet files of posts in arrival order
(``readStream`` with a file glob). Every job keeps a checkpoint, so a restart
resumes from the last committed micro-batch without losing or repeating a
post, and writes to an exactly-once sink:

* append-only results go to a Parquet file sink (its commit log makes the
  output exactly-once together with the checkpoint);
* running totals per day are written with ``foreachBatch`` as a per-batch
  changelog partition (``batch_id=N``, overwritten if the batch is re-run), and
  the current table is the latest row per key (:func:`read_latest`);
* running totals per account, of which there are many, are updated in place
  (:func:`upsert_table`).

Replayed deliveries are exact copies, so they are dropped by ``post_id`` in
streaming state. That state holds every post id seen (no lateness bound is
assumed); on large streams use the RocksDB state store provider.

Windowed results are emitted in append mode, once, when the watermark passes
the end of their hour. A replay of a bounded input ends with some hours still
open; :func:`with_open_windows` computes those from the same transformation
applied to the stored input in batch. A post dated after its arrival would move
the watermark ahead and make later posts look late, so such posts stay out of
watermarked streams and are added from the stored input as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions.time import lag_seconds, utc_day
from toxlens.sources.storage import file_system, mark_complete, read_parquet_if_present
from toxlens.sources.tables import POST_SCHEMA

ON_TIME_SECONDS = 2 * 3600
# Watermark delay: the two hours of allowed lateness plus a margin for clock
# skew between the posting client and the receiving side.
LATENESS = "2 hours 5 minutes"
CLOCK_SKEW_SECONDS = 300


def post_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Posts arriving as Parquet files in ``source_dir`` (file order = arrival)."""
    reader = spark.readStream.schema(POST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_available(writer):
    """Process everything available now in micro-batches, then stop; returns
    the finished ``StreamingQuery``."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def final_watermark(query) -> dt.datetime | None:
    """The event-time watermark a finished query ended with (UTC), if any."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    return dt.datetime.fromisoformat(mark.replace("Z", "+00:00"))


def dedupe_posts(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Exactly one row per post id (replays are copies), across restarts.

    By default every post id seen stays in state, which is exact whatever the
    delivery delays. With ``horizon`` (say ``"3 days"``) the state of a post
    is dropped once the event-time watermark is more than ``horizon`` past
    it, bounding the state; a post or replay arriving later than that is
    then dropped as late, so the horizon must exceed the longest delivery
    delay of the source.
    """
    if horizon is None:
        return stream.dropDuplicates(["post_id"])
    return stream.withWatermark("posted_at", horizon).dropDuplicatesWithinWatermark(["post_id"])


def on_time(df: DataFrame, max_lag_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """Posts received at most ``max_lag_seconds`` after being written
    (negative lags, from clock skew, count as on time)."""
    return df.where(lag_seconds("received_at", "posted_at") <= F.lit(float(max_lag_seconds)))


def plausible_clock() -> Column:
    """Whether a post was written at most five minutes after it was received."""
    return lag_seconds("posted_at", "received_at") <= F.lit(float(CLOCK_SKEW_SECONDS))


def watermarked_posts(stream: DataFrame) -> DataFrame:
    """Deduplicated posts with a watermark on ``posted_at`` for windowed jobs.

    Including ``posted_at`` in the dedupe key lets the state of old posts be
    dropped once the watermark passes them; a replay that arrives after that
    is later than the watermark and is dropped as late data.
    """
    return stream.where(plausible_clock()).withWatermark("posted_at", LATENESS).dropDuplicates(["post_id", "posted_at"])


def hourly_flag_counts(scored: DataFrame) -> DataFrame:
    """``window_start, n_posts, n_flagged, flag_rate`` per UTC hour of writing."""
    g = scored.groupBy(F.window("posted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1).alias("n_flagged")
    )
    return g.select(
        F.col("w.start").alias("window_start"), "n_posts", "n_flagged", (F.col("n_flagged") / F.col("n_posts")).alias("flag_rate")
    )


def hot_account_windows(scored: DataFrame, min_flagged: int = 5) -> DataFrame:
    """``account_id, window_start, n_flagged, n_posts`` for accounts with at
    least ``min_flagged`` flagged posts in one UTC hour."""
    g = scored.groupBy("account_id", F.window("posted_at", "1 hour").alias("w")).agg(
        F.count_if(F.col("prediction") == 1).alias("n_flagged"), F.count(F.lit(1)).alias("n_posts")
    )
    return g.where(F.col("n_flagged") >= min_flagged).select(
        "account_id", F.col("w.start").alias("window_start"), "n_flagged", "n_posts"
    )


def daily_verdicts(scored: DataFrame, longest_delay_seconds: int = 48 * 3600) -> DataFrame:
    """``window_start, n_posts, flag_rate, mean_score`` per UTC day of writing, without posts delayed for longer."""
    g = on_time(scored, longest_delay_seconds).groupBy(F.window("posted_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1).alias("flagged"), F.avg("score").alias("mean_score")
    )
    return g.select(F.col("w.start").alias("window_start"), "n_posts", (F.col("flagged") / F.col("n_posts")).alias("flag_rate"), "mean_score")


def late_post_counts(posts: DataFrame, late_seconds: int = ON_TIME_SECONDS) -> DataFrame:
    """``day, n_posts, n_late, max_lag_seconds`` per UTC day of writing."""
    lag = lag_seconds("received_at", "posted_at")
    return posts.groupBy(utc_day("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(lag > F.lit(float(late_seconds))).alias("n_late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def account_flag_totals(scored: DataFrame) -> DataFrame:
    """Posts, flagged posts and first and last writing time per account."""
    return scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    )


def distinct_accounts_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, approx_accounts``: HyperLogLog++ estimate per UTC day (kept in
    streaming state as a fixed-size sketch per day; replays cannot change a
    distinct count)."""
    return posts.groupBy(utc_day("posted_at").alias("day")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


# -- sinks -------------------------------------------------------------------

def append_to_table(df: DataFrame, out_path: str, checkpoint: str) -> dt.datetime | None:
    """Append a stream to a Parquet table, exactly once; returns the final
    event-time watermark (None for a stream without one)."""
    query = run_available(
        df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", out_path)
    )
    return final_watermark(query)


def upsert_changes(df: DataFrame, out_path: str, checkpoint: str) -> None:
    """Write an update-mode aggregation as a per-batch changelog.

    Each micro-batch holds the keys it changed with their new totals; it is
    written to ``batch_id=<id>`` with overwrite, so a batch re-run after a
    failure replaces its own output and never adds a second copy.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    run_available(df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))


def read_latest(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """The current table of a changelog: the newest row of each key.

    ``max_by`` combines map-side, so the read is one aggregation by key.
    """
    log = spark.read.parquet(path)
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("__row"))
    return latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in columns])


def upsert_table(df: DataFrame, out_path: str, checkpoint: str, key: str, bucket_rows: int = 100_000) -> DataFrame:
    """Keep an update-mode aggregation as a table with one row per ``key``, and return it.

    The table is split by a hash of the key, into buckets of about ``bucket_rows``
    of the keys it starts with. A micro-batch rewrites only the buckets of the
    keys it changed. What it writes is stored first, so a batch that is run again
    after a failure finishes the same rewrite.
    """
    spark, schema = df.sparkSession, df.schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        staged = f"{out_path}-staged/{batch_id}"
        if read_parquet_if_present(spark, staged) is None:
            batch.persist()
            table = read_parquet_if_present(spark, out_path)
            first = table.select("buckets").first() if table is not None else None
            buckets = first[0] if first else max(1, -(-batch.count() // bucket_rows))
            changed = batch.withColumns({"buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")})
            rows = changed
            if table is not None:
                touched = [r[0] for r in changed.select("bucket").distinct().collect()]
                rows = table.where(F.col("bucket").isin(touched)).join(changed.select(key), key, "left_anti").unionByName(changed)
            rows.write.mode("overwrite").parquet(staged)
            batch.unpersist()
        rows = spark.read.parquet(staged)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(out_path)
        mark_complete(spark, out_path)
        fs, at = file_system(spark, staged)
        fs.delete(at, True)

    run_available(df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    table = read_parquet_if_present(spark, out_path)
    return spark.createDataFrame([], schema) if table is None else table.select(*schema.names)


def with_open_windows(
    emitted: DataFrame,
    posts: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    compute: Callable[[DataFrame], DataFrame],
    watermark: dt.datetime | None = None,
    span: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Emitted windows of length ``span``, plus those that a bounded replay leaves open.

    A window is emitted once the watermark reaches its end, so with the stream's
    final ``watermark`` every window from the one holding it onwards is open;
    without a known watermark, every one after the last emitted. These are
    computed by ``compute`` over the ``score`` of the stored ``posts``. So are
    earlier windows that hold posts dated ahead of their arrival, which
    :func:`plausible_clock` kept out of the stream.
    """
    length = span // dt.timedelta(microseconds=1)
    start = F.timestamp_micros(F.unix_micros("posted_at") - F.pmod(F.unix_micros("posted_at"), F.lit(length)))
    if watermark is not None:
        since = watermark - (watermark - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) % span
    else:
        last = emitted.agg(F.max("window_start")).first()[0]
        if last is None:
            return compute(score(posts))
        since = last.astimezone(dt.timezone.utc) + span
    closed = F.col("posted_at") < F.lit(since)
    emitted = emitted.where(F.col("window_start") < F.lit(since))
    result = compute(score(posts.where(~closed)))
    wrong = posts.where(closed & ~plausible_clock()).select(start.alias("window_start")).distinct()
    if wrong.isEmpty():
        return emitted.unionByName(result)
    again = posts.where(closed).withColumn("window_start", start).join(wrong, "window_start", "left_semi").drop("window_start")
    return emitted.join(wrong, "window_start", "left_anti").unionByName(result).unionByName(compute(score(again)))
