"""A post verdict table kept up to date by merging scored batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions.time import utc_day
from toxlens.plans.inference import score_posts
from toxlens.sources.storage import mark_complete, read_parquet_if_present

VERDICT_COLUMNS = ["post_id", "account_id", "posted_at", "received_at", "score", "prediction"]
PARTITION = "posted_day"


def merge_verdicts(spark: SparkSession, table_path: str, updates: DataFrame, key: str = "post_id") -> DataFrame:
    """Upsert ``updates`` into the verdict table at ``table_path`` by ``key``.

    The table is partitioned by the UTC day a post was written, and a post
    never changes its writing time, so a batch only touches the days of its
    own posts. Only those partitions are read (partition pruning). Days in which
    the batch changes or adds a row are merged (rows of the batch replace rows
    with the same key) and rewritten with dynamic partition overwrite; the others
    are left as they are, so merging the same batch again writes nothing.
    The batch is checkpointed, so its posts are scored once. So are the merged
    partitions before the overwrite, since they are read from the paths being
    replaced.
    """
    batch = updates.dropDuplicates([key]).withColumn(PARTITION, utc_day("posted_at")).checkpoint()
    existing = read_parquet_if_present(spark, table_path)
    merged = batch
    if existing is not None:
        days = [r[0] for r in batch.select(PARTITION).distinct().collect()]
        changed = batch.join(existing.where(F.col(PARTITION).isin(days)), batch.columns, "left_anti")
        days = [r[0] for r in changed.select(PARTITION).distinct().collect()]
        if not days:
            return existing.select(*VERDICT_COLUMNS)
        kept = existing.where(F.col(PARTITION).isin(days)).join(batch.select(key), key, "left_anti")
        merged = kept.unionByName(batch.where(F.col(PARTITION).isin(days)).select(*existing.columns)).checkpoint()
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_path)
    )
    mark_complete(spark, table_path)  # overwriting single partitions leaves no mark
    return spark.read.parquet(table_path).select(*VERDICT_COLUMNS)


def merge_scored_batch(spark: SparkSession, data_dir: str, table_path: str, posts: DataFrame) -> DataFrame:
    """Score a batch of posts with the saved naive Bayes chain and merge it."""
    scored = score_posts(spark, data_dir, posts, keep=["post_id", "account_id", "posted_at", "received_at"])
    return merge_verdicts(spark, table_path, scored)
