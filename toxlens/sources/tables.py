"""Readers for the raw tables: labelled corpus, incoming posts, conversations.

Readers take a folder holding one Parquet table per name. They select columns
by name so the scan reads only what a query uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.sources.files import parquet_scan

CORPUS_COLUMNS = ["row_no", "count", "hate_speech", "offensive_language", "neither", "class", "tweet"]
POST_COLUMNS = ["post_id", "account_id", "posted_at", "received_at", "lang", "reply_to", "text"]

CORPUS_SCHEMA = (
    "row_no bigint, count int, hate_speech int, offensive_language int, neither int, class int, tweet string"
)
POST_SCHEMA = (
    "post_id bigint, account_id bigint, posted_at timestamp, received_at timestamp, "
    "lang string, reply_to bigint, text string"
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` as stored."""
    return parquet_scan(spark, table_path(data_dir, name))


def read_corpus(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The labelled corpus, one row per export line number: ``row_no`` and ``columns``, or all columns.

    Lines delivered again are full copies, so ``distinct`` over the columns read
    removes them: a hash aggregate that needs no sort and combines before the
    shuffle.
    """
    df = read_table(spark, data_dir, "tweet_corpus")
    return df.select(*(["row_no", *columns] if columns else CORPUS_COLUMNS)).distinct()


def read_posts(spark: SparkSession, data_dir: str, *columns: str, since: dt.datetime | None = None) -> DataFrame:
    """Incoming posts, one row per post id (replays are copies): ``post_id`` and ``columns``, or all columns.

    With ``since``, only posts written then or later are read."""
    df = read_table(spark, data_dir, "incoming_posts")
    if since is not None:
        df = df.where(F.col("posted_at") >= F.lit(since))
    return df.select(*(["post_id", *columns] if columns else POST_COLUMNS)).distinct()


def read_class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class code to name lookup."""
    return read_table(spark, data_dir, "class_names").select("class", "class_name")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation turns as stored (repeats included)."""
    return read_table(spark, data_dir, "conversations").select("conv_id", "turn", "role", "text")


def documents_as_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """A general document table with toxicity labels, shaped like the corpus.

    ``documents`` joined to ``labels`` on ``doc_id``: the document text is the
    post text and ``doc_id`` the row number. The class is 0 (hate speech) when
    ``toxic`` is 1, 1 when ``quality`` is 0, else 2, and null when ``toxic`` is
    null, so the binary label equals ``toxic``. Both tables are keyed by
    ``doc_id``; the join is a plain equi-join that Spark may broadcast by its
    own size estimate when ``labels`` is small. Repeated rows count once.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    cls = (
        F.when(F.col("toxic").isNull(), F.lit(None))
        .when(F.col("toxic") == 1, F.lit(0))
        .when(F.col("quality") == 0, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )
    return docs.join(labels, "doc_id").distinct().select(
        F.col("doc_id").alias("row_no"),
        F.lit(None).cast("int").alias("count"),
        F.lit(None).cast("int").alias("hate_speech"),
        F.lit(None).cast("int").alias("offensive_language"),
        F.lit(None).cast("int").alias("neither"),
        cls.alias("class"),
        F.col("text").alias("tweet"),
    )
