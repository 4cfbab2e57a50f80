"""Jobs over the raw labelled corpus: dedupe, labels, cleaning, tokens, quarantine.

Each job takes the SparkSession and the folder that holds the tables and
returns a DataFrame. The corpus is read once per job and deduplicated by line
number (repeated export lines are exact copies).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import text as T
from toxlens.operators import corpus as C
from toxlens.operators import profile as P
from toxlens.plans.flow import get_flow
from toxlens.sources import tables
from toxlens.sources.files import parquet_sink
from toxlens.sources.storage import fresh_path

log = logging.getLogger(__name__)


def dedupe_corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus line number with all raw columns."""
    return tables.read_corpus(spark, data_dir)


def binarize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, class, label``: label 1 for hate speech (class 0), null for null class."""
    c = tables.read_corpus(spark, data_dir, "class")
    return c.select("row_no", "class", T.binarize_label("class").alias("label"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, clean_text``: the model-side cleaner applied to every corpus line."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.clean_text("tweet").alias("clean_text"))


def clean_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, profile_text``: the profiling cleaner (hash signs deleted, lower-cased last)."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.clean_text_profile("tweet").alias("profile_text"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, tokens``: cleaned text split at spaces (``""`` gives ``[""]``)."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.tokenize(T.clean_text("tweet")).alias("tokens"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, filtered_tokens``: tokens without English stop words, order and repeats kept."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.remove_stop_words(T.tokenize(T.clean_text("tweet"))).alias("filtered_tokens"))


def drop_empty_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, clean_text`` of the lines whose cleaned text still holds a word."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return C.keep_non_empty(C.with_clean_text(c)).select("row_no", "clean_text")


def char_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, n_chars``: code points of the raw text (null stays null)."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.char_length("tweet").alias("n_chars"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_no, n_words``: runs of non-white-space in the raw text."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.word_count("tweet").alias("n_words"))


def filter_class(spark: SparkSession, data_dir: str, cls: int = 0) -> DataFrame:
    """Posts of one class (hate speech by default) with their raw text."""
    c = tables.read_corpus(spark, data_dir, "class", "tweet")
    return c.where(F.col("class") == F.lit(cls)).select("row_no", "tweet")


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort each corpus line into 'ok' or a quarantine reason.

    Writes the usable lines to ``<out>/clean`` and the rest, with their
    reason, to ``<out>/quarantine``; returns ``row_no, reason`` for all lines.
    The reason is computed once into a stored table and both outputs are
    filtered from it.
    """
    out = out_dir or fresh_path(spark, "quarantine")
    c = tables.read_corpus(spark, data_dir)
    sorted_rows = parquet_sink(c.withColumn("reason", C.quarantine_reason()), f"{out}/sorted")
    clean = parquet_sink(sorted_rows.where(F.col("reason") == "ok").drop("reason"), f"{out}/clean")
    bad = parquet_sink(sorted_rows.where(F.col("reason") != "ok"), f"{out}/quarantine")
    return clean.select("row_no", F.lit("ok").alias("reason")).unionByName(bad.select("row_no", "reason"))


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned stage table, stored as Parquet and read back."""
    flow = get_flow(spark, data_dir)
    flow.renew("stage")
    stage = flow.stage()
    counts = {r["label"]: r["n"] for r in stage.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    log.info("stage table: %d rows, per label %s", sum(counts.values()), counts)
    return stage


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` stage rows with the smallest line numbers (a top-k, not a scan cap)."""
    stage = get_flow(spark, data_dir).stage()
    return P.preview(stage, n, ["row_no"]).select("row_no", "tweet", "clean_text", "filtered_tokens", "label")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts shared by two or more lines, and how many labels they carry."""
    c = tables.read_corpus(spark, data_dir, "tweet", "class")
    docs = C.keep_non_empty(C.with_clean_text(c)).withColumn("label", T.binarize_label("class"))
    return C.duplicate_texts(docs)


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotator agreement and vote inconsistencies per stored class, a check
    of label noise before training."""
    return C.annotator_agreement(tables.read_corpus(spark, data_dir))
