"""A document corpus made ready for language-model training, stage by stage.

``STAGES`` names the stages in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps; ``run`` stores every result as Parquet and
hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.llm import decontamination, quality_classifier, repeated_passages, subword
from toxlens.llm import near_duplicates as near
from toxlens.operators.components import stored
from toxlens.llm.queries import tokenizer_file
from toxlens.llm.rows import free_name
from toxlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least one half. Texts without a visible character, null ones included, go."""
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "score")
    return quality_classifier.score_quality(docs, model, output=score).where((F.col(score) >= 0.5) & F.col("text").rlike(r"\S")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates (five-word shingles, similarity 0.8 or more).

    Rows are told apart by a number of their own, so repeated and null ``doc_id``
    are compared like any other. The smallest ``doc_id`` of a group stays, null last.
    """
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = near.near_duplicates(rows, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    dropped = rows.select(row).join(kept, row, "left_anti")
    return rows.join(dropped, row, "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 240 bytes or more, that occur more than once.

    A document of which no letter or digit of any script is left goes. Bytes of
    a character that was cut apart go with the passage, and ``n_chars`` follows
    the new text.
    """
    kept = free_name(docs, "kept_text")
    left = repeated_passages.without_repeated_passages(docs.withColumn(kept, F.col("text")), length=240, text=kept, words=51)
    changed = F.col("n_removed") > 0
    text = F.when(changed, repeated_passages.kept_text()).otherwise(F.col("text"))
    left = left.withColumn("text", text).where(~changed | F.col("text").rlike(r"[\p{L}\p{N}]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = free_name(docs, "items")
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"), output=items)
    return found.where(F.size(items) == 0).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its SentencePiece ids and the text they decode to."""
    return subword.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("subword encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
