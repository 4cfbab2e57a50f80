"""Jobs of ``(spark, data_dir)`` that run the corpus operators over whole tables.

``data_dir`` holds one Parquet table per name. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.llm import (
    chat,
    decontamination,
    fill_in_middle,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    subword,
    text_frames,
    token_counts,
    vector_codes,
    web_archive,
)
from toxlens.llm import near_duplicates as near
from toxlens.operators.components import stored
from toxlens.sources.storage import fresh_path
from toxlens.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        F.coalesce(quality_classifier.fold("doc_id") == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by at least 85 %, and the one to keep of each."""
    docs = read_table(spark, data_dir, "documents")
    return near.near_duplicates(docs, words=3, percent=85, bands=25, rows=5)


def document_token_counts(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, and whether they exceed a 512-token window.

    Runs that share ``cache_path`` reuse each other's counts; without one the
    run starts with an empty cache of its own.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cache = cache_path or fresh_path(spark, "token-counts")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), cache)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return subword.round_trip(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once all 400-byte strings that occur more than once are gone."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.without_repeated_passages(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), repeated_passages.kept_text().alias("text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its five-word shingles that the document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.item_id", "item.containment")


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back through its capture index."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    archive = web_archive.write_archive(pages, fresh_path(spark, "archive"))
    return web_archive.read_captures(pages, archive, page_id="page_id").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document, and whether its lines are mostly content."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    texts, good = quality_classifier.labelled_sample(docs, read_table(spark, data_dir, "labels"), "quality", sample_rows=2000)
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_line_field(texts, good)).drop("text")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations that are no snapshot of a longer one, rendered for training."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the error of all embeddings with the same label."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress_vectors(rows, "embedding", "vec_id", keep=["vec_id", "label"])
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    if totals.count() <= 100_000:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def middle_filling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its middle moved to the end, as lengths and digests of the new and the restored text."""
    docs = text_frames.with_frames(read_table(spark, data_dir, "documents").select("doc_id", "text"), marks=fill_in_middle.MARKS)
    arranged = fill_in_middle.fill_in_middle(stored(docs, "text-frames"))
    return fill_in_middle.with_digests(arranged).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
