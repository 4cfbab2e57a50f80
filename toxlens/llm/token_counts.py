"""Token counts with a digest cache.

A count is stored once per content digest and tokenizer digest. A run joins
its texts to the stored counts, encodes the distinct texts that have none,
appends their counts and answers from the cache, so a text that comes back in
a later run, or in many rows of this one, is never encoded again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from toxlens.llm.rows import append_columns, free_name, slices
from toxlens.sources.storage import read_parquet_if_present

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode`` with ``add_special_tokens=False`` gives them.

    A byte-level tokenizer always splits a text before a lone space, so its
    texts are cut there and the count of each piece is remembered.
    """

    BREAK = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, definition: str, cache_size: int = 250_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        whole = [t for t in parts.get("added_tokens") or [] if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
        self.by_piece = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not parts.get("normalizer")
            and not whole
        )
        self.known: dict[str, int] = {}
        self.cache_size = cache_size

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if not self.by_piece:
            return [n for t in texts for n in self._encode([t])]
        if len(self.known) > self.cache_size:
            self.known.clear()
        known = self.known
        cut = [self.BREAK.split(t) for t in texts]
        fresh = list({p for pieces in cut for p in pieces if p not in known})
        for k in range(0, len(fresh), 10_000):
            known.update(zip(fresh[k : k + 10_000], self._encode(fresh[k : k + 10_000])))
        return [sum(map(known.__getitem__, pieces)) for pieces in cut]


_COUNTERS: dict[str, TokenCounter] = {}


def counter_for(definition: str) -> TokenCounter:
    """One counter per tokenizer and Python process, so its pieces outlive a task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _COUNTERS:
        _COUNTERS[key] = TokenCounter(definition)
    return _COUNTERS[key]


def read_cache(spark, cache_path: str, tokenizer: str) -> DataFrame:
    """Stored counts of one tokenizer digest, one row per content digest."""
    stored = read_parquet_if_present(spark, cache_path)
    if stored is None:
        stored = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both store a text; their counts are equal.
    return stored.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` names a tokenizers JSON file; a changed file has a new
    digest and starts its own counts. ``cache_path`` is the shared folder of the
    cache; it is made when missing. Null counts as the empty text, which has no
    tokens. Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    definition = open(tokenizer_path, encoding="utf-8").read()
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content.cast("binary"), 256))

    texts = docs.select(content.alias("text"), digest.alias("content"))
    misses = texts.join(read_cache(spark, cache_path, tokenizer), "content", "left_anti").dropDuplicates(["content"])

    def start():
        counter = counter_for(shared.value)
        return lambda rows: [pa.array([n for part in slices(rows) for n in counter.count(part)], pa.int64())]

    counted = append_columns(misses, "text", "n_tokens long", start)
    counted.select("content", "n_tokens", F.lit(tokenizer).alias("tokenizer")).write.partitionBy("tokenizer").mode("append").parquet(cache_path)

    key = free_name(docs, "content")
    kept = [c for c in docs.columns if c.lower() not in {text.lower(), "n_bytes", "n_tokens"}]
    rows = docs.select(*kept, F.octet_length(content).cast("long").alias("n_bytes"), digest.alias(key))
    stored = read_cache(spark, cache_path, tokenizer).withColumnRenamed("content", key)
    return rows.join(stored, key).drop(key)
