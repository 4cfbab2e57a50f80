from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import subword, token_counts
from toxlens.llm.queries import tokenizer_file
from toxlens.sources.storage import fresh_path

MODEL, BYTE_LEVEL = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_50k.json")


def strange_texts() -> list[str]:
    """Invented strings of spaces, marks, rare characters and markup that tokenizers treat specially."""
    pick = random.Random(4)
    short = ["".join(pick.choices("ab c's\n\t.é漢😀▁<>0x\x1c　", k=pick.randint(0, 50))) for _ in range(500)]
    return [*short, "<s> </s> <0x0A>", "a<|endoftext|> b <|endoftext|>", "aaaa" * 300, "ab" * 900, " " * 300, "\x00﻿​"]


def test_merge_rounds_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoder = subword.PieceEncoder(open(MODEL, "rb").read())
    texts = strange_texts() + [prose(1, 400)]
    got = encoder.encode(texts, block=200)
    assert [np.frombuffer(i, "<u4").tolist() for i in got] == library.encode(texts, add_bos=True, add_eos=True)
    assert encoder.encode(texts) == got  # from the cache


def test_round_trip_of_odd_rows(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = subword.round_trip(documents(spark), MODEL).collect()
    assert len(rows) == len(odd_documents())
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    encoded = subword.encode_texts(documents(spark), MODEL).collect()
    assert next(r.ids for r in encoded if r.doc_id == 5) == library.encode("two words", add_bos=True, add_eos=True)
    assert len(encoded) == len(rows) and all(r.decoded == library.decode(r.ids) for r in encoded)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library(name):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    texts = strange_texts() + [prose(1, 100)]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert token_counts.TokenCounter(definition).count(texts) == want


def test_counts_are_stored_once_and_used_again(spark):
    library = Tokenizer.from_file(BYTE_LEVEL)
    cache = fresh_path(spark, "token-counts")
    count = lambda docs: {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, BYTE_LEVEL, cache).collect()}
    want = {(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in odd_documents()}
    assert count(documents(spark)) == want
    stored = spark.read.parquet(cache)
    texts = {t or "" for _, t in odd_documents()}
    assert stored.count() == len(texts)

    # A stored count is used without encoding: a made-up one shows up in the result.
    changed = stored.selectExpr("content", "n_tokens + 1000 AS n_tokens", "tokenizer")
    changed.write.partitionBy("tokenizer").mode("append").parquet(cache)
    more = [*odd_documents(), (99, "a new text")]
    assert count(documents(spark, more)) == {(i, b, n + 1000) for i, b, n in want} | {(99, 10, 3)}
    assert spark.read.parquet(cache).count() == 2 * len(texts) + 1


def test_empty_table(spark):
    assert token_counts.count_tokens(documents(spark, []), BYTE_LEVEL, fresh_path(spark, "token-counts")).collect() == []
    assert subword.round_trip(documents(spark, []), MODEL).collect() == []
