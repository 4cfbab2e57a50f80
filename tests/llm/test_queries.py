"""Every corpus job on odd tables: one row per input row, with its columns in order and of the right types."""

from __future__ import annotations

import pytest

from toxlens.llm import queries

COLUMNS = {
    "document_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "document_quality": "doc_id bigint, held_out boolean, score double, predicted int",
    "chat_transcripts": "conv_id bigint, part int, n_turns bigint, text string",
    "near_duplicate_documents": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "page_captures": "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    "benchmark_leaks": "doc_id bigint, item_id bigint, containment double",
    "document_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    "document_token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "documents_without_repeats": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, text string",
    "document_subwords": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "compressed_embeddings": "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    "middle_filling_documents": "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string",
}
#: Jobs that answer for every row, the table they read, and the columns that may be null.
WHOLE = {
    "document_rules": ("documents", set()),
    "document_quality": ("documents", set()),
    "near_duplicate_documents": ("documents", set()),
    "page_captures": ("pages", {"refers_to"}),
    "document_shards": ("documents", {"grown_shard"}),
    "document_token_counts": ("documents", set()),
    "documents_without_repeats": ("documents", set()),
    "document_subwords": ("documents", set()),
    "middle_filling_documents": ("documents", {"prefix_chars", "middle_chars"}),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_columns_and_rows(spark, odd, name):
    got = getattr(queries, name)(spark, odd)
    want = [tuple(c.split()) for c in COLUMNS[name].split(", ")]
    assert got.dtypes[: len(want)] == want
    rows = got.collect()
    if name in WHOLE:
        table, nullable = WHOLE[name]
        assert len(rows) == spark.read.parquet(f"{odd}/{table}.parquet").count()
        assert all(r[c] is not None for r in rows for c, _ in want[1:] if c not in nullable | {"component_id"})
