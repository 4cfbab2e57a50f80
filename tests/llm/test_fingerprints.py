from __future__ import annotations

import numpy as np

from tests.llm.invented import documents, odd_documents, prose
from tests.llm.test_near_duplicates import expected, shingle_sets
from toxlens.llm import fingerprints


def test_likeness_estimates_the_similarity_of_shingle_sets(spark):
    words = prose(3, 400).split()
    rows = [(k, " ".join(words[:k] + prose(50 + k, 400).split()[k:])) for k in range(0, 401, 20)]
    found = fingerprints.fingerprint_texts(documents(spark, rows))
    whole = found.where("doc_id = 400").selectExpr("fingerprint AS whole")
    near = {r.doc_id: r.near for r in found.crossJoin(whole).select("doc_id", fingerprints.likeness("fingerprint", "whole").alias("near")).collect()}
    sets = {k: v[0] for k, v in shingle_sets(rows, 5).items()}
    true = {k: len(s & sets[400]) / len(s | sets[400]) for k, s in sets.items()}
    errors = np.array([near[k] - true[k] for k in true])
    assert near[400] == 1 and near[0] == 0 and abs(errors).max() < 0.16 and abs(errors.mean()) < 0.03


def test_odd_texts_have_fingerprints(spark):
    rows = fingerprints.fingerprint_texts(documents(spark), output="content").collect()
    by_text = {}
    for r in rows:
        assert len(r.content) == 2 * fingerprints.PLACES
        by_text.setdefault(" ".join((r.text or "").lower().split()), set()).add(bytes(r.content))
    assert len(rows) == len(odd_documents()) and all(len(f) == 1 for f in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)
    assert fingerprints.fingerprint_texts(documents(spark, [])).collect() == []


def test_groups_equal_those_of_all_comparisons(spark):
    rows = odd_documents()
    for seed in (31, 32):  # chains of small edits: neighbours are alike, the ends are not
        words = prose(seed, 140).split()
        for step in range(8):
            words[step * 15] = f"edit{seed}{step}"
            rows.append((seed * 100 + 9 - step, " ".join(words)))
    want = expected(rows, 5, 80)
    got = fingerprints.alike_documents(documents(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.component_id == (None if r.doc_id is None else want[r.doc_id]) for r in got)
