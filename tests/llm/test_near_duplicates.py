from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.llm.invented import documents, odd_documents, prose
from toxlens.llm import near_duplicates as near
from toxlens.operators.components import connected_components


def shingle_sets(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        grams = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        sets.setdefault(doc_id, []).append(grams)
    return sets


def expected(rows, size, percent):
    """Components from comparing every two documents."""
    sets = {k: v for k, v in shingle_sets(rows, size).items() if k is not None}
    component = {k: k for k in sets}
    links = [
        (a, b)
        for a, b in itertools.combinations(sorted(sets), 2)
        for x, y in itertools.product(sets[a], sets[b])
        if x and y and 100 * len(x & y) >= percent * len(x | y)
    ]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return component


@pytest.mark.parametrize("size, percent, bands, rows_per_band", [(3, 85, 25, 5), (5, 80, 32, 4)])
def test_groups_equal_those_of_all_comparisons(spark, size, percent, bands, rows_per_band):
    rows = odd_documents()
    for seed in range(20, 26):  # chains of small edits: neighbours are alike, the ends are not
        words = prose(seed, 140).split()
        for step in range(8):
            words[step * 15] = f"edit{seed}{step}"
            rows.append((seed * 100 + 9 - step, " ".join(words)))
    want = expected(rows, size, percent)
    got = near.near_duplicates(documents(spark, rows), size, percent, bands, rows_per_band).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.component_id == (None if row.doc_id is None else want[row.doc_id])
        assert row.kept == (row.doc_id is None or row.component_id == row.doc_id)


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_alike_documents_share_a_key_unless_both_are_like_the_head(percent):
    pick = np.random.default_rng(percent)
    unlike = 0
    for _ in range(60):
        head = np.unique(pick.integers(0, 1 << 40, pick.integers(5, 60), np.uint64))
        pool = [head]
        for _ in range(25):  # copies of copies, each with a few shingles changed
            source = pool[pick.integers(len(pool))]
            extra = pick.integers(0, 1 << 40, pick.integers(0, 6), np.uint64)
            pool.append(np.unique(np.r_[source[pick.random(len(source)) < 0.93], extra]))
        docs = [(s, *near.differences(s, head, percent)) for s in pool[1:] if len(s)]
        for s, like_head, *_ in docs:
            common = len(np.intersect1d(s, head))
            assert like_head == (100 * common >= percent * (len(s) + len(head) - common))
        for (s, like_s, keys_s, any_s, unlike_s), (t, like_t, keys_t, any_t, unlike_t) in itertools.permutations(docs, 2):
            common = len(np.intersect1d(s, t))
            if not like_s and 100 * common >= percent * (len(s) + len(t) - common):
                unlike += 1
                assert np.isin(keys_s[: any_s if like_t else unlike_s], keys_t[: any_t if like_t else unlike_t]).any()
    assert unlike > 50


def test_large_buckets_shrink_until_every_link_is_found(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 3)
    monkeypatch.setattr(near, "PAIRS", 4)
    rows = []
    for family in range(3):  # three families of near copies of one text; the first document is unlike them all
        words = prose(7, 120).split()
        words[10 * family : 10 * family + 8] = [f"new{family}{k}" for k in range(8)]
        for i in range(8):
            rows.append((family * 10 + i + 1, " ".join([*words, f"end{family}{i}"])))
    rows.append((0, " ".join(prose(7, 120).split()[40:])))
    texts = documents(spark, rows).selectExpr("doc_id AS node", "text")
    members = texts.selectExpr("5L AS bucket", "node", "node AS label", "120L AS size")
    links = near.links_in_mixed_buckets(members, texts, 5, 80)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = expected(rows, 5, 80)
    assert len(set(want.values())) > 1 and {k: got.get(k, k) for k in want} == want


def test_an_original_with_many_edited_copies_is_found_in_few_steps(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    rows = [(99, " ".join(prose(9, 60).split()))]  # the original comes last; each copy has one or three new words
    for i in range(60):
        words = prose(9, 60).split()
        for k in range(1 + 2 * (i % 2)):
            words[(i * 7 + 20 * k) % 60] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    steps, step = [], near.mixed_buckets
    monkeypatch.setattr(near, "mixed_buckets", lambda members: steps.append(1) or step(members))
    texts = near.stored(documents(spark, rows).selectExpr("doc_id AS node", "text"), "texts")
    links = near.links_in_mixed_buckets(texts.selectExpr("5L AS bucket", "node", "node AS label", "56L AS size"), texts, 5, 80)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = expected(rows, 5, 80)
    assert {k: got.get(k, k) for k in want} == want and len(steps) <= 6


def test_unlike_copies_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    rows = []
    for i in range(200):  # each has four words of its own, so no two are alike
        words = prose(8, 60).split()
        for k in range(4):
            words[(i * 7 + 13 * k) % 60] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    texts = near.stored(documents(spark, rows).selectExpr("doc_id AS node", "text"), "texts")
    pairs = texts.where("node > 0").selectExpr("node AS a", "0L AS b")
    compared = near.stored(near.compared_with_heads(pairs, texts, 3, 85), "compared")
    labels = texts.selectExpr("node", "node AS label", "60L AS size")
    sizes = [r["count"] for r in near.buckets_by_difference(compared, labels).groupBy("bucket").count().collect()]
    assert compared.where("alike").isEmpty() and sum(sizes) <= 200 and max(sizes, default=0) < 60


def test_empty_table(spark):
    assert near.near_duplicates(documents(spark, [])).collect() == []


def test_signature_agreement_estimates_similarity():
    a, b = np.arange(1000, dtype=np.uint64), np.arange(250, 1250, dtype=np.uint64)
    mix = lambda x: x * np.uint64(0x9E3779B97F4A7C15)
    agree = (near.circulant_signature(mix(a), 2000) == near.circulant_signature(mix(b), 2000)).mean()
    assert abs(agree - 750 / 1250) < 0.06


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 560)}}
