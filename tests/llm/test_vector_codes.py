from __future__ import annotations

import math

import numpy as np

from toxlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, code string, row int"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks with every distance worked out, in whole numbers."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept)
    width = len(kept[ids[0]]) // parts
    part = lambda i, p: kept[i][p * width : (p + 1) * width]
    books = [[part(i, p) for i in ids[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda i, p: min(range(len(books[p])), key=lambda e: (apart(part(i, p), books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in ids:
                members.setdefault(nearest(i, p), []).append(part(i, p))
            for e, found in members.items():
                books[p][e] = [sum(c) // len(found) for c in zip(*found)]
    codes = {i: [nearest(i, p) for p in range(parts)] for i in ids}
    return {i: (bytes(c), sum(apart(part(i, p), books[p][e]) for p, e in enumerate(c))) for i, c in codes.items()}, books


def vectors(count, length=8, seed=0):
    pick = np.random.default_rng(seed)
    centres = pick.normal(0, 0.3, (6, length))
    values = (centres[pick.integers(0, 6, count)] + pick.normal(0, 0.1, (count, length))).astype(np.float32)
    return [(i * 3 - 50, v.tolist(), "x", 1) for i, v in enumerate(values)]


def compressed(spark, rows, **sizes):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found, books = vector_codes.compress_vectors(df, "embedding", "vec_id", ["vec_id", "row"], **sizes)
    assert found.columns == ["vec_id", "row", "code", "error"]
    return {r.vec_id: (bytes(r.code), r.error) for r in found.collect()}, [b.tolist() for b in books]


def test_codes_equal_those_of_all_comparisons(spark):
    rows = vectors(300)
    rows += [(1000 + i, v, "x", 1) for i, (_, v, *_) in enumerate(rows[:20])]  # equal vectors
    rows += [(-500, None, "x", 1), (-501, [None] * 8, "x", 1), (-502, [float("nan")] * 8, "x", 1), (-503, [float("-inf")] + [0.0] * 7, "x", 1)]
    assert compressed(spark, rows, entries=40) == plain_codes(rows, 4, 40, 4)


def test_few_equal_and_no_vectors(spark):
    same = [(i, [0.5, -0.25, 0.0, 1.0], "x", 1) for i in range(5)]
    assert compressed(spark, same) == plain_codes(same, 4, 256, 4)
    assert compressed(spark, [(1, None, "x", 1)])[0] == {}
    assert compressed(spark, [])[0] == {}
    other_length = [*same, (9, [1.0, 2.0], "x", 1)]
    assert compressed(spark, other_length) == compressed(spark, same)


def test_bounds_save_most_comparisons_and_change_nothing():
    pick = np.random.default_rng(3)
    centres = pick.integers(-500, 500, (64, 4)).astype(float)
    parts = np.rint(centres[pick.integers(0, 64, 2000)] + pick.normal(0, 8, (2000, 4)))
    history, code = [parts[:64]], np.zeros(2000, np.int64)
    bound, stamp = np.zeros((2000, vector_codes.GROUPS), np.float32), np.zeros((2000, vector_codes.GROUPS), np.int8)
    renewed = []
    for k in range(12):
        code, bound, stamp, error = vector_codes.nearest_entries(parts, code, bound, stamp, history)
        every = ((parts[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (code == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()
        renewed.append((stamp == k).mean())
        moved = history[-1].copy()
        for e in np.unique(code):
            moved[e] = np.floor(parts[code == e].mean(axis=0))
        history.append(moved)
    assert renewed[0] == 1 and renewed[-1] < 0.4
