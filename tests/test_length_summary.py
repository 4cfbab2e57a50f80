"""Summary statistics against plain Python."""

import statistics

from toxlens.operators import profile as P


def test_summary_equals_plain_statistics(spark):
    chars = [3, 3, 3, 8, 1, 40, 17, 17, 2, None, 5]
    words = [1, None, 1, 2, None, 9, 4, 4, 1, 1, 1]
    table = spark.createDataFrame(list(zip(chars, words)), "chars int, words int")
    got = {r.measure: r for r in P.numeric_summary(table, ["chars", "words"]).collect()}
    for name, column in (("chars", chars), ("words", words)):
        known = [v for v in column if v is not None]
        row = got[name]
        quarters = statistics.quantiles(known, n=4, method="inclusive")
        assert (row.n, row.min, row.max) == (len(known), min(known), max(known))
        assert [row.q25, row.q50, row.q75] == quarters
        assert abs(row.mean - statistics.mean(known)) < 1e-9
        assert abs(row.std - statistics.stdev(known)) < 1e-9


def test_summary_of_nothing(spark):
    table = spark.createDataFrame([(None,), (None,)], "chars int")
    (row,) = P.numeric_summary(table, ["chars"]).collect()
    assert row.n == 0 and row.mean is None and row.q50 is None
    (row,) = P.numeric_summary(table.limit(0), ["chars"]).collect()
    assert row.n == 0 and row.max is None
