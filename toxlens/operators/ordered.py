"""Running totals in a global order without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Here the order key is cut into ranges at approximate quantiles, each range is
totalled, the (small) table of range totals gives every range its offset, and
the running sum then runs within ranges in parallel.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INF = float("inf")


def with_range(df: DataFrame, bounds: list[float], order: str, output: str) -> DataFrame:
    """``df`` with the number of the range between ``bounds`` that ``order`` falls into; without bounds there is one range."""
    inner = sorted({float(b) for b in bounds if b is not None and abs(b) != INF})
    if not inner:
        return df.withColumn(output, F.lit(0))
    ranged = Bucketizer(splits=[-INF, *inner, INF], inputCol=order, outputCol=output, handleInvalid="keep").transform(df)
    return ranged.withColumn(output, F.col(output).cast("int"))


def running_totals(
    df: DataFrame,
    order: str,
    values: list[str],
    descending: bool = False,
    ranges: int | None = None,
    with_next: bool = False,
    by: list[str] | None = None,
) -> DataFrame:
    """Add ``cum_<v>`` (inclusive running sum of ``v``) in the order of ``order``.

    With ``by``, every group has its own order and sums.

    ``order`` must be a numeric column with distinct values in each group
    (aggregate first), so no range can be hot. With ``with_next`` the values of the following row
    in the order are added as ``next_<v>`` (null after the last row).

    The range bounds come from one ``percentile_approx`` (``ranges`` numbers
    reach the driver, as many as the session has shuffle partitions); range
    membership is a binary search (``Bucketizer``).
    """
    by = by or []
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    k = (-F.col(order) if descending else F.col(order)).cast("double")
    d = df.withColumn("__k", k)
    qs = [i / ranges for i in range(1, ranges)]
    bounds = d.agg(F.percentile_approx("__k", qs, 10000).alias("b")).first()["b"] or []
    b = with_range(d, bounds, "__k", "__r")

    firsts = [F.min_by(F.col(v), F.col("__k")).alias(f"__first_{v}") for v in values] if with_next else []
    totals = b.groupBy(*by, "__r").agg(*[F.sum(v).alias(f"__tot_{v}") for v in values], *firsts)
    nxt = Window.partitionBy(*by).orderBy("__r")
    before = nxt.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "__r",
        *[F.coalesce(F.sum(f"__tot_{v}").over(before), F.lit(0)).alias(f"__off_{v}") for v in values],
        *([F.lead(f"__first_{v}").over(nxt).alias(f"__nextr_{v}") for v in values] if with_next else []),
    )
    within = Window.partitionBy(*by, "__r").orderBy("__k")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(F.broadcast(offsets), [*by, "__r"])
    cols = [*df.columns, *[(F.sum(v).over(running) + F.col(f"__off_{v}")).alias(f"cum_{v}") for v in values]]
    if with_next:
        cols += [F.coalesce(F.lead(v).over(within), F.col(f"__nextr_{v}")).alias(f"next_{v}") for v in values]
    return out.select(*cols)
