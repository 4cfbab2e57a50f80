"""Evaluation of scored tables, all as Spark aggregates.

A scored table has an integer ``label`` (1 = positive), an integer
``prediction`` and a double ``score`` (probability of label 1). Metrics are
unweighted and count class 1 as positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.operators.ordered import running_totals, with_range


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den, with 0 for a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """``actual, predicted, n`` for every cell of {0, 1} × {0, 1}, zeros included.

    One aggregation of four conditional counts (per group of ``by``), then
    the four cells are generated from each result row."""
    by = by or []
    y, p = F.col(label), F.col(prediction)
    counts = scored.groupBy(*by).agg(
        *[F.count_if((y == a) & (p == b)).alias(f"__c{a}{b}") for a in (0, 1) for b in (0, 1)]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"__c{a}{b}").cast("long").alias("n"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    return counts.select(*by, F.inline(cells))


def _cell_counts(scored: DataFrame, label: str, prediction: str) -> list[F.Column]:
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    ]


def _binary_from_cells() -> list[F.Column]:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return [
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def binary_metrics(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: list[str] | None = None,
    with_count: str | None = None,
) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 (zero denominators give
    0), optionally with the row count as ``with_count``."""
    by = by or []
    cells = scored.groupBy(*by).agg(*_cell_counts(scored, label, prediction), F.count(F.lit(1)).alias("__rows"))
    extra = [F.col("__rows").alias(with_count)] if with_count else []
    return cells.select(*by, *_binary_from_cells(), *extra)


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction", digits: int = 4) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    support-weighted averages, rounded half to even."""
    c = scored.agg(*_cell_counts(scored, label, prediction))
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn
    total = tp + tn + fp + fn
    acc = _ratio(tp + tn, total)

    def wavg(a: F.Column, b: F.Column) -> F.Column:
        return _ratio(a * s0 + b * s1, total)

    rows = F.array(
        F.struct(F.lit("0").alias("row"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("row"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"), s1.alias("support")),
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1"), total.alias("support")),
        F.struct(F.lit("macro avg").alias("row"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), total.alias("support")),
        F.struct(F.lit("weighted avg").alias("row"), wavg(p0, p1).alias("precision"), wavg(r0, r1).alias("recall"),
                 wavg(f0, f1).alias("f1"), total.alias("support")),
    )
    out = c.select(F.inline(rows))
    return out.select(
        "row",
        *[F.bround(F.col(x), digits).alias(x) for x in ("precision", "recall", "f1")],
        F.col("support").cast("long").alias("support"),
    )


def score_groups(scored: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """``*by, score, pos, neg``: one row per distinct score (map-side combined, so
    a score shared by a third of all rows is one row after the partial step)."""
    return scored.groupBy(*(by or []), F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None, drop_intermediate: bool = True) -> DataFrame:
    """``*by, threshold, fpr, tpr`` at each distinct score, highest first, after a
    leading (+inf, 0, 0). An inner point whose FP and TP steps in equal its
    steps out is dropped when ``drop_intermediate``. A rate is null when its
    class is missing. The scores are counted once and stored for both passes."""
    by = by or []
    g = score_groups(scored, label, score, by).checkpoint()
    sums = F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N")
    totals = g.groupBy(*by).agg(*sums)
    r = running_totals(g, "score", ["pos", "neg"], descending=True, with_next=True, by=by)
    first = (F.col("cum_pos") == F.col("pos")) & (F.col("cum_neg") == F.col("neg"))
    last = F.col("next_pos").isNull()
    same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    if drop_intermediate:
        r = r.where(first | last | ~same_step)
    if by:
        r = r.join(F.broadcast(totals), by)
    else:
        one = totals.first()
        r = r.withColumns({"P": F.lit(one["P"]), "N": F.lit(one["N"])})
    rate = lambda c, total: F.try_divide(F.col(c).cast("double"), F.col(total).cast("double"))
    zero = lambda total: F.when(F.col(total) > 0, F.lit(0.0))
    start = totals.select(*by, F.lit(float("inf")).alias("threshold"), zero("N").alias("fpr"), zero("P").alias("tpr"))
    return start.unionByName(r.select(*by, F.col("score").alias("threshold"), rate("cum_neg", "N").alias("fpr"), rate("cum_pos", "P").alias("tpr")))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve; tied scores earn half credit.

    ``Σ_s neg_s · (positives above s + pos_s / 2) / (P · N)`` over distinct
    scores, with the running count of positives taken in ranges (see
    :func:`running_totals`), for every group of ``by`` in the same pass. Null
    when either class is missing.
    """
    by = by or []
    g = score_groups(scored, label, score, by).checkpoint()
    r = running_totals(g, "score", ["pos"], descending=True, by=by)
    pairs = r.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)).alias("__pairs"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return pairs.select(*by, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__pairs") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def approx_roc_auc(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 10000) -> DataFrame:
    """AUC from scores grouped into ``bins`` equal-count bins.

    Bin edges are approximate quantiles of the scores, so every bin holds about
    ``1/bins`` of the rows; pairs inside one bin earn half credit. Only the
    per-bin counts (at most ``bins`` rows) are ranked.
    """
    from pyspark.sql.window import Window

    s = scored.select(F.col(label).alias("label"), F.col(score).cast("double").alias("score"))
    qs = [i / bins for i in range(1, bins)]
    edges = s.agg(F.percentile_approx("score", qs, max(10000, 4 * bins)).alias("q")).first()["q"] or []
    binned = with_range(s, edges, "score", "bin")
    g = binned.groupBy("bin").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    w = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    r = g.withColumn("above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    pairs = r.agg(
        F.sum(F.col("neg") * (F.col("above") + F.col("pos") / 2.0)).alias("__pairs"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return pairs.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("__pairs") / (F.col("P").cast("double") * F.col("N"))).alias("approx_auc")
    )


def compare_models(scored: DataFrame, model: str = "model", label: str = "label", prediction: str = "prediction",
                   score: str = "score", digits: int = 4) -> DataFrame:
    """One row per model: accuracy, precision, recall, F1 and AUC, rounded half to even."""
    m = binary_metrics(scored, label, prediction, by=[model])
    a = roc_auc(scored, label, score, by=[model])
    j = m.join(a, model, "left")
    return j.select(model, *[F.bround(F.col(c), digits).alias(c) for c in ("accuracy", "precision", "recall", "f1", "auc")])


def best_model(comparison: DataFrame, by: str = "f1", model: str = "model") -> DataFrame:
    """The model with the highest (already rounded) metric; ties by name."""
    return comparison.orderBy(F.desc_nulls_last(by), F.asc(model)).limit(1).select(model, by)
