"""Corpus profiles: shape, missing values, class balance, length statistics,
histograms, density curves, word frequencies, collocations and word clouds.

The charts of a profiling report are produced here as the tables behind them.
Whole-table statistics that are single numbers (min, max, count, standard
deviation) are fetched as one small row and used as literals; everything with
one row per value, word or document stays distributed.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from toxlens.functions import text as T
from toxlens.operators.components import stored
from toxlens.operators.ordered import running_totals


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k, planned as a
    per-partition top-k merged in one task)."""
    return df.orderBy(*order_by).limit(n)


def table_profile(df: DataFrame) -> DataFrame:
    """``position, column, dtype, n_non_null, n_rows, n_columns`` in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("dtype"),
                F.col(f"__c{i}").alias("n_non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows), F.col("__rows").alias("n_rows")).select(
        "position", "column", "dtype", "n_non_null", "n_rows", F.lit(len(fields)).alias("n_columns")
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """``column, n_missing``: nulls, plus NaN for floating columns."""
    def missing(f):
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    fields = df.schema.fields
    agg = df.agg(*[missing(f).alias(f"__m{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"__m{i}").cast("long").alias("n_missing")) for i, f in enumerate(fields)])
    return agg.select(F.inline(rows))


def class_distribution(corpus: DataFrame, names: DataFrame, cls: str = "class") -> DataFrame:
    """``class, class_name, label, n, share`` per class value, null included."""
    per = corpus.groupBy(cls).agg(F.count(F.lit(1)).alias("n"))
    total = corpus.count()
    return per.join(names, cls, "left").select(
        cls, "class_name", T.binarize_label(cls).alias("label"), "n", (F.col("n") / F.lit(float(total))).alias("share")
    )


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> dict[float, float | None]:
    """Linearly interpolated quantiles (positions ``floor`` and ``ceil`` of
    ``p (n - 1)`` in sorted order), exact, without sorting the rows.

    Values are counted per distinct value and the counts stored, so the rows are
    read once. Running counts come from ranged windows (:func:`running_totals`),
    and only the handful of values at the wanted positions reach the driver.
    """
    counts = values.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    v = stored(counts, "value-counts")
    n = v.agg(F.sum("c")).first()[0] or 0
    if n == 0:
        return {p: None for p in probs}
    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    cum = running_totals(v, "v", ["c"])
    # Each wanted rank falls in exactly one value's [cum - c, cum) interval.
    hit = F.lit(False)
    for r in ranks:
        hit = hit | ((F.col("cum_c") - F.col("c") <= r) & (F.lit(r) < F.col("cum_c")))
    rows = cum.where(hit).select("v", "c", "cum_c").collect()
    at = {}
    for r in ranks:
        for row in rows:
            if row["cum_c"] - row["c"] <= r < row["cum_c"]:
                at[r] = row["v"]
    out = {}
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        out[p] = at[lo] + (at[hi] - at[lo]) * (pos - lo)
    return out


def numeric_summary(values: DataFrame, measures: list[str]) -> DataFrame:
    """``measure, n, mean, std, min, q25, q50, q75, max`` per numeric column."""
    spark = values.sparkSession
    stats = values.agg(*(
        F.struct(
            F.count(m).alias("n"), F.avg(m).alias("mean"), F.stddev_samp(m).alias("std"),
            F.min(m).cast("double").alias("min"), F.max(m).cast("double").alias("max"),
        )
        for m in measures
    )).first()
    rows = []
    for m, s in zip(measures, stats):
        q = exact_quantiles(values, m, [0.25, 0.5, 0.75])
        rows.append((m, s["n"], s["mean"], s["std"], s["min"], q[0.25], q[0.5], q[0.75], s["max"]))
    return spark.createDataFrame(
        rows, "measure string, n bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
    )


def _range(values: DataFrame, col: str) -> tuple[float | None, float | None, int, float | None]:
    s = values.agg(F.min(col).cast("double"), F.max(col).cast("double"), F.count(col), F.stddev_samp(col)).first()
    return s[0], s[1], s[2], s[3]


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """``bin, lo, hi, n`` with ``bins`` equal-width bins from min to max.

    Bin ``i`` is ``[lo0 + i w, lo0 + (i + 1) w)`` and the last bin also holds
    the maximum; a constant column is widened by 0.5 each way. Empty bins are
    kept. The edge test uses the same doubles as the reported bounds.
    """
    spark = values.sparkSession
    lo0, hi0, _, _ = _range(values, col)
    if lo0 is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if lo0 == hi0:
        lo0, hi0 = lo0 - 0.5, hi0 + 0.5
    width = (hi0 - lo0) / bins
    x = F.col(col).cast("double")
    guess = F.floor((x - F.lit(lo0)) / F.lit(width)).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))

    def edge(i: F.Column) -> F.Column:
        return F.lit(lo0) + i.cast("double") * F.lit(width)

    b = (
        F.when(x < edge(guess), guess - 1)
        .when((x >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counts = values.where(F.col(col).isNotNull()).groupBy(F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo0) + F.col("bin").cast("double") * F.lit(width)).alias("lo"),
        (F.lit(lo0) + (F.col("bin") + 1).cast("double") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def density_curve(values: DataFrame, col: str, bins: int = 50, points: int = 200) -> DataFrame:
    """``point, x, density, scaled``: Gaussian kernel density with Scott's
    bandwidth ``s · n^(-1/5)`` on ``points`` even grid points from min to max,
    scaled by ``n · (max − min) / bins`` to overlay the histogram.

    Values are first counted per distinct value, so the work is
    ``distinct values × points``; each value row carries its grid as an
    exploded sequence (no join).
    """
    spark = values.sparkSession
    lo, hi, n, s = _range(values, col)
    schema = "point int, x double, density double, scaled double"
    if lo is None or n < 2 or hi == lo or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    freq = values.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    k = freq.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point").cast("double") * F.lit(step))
    contrib = k.select("point", x.alias("x"), (F.col("c") * F.exp(-((x - F.col("v")) ** 2) / F.lit(2 * h * h))).alias("w"))
    norm = n * h * math.sqrt(2 * math.pi)
    dens = contrib.groupBy("point", "x").agg((F.sum("w") / F.lit(norm)).alias("density"))
    return dens.select(
        F.col("point").cast("int"), "x", "density", (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("scaled")
    )


def profile_words(text: str = "tweet") -> F.Column:
    """Words of the profiling cleaner, empty strings dropped."""
    return T.non_empty_tokens(F.split(T.clean_text_profile(text), " "))


def term_frequencies(words: DataFrame, col: str = "words") -> DataFrame:
    """``term, n`` over all rows; the partial count runs before the shuffle."""
    return words.select(F.explode(col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_by_count(counts: DataFrame, k: int, term: str = "term", n: str = "n", rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with largest ``n``, ties by term; ``rank`` 1..k."""
    top = counts.orderBy(F.desc(n), F.asc(term)).limit(k)
    w = Window.orderBy(F.desc(n), F.asc(term))
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), term, n)


def _xlogy(k: F.Column, x: F.Column) -> F.Column:
    """``k ln x`` with ``0 ln 0 = 0``."""
    return F.when(k == 0, F.lit(0.0)).otherwise(k * F.ln(x))


def _loglik(k: F.Column, m: F.Column, x: F.Column) -> F.Column:
    return _xlogy(k, x) + _xlogy(m - k, F.lit(1.0) - x)


def word_counts(words: DataFrame, label: str = "label", col: str = "words") -> DataFrame:
    """``label, term, n``: occurrences of each word per label."""
    return words.select(label, F.explode(col).alias("term")).groupBy(label, "term").agg(F.count(F.lit(1)).alias("n"))


def class_collocations(
    words: DataFrame,
    label: str = "label",
    col: str = "words",
    threshold: float = 30.0,
    unigrams: DataFrame | None = None,
) -> DataFrame:
    """``label, w1, w2, n, score``: adjacent word pairs whose Dunning
    log-likelihood ratio exceeds ``threshold``, per label.

    Pairs never span documents. Bigram counts are one aggregation; unigram
    counts (``unigrams``, from :func:`word_counts`, reused when given) are
    joined to both words of each pair on ``(label, word)``.
    """
    uni = unigrams if unigrams is not None else word_counts(words, label, col)
    tot = uni.groupBy(label).agg(F.sum("n").alias("N"))
    pair = F.arrays_zip(
        F.slice(F.col(col), 1, F.greatest(F.size(col) - 1, F.lit(0))).alias("w1"),
        F.slice(F.col(col), 2, F.greatest(F.size(col) - 1, F.lit(0))).alias("w2"),
    )
    bi = (
        words.where(F.size(col) >= 2)
        .select(label, F.inline_outer(pair))
        .where(F.col("w1").isNotNull())
        .groupBy(label, "w1", "w2")
        .agg(F.count(F.lit(1)).alias("c12"))
    )
    u1 = uni.select(label, F.col("term").alias("w1"), F.col("n").alias("c1"))
    u2 = uni.select(label, F.col("term").alias("w2"), F.col("n").alias("c2"))
    j = bi.join(u1, [label, "w1"]).join(u2, [label, "w2"]).join(F.broadcast(tot), label)
    c12, c1, c2, N = (F.col(x).cast("double") for x in ("c12", "c1", "c2", "N"))
    p = c2 / N
    p1 = c12 / c1
    p2 = F.try_divide(c2 - c12, N - c1)
    score = F.lit(-2.0) * (
        _loglik(c12, c1, p) + _loglik(c2 - c12, N - c1, p) - _loglik(c12, c1, p1) - _loglik(c2 - c12, N - c1, p2)
    )
    return (
        j.select(label, "w1", "w2", F.col("c12").alias("n"), score.alias("score"))
        .where(F.col("score") > F.lit(threshold))
    )


def class_top_terms(words: DataFrame, label: str = "label", col: str = "words", k: int = 300, threshold: float = 30.0) -> DataFrame:
    """Word clouds as tables: ``label, term, n, weight`` per label.

    Per label: word counts (stop words already removed); a word ending in
    ``s`` (not ``ss``) is folded into its singular when the singular occurs;
    collocated pairs (:func:`class_collocations`) are added as two-word terms
    and their count is taken off each of their words; the ``k`` largest
    positive counts are kept (ties by term) and ``weight = n / max(n)``.

    The words are read twice (word counts, bigrams); the word counts are
    checkpointed and everything else derives from them. The top-k per label
    runs as a partial top-k before the shuffle (``WindowGroupLimit``).
    """
    uni = word_counts(words, label, col).checkpoint()
    plural = uni.where(F.col("term").endswith("s") & ~F.col("term").endswith("ss") & (F.length("term") > 1)).select(
        label, F.col("term").alias("plural"), F.regexp_replace(F.col("term"), "s$", "").alias("term"), F.col("n").alias("pn")
    )
    folds = plural.join(uni.select(label, "term"), [label, "term"], "left_semi")
    gains = folds.groupBy(label, "term").agg(F.sum("pn").alias("gain"))
    drops = folds.select(label, F.col("plural").alias("term"))
    folded = (
        uni.join(drops, [label, "term"], "left_anti")
        .join(gains, [label, "term"], "left")
        .select(label, "term", (F.col("n") + F.coalesce(F.col("gain"), F.lit(0))).alias("n"))
    )
    phrases = class_collocations(words, label, col, threshold, unigrams=uni)
    phrase_terms = phrases.select(label, F.concat_ws(" ", "w1", "w2").alias("term"), "n")
    # A folded plural is counted under its singular, so phrases with it are taken off there.
    singular = folds.select(label, F.col("plural").alias("word"), F.col("term").alias("singular"))
    taken = (
        phrases.select(label, F.explode(F.array("w1", "w2")).alias("word"), "n")
        .join(singular, [label, "word"], "left")
        .groupBy(label, F.coalesce("singular", "word").alias("term"))
        .agg(F.sum("n").alias("taken"))
    )
    words_left = folded.join(taken, [label, "term"], "left").select(
        label, "term", (F.col("n") - F.coalesce(F.col("taken"), F.lit(0))).alias("n")
    )
    allc = words_left.unionByName(phrase_terms).where(F.col("n") > 0)
    w = Window.partitionBy(label).orderBy(F.desc("n"), F.asc("term"))
    top = allc.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k)
    mx = Window.partitionBy(label)
    return top.select(label, "term", "n", (F.col("n") / F.max("n").over(mx)).alias("weight"))


def topics(counted: DataFrame, terms: list[str], k: int = 10, words: int = 15, counts: str = "raw_features", seed: int = 42, max_iter: int = 30) -> DataFrame:
    """``topic, rank, term, weight``: the heaviest words of ``k`` topics (latent Dirichlet allocation).

    Every iteration looks at a twentieth of the documents and sends each task's
    sums, of the size of the vocabulary times ``k``, to Spark's driver.
    """
    model = LDA(k=k, seed=seed, maxIter=max_iter, featuresCol=counts, optimizer="online").fit(counted)
    found = model.describeTopics(words).select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("place", "word"))
    named = counted.sparkSession.createDataFrame(list(enumerate(terms)), "idx int, term string")
    rows = found.select("topic", (F.col("place") + 1).alias("rank"), F.col("word.termIndices").alias("idx"), F.col("word.termWeights").alias("weight"))
    return rows.join(F.broadcast(named), "idx").select("topic", "rank", "term", "weight")
