"""Class weights and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def label_weights(docs: DataFrame, label: str = "label", labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """``label, class_weight`` with ``N / (len(labels) * n_label)``; an absent
    label counts as one document. One aggregation whose result has one row
    per label value; the weights are computed from those few numbers."""
    counts = {r[0]: r[1] for r in docs.groupBy(label).agg(F.count(F.lit(1))).collect()}
    return weights_from_counts(docs.sparkSession, counts, label, labels)


def weights_from_counts(spark, counts: dict, label: str = "label", labels: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Class weights from documents per label (see :func:`label_weights`)."""
    total = sum(counts.values())
    rows = [(v, total / (len(labels) * (counts.get(v) or 1))) for v in labels]
    return spark.createDataFrame(rows, f"{label} int, class_weight double")


def with_class_weights(docs: DataFrame, weights: DataFrame, label: str = "label") -> DataFrame:
    """Attach each document's class weight. ``weights`` has one row per label,
    so it is broadcast and the documents are not shuffled."""
    return docs.join(F.broadcast(weights), label, "left")


def _hash_key(key: str, seed: int) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def with_training_flag(
    docs: DataFrame,
    label: str = "label",
    key: str = "row_no",
    fraction: float = 0.8,
    seed: int = 42,
    prefix_len: int = 5,
) -> DataFrame:
    """Mark the exact stratified sample as ``is_train``.

    Within each label, documents are ordered by the hex MD5 of
    ``"<seed>:<key>"`` and then by key, and the first ``floor(fraction * n)``
    are chosen. The order is never sorted: documents are counted per (label,
    hash prefix), at most ``16**prefix_len`` counts per label, to find the
    prefix in which the sample ends, and the rows of that prefix to find the
    last one chosen. These passes read the key and label only. Every document
    is then marked by comparing it with the last one chosen of its label.
    """
    h = _hash_key(key, seed)
    keys = docs.select(F.col(label).alias("label"), F.col(key).alias("key"), h.alias("h"), F.substring(h, 1, prefix_len).alias("p"))
    before = Window.partitionBy("label").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    counts = keys.groupBy("label", "p").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(
        "label", "p", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.floor(F.sum("n").over(Window.partitionBy("label")) * F.lit(fraction)).alias("k")
    )
    ends = counts.where("before < k and before + n >= k").select("label", "p", (F.col("k") - F.col("before")).alias("need"))  # a row per label
    rank = F.row_number().over(Window.partitionBy("label").orderBy("h", "key"))
    last = keys.join(F.broadcast(ends), ["label", "p"]).withColumn("rank", rank).where("rank = need").collect()
    chosen = F.lit(False)
    for e in last:
        chosen = chosen | ((F.col(label) == e["label"]) & ((h < e["h"]) | ((h == e["h"]) & (F.col(key) <= e["key"]))))
    return docs.withColumn("is_train", F.coalesce(chosen, F.lit(False)))


def with_sample_position(docs: DataFrame, label: str = "label", key: str = "row_no", seed: int = 42, prefix_len: int = 5) -> DataFrame:
    """Add ``position``: the zero-based place of each document within its label, in the order of the sample.

    Rows are ranked within short hash prefixes; the counts of the prefixes before give the rest.
    """
    rows = docs.withColumn("__h", _hash_key(key, seed)).withColumn("__p", F.substring("__h", 1, prefix_len))
    before = Window.partitionBy(label).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(label, "__p").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select(label, "__p", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy(label, "__p").orderBy("__h", key))
    placed = rows.withColumn("__rank", rank).join(starts, [label, "__p"])
    return placed.select(*docs.columns, (F.col("__start") + F.col("__rank") - 1).alias("position"))


def bernoulli_flag(docs: DataFrame, label: str = "label", fraction: float = 0.8, seed: int = 42) -> DataFrame:
    """Keep each document independently with probability ``fraction`` (seeded),
    the same fraction for every label; repeatable for the same partitioning."""
    return docs.withColumn("is_train", F.rand(seed) < F.lit(fraction))


def holdout_except(
    flagged: DataFrame, key: str = "row_no", clean: str = "clean_text", label: str = "label"
) -> DataFrame:
    """Test set as EXCEPT DISTINCT on ``(clean_text, label)``.

    Groups of equal pairs that contain any training document are dropped;
    every other group gives one row with its smallest key. Texts are compared by
    their SHA-256 digest, and only those outside the sample are fetched again
    (``min`` and ``bool_or`` combine map-side, so a pair shared by a third of the
    corpus is no hot spot).
    """
    kept = (
        flagged.groupBy(F.unhex(F.sha2(clean, 256)).alias("digest"), label)
        .agg(F.min(key).alias(key), F.bool_or("is_train").alias("any_train"))
        .where(~F.col("any_train"))
        .select(key)
    )
    return flagged.where(~F.col("is_train")).select(key, clean, label).join(kept, key, "left_semi")


def split_summary(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """``split, label, n, split_total`` for both sides."""
    both = train.select(F.lit("train").alias("split"), label).unionByName(test.select(F.lit("test").alias("split"), label))
    per = both.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("split")
    return per.withColumn("split_total", F.sum("n").over(w))
