"""Vocabulary, term counts, IDF and long-form views of feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import IDF, CountVectorizerModel, ElementwiseProduct, IDFModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from toxlens.functions.text import with_term_bag


def term_document_counts(docs: DataFrame, tokens: str = "filtered_tokens") -> DataFrame:
    """``term, tf, df`` over all documents.

    Each document's bag of words is built inside its row, so one exploded row
    per distinct (document, term) feeds a single aggregation by term whose
    partial step runs before the shuffle.
    """
    return (
        document_terms(docs.select(tokens), tokens, keep=[])
        .groupBy("term")
        .agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))
    )


def document_terms(docs: DataFrame, tokens: str = "filtered_tokens", keep: list[str] | None = None) -> DataFrame:
    """One row per distinct (document, term): ``*keep, term, n``.

    ``inline_outer`` plus a filter on its output is used instead of ``inline``:
    for ``inline`` Spark infers a ``size(bag) > 0`` filter and pushes it below
    the projections, where it would rebuild the bag a second time.
    """
    keep = list(keep or [])
    bags = with_term_bag(docs.select(*keep, tokens), tokens, "__bag")
    return bags.select(*keep, F.inline_outer("__bag")).where(F.col("term").isNotNull())


def fit_vocabulary(docs: DataFrame, tokens: str = "filtered_tokens", size: int = 20000, min_df: int = 5) -> DataFrame:
    """``idx, term, tf, df``: terms in at least ``min_df`` documents, the ``size``
    with most occurrences, ties by term. The top-k runs as a per-partition
    top-k merged in one task, so the result is bounded by ``size`` rows.
    """
    counts = term_document_counts(docs, tokens).where(F.col("df") >= min_df)
    top = counts.orderBy(F.desc("tf"), F.asc("term")).limit(size)
    w = Window.orderBy(F.desc("tf"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term", "tf", "df")


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary in index order; bounded by the vocabulary size."""
    return [r["term"] for r in vocabulary.orderBy("idx").select("term").collect()]


def count_vectorizer(terms: list[str], tokens: str = "filtered_tokens", out: str = "raw_features") -> CountVectorizerModel:
    """Raw term counts per document (not binary); unknown words are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=out)


def fit_idf(counted: DataFrame, raw: str = "raw_features", out: str = "features") -> IDFModel:
    """``idf = ln((N + 1) / (df + 1))`` with no minimum document frequency;
    ``N`` counts documents whose vector is zero. This is a separate pass over
    the count vectors; when the document frequencies are already known (from
    the vocabulary fit) :func:`idf_from_counts` and :func:`idf_scaler` give
    the same weights without it."""
    return IDF(inputCol=raw, outputCol=out, minDocFreq=0).fit(counted)


def idf_from_counts(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """``idx, term, df, idf`` from the document frequencies gathered while
    fitting the vocabulary: ``idf = ln((N + 1) / (df + 1))``, with ``N`` all
    fitted documents (those without a vocabulary word included)."""
    idf = F.log((F.lit(float(n_docs)) + F.lit(1.0)) / (F.col("df").cast("double") + F.lit(1.0)))
    return vocabulary.select("idx", "term", "df", idf.alias("idf"))


def idf_scaler(idf_table: DataFrame, raw: str = "raw_features", out: str = "features") -> ElementwiseProduct:
    """TF-IDF as an element-wise product of the term counts with the IDF
    vector (vocabulary-sized, built from ``idf_table``). Entries whose IDF is
    0 stay in the sparse vector as explicit zeros, as with ``IDFModel``."""
    weights = [r["idf"] for r in idf_table.orderBy("idx").select("idf").collect()]
    return ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=raw, outputCol=out)


def idf_table(spark: SparkSession, model: IDFModel, terms: list[str]) -> DataFrame:
    """``idx, term, df, idf`` from a fitted IDF model (vocabulary-sized)."""
    idf = model.idf.toArray().tolist()
    dfs = list(model.docFreq)
    rows = [(i, t, int(d), float(v)) for i, (t, d, v) in enumerate(zip(terms, dfs, idf))]
    return spark.createDataFrame(rows, "idx int, term string, df bigint, idf double")


def vector_entries(df: DataFrame, vector: str, keep: list[str], idx: str = "idx", value: str = "value") -> DataFrame:
    """Long form of a sparse vector column: one row per stored entry.

    A zero vector keeps one row with null ``idx`` and ``value``. The vector is
    read through ``unwrap_udt`` so no row is densified.
    """
    u = F.unwrap_udt(F.col(vector))
    entries = F.arrays_zip(u.getField("indices").alias(idx), u.getField("values").alias(value))
    return df.select(*keep, F.explode_outer(entries).alias("__e")).select(
        *keep, F.col(f"__e.{idx}").cast("int").alias(idx), F.col(f"__e.{value}").alias(value)
    )
