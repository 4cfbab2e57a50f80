"""Profiling jobs over the raw labelled corpus (the tables behind the charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions import text as T
from toxlens.operators import profile as P
from toxlens.operators.components import stored
from toxlens.plans.flow import get_flow
from toxlens.sources import tables

APPROX_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    c = tables.read_corpus(spark, data_dir, "tweet")
    return c.select("row_no", T.char_length("tweet").alias("n_chars"), T.word_count("tweet").alias("n_words"))


def profiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per corpus line with everything the profile reads: class,
    label, lengths, profiling-cleaner words (``all_words``) and those words
    without stop words (``words``).

    Profiles read this table many times (unigrams, bigrams, plurals, several
    statistics), so it is computed once and stored in the shared checkpoint
    folder. Each profile reads only the columns that it uses.
    """
    c = tables.read_corpus(spark, data_dir, "class", "tweet")
    words = P.profile_words("tweet")
    rows = c.select(
        "row_no", "class", T.binarize_label("class").alias("label"),
        T.char_length("tweet").alias("n_chars"), T.word_count("tweet").alias("n_words"),
        words.alias("all_words"),
    ).withColumn("words", T.remove_stop_words("all_words"))
    return stored(rows, "profiled-rows")


def _labelled_words(profiled: DataFrame) -> DataFrame:
    """``row_no, label, words`` for rows with a label."""
    return profiled.where(F.col("label").isNotNull()).select("row_no", "label", "words")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and non-null counts of the corpus as stored."""
    return P.table_profile(tables.read_table(spark, data_dir, "tweet_corpus"))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the corpus as stored."""
    return P.missing_counts(tables.read_table(spark, data_dir, "tweet_corpus"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class with its name, binary label and share."""
    c = tables.read_corpus(spark, data_dir, "class")
    return P.class_distribution(c, tables.read_class_names(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of post length in
    characters and words."""
    lengths = _lengths(spark, data_dir).select("n_chars", "n_words").checkpoint()
    return P.numeric_summary(lengths, ["n_chars", "n_words"])


def char_length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of post length in characters."""
    return P.histogram(_lengths(spark, data_dir).select("n_chars"), "n_chars", bins)


def word_count_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """40-bin histogram of post length in words."""
    return P.histogram(_lengths(spark, data_dir).select("n_words"), "n_words", bins)


def char_length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of post length in characters, scaled to the 50-bin histogram."""
    return P.density_curve(_lengths(spark, data_dir).select("n_chars"), "n_chars", bins=50, points=200)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every profiling-cleaner word, stop words included."""
    c = tables.read_corpus(spark, data_dir, "tweet")
    return P.term_frequencies(c.select(P.profile_words("tweet").alias("words")))


def top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent profiling-cleaner words."""
    return P.top_by_count(term_frequencies(spark, data_dir), k)


def class_collocations(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Adjacent word pairs per binary label scored by the log-likelihood ratio."""
    return P.class_collocations(_labelled_words(profiled_rows(spark, data_dir)), threshold=threshold)


def class_top_terms(spark: SparkSession, data_dir: str, k: int = 300) -> DataFrame:
    """Word clouds per binary label as weighted words and phrases."""
    return P.class_top_terms(_labelled_words(profiled_rows(spark, data_dir)), k=k)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The ``k`` most frequent non-stop words from a mergeable frequent-items
    sketch (``approx_top_k``): each partition builds a sketch of at most
    ``tracked`` items and the sketches merge, so memory is bounded whatever
    the corpus size; the count error is a small multiple of ``T / tracked``.
    """
    c = tables.read_corpus(spark, data_dir, "tweet")
    words = T.non_empty_tokens(T.remove_stop_words(T.tokenize(T.clean_text("tweet"))))
    top = c.select(F.explode(words).alias("term")).agg(F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    items = top.select(F.inline("top")).select(F.col("item").alias("term"), F.col("count").alias("approx_n"))
    return P.top_by_count(items, k, n="approx_n")


def approx_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Percentiles of post length in characters from ``percentile_approx``
    (rank error about ``n / accuracy``)."""
    lengths = _lengths(spark, data_dir).select("n_chars")
    q = lengths.agg(F.percentile_approx("n_chars", APPROX_QUANTILES, accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_QUANTILES]).alias("p"), F.col("q").alias("value"))
    return q.select(F.inline(pairs)).select(F.col("p").cast("double"), F.col("value").cast("int"))


def approx_distinct_texts(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Distinct cleaned texts per binary label from HyperLogLog++ sketches."""
    c = tables.read_corpus(spark, data_dir, "class", "tweet").select("class", T.clean_text("tweet").alias("clean_text"))
    c = c.where(F.col("clean_text") != "")
    return c.groupBy(T.binarize_label("class").alias("label")).agg(
        F.approx_count_distinct("clean_text", rsd).cast("double").alias("approx_distinct")
    )


def profile_corpus(spark: SparkSession, data_dir: str, top_k: int = 20) -> DataFrame:
    """The whole profile as one long table ``section, key, value``.

    Sections: shape and non-null counts, missing values, class shares, length
    summary, both histograms, the most frequent words and the largest words
    per label of the word clouds. The corpus is cleaned once
    (:func:`profiled_rows`) and every section reads that table.
    """
    def rows(section: str, df: DataFrame, key: F.Column, value: F.Column) -> DataFrame:
        return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"), value.cast("double").alias("value"))

    raw = tables.read_table(spark, data_dir, "tweet_corpus")
    prof = profiled_rows(spark, data_dir)
    shape = P.table_profile(raw)
    parts = [
        rows("n_rows", shape.where(F.col("position") == 1), F.lit("rows"), F.col("n_rows")),
        rows("non_null", shape, F.col("column"), F.col("n_non_null")),
        rows("missing", P.missing_counts(raw), F.col("column"), F.col("n_missing")),
        rows("class_share", P.class_distribution(prof.select("class"), tables.read_class_names(spark, data_dir)),
             F.coalesce(F.col("class_name"), F.lit("null")), F.col("share")),
    ]
    summary = P.numeric_summary(prof, ["n_chars", "n_words"])
    for stat in ("n", "mean", "std", "min", "q25", "q50", "q75", "max"):
        parts.append(rows("length_summary", summary, F.concat_ws(".", "measure", F.lit(stat)), F.col(stat)))
    parts.append(rows("char_length_histogram", P.histogram(prof, "n_chars", 50), F.col("bin"), F.col("n")))
    parts.append(rows("word_count_histogram", P.histogram(prof, "n_words", 40), F.col("bin"), F.col("n")))
    top = P.top_by_count(P.term_frequencies(prof, "all_words"), top_k)
    parts.append(rows("top_terms", top, F.col("term"), F.col("n")))
    clouds = P.class_top_terms(_labelled_words(prof), k=top_k)
    parts.append(rows("word_cloud", clouds, F.concat_ws(":", "label", "term"), F.col("weight")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def corpus_topics(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What the training documents are about: the words of ``k`` topics, stop words left out."""
    flow = get_flow(spark, data_dir)
    return P.topics(flow.train().where(F.size(F.unwrap_udt("raw_features").getField("indices")) > 0), flow.terms(), k)
