"""Scoring new text with the saved models, and reports over scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from toxlens.functions import text as T
from toxlens.functions.time import utc_day
from toxlens.operators import features as FE
from toxlens.operators import models as M
from toxlens.operators.components import connected_components
from toxlens.plans.flow import get_flow
from toxlens.sources import tables
from toxlens.sources.files import parquet_sink
from toxlens.sources.storage import fresh_path, input_key, input_state, new_version, newest_version, store_path


def classify_text(df: DataFrame, chain, keep: list[str] | None = None) -> DataFrame:
    """Score any table with a saved chain from raw text to prediction:
    ``*keep, score, prediction, label_name, confidence``. Every row gets a
    result; text with no vocabulary word is scored by the intercept or the
    priors alone."""
    keep = keep if keep is not None else df.columns
    scored = chain.transform(df).select(
        *keep, M.positive_probability().alias("score"), F.col("prediction").cast("int").alias("prediction")
    )
    return scored.select("*", *M.label_predictions(probability="score"))


def score_posts(spark: SparkSession, data_dir: str, posts: DataFrame, classifier: str = "naive_bayes",
                keep: list[str] | None = None) -> DataFrame:
    """``*keep, score, prediction`` for each row of ``posts`` through the saved
    chain (cleaning, stop words, counts, IDF, classifier). Works on batch and
    streaming DataFrames; no row is dropped (empty text gets a zero vector)."""
    chain = get_flow(spark, data_dir).chain(classifier)
    keep = keep if keep is not None else posts.columns
    return chain.transform(posts).select(
        *keep, M.positive_probability().alias("score"), F.col("prediction").cast("int").alias("prediction")
    )


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct incoming posts with their naive Bayes score and prediction.

    Scored once for the posts as they are now and the model trained last, and
    stored, so that several reports need not clean and score every post again."""
    posts = input_state(spark, tables.table_path(data_dir, "incoming_posts"))
    folder = store_path(spark, "scored_posts", input_key(posts, get_flow(spark, data_dir).published("naive_bayes")))
    path = newest_version(spark, folder)
    if path is None:
        path = new_version(folder)
        parquet_sink(score_posts(spark, data_dir, tables.read_posts(spark, data_dir)).drop("text"), path)
    return spark.read.parquet(path)


def classify_new_posts(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Verdicts for every distinct incoming post from the saved logistic chain,
    written as a table (overwriting) and read back."""
    posts = tables.read_posts(spark, data_dir, "text")
    chain = get_flow(spark, data_dir).chain("logistic")
    verdicts = classify_text(posts, chain, keep=["post_id", "text"]).select(
        "post_id", "text", "prediction", "label_name", "confidence"
    )
    return parquet_sink(verdicts, out_path or fresh_path(spark, "post_verdicts"))


def classify_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct conversation row scored by the saved naive Bayes chain."""
    conv = tables.read_conversations(spark, data_dir).distinct()
    return score_posts(spark, data_dir, conv, keep=["conv_id", "turn", "role", "text"])


def top_flagged_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Accounts with the most flagged posts. The per-account aggregation
    combines map-side, so one account sending a third of all posts is reduced
    per partition before the shuffle."""
    s = scored_posts(spark, data_dir)
    per = s.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1).alias("n_flagged")
    )
    top = per.orderBy(F.desc("n_flagged"), F.asc("account_id")).limit(k)
    w = Window.orderBy(F.desc("n_flagged"), F.asc("account_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "account_id", "n_posts", "n_flagged",
        (F.col("n_flagged") / F.col("n_posts")).alias("flag_share"),
    )


def oov_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of writing: words, words outside the vocabulary, and posts
    with no vocabulary word. Counts come from each post's term-count vector,
    so no word-level join is needed."""
    flow = get_flow(spark, data_dir)
    posts = tables.read_posts(spark, data_dir, "posted_at", "text")
    tokens = T.remove_stop_words(T.tokenize(T.clean_text("text")))
    counted_in = posts.select("post_id", "posted_at", tokens.alias("filtered_tokens"))
    counted = flow.feature_model().stages[0].transform(counted_in)
    u = F.unwrap_udt("raw_features")
    in_vocab = F.aggregate(u.getField("values"), F.lit(0.0), lambda a, x: a + x).cast("long")
    per_post = counted.select(
        utc_day("posted_at").alias("day"),
        F.size(T.non_empty_tokens("filtered_tokens")).cast("long").alias("n_words"),
        in_vocab.alias("n_in"),
        (F.size(u.getField("indices")) == 0).alias("zero"),
    )
    per_day = per_post.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("n_words").alias("n_words"),
        F.sum(F.col("n_words") - F.col("n_in")).alias("n_oov"),
        F.count_if("zero").alias("n_zero_vector"),
    )
    return per_day.select(
        "day", "n_posts", "n_words", "n_oov",
        F.try_divide(F.col("n_oov").cast("double"), F.col("n_words").cast("double")).alias("oov_rate"),
        "n_zero_vector",
    )


def score_distribution_by_day(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per UTC day and score decile bin (empty bins included): posts and share."""
    s = scored_posts(spark, data_dir).select(utc_day("posted_at").alias("day"), "score")
    b = F.least(F.floor(F.col("score") * bins).cast("int"), F.lit(bins - 1))
    counts = s.groupBy("day", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy("day").agg(F.sum("n").alias("day_total"))
    grid = days.select("day", "day_total", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["day", "bin"], "left").select(
        "day", F.col("bin").cast("int"), F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("day_total")).alias("share"),
    )


def flag_rate_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged posts per normalised language tag (null is its own group)."""
    s = scored_posts(spark, data_dir)
    g = s.groupBy(F.lower(F.trim("lang")).alias("lang")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1).alias("n_flagged")
    )
    return g.withColumn("flag_rate", F.col("n_flagged") / F.col("n_posts"))


def flagged_reply_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rate of replies to flagged posts against replies to other posts.

    Replies are first counted per parent post (a map-side combined
    aggregation, so a parent holding a third of all replies becomes one row),
    then joined to the parents, whose ids are unique.
    """
    s = scored_posts(spark, data_dir).select("post_id", "reply_to", "prediction")
    per_parent = s.where(F.col("reply_to").isNotNull()).groupBy(F.col("reply_to").alias("post_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("nf")
    )
    parents = s.select("post_id", F.col("prediction").alias("parent_flagged"))
    j = per_parent.join(parents, "post_id")
    return j.groupBy("parent_flagged").agg(
        F.sum("n").alias("n_replies"), F.sum("nf").alias("n_flagged_replies")
    ).withColumn("rate", F.col("n_flagged_replies") / F.col("n_replies"))


def account_reply_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, its replies to posts in the table and how many of these go
    to flagged posts, for moderation triage.

    Replies are counted per account and parent before the join, so an account
    that answers one post many times is one row of it.
    """
    s = scored_posts(spark, data_dir)
    replies = s.where(F.col("reply_to").isNotNull()).groupBy("account_id", "reply_to").agg(F.count(F.lit(1)).alias("n"))
    parents = s.select(F.col("post_id").alias("reply_to"), F.col("prediction").alias("parent_flagged"))
    return replies.join(parents, "reply_to").groupBy("account_id").agg(
        F.sum("n").alias("n_replies"), F.sum(F.when(F.col("parent_flagged") == 1, F.col("n")).otherwise(0)).alias("n_to_flagged")
    )


def reply_thread_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole reply threads: posts, accounts and flagged posts of each thread of
    two or more posts, named by its smallest post id.

    A thread is a connected component of the reply links between posts in the
    table. Posts are counted per thread and account first, so a thread with a
    large share of all posts is spread over many tasks.
    """
    s = scored_posts(spark, data_dir).select("post_id", "account_id", "reply_to", "prediction")
    replies = s.where(F.col("reply_to").isNotNull()).select(F.col("post_id").alias("a"), F.col("reply_to").alias("b"))
    threads = connected_components(replies.join(s.select(F.col("post_id").alias("b")), "b", "left_semi"))
    members = s.join(threads, s["post_id"] == threads["node"])
    per_account = members.groupBy(F.col("component").alias("thread_id"), "account_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("flagged")
    )
    return per_account.groupBy("thread_id").agg(
        F.sum("n").alias("n_posts"), F.count(F.lit(1)).alias("n_accounts"), F.sum("flagged").alias("n_flagged")
    )


def explain_flagged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each post was flagged: every vocabulary word in it with its count and
    its push towards (positive) or away from hate speech.

    The contributions come from the saved chain that flagged the post, and add
    up to its log odds together with the priors. One row per word of the
    vocabulary is broadcast.
    """
    chain = get_flow(spark, data_dir).chain("naive_bayes")
    counts, weights, model = chain.stages[-3:]
    idf, theta = weights.getScalingVec().toArray(), model.theta.toArray()
    words = spark.createDataFrame(
        list(zip(counts.vocabulary, (idf * (theta[1] - theta[0])).tolist())), "term string, weight double"
    )
    flagged = chain.transform(tables.read_posts(spark, data_dir, "text")).where("prediction = 1")
    found = FE.document_terms(flagged, keep=["post_id"]).join(F.broadcast(words), "term")
    return found.select("post_id", "term", "n", (F.col("n") * F.col("weight")).alias("contribution"))
