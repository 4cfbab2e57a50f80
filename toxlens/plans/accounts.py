"""Accounts seen together: who spreads the same hateful texts, and whom replies give attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.functions.time import utc_day
from toxlens.operators.components import connected_components, stored
from toxlens.plans.flow import get_flow
from toxlens.plans.inference import scored_posts
from toxlens.sources import tables


def account_groups(posts: DataFrame) -> DataFrame:
    """``account_id, group_id, n_shared`` of accounts that share a ``text_key`` with others, directly or through a chain.

    Every account of a text is linked to the smallest one only, so a text posted
    by everyone gives as many links as accounts and not all pairs of them.
    """
    pairs = stored(posts.select("text_key", "account_id").distinct(), "account-texts")
    first = pairs.groupBy("text_key").agg(F.min("account_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = stored(pairs.join(first, "text_key").select("account_id", "first"), "shared-texts")
    groups = connected_components(shared.select(F.col("account_id").alias("a"), F.col("first").alias("b")))
    counts = shared.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_shared"))
    return counts.join(groups, F.col("account_id") == F.col("node")).select("account_id", F.col("component").alias("group_id"), "n_shared")


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that posted the same flagged texts; case, links and mentions make no difference."""
    posts = get_flow(spark, data_dir).chain("naive_bayes").transform(tables.read_posts(spark, data_dir, "account_id", "text"))
    flagged = posts.where("prediction = 1 AND clean_text <> ''")
    return account_groups(flagged.select(F.unhex(F.md5("clean_text")).alias("text_key"), "account_id"))


def influence(replies: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """``account_id, influence`` from ``replies`` (``by, to, n``), by PageRank: accounts pass on their influence to those they reply to.

    Accounts that reply to nobody give theirs to all alike, and so does the
    undamped part, so every account has the same share from these two: whatever
    is missing from a total of one. Only what replies pass on is kept in a table,
    which each round replaces, until no account's influence changes by more than
    ``tolerance`` of it. The rounds join by sorting: a broadcast would take the
    table through Spark's driver in every one of them.
    """
    sent = replies.groupBy("by").agg(F.sum("n").alias("all"))
    edges = stored(replies.join(sent, "by").select("by", "to", (damping * F.col("n") / F.col("all")).alias("share")), "replies")
    accounts = stored(edges.select(F.col("by").alias("account_id")).union(edges.select("to")).distinct(), "accounts")
    n = accounts.count()
    if not n:
        return accounts.select("account_id", F.lit(0.0).alias("influence"))
    passed, same = accounts.select("account_id", F.lit(0.0).alias("now")).limit(0), 1.0 / n
    while True:
        moved = edges.join(passed.hint("merge"), edges["by"] == passed["account_id"], "left").select(
            F.col("to").alias("account_id"), (F.col("share") * (F.coalesce("now", F.lit(0.0)) + F.lit(same))).alias("now"), F.lit(0.0).alias("before")
        )
        old = passed.select("account_id", F.lit(0.0).alias("now"), F.col("now").alias("before"))
        passed = stored(moved.union(old).groupBy("account_id").agg(F.sum("now").alias("now"), F.sum("before").alias("before")), "influence")
        total, change = passed.agg(F.sum("now"), F.max(F.abs(F.col("now") - F.col("before")) / F.col("now"))).first()
        rest = (1.0 - total) / n
        done = change <= tolerance and abs(rest - same) <= tolerance * rest
        passed, same = passed.select("account_id", "now"), rest
        if done:
            return accounts.join(passed.hint("merge"), "account_id", "left").select("account_id", (F.coalesce("now", F.lit(0.0)) + F.lit(same)).alias("influence"))


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``account_id, influence, n_flagged``: the attention that replies by others give an account, next to its flagged posts.

    Replies are counted per account and parent post before they are joined to
    the parents, so a post that draws a large share of all replies is few rows.
    """
    posts = scored_posts(spark, data_dir).select("post_id", "account_id", "reply_to", "prediction")
    counts = posts.where(F.col("reply_to").isNotNull()).groupBy(F.col("account_id").alias("by"), "reply_to").agg(F.count(F.lit(1)).alias("n"))
    parents = posts.select(F.col("post_id").alias("reply_to"), F.col("account_id").alias("to"))
    replies = counts.join(parents, "reply_to").where("by <> to").groupBy("by", "to").agg(F.sum("n").alias("n"))
    flagged = posts.groupBy("account_id").agg(F.count_if(F.col("prediction") == 1).alias("n_flagged"))
    return influence(replies).join(flagged, "account_id")


def flag_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, lang, n_posts, n_flagged, flag_rate, totalled``: flagged posts per UTC day and language with all subtotals.

    ``totalled`` says what a row sums over: nothing, ``lang``, ``day`` or ``all``;
    a null ``lang`` in other rows is a missing tag. Posts are counted per day and
    language first, so the subtotals are taken of few rows.
    """
    counts = scored_posts(spark, data_dir).groupBy(utc_day("posted_at").alias("day"), F.lower(F.trim("lang")).alias("lang")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1).alias("flagged")
    )
    cube = counts.cube("day", "lang").agg(F.sum("n").alias("n_posts"), F.sum("flagged").alias("n_flagged"), F.grouping_id().alias("level"))
    totalled = F.element_at(F.array(F.lit(None).cast("string"), F.lit("lang"), F.lit("day"), F.lit("all")), (F.col("level") + 1).cast("int"))
    return cube.select("day", "lang", "n_posts", "n_flagged", (F.col("n_flagged") / F.col("n_posts")).alias("flag_rate"), totalled.alias("totalled"))
