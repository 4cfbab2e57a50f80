"""Stored stages follow their input, and saved models outlive an application."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from toxlens.operators import profile as P
from toxlens.plans import corpus, inference, profiling, training
from toxlens.sources import tables
from toxlens.streaming import jobs


@pytest.fixture()
def own_tables(sf0001, scratch_dir) -> str:
    """A copy of the corpus and the posts that a test may change."""
    for name in ("tweet_corpus", "incoming_posts"):
        shutil.copy(f"{sf0001}/{name}.parquet", scratch_dir)
    return scratch_dir


def add_rows(spark, data_dir: str, name: str, key: str, step: int) -> None:
    """Append every row of a table again under a new key, as a folder of part files."""
    path = Path(data_dir) / f"{name}.parquet"
    old = spark.read.parquet(str(path))
    old.union(old.withColumn(key, F.col(key) + step)).repartition(3).write.parquet(f"{data_dir}/new-{name}")
    path.rename(f"{data_dir}/old-{name}")
    Path(f"{data_dir}/new-{name}").rename(path)


REPORTS = {
    "top_flagged_accounts": inference.top_flagged_accounts,
    "score_distribution_by_day": lambda s, d: inference.score_distribution_by_day(s, d).select(F.col("n").alias("n_posts")),
    "flag_rate_by_lang": inference.flag_rate_by_lang,
}


def test_new_rows_show_up_everywhere(spark, own_tables):
    lines = corpus.preprocess_corpus(spark, own_tables).count()
    posts = {name: report(spark, own_tables).agg(F.sum("n_posts")).first()[0] for name, report in REPORTS.items()}
    replies = inference.flagged_reply_rate(spark, own_tables).agg(F.sum("n_replies")).first()[0]
    add_rows(spark, own_tables, "tweet_corpus", "row_no", 10**9)
    add_rows(spark, own_tables, "incoming_posts", "post_id", 1)
    assert corpus.preprocess_corpus(spark, own_tables).count() == 2 * lines
    assert training.build_training_sets(spark, own_tables).select("row_no").distinct().count() > lines
    for name, report in REPORTS.items():
        assert report(spark, own_tables).agg(F.sum("n_posts")).first()[0] == 2 * posts[name], name
    assert inference.flagged_reply_rate(spark, own_tables).agg(F.sum("n_replies")).first()[0] >= 2 * replies


LATER_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from toxlens.operators import models
from toxlens.plans import inference

def refuse(*args, **kwargs):
    raise AssertionError("a later application must not fit again")

models.fit_logistic = models.fit_naive_bayes = refuse
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[1])
print("CONFIDENCE", inference.classify_new_posts(spark, sys.argv[2]).selectExpr("sum(confidence)").first()[0])
"""


def test_a_later_application_scores_with_the_saved_model(spark, own_tables):
    training.train_logistic_model(spark, own_tables)
    here = inference.classify_new_posts(spark, own_tables).selectExpr("sum(confidence)").first()[0]
    folder = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    env = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    said = subprocess.run([sys.executable, "-c", LATER_APPLICATION, folder, own_tables], env=env, capture_output=True, text=True, timeout=300)
    assert "CONFIDENCE" in said.stdout, said.stderr[-2000:]
    assert float(said.stdout.split("CONFIDENCE")[1]) == pytest.approx(here)


STREAMS = [
    jobs.stream_dedupe_posts, jobs.stream_classify_posts, jobs.stream_hourly_flag_rate, jobs.stream_hot_account_alerts,
    jobs.stream_late_post_counts, jobs.stream_account_flag_totals,
]


def test_streams_read_one_file_and_a_folder_alike(spark, own_tables):
    rows = lambda job: sorted(map(repr, job(spark, own_tables).collect()))
    single = {job.__name__: rows(job) for job in STREAMS}
    path = Path(own_tables) / "incoming_posts.parquet"
    spark.read.parquet(str(path)).repartition(3).write.parquet(f"{own_tables}/parts")
    path.rename(f"{own_tables}/one-file")
    Path(f"{own_tables}/parts").rename(path)
    for job in STREAMS:
        assert rows(job) == single[job.__name__], job.__name__


def test_account_totals_are_updated_in_place(spark, own_tables, tmp_path):
    path = Path(own_tables) / "incoming_posts.parquet"
    whole = spark.read.parquet(str(path))
    path.rename(f"{own_tables}/all-posts")
    whole = spark.read.parquet(f"{own_tables}/all-posts")
    out = str(tmp_path / "totals")
    for half in (0, 1):  # the second run starts again from the checkpoint of the first
        whole.where(F.col("post_id") % 2 == half).repartition(2).write.mode("append").parquet(str(path))
        result = jobs.stream_account_flag_totals(spark, own_tables, out_dir=out, max_files=1)
    stored = spark.read.parquet(f"{out}/accounts")
    assert stored.count() == stored.select("account_id").distinct().count() == whole.select("account_id").distinct().count()
    want = inference.scored_posts(spark, own_tables).groupBy("account_id").agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == 1), F.min("posted_at"), F.max("posted_at"))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))


def test_phrases_are_taken_off_folded_plurals(spark):
    # Made-up word lists: "hot dogs" 40 times, "dog" 5 times, and enough else for the phrase to stand out.
    words = [["hot", "dogs"]] * 40 + [["dog"]] * 5 + [[f"w{k}", f"x{k}"] for k in range(300)]
    table = spark.createDataFrame([(1, w) for w in words], "label int, words array<string>")
    got = {r.term: r.n for r in P.class_top_terms(table).collect()}
    assert got["hot dogs"] == 40 and got["dog"] == 5 and "dogs" not in got and "hot" not in got


def test_profile_report_values(spark, sf0001):
    rows = {(r.section, r.key): r.value for r in profiling.profile_corpus(spark, sf0001).collect()}
    total = lambda section: sum(v for (s, _), v in rows.items() if s == section)
    raw = tables.read_table(spark, sf0001, "tweet_corpus")
    lines = raw.dropDuplicates(["row_no"])
    texts = lines.where("tweet IS NOT NULL").count()
    assert rows["n_rows", "rows"] == raw.count()
    assert rows["missing", "tweet"] == raw.where("tweet IS NULL").count()
    assert rows["non_null", "class"] == raw.where("class IS NOT NULL").count()
    assert total("class_share") == pytest.approx(1)
    assert total("char_length_histogram") == texts and rows["length_summary", "n_chars.n"] == texts
    assert rows["length_summary", "n_chars.max"] == lines.agg(F.max(F.length("tweet"))).first()[0]
    assert max(v for (s, _), v in rows.items() if s == "word_cloud") == 1
