"""A served model that only a better one replaces, and verdicts that follow it.

Served models lie in a folder of versions; a new version takes over with its
completion mark, so readers always load a whole model. Verdict tables are
versioned in the same way.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from toxlens.operators import metrics as E
from toxlens.operators import models as M
from toxlens.operators.stages import text_stages
from toxlens.plans.flow import FlowParams
from toxlens.plans.text_models import fit_text_model, margin
from toxlens.sources.files import parquet_sink
from toxlens.sources.storage import mark_complete, new_version, newest_version


def serve(spark: SparkSession, folder: str, model: PipelineModel, n_train: int) -> None:
    """Make ``model``, fitted on ``n_train`` documents, the one that is served from ``folder``."""
    path = new_version(folder)
    model.write().save(f"{path}/model")
    parquet_sink(spark.createDataFrame([(n_train,)], "n_train bigint"), f"{path}/training")
    mark_complete(spark, path)


def served(spark: SparkSession, folder: str) -> tuple[PipelineModel, int]:
    """The model served from ``folder`` and its number of training documents, as stored: nothing is fitted."""
    path = newest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no model is served from {folder}")
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/training").first()[0]


def retrain_and_promote(folder: str, train: DataFrame, test: DataFrame, params: FlowParams | None = None) -> DataFrame:
    """``model, n_train, precision, recall, f1, kept``: the served model against one fitted on ``train``.

    Both score ``test`` (``filtered_tokens, label``). The candidate takes the
    served model's place if its F1 is higher; on a tie nothing changes.
    """
    spark = train.sparkSession
    old, n_old = served(spark, folder)
    candidate, n_new = fit_text_model(train, params or FlowParams()), train.count()
    scored = None
    for name, model in (("served", old), ("candidate", candidate)):
        rows = model.transform(test).select(F.lit(name).alias("model"), "label", F.col("prediction").cast("int").alias("prediction"))
        scored = rows if scored is None else scored.unionByName(rows)
    found = {r["model"]: (r["precision"], r["recall"], r["f1"]) for r in E.binary_metrics(scored, by=["model"]).collect()}  # a row per model
    none = (0.0, 0.0, 0.0)
    a, b = found.get("served", none), found.get("candidate", none)
    better = b[2] > a[2]
    if better:
        serve(spark, folder, candidate, n_new)
    rows = [("served", n_old, *a, int(not better)), ("candidate", n_new, *b, int(better))]
    return spark.createDataFrame(rows, "model string, n_train bigint, precision double, recall double, f1 double, kept int")


def rescore(posts: DataFrame, folder: str, model: PipelineModel) -> DataFrame:
    """``post_id, prediction, score`` of all ``posts`` (``post_id, text``), stored as the newest verdicts in ``folder``.

    Readers see the old verdicts until the new ones are complete.
    """
    chain = PipelineModel(stages=[*text_stages("text"), *model.stages])
    scored = M.class_scores(chain.transform(posts), ["post_id"])
    verdicts = scored.select("post_id", (margin() > 0).cast("int").alias("prediction"), F.col("probability").alias("score"))
    return parquet_sink(verdicts, new_version(folder))


def backfill_verdicts(posts: DataFrame, folder: str, model: PipelineModel) -> DataFrame:
    """``post_id, prediction, old_score, new_score`` of the posts whose stored verdict changes under ``model``.

    All verdicts in ``folder`` are renewed. A post without an old one is not reported.
    """
    before = newest_version(posts.sparkSession, folder)
    new = rescore(posts, folder, model)
    if before is None:
        return new.select("post_id", "prediction", F.col("score").alias("old_score"), F.col("score").alias("new_score")).limit(0)
    old = posts.sparkSession.read.parquet(before).select("post_id", F.col("prediction").alias("old"), F.col("score").alias("old_score"))
    return new.join(old, "post_id").where("prediction <> old").select("post_id", "prediction", "old_score", F.col("score").alias("new_score"))
