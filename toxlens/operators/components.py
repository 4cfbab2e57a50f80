"""Connected components of a link table, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toxlens.sources.storage import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint directory and read back.

    Cuts the lineage: later steps read the files, also after executors are lost.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest one, then every node and its smaller neighbours
    are. Each step is one aggregation and one join, and the number of links
    never grows, so a component of any size is spread over all tasks.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.select("a", F.col("low").alias("b"))).distinct(),
            "links",
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
