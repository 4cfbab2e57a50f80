"""Where jobs keep tables and models.

The session's checkpoint folder (``spark.checkpoint.dir``) must be shared by
the cluster. Spark makes a subfolder of it for every application; tables that
one run needs between its steps go there. Stage tables and models that later
applications read go beside these subfolders. Nothing is overwritten: a new
result gets a new version, and readers take the newest complete one.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """This application's own checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def input_key(*parts: object) -> str:
    """A short stable folder name for a set of inputs and parameters."""
    from toxlens import __version__

    text = "|".join(str(p) for p in (__version__, *parts))
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def input_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and change times of all files under ``paths``; the files are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return input_key(*state)


def store_path(spark: SparkSession, *parts: str) -> str:
    """A lasting path that every application with the same checkpoint setting finds again."""
    return "/".join([checkpoint_root(spark).rsplit("/", 1)[0], "toxlens", *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (output, stream checkpoint)."""
    return f"{checkpoint_root(spark)}/toxlens/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system and path object for ``path``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of files."""
    fs, at = file_system(spark, path)
    return fs.getFileStatus(at).isDirectory()


def new_version(path: str) -> str:
    """A new folder under ``path`` whose name sorts after all earlier ones."""
    return f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest version under ``path`` that was written to its end."""
    fs, at = file_system(spark, path)
    if not fs.exists(at):
        return None
    for name in sorted((s.getPath().getName() for s in fs.listStatus(at)), reverse=True):
        if fs.exists(file_system(spark, f"{path}/{name}/_SUCCESS")[1]):
            return f"{path}/{name}"
    return None


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a version as written to its end, as Spark marks a table."""
    fs, at = file_system(spark, f"{path}/_SUCCESS")
    fs.create(at).close()


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when no complete table is there."""
    fs, marker = file_system(spark, f"{path}/_SUCCESS")
    if not fs.exists(marker):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None  # a write of no rows to partitions leaves no file
