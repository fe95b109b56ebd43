"""Output that readers see whole or not at all: data goes to a new folder, then one small record names it.

Nothing is overwritten or deleted.  A job that fails before its record leaves a folder that no reader looks at.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import exists

RECORD = "number BIGINT, path STRING"


def new_folder(root: str) -> str:
    return f"{root}/{uuid.uuid4().hex}"


def _record(spark: SparkSession, number: int, path: str, log: str) -> None:
    spark.createDataFrame([(number, path)], RECORD).coalesce(1).write.mode("append").parquet(log)


def current(spark: SparkSession, root: str) -> str | None:
    """The folder that was made current last, or none."""
    log = f"{root}/_current"
    last = spark.read.schema(RECORD).parquet(log).orderBy(F.desc("number"), "path").first() if exists(spark, log) else None
    return last and last.path


def make_current(spark: SparkSession, root: str, path: str) -> None:
    """From now on readers of ``root`` see ``path`` in place of what was there before."""
    log = f"{root}/_current"
    before = spark.read.schema(RECORD).parquet(log).agg(F.max("number")).first()[0] if exists(spark, log) else 0
    _record(spark, before + 1, path, log)


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Add the rows of a stream's batch ``epoch`` unless they are there already.

    Each batch has a record of its own, so a stream's work for a batch does not grow with its past.
    """
    spark, log = df.sparkSession, f"{root}/_epochs/epoch={epoch}"
    if not exists(spark, log):
        path = new_folder(root)
        df.write.parquet(path)
        _record(spark, epoch, path, log)


def read_epochs(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all batches that :func:`write_epoch` has added."""
    records = spark.read.schema(RECORD).parquet(f"{root}/_epochs").groupBy("number").agg(F.min("path").alias("path"))
    return spark.read.parquet(*[r.path for r in records.collect()])
