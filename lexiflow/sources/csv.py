"""Headered CSV corpora.

Quoted fields may hold commas, doubled quotes, CR and LF, so files are read with
``multiLine`` (each file is then one task: split large corpora into many files).
Only the required columns are parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import null_like

REQUIRED = ("row_id", "instruction", "intent")


def _reader(spark: SparkSession):
    return (spark.read.option("header", True).option("multiLine", True).option("quote", '"')
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def header_columns(spark: SparkSession, path: str) -> list[str]:
    return _reader(spark).csv(path).columns


def _read_required(spark: SparkSession, path: str, required: tuple[str, ...]) -> DataFrame:
    columns = header_columns(spark, path)
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"{path}: required column(s) {missing} missing from the header {columns}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _reader(spark).schema(schema).csv(path).select(*required)


def read_csv_corpus(spark: SparkSession, path: str, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Raw mode: empty fields and NA tokens become null; all else is kept byte for byte."""
    df = _read_required(spark, path, required)
    out = [null_like(c).alias(c) for c in required]
    df = df.select(*out)
    return df.withColumn("row_id", F.col("row_id").cast("long")) if "row_id" in required else df


def read_split_csv(spark: SparkSession, path: str, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """Split mode: every field is text; empty fields are '' and NA-like tokens stay."""
    df = _read_required(spark, path, required).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in required])
    return df.withColumn("row_id", F.col("row_id").cast("long")) if "row_id" in required else df


def write_csv(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a corpus as headered CSV with every field quoted, to a folder that does not exist yet.

    No file has more than ``rows_per_file`` rows, so that many tasks can read the corpus again.
    """
    (df.write.mode("errorifexists").option("header", True).option("quoteAll", True).option("maxRecordsPerFile", rows_per_file).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
