"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input whose scan yields fewer tasks than the session can run.

    A table stored as one large row group scans as a single task, which would
    run every narrow stage after it serially.  Inputs that already split into
    at least as many tasks as there are cores (any large table) are returned
    unchanged, so this never adds a shuffle at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# Small lookup and log tables: broadcast or collected, never worth spreading.
LOOKUP_TABLES = frozenset({"label_map", "token_vocab", "candidate_models", "model_versions", "batch_log"})


def load(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one table; select ``columns`` so that the scan reads only those."""
    df = spark.read.parquet(table_path(source_dir, name))
    df = df.select(*columns) if columns else df
    return df if name in LOOKUP_TABLES else spread(df)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema that refuses files lacking a column.

    Spark fills a declared column that a file does not have with nulls; this
    check compares the declared names with the files' own schema first, so a
    renamed or missing column fails the job instead.
    """
    stored = spark.read.parquet(path).schema
    have = {f.name: f for f in stored.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"{path}: declared column(s) {missing} missing from the files")
    return spark.read.schema(schema).parquet(path)


CORPUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("instruction", T.StringType()),
    T.StructField("intent", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("intent", T.StringType()),
])
