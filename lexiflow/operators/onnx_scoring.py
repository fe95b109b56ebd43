"""Scoring token ids with a caller-supplied ONNX model.

The model bytes travel as a broadcast variable and each Arrow batch opens one
ONNX Runtime session.  A batch is padded with ``[PAD]`` (0) to its longest row;
only the inputs the model declares are fed (``input_ids`` always,
``attention_mask`` and ``token_type_ids`` when declared).  The first output is
taken as the per-class scores.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_BYTE_LIMIT = 2 << 30


def read_model_bytes(spark: SparkSession, path: str) -> bytes:
    """Model file contents through Spark's file API, so ``path`` may be on any shared file system."""
    row = spark.read.format("binaryFile").load(path).select("content", "length").first()
    if row is None:
        raise FileNotFoundError(path)
    if row["length"] > MODEL_BYTE_LIMIT:
        raise ValueError(f"model file {path} is {row['length']} bytes, above {MODEL_BYTE_LIMIT}")
    return bytes(row["content"])


def scores_column(spark: SparkSession, model: bytes, ids: str | Column) -> Column:
    """Per-row scores (array of doubles) of the model for a column of token-id arrays."""
    bc = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(batch: pd.Series) -> pd.Series:
        import numpy as np
        import onnxruntime as ort
        session = ort.InferenceSession(bc.value, providers=["CPUExecutionProvider"])
        declared = {i.name for i in session.get_inputs()}
        rows = [list(x) if x is not None else [] for x in batch.tolist()]
        width = max((len(r) for r in rows), default=0) or 1
        ids = np.zeros((len(rows), width), dtype=np.int64)
        mask = np.zeros((len(rows), width), dtype=np.int64)
        for i, r in enumerate(rows):
            ids[i, :len(r)] = r
            mask[i, :len(r)] = 1
        feeds = {"input_ids": ids}
        if "attention_mask" in declared:
            feeds["attention_mask"] = mask
        if "token_type_ids" in declared:
            feeds["token_type_ids"] = np.zeros_like(ids)
        out = session.run(None, feeds)[0]
        return pd.Series([[float(v) for v in row] for row in out], dtype=object)

    return run(F.col(ids) if isinstance(ids, str) else ids)


def score_ids(df: DataFrame, model: bytes, ids: str = "input_ids") -> DataFrame:
    """Add ``scores`` for each row's token ids."""
    return df.withColumn("scores", scores_column(df.sparkSession, model, ids))
