"""Labels checked by classifiers that never saw the row: naive Bayes over folds, from one table of counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import words
from .splits import rank_hash, rank_within_class

BUCKETS = 1 << 14  # words are told apart by their hash modulo this
SMOOTHING = 0.1


def deal(df: DataFrame, folds: int = 5, label: str = "intent", text: str = "instruction", key: str = "row_id", seed: int = 42) -> DataFrame:
    """``df`` with ``fold``, 1 to ``folds``; the rows of a label are dealt out in turn.

    Labels start at different folds, so rare ones do not all end up in the first.
    """
    ranked = rank_within_class(df.withColumn("_h", rank_hash(text, "fold", seed)), (), label, "_h", key)
    turn = F.col("class_rank") + F.pmod(F.xxhash64(label), F.lit(folds))
    return ranked.withColumn("fold", (turn % folds + 1).cast("int")).drop("_h", "class_rank")


def fold_models(df: DataFrame, label: str, folds: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The labels, and for every fold the log weights (word bucket by label) and log priors learnt from all other folds.

    The rows are counted once; what a fold's classifier must not know is subtracted.  The result
    grows with the number of labels, not with the rows.
    """
    sizes = df.groupBy("fold", label).count().toPandas()
    names = sorted(sizes[label].unique())
    place = {name: i for i, name in enumerate(names)}
    rows = np.zeros((folds, len(names)))
    rows[sizes["fold"] - 1, sizes[label].map(place)] = sizes["count"]
    counted = df.select("fold", label, F.explode("_words").alias("word")).groupBy("fold", label, "word").count().toPandas()
    seen = np.zeros((folds, BUCKETS, len(names)), np.float32)
    seen[counted["fold"] - 1, counted["word"], counted[label].map(place)] = counted["count"]
    others = seen.sum(axis=0) - seen + np.float32(SMOOTHING)
    with np.errstate(divide="ignore"):  # a label that no other fold has gets probability 0
        return names, np.log(others / others.sum(axis=1, keepdims=True)), np.log(rows.sum(axis=0) - rows)


def cross_predict(df: DataFrame, folds: int = 5, label: str = "intent", text: str = "instruction") -> DataFrame:
    """``df``, which has ``fold``, with ``predicted`` and ``probability``, that of the row's own label.

    Each fold is judged by a classifier of the rows outside it.  ``text`` must have a word and
    ``label`` must not be null.  Ties go to the first label in alphabetical order.  If the other
    folds have no rows at all, ``predicted`` is null.
    """
    bucket = F.transform(words(F.lower(text)), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    hashed = df.withColumn("_words", F.array_distinct(bucket))
    models = df.sparkSession.sparkContext.broadcast(fold_models(hashed, label, folds))

    @F.pandas_udf("predicted string, probability double")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names, weights, priors = models.value
        place = {name: i for i, name in enumerate(names)}
        for batch in batches:
            out = []
            for found, fold, own in zip(*batch, strict=True):
                scores = priors[fold - 1] + weights[fold - 1, found].sum(axis=0, dtype=float)
                best = scores.argmax()
                if scores[best] == -np.inf:
                    out.append((None, 0.0))
                    continue
                shares = np.exp(scores - scores[best])
                out.append((names[best], shares[place[own]] / shares.sum()))
            yield pd.DataFrame(out, columns=["predicted", "probability"])

    return hashed.withColumn("_judged", judge("_words", "fold", label)).select(*df.columns, "_judged.*")
