"""Language identification from averaged subword embeddings with a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
LONGEST = 4  # characters in the longest subword
DIMENSION = 16
UNKNOWN = "und"
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds, per subword bucket, the scores its embedding adds to each language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float  # predictions below it are rejected


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all one- to four-character sequences of a text, in blocks."""
    text = text.lower()
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at:at + BLOCK + LONGEST - 1].encode("utf-32-le"), np.uint32)
        own = min(BLOCK, len(text) - at)
        hashes = codes.copy()
        for n in range(1, LONGEST + 1):
            if n > 1:
                hashes = hashes[:-1] * np.uint32(0x01000193) + codes[n - 1:]
            yield ((hashes[:own] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.intp)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and the share of each."""
    counts = np.zeros(BUCKETS)
    for found in subwords(text):
        counts += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used] / counts.sum()


def fit(examples: list[tuple[np.ndarray, np.ndarray, str]], epochs: int = 8, rate: float = 4.0, seed: int = 7,
        reject_share: float = 0.01) -> LanguageModel:
    """Stochastic gradient descent over ``(buckets, shares, language)`` examples.

    A fifth of them is kept back to calibrate: the softmax temperature with the highest
    likelihood there, and the score below which ``reject_share`` of the right answers fall.
    """
    languages = tuple(sorted({y for _, _, y in examples}))
    draw = np.random.default_rng(seed)
    embed = draw.normal(0, 1, (BUCKETS, DIMENSION)) / DIMENSION
    weights, bias = np.zeros((DIMENSION, len(languages))), np.zeros(len(languages))
    if not languages:
        return LanguageModel((), embed[:, :0].astype(np.float32), bias, 1.0, 0.0)
    gold = [languages.index(y) for _, _, y in examples]
    order = draw.permutation(len(examples))
    kept, used = order[:len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        pace = rate * (1 - epoch / epochs)
        for i in draw.permutation(used):
            buckets, shares, _ = examples[i]
            mean = shares @ embed[buckets]
            error = -_softmax(mean @ weights + bias)
            error[gold[i]] += 1
            back = weights @ error
            weights += pace * np.outer(mean, error)
            bias += 0.01 * pace * error
            embed[buckets] += pace * shares[:, None] * back
    table = (embed @ weights).astype(np.float32)
    scores = np.array([examples[i][1] @ table[examples[i][0]] + bias for i in kept]).reshape(-1, len(languages))
    truth = np.array([gold[i] for i in kept], int)
    fits = {t: np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 40)} if len(truth) else {1.0: 0}
    temperature = float(max(fits, key=fits.get))
    sure = _softmax(scores / temperature)
    right = sure.max(1)[sure.argmax(1) == truth] if len(truth) else np.zeros(0)
    return LanguageModel(languages, table, bias, temperature, float(np.quantile(right, reject_share)) if len(right) else 0.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(docs: DataFrame, usable: Column, per_language: int = 1500, id_column: str = "doc_id",
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit the model on the rows that ``usable`` selects and that have a language.

    Fitting uses a sample of about ``per_language`` whole texts for each language, chosen by a
    hash of their id.  Tasks turn them into bucket shares, which are all the driver receives.
    """
    known = docs.where(usable & F.col(language_column).isNotNull() & F.col(id_column).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(language_column).count().collect()}
    limit = F.lit(0.0)
    for language, n in sizes.items():
        limit = F.when(F.col(language_column) == language, F.lit(1e6 * per_language / n)).otherwise(limit)
    rows = (known.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < limit)
            .select(F.col(language_column).alias("language"), F.col(text_column).alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(language.as_py(), *counted(text.as_py())) for language, text in zip(*batch.columns, strict=True) if has_letter(text.as_py())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1].astype(np.int32).tobytes() for x in found], pa.binary()),
                 pa.array([x[2].astype(np.float32).tobytes() for x in found], pa.binary())], ["language", "buckets", "shares"])

    found = rows.mapInArrow(run, "language string, buckets binary, shares binary").collect()
    found = sorted((r.language, bytes(r.buckets), bytes(r.shares)) for r in found)  # the same fit whatever order rows arrive in
    return fit([(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32), y) for y, b, s in found])


def predict_text(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The language of one text and its probability."""
    if not model.languages or not has_letter(text):
        return UNKNOWN, 0.0
    total, n = np.zeros(len(model.languages)), 0
    for found in subwords(text):
        total += np.ones(len(found), np.float32) @ model.table[found]
        n += len(found)
    scores = _softmax((total / n + model.bias) / model.temperature)
    best = int(scores.argmax())
    return model.languages[best], float(scores[best])


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every text: the id, ``lang_pred``, ``score`` and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the
    model has seen no language.  ``rejected`` marks predictions below the calibrated score and
    all ``und`` rows.  Rows are judged one by one, so repeated rows get equal answers.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [predict_text(model, x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], ["doc", "lang_pred", "score"])

    found = rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("doc", id_column).withColumn(
        "rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("score") < model.least_score))
