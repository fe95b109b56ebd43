"""Document quality from labelled lines: a linear-chain conditional random field marks content and boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"
# Classes of bytes whose shares describe a line: other, capital, small letter, digit, symbol, space, beyond ASCII.
OTHER, CAPITAL, SMALL, DIGIT, SYMBOL, SPACE, WIDE = range(7)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[ord("A"):ord("Z") + 1] = CAPITAL
KINDS[ord("a"):ord("z") + 1] = SMALL
KINDS[ord("0"):ord("9") + 1] = DIGIT
KINDS[list(SYMBOLS)] = SYMBOL
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[128:] = WIDE
FEATURES = 7 + 5
PIECE = 32  # lines per training sequence


@dataclass(frozen=True)
class LineModel:
    """Weights of a two-state chain: state 1 is content, state 0 boilerplate."""

    emission: np.ndarray  # features + 1 (bias) x 2
    transition: np.ndarray  # from x to


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row per line: shares of byte classes, length, word count, word length, repetition and closing mark."""
    sizes = np.array([len(x) for x in lines], np.int64)
    kinds = KINDS[np.frombuffer(b"".join(lines), np.uint8)]
    of_line = np.repeat(np.arange(len(lines)) * 7, sizes)
    counts = np.bincount(of_line + kinds, minlength=len(lines) * 7).reshape(-1, 7)
    words = [x.split() for x in lines]
    n = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    ends = np.array([x.rstrip()[-1:] in (b".", b"?", b"!", b":", b'"') for x in lines])
    some = np.maximum(sizes, 1)
    rest = np.stack([np.log1p(sizes) / 10, np.log1p(n) / 5, (sizes - counts[:, SPACE]) / np.maximum(n, 1) / 20,
                     1 - distinct / np.maximum(n, 1), ends], axis=1)
    return np.hstack([counts / some[:, None], rest])


def decode(scores: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The most probable state of every line (Viterbi)."""
    (a, b), (c, d) = transition.tolist()
    rows = scores.tolist()
    zero, one = rows[0]
    back = []
    for x, y in rows[1:]:
        from_one, into_one = one + c > zero + a, one + d > zero + b
        back.append((from_one, into_one))
        zero, one = x + (one + c if from_one else zero + a), y + (one + d if into_one else zero + b)
    state = int(one > zero)
    path = [state]
    for step in reversed(back):
        state = int(step[state])
        path.append(state)
    return np.array(path[::-1])


def fit(sequences: list[np.ndarray], content: list[bool], steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient ascent over all sequences at once.

    ``sequences`` holds the line features of one text each, ``content`` whether its lines are
    content.  Some sequences of both kinds are also cut in half and joined, so that the chain learns
    how content and boilerplate follow each other on one page.  Without examples of both kinds
    every line counts as content.
    """
    emission, transition = np.zeros((FEATURES + 1, 2)), np.zeros((2, 2))
    if len(set(content)) < 2:
        emission[-1, 1] = 1
        return LineModel(emission, transition)
    kinds = [[s[at:at + PIECE] for s, y in zip(sequences, content, strict=True) if y == kind for at in range(0, len(s), PIECE)] for kind in (False, True)]
    pieces = [(s, np.full(len(s), kind)) for kind in (0, 1) for s in kinds[kind]]
    for i, pair in enumerate(zip(kinds[0][::2], kinds[1][::2], strict=False)):
        halves = [(pair[k][:PIECE // 2], np.full(min(len(pair[k]), PIECE // 2), k)) for k in (i % 2, 1 - i % 2)]
        pieces.append((np.concatenate([s for s, _ in halves]), np.concatenate([y for _, y in halves])))
    x, mask = np.zeros((len(pieces), PIECE, FEATURES + 1)), np.zeros((len(pieces), PIECE), bool)
    target = np.zeros((len(pieces), PIECE, 2))
    for i, (s, y) in enumerate(pieces):
        x[i, :len(s), :-1], x[i, :len(s), -1], mask[i, :len(s)] = s, 1, True
        target[i, np.arange(len(s)), y] = 1
    moves = np.einsum("sti,stj->sij", target[:, :-1], target[:, 1:])
    lines = target.sum(axis=1)
    share = (lines / lines.sum(0)).sum(1) / lines.sum(1) / 2  # both kinds weigh the same
    moments = [np.zeros_like(v) for v in (emission, emission, transition, transition)]
    for step in range(1, steps + 1):
        state, link = _expected(x @ emission, transition, mask)
        grads = (np.einsum("stf,stk,s->fk", x, target - state, share) - decay * emission,
                 np.einsum("s,sij->ij", share, moves - link) - decay * transition)
        for k, (value, g) in enumerate(zip((emission, transition), grads, strict=True)):
            first, second = moments[2 * k], moments[2 * k + 1]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            value += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(emission, transition)


def _expected(scores: np.ndarray, transition: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected states of every line and expected transitions of every sequence (forward-backward)."""
    n, length, _ = scores.shape
    move = np.exp(transition)
    local = np.exp(scores - scores.max(axis=2, keepdims=True)) * mask[:, :, None] + ~mask[:, :, None]
    ahead, behind = np.zeros_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ move) * local[:, t]
        ahead[:, t] = np.where(mask[:, t, None], now / now.sum(1, keepdims=True), ahead[:, t - 1])
    link = np.zeros((n, 2, 2))
    for t in range(length - 2, -1, -1):
        inner = local[:, t + 1] * behind[:, t + 1]
        both = ahead[:, t, :, None] * move * inner[:, None, :]
        link += np.where(mask[:, t + 1, None, None], both / both.sum((1, 2), keepdims=True), 0)
        now = inner @ move.T
        behind[:, t] = np.where(mask[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    state = ahead * behind
    return state / state.sum(2, keepdims=True) * mask[:, :, None], link


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500, lines: int = 320,
          id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> LineModel:
    """Fit the line model on labelled documents.

    The lines of a document labelled 1 count as content, those of one labelled 0 as
    boilerplate.  Fitting uses a sample: about ``per_class`` documents of each label, chosen by
    a hash of their id, and at most ``lines`` lines of each, spread over the whole document.
    Only their features reach the driver.  The chosen ids, about ``per_class`` for each label, are broadcast.
    """
    marked = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("doc"), F.col(label_column).alias("label"))
    sizes = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("doc"), F.lit(1_000_000))
    few = marked.where(F.expr(" or ".join(f"label = {k}" for k in sizes)) if sizes else F.lit(False))
    limit = F.lit(0.0)
    for label, n in sizes.items():
        limit = F.when(F.col("label") == label, F.lit(1e6 * per_class / n)).otherwise(limit)
    few = few.where(part < limit)
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).where("text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = [x for x in text.as_py().encode().split(b"\n") if x.strip()] or [b""]
                picked = found if len(found) <= lines else [found[i * len(found) // lines] for i in range(lines)]
                rows.append(line_features(picked).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "features"])

    chosen = texts.join(F.broadcast(few), "doc").select(F.col("label").cast("int").alias("label"), "text")
    found = chosen.mapInArrow(run, "label int, features binary").collect()
    found = sorted((r.label, bytes(r.features)) for r in found)  # the same fit whatever order rows arrive in
    return fit([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for _, b in found], [y == 1 for y, _ in found])


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside a window of ``window`` consecutive words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    n = len(words) - window + 1
    code, size = ids[:n], len(seen)
    for k in range(1, window):
        if size * len(seen) >= 1 << 62:
            code, size = np.unique(code, return_inverse=True)[1], n
        code, size = code * len(seen) + ids[k:n + k], size * len(seen)
    _, inverse, counts = np.unique(code, return_inverse=True, return_counts=True)
    twice = (counts > 1)[inverse].astype(np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += twice
    change[window:] -= twice
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def measure(text: str | None, model: LineModel, window: int = 5) -> tuple[int, int, int, int, int, float]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows and share of content."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return 0, 0, sum(map(raw.count, SYMBOLS)), 0, 0, 0.0
    lines = [x for x in raw.split(b"\n") if x.strip()]
    scores = line_features(lines) @ model.emission[:-1] + model.emission[-1]
    content = decode(scores, model.transition)
    sizes = np.array([len(x) for x in lines])
    spaces = sum(map(raw.count, b" \t\n\v\f\r"))
    return (len(words), len(text) - spaces, sum(map(raw.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words, window), float(sizes @ content / sizes.sum()))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(docs: DataFrame, model: LineModel, text_column: str = "text", min_words: int = 10,
           max_repeated: int = 20, min_content: float = 0.5) -> DataFrame:
    """``docs`` with its own columns followed by the measures and the verdict of every text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``content_share`` (characters in content lines), ``base_failed`` and ``kept``.  A text fails
    the base rules with fewer than ``min_words`` words or more than ``max_repeated`` per cent of its
    words in repeated five-word windows; others are kept if content makes up ``min_content`` or more.
    Null and blank texts have no words and fail.  An input column with one of the added names is
    replaced.  Rows are judged one by one, so repeated rows get equal verdicts.
    """
    added = (*MEASURES, "content_share")
    own = docs.drop(*(set(added) | {"base_failed", "kept"}) - {text_column})
    at = own.columns.index(text_column)
    schema = StructType([*own.schema.fields, *(StructField(name, LongType()) for name in MEASURES),
                         StructField("content_share", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(x.as_py(), model) for x in batch.column(at)]
            columns = list(zip(*found, strict=True)) or [()] * len(added)
            new = [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *added])

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (own.mapInArrow(run, schema).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)))
