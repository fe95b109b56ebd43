"""Text probabilities by context-tree weighting over the bytes of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.key_sums import blocks_of_keys, chunks, slices, unpacked, with_sums
from lexiflow.llm.tables import written

DEPTH = 4  # bytes of context
LISTS = 16  # of contexts that are held before they are summed
END_OF_WORD, END_OF_TEXT = b" ", b"\n"
HALF = math.log(0.5)


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of every text with A-Z in lower case, then an empty one that stands for its end."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    return pc.ascii_split_whitespace(ended)


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values, one after the other, and where each value begins and the last one ends."""
    values = values.cast(pa.large_binary())
    return np.frombuffer(values.buffers()[2], np.uint8), np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]


def coded_bytes(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their end marks: the ``depth`` bytes before it and the byte itself, as one number.

    Before a text there are only spaces.  Also returns where each text begins among the numbers.
    """
    data, offsets = bytes_of(pc.binary_join_element_wise(END_OF_WORD * depth, texts, END_OF_TEXT, b""))
    codes = np.zeros(max(len(data) - depth, 0), np.int64)
    for i in range(depth + 1):
        codes = codes << 8 | data[i:len(codes) + i]
    sizes = np.diff(offsets) - depth
    starts = np.cumsum(sizes) - sizes
    return codes[np.arange(sizes.sum()) + np.repeat(offsets[:-1] - starts, sizes)], starts


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, ascending, and the sum of each one's weights."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights, len(distinct)).astype(np.int64)


def log_gamma(x: Column) -> Column:
    """The logarithm of the gamma function for x >= 0.5, by Stirling's series seven steps further on."""
    z = x + 7
    steps = x
    for i in range(1, 7):
        steps = steps * (x + i)
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - F.log(steps)


def log_kt() -> Column:
    """The Krichevsky-Trofimov estimate of ``zeros`` and ``ones`` in one order, as a logarithm."""
    zeros, ones = F.col("zeros").cast("double"), F.col("ones").cast("double")
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def byte_probabilities(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The natural logarithm ``log_p`` of every byte's probability after its context.

    ``grams`` has every ``key`` (a context of ``depth`` bytes and the next byte) with its
    ``weight`` in the training texts, zero for those that only occur elsewhere.

    A byte is eight binary choices.  Each choice in each context, from none to ``depth`` bytes,
    is a node with its own estimate.  From the longest contexts up, a node weighs its own
    estimate against those of the contexts one byte longer; from the root down, the weights
    mix the estimates of all depths into one probability.  Every step joins or sums nodes by
    key, so no context is gathered in one place.
    """
    choices = grams.select("key", "weight", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")).select(
        "key", "weight",
        # The node: the context, then the bits of the byte that are known, behind a leading one.
        F.expr("shiftleft(shiftright(key, 8), 8) | shiftleft(1, i) | shiftright(key & 255, 8 - i)").alias("node"),
        F.expr("shiftright(key, 7 - i) & 1").alias("bit"))
    weight = F.col("weight")
    counts = choices.groupBy("node").agg(F.sum(weight * (1 - F.col("bit"))).alias("zeros"), F.sum(weight * F.col("bit")).alias("ones"))
    levels = [written(counts.select("*", F.lit(0.0).alias("stay"), log_kt().alias("log_p")), "contexts")]
    for d in range(depth - 1, -1, -1):
        above = F.col("node").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1))
        joined = levels[-1].groupBy(above.alias("node")).agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "log_p")])
        own, longer = log_kt() + HALF, F.col("log_p") + HALF
        both = F.greatest(own, longer) + F.log1p(F.exp(-F.abs(own - longer)))
        levels.append(written(joined.select("node", "zeros", "ones", (own - both).alias("stay"), both.alias("log_p")), "contexts"))

    total = F.col("zeros") + F.col("ones") + 1
    mixed = None
    for d, level in enumerate(reversed(levels)):
        own = level.select("node", F.exp("stay").alias("stay"), ((F.col("zeros") + 0.5) / total).alias("zero"), ((F.col("ones") + 0.5) / total).alias("one"))
        if mixed is None:
            left, zero, one = F.lit(1.0), F.lit(0.0), F.lit(0.0)
        else:
            above = mixed.select(F.col("node").alias("above"), "left", F.col("zero").alias("zero_above"), F.col("one").alias("one_above"))
            own = own.join(above, F.col("node").bitwiseAND(F.lit((1 << 8 * d) - 1)) == F.col("above"))
            left, zero, one = F.col("left"), F.col("zero_above"), F.col("one_above")
        share = left * F.col("stay")
        mixed = own.select("node", (left - share).alias("left"), (zero + share * F.col("zero")).alias("zero"), (one + share * F.col("one")).alias("one"))
    chosen = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    return choices.join(mixed, "node").groupBy("key").agg(F.sum(F.log(chosen)).alias("log_p"))


def contexts_of_blocks(blocks: DataFrame, depth: int) -> DataFrame:
    """For every ``block``, each distinct ``key`` of its texts (:func:`coded_bytes`) with its ``weight`` in those learnt from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch.column(0), batch.column(1), strict=True):
                found = []
                for rows in chunks(unpacked(content)):
                    for learnt in (True, False):
                        keys, counts = np.unique(coded_bytes(rows["text"].filter(pc.equal(rows["learnt"], learnt)), depth)[0], return_counts=True)
                        found.append((keys, counts * learnt))
                    if len(found) >= LISTS:
                        found = [summed(*(np.concatenate(x) for x in zip(*found, strict=True)))]
                keys, weights = summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield from slices(pa.RecordBatch.from_arrays([pa.repeat(block, len(keys)), pa.array(keys), pa.array(weights)], ["block", "key", "weight"]))

    return written(blocks.where("rows is not null").select("block", "rows").mapInArrow(run, "block bigint, key bigint, weight bigint"), "contexts-of-blocks")


def score(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH) -> DataFrame:
    """The probability of every text under a model of those for which ``learn`` holds.

    Words are runs of anything but ASCII white space, with A-Z in lower case; every text ends
    in one more token.  The model writes a text byte by byte (:func:`byte_probabilities`), with one
    space between words, and sees the ``depth`` (at least 1) bytes before, whichever word they are in.

    Texts are kept in blocks.  Only the distinct words and contexts of a block are shuffled, to be
    counted and scored, and come back to it as one list.

    Returns one row per text: the id, ``learnt``, ``n_tokens``, ``n_known`` (tokens that occur
    in the texts learnt from), ``train_tokens``, ``base_score`` (word frequencies with one
    added to each count), ``score`` (log10 of the text's probability) and ``bits_per_byte``.

    A null text counts as empty and has only its end.  Without texts to learn from, all choices
    are even.  Repeated rows are scored one by one; a null ``learn`` counts as false.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text_column).alias("text"))

    def split_text(batch: pa.RecordBatch) -> tuple:
        words = words_of(batch.column(2))
        size = pc.add(pc.binary_length(pc.fill_null(batch.column(2), "")), 1)
        about = [*batch.columns[:2], words.value_lengths().cast(pa.int64()), size.cast(pa.int64()), pc.binary_join(words, " ").cast(pa.binary())]
        counted = batch.column(1).cast(pa.int64()).to_numpy(zero_copy_only=False)
        return pa.RecordBatch.from_arrays(about, ["id", "learnt", "n_tokens", "n_bytes", "text"]), words, counted

    blocks = blocks_of_keys(rows, split_text, "string")
    # A block lists a word once, so a word has no more rows than there are blocks.
    same = Window.partitionBy("key")
    words = written(blocks.where("key is not null").select(
        "block", "slot", F.sum("weight").over(same).alias("count"), (F.min("block").over(same) == F.col("block")).alias("first")), "counted-words")
    tokens, distinct = words.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    contexts = contexts_of_blocks(blocks, depth)
    log_p = byte_probabilities(contexts.groupBy("key").agg(F.sum("weight").alias("weight")), depth)
    # Places from 0 are those of words, with their counts; those below stand for contexts, with their probabilities.
    lists = words.select("block", F.col("slot").cast("long").alias("place"), F.col("count").cast("double").alias("value")).union(
        contexts.select("block", "key").join(log_p, "key").select("block", -1 - F.col("key"), "log_p"))

    def add(block: pa.Table, table: pa.Table) -> pa.Table:
        place, value = table["place"].to_numpy(), table["value"].to_numpy()
        order = np.argsort(place)
        place, value = place[order], value[order]
        first = np.searchsorted(place, 0)
        counts, keys, logs = value[first:], place[:first], value[:first] / math.log(10)
        found = with_sums(block["rows"][0], {"n_known": (counts > 0).astype(np.int64), "base_score": np.log10((counts + 1) / (tokens + distinct + 1))})
        scores = []
        for part in chunks(found.combine_chunks().to_batches()[0]):
            codes, starts = coded_bytes(part["text"], depth)
            scores.append(np.add.reduceat(logs[np.searchsorted(keys, -1 - codes)], starts))
        return found.drop_columns("text").append_column("score", pa.array(np.concatenate(scores)))

    found = blocks.where("rows is not null").select("block", "rows").groupBy("block").cogroup(lists.groupBy("block")).applyInArrow(
        add, f"id {rows.schema['id'].dataType.simpleString()}, learnt boolean, n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, score double")
    return found.select(F.col("id").alias(id_column), "learnt", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score",
                        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"))
