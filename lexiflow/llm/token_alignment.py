"""Which tokens of two tokenizers end together, and how often each pair does so in the whole corpus."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.key_sums import BLOCK_KEYS, chunks, pack_block, packed, unpacked, with_sums
from lexiflow.llm.packing import encoder
from lexiflow.llm.tables import written

DIGITS = 16  # parts into which the ids of the second tokenizer are cut
FAN_IN = 64  # runs merged at a time, on average
SIDE = 32  # a pair is the second tokenizer's id, shifted by so many bits, and the first one's


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the ids as text."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.bytes_side = encoder(byte_vocabulary)
        self.piece_side = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        first = [self.bytes_side.decode_single_token_bytes(i) for i in range(self.bytes_side.n_vocab)]
        names = [self.piece_side.id_to_piece(i) for i in range(self.piece_side.vocab_size())]
        self.pieces = [bytes([int(n[3:5], 16)]) if self.piece_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes = [np.array([len(x) for x in side]) for side in (first, self.pieces)]
        # An id is followed by a comma, or by the mark that ends its side of a group.
        self.marked = [f"{i}{mark}".encode() for side, end in ((first, "|"), (self.pieces, ";")) for mark in (",", end) for i in range(len(side))]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both sides; none if the pieces do not give the text back."""
        if not text:
            return [], []
        pieces = self.piece_side.encode(text)
        spaced = " " + text
        if b"".join([self.pieces[i] for i in pieces]) != spaced.encode():
            return [], []
        return self.bytes_side.encode_ordinary(spaced), pieces

    def align(self, texts: list[str | None]) -> tuple[pa.RecordBatch, pa.ListArray]:
        """Counts and digest of the groups of every text, and its pairs of tokens that end together.

        All texts are aligned at once, as one sequence of bytes: the ends of a text end tokens on both sides.
        """
        found = [self.tokens(x) for x in texts]
        counts = np.array([[len(a), len(b)] for a, b in found]).reshape(-1, 2)
        a, b = (np.array([i for f in found for i in f[side]], np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        groups = np.diff(np.searchsorted(last_a, np.append(0, np.cumsum(counts[:, 0]))))
        # Where each id stands when the groups are written one after the other, the first side before the second.
        written_, order = np.zeros(len(a) + len(b), np.int64), np.append(0, last_b + 1)
        kinds_a, kinds_b = a.copy(), b + 2 * len(self.sizes[0])
        kinds_a[last_a] += len(self.sizes[0])
        kinds_b[last_b] += len(self.sizes[1])
        written_[np.arange(len(a)) + order[np.searchsorted(shared, ends_a)]] = kinds_a
        written_[np.arange(len(b)) + (last_a + 1)[np.searchsorted(shared, ends_b)]] = kinds_b
        stops, start, digests = np.cumsum(counts.sum(axis=1)).tolist(), 0, []
        for stop in stops:
            listed = b"".join([self.marked[i] for i in written_[start:stop].tolist()])[:-1]
            digests.append(hashlib.sha256(listed).hexdigest() if listed else "")
            start = stop
        about = pa.RecordBatch.from_arrays([pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(groups), pa.array(digests, pa.string())],
                                           ["n_a", "n_b", "n_groups", "groups_sha256"])
        pairs = pa.array(b[last_b] << SIDE | a[last_a])
        return about, pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(groups)), pa.int32()), pairs)


def _run(keys: np.ndarray, counts: np.ndarray, **more: np.ndarray) -> bytes:
    """Ascending pairs with their counts, compressed; neighbours differ little."""
    columns = {"steps": np.diff(keys, prepend=0), "count": counts, **more}
    return packed(pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def _opened(run: pa.Scalar) -> tuple[np.ndarray, pa.RecordBatch]:
    columns = unpacked(run)
    return np.cumsum(columns["steps"].to_numpy()), columns


def merge_runs(runs: list[pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of sorted runs in ascending order, each once, with their summed counts."""
    keys, counts = [], []
    for key, count in heapq.merge(*[zip(k.tolist(), c["count"].to_pylist(), strict=True) for k, c in map(_opened, runs)]):
        if keys and keys[-1] == key:
            counts[-1] += count
        else:
            keys.append(key)
            counts.append(count)
    return np.array(keys, np.int64), np.array(counts, np.int64)


def counted(runs: DataFrame) -> DataFrame:
    """``runs`` with the corpus-wide ``count`` of every pair, and ``best``: 1 if no pair of the same second id is more frequent.

    Runs (``digit``, ``part``, ``run``) are merged some dozens at a time until one is left for
    every digit.  It lists all pairs of an id side by side, which gives the id's maximum.  The
    totals then go back the same way, each run receiving those of its own pairs, so no task
    ever holds more than a few dozen runs, however often a pair occurs.
    """
    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        return pa.table({"digit": [key[0]], "part": [key[1]], "run": [_run(*merge_runs(rows["run"]))]}).cast(layout)

    def with_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for run in batch.column(2):
                keys, columns = _opened(run)
                counts = columns["count"].to_numpy()
                starts = np.flatnonzero(np.diff(keys >> SIDE, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
                out.append(_run(keys, counts, best=(counts == highest).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.binary())], ["digit", "part", "run"])

    def hand_down(children: pa.Table, parent: pa.Table) -> pa.Table:
        all_keys, totals = _opened(parent["run"][0])
        out = []
        for run in children["run"]:
            keys, _ = _opened(run)
            at = np.searchsorted(all_keys, keys)
            out.append(_run(keys, totals["count"].to_numpy()[at], best=totals["best"].to_numpy()[at]))
        return pa.table([children["digit"], children["part"], pa.array(out, pa.binary())], ["digit", "part", "run"])

    schema, layout = "digit int, part bigint, run binary", pa.schema([("digit", pa.int32()), ("part", pa.int64()), ("run", pa.binary())])
    levels, parts = [], runs.select("part").distinct().count()
    while parts > 1 or not levels:
        parts = -(-parts // FAN_IN)
        levels.append(runs.withColumn("above", F.pmod(F.xxhash64("part"), F.lit(parts))))
        runs = written(levels[-1].groupBy("digit", "above").applyInArrow(merge, schema), "merged-runs")
    totals = runs.mapInArrow(with_best, schema)
    for level in reversed(levels):
        above = totals.select(F.col("digit").alias("of_digit"), F.col("part").alias("of_part"), "run")
        totals = written(level.groupBy("digit", "above").cogroup(above.groupBy("of_digit", "of_part")).applyInArrow(hand_down, schema), "counted-runs")
    return totals


def align(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (``packing.read_vocabulary``) with those of a SentencePiece model.

    Both encode the text behind one space.  Where a token of each ends at the same byte, a group
    of tokens ends, and the two are linked.  Returns one row per text: the id, ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``groups_sha256`` (of the groups' ids), ``n_links``,
    ``count`` (how often the linked pairs are linked in the corpus, summed over the links) and
    ``best`` (links whose pair is the most frequent one of its second id, ties included).

    Texts that are null, empty or changed by the SentencePiece model have no tokens: zeros and
    an empty digest.  Special tokens within a text are plain text.  Rows that repeat an id count
    one by one.

    Each task sorts the pairs of its documents by the second id, then the first, and spills them
    as compressed runs, one for each range of second ids (:func:`counted`).  The documents stay
    beside the runs with the places of their pairs, and pick up the totals there.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    files = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))  # two vocabulary files, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, held, size = Aligner(*files.value), TaskContext.get().partitionId() << 24, [], 0
        width = -(-len(aligner.pieces) // DIGITS)

        def closed() -> pa.RecordBatch:
            keys, counts, content = pack_block(held, ordered=True)
            keys = keys.to_numpy()
            cuts = np.searchsorted(keys, np.arange(DIGITS + 1) * width << SIDE)
            filled = [d for d in range(DIGITS) if cuts[d] < cuts[d + 1]]
            spilled = [_run(keys[cuts[d]:cuts[d + 1]], counts[cuts[d]:cuts[d + 1]]) for d in filled]
            return pa.RecordBatch.from_arrays([pa.array([None, *filled], pa.int32()), pa.array([block] * (len(filled) + 1), pa.int64()),
                                               pa.array([content, *spilled], pa.binary())], ["digit", "part", "run"])

        for batch in batches:
            for chunk in chunks(batch):
                about, pairs = aligner.align(chunk.column(1).to_pylist())
                about = pa.RecordBatch.from_arrays([chunk.column(0), *about.columns], ["id", *about.schema.names])
                held.append((about, pairs, np.ones(len(pairs), np.int64)))
                size += len(pairs.flatten())
                if size >= BLOCK_KEYS:
                    yield closed()
                    block, held, size = block + 1, [], 0
        if held:
            yield closed()

    spilled = written(rows.mapInArrow(run, "digit int, part bigint, run binary"), "runs-of-pairs")
    totals = counted(spilled.where("digit is not null")).select(F.col("part").alias("of"), "digit", "run")

    def add(block: pa.Table, runs: pa.Table) -> pa.Table:
        found = [_opened(r)[1] for r in runs.sort_by("digit")["run"]]
        return with_sums(block["run"][0], {c: np.concatenate([np.zeros(0, np.int64), *[f[c].to_numpy() for f in found]]) for c in ("count", "best")})

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, count bigint, best bigint"
    blocks = spilled.where("digit is null").select("part", "run")
    aligned = blocks.groupBy("part").cogroup(totals.groupBy("of")).applyInArrow(add, schema)
    return aligned.withColumn("n_links", F.col("n_groups")).withColumnRenamed("id", id_column)
