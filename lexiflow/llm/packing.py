"""Packing tokenised documents into training sequences of equal length and balanced cost."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits text into the pieces that byte-level vocabularies are built from.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WINDOW = 1024  # sequences packed together in a task, with 64 pieces each at most on average


def read_vocabulary(path: str) -> str:
    """The text of a byte-level BPE file (JSON with the keys ``model`` and ``added_tokens``)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary; merges rank in the order of their ids."""
    stated = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in stated["added_tokens"]}
    # Such files write every byte as a visible character: itself if printable, else the next one from 256 on.
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in stated["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def assign(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int]]:
    """Place pieces into as few sequences as can hold them: ``(piece, start, length, sequence)``.

    The cost of a sequence is ``linear`` times its tokens plus ``quadratic`` times the squared
    length of each piece, as attention within a piece costs.  Pieces are taken from the longest
    to the shortest, each going to the cheapest sequence that still has room for all of it.
    Pieces that fit nowhere whole are cut and fill the room that is left.
    """
    count = -(-int(lengths.sum()) // capacity)
    cost, room = np.zeros(count), np.full(count, capacity)
    placed, rest = [], []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[piece])
        open_ = np.where(room >= n, cost, np.inf)
        best = int(open_.argmin()) if count else 0
        if open_[best] == np.inf:
            rest.append(piece)
            continue
        placed.append((piece, 0, n, best))
        room[best] -= n
        cost[best] += linear * n + quadratic * n * n
    free = np.argsort(-room, kind="stable").tolist()
    for piece in rest:
        start, n = 0, int(lengths[piece])
        while start < n:
            part = min(n - start, int(room[free[0]]))
            placed.append((piece, start, part, free[0]))
            room[free[0]] -= part
            start += part
            if not room[free[0]]:
                free.pop(0)
    return placed


def held_back(pieces: list[tuple], n: int) -> tuple[list[tuple], list[tuple]]:
    """``pieces`` without exactly ``n`` tokens from its end, and the pieces that hold those."""
    kept, back = list(pieces), []
    while n:
        doc, start, ids, total = kept.pop()
        if len(ids) > n:
            kept.append((doc, start, ids[:-n], total))
            start, ids = start + len(ids) - n, ids[-n:]
        back.append((doc, start, ids, total))
        n -= len(ids)
    return kept, back


def balanced(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """The pieces of every sequence, packed by cost."""
    made: dict[int, list[tuple]] = {}
    for piece, at, n, sequence in assign(np.array([len(p[2]) for p in pieces], np.int64), capacity):
        doc, start, ids, total = pieces[piece]
        made.setdefault(sequence, []).append((doc, start + at, ids[at:at + n], total))
    return list(made.values())


def powers_of_two(pieces: list[tuple]) -> list[list[tuple]]:
    """The pieces cut into sequences whose lengths are powers of two, the longest first."""
    made, left = [], sum(len(p[2]) for p in pieces)
    while left:
        size = 1 << (left.bit_length() - 1)
        pieces, sequence = held_back(pieces, size)
        made.append(sequence)
        left -= size
    return made


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, with_ids: bool = True,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of ``capacity`` tokens (a power of two).

    ``vocabulary`` is the text of a byte-level BPE file (``read_vocabulary``).  A document's
    tokens are followed by ``end_id``; a null or empty text is that one token.  Documents longer
    than a sequence give full sequences of their own, and the remainders are packed by cost.

    Returns one row per piece: the id, ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``sequence_id``, ``offset`` in the sequence and, if ``with_ids``, the token ids as ``ids``.
    Every token is in exactly one piece.  Rows that repeat an id are packed one by one.

    Each task packs the documents it reads, some thousand sequences at a time, so nothing is
    shuffled and memory stays bounded.  What a task has left at its end is cut into sequences
    whose lengths are powers of two, so no sequence needs padding.  Sequence ids combine the
    task's partition with a running number and are the same when a task is repeated.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    stored = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(stored.value)
        made, loose, tokens, kind = TaskContext.get().partitionId() << 40, [], 0, None

        def table(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal made
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    out.append((doc, start, len(ids), zlib.crc32(ids), total, made, offset, *([ids.view("<i4")] if with_ids else [])))
                    offset += len(ids)
                made += 1
            columns = list(zip(*out, strict=True)) or [()] * (7 + with_ids)
            types = [kind, *[pa.int64()] * 6, *[pa.list_(pa.int32())] * with_ids]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            kind, full = batch.schema.field(0).type, []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                found = encoding.encode(text.as_py() or "", allowed_special="all")
                ids = np.array([*found, end_id], "<u4")
                whole = len(ids) // capacity * capacity
                full += [[(doc.as_py(), at, ids[at:at + capacity], len(ids))] for at in range(0, whole, capacity)]
                if whole < len(ids):
                    loose.append((doc.as_py(), whole, ids[whole:].copy(), len(ids)))
                    tokens += len(ids) - whole
                if tokens >= WINDOW * capacity or len(loose) >= WINDOW * 64:
                    loose, back = held_back(loose, tokens % capacity)
                    full += balanced(loose, capacity)
                    loose, tokens = back, tokens % capacity
                if len(full) >= WINDOW:
                    yield table(full)
                    full = []
            yield table(full)
        if loose:
            loose, back = held_back(loose, tokens % capacity)
            yield table(balanced(loose, capacity) + powers_of_two(back))

    schema = (f"doc {rows.schema['doc'].dataType.simpleString()}, start bigint, length bigint, ids_crc32 bigint, "
              "doc_tokens bigint, sequence_id bigint, offset bigint") + ", ids array<int>" * with_ids
    names = ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return rows.mapInArrow(run, schema).withColumnRenamed("doc", id_column)
