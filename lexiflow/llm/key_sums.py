"""Sums over the keys of a row: how texts use a table that is too large for one machine.

A text has many keys (words, byte contexts, token pairs), most of them many times over.
Joining every one of them with the table would shuffle several rows per word.  Here a task
gathers some million keys into a block and lists each distinct key of the block once.  Only
these lists are shuffled, and what is found for them is brought back to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lexiflow.llm.tables import written

BLOCK_KEYS = 1 << 22
CHUNK_BYTES = 1 << 20  # text taken apart at a time
LIST_ROWS = 1 << 16  # of a block's list that are passed to Spark at a time

# Takes a batch of rows; returns the columns to carry along, the keys of every row, and what each row counts.
Split = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.ListArray, np.ndarray]]


def chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``CHUNK_BYTES`` of its column ``text``."""
    start, size = 0, 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()):
        size += length
        if size >= CHUNK_BYTES:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A long list in parts, as a batch is copied several times on its way to Spark."""
    return (rows.slice(i, LIST_ROWS) for i in range(0, rows.num_rows, LIST_ROWS))


def packed(rows: pa.RecordBatch) -> bytes:
    """A batch as one compressed value."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.Scalar) -> pa.RecordBatch:
    with pa.ipc.open_stream(value.as_buffer()) as stream:
        return stream.read_next_batch()


def pack_block(batches: list[tuple[pa.RecordBatch, pa.ListArray, np.ndarray]], ordered: bool = False) -> tuple[pa.Array, np.ndarray, bytes]:
    """The distinct keys of some rows (ascending if ``ordered``), their weights, and the rows with the places of their keys."""
    rows = pa.Table.from_batches([b[0] for b in batches]).combine_chunks().to_batches()[0]
    keys = pa.chunked_array([b[1].flatten().dictionary_encode() for b in batches]).unify_dictionaries().combine_chunks()
    slots, distinct = keys.indices.to_numpy(), keys.dictionary
    if ordered:
        order = pc.sort_indices(distinct)
        slots, distinct = np.argsort(order.to_numpy())[slots], distinct.take(order)
    weights = np.zeros(len(distinct), np.int64)
    sizes, places, repeats, start = [], [], [], 0
    # Sorting takes several times the memory of what is sorted, so the batches take turns.
    for _, own, counts in batches:
        lengths = own.value_lengths().to_numpy()
        at = slots[start:start + lengths.sum()]
        start += len(at)
        np.add.at(weights, at, np.repeat(counts, lengths))
        found, times = np.unique(np.repeat(np.arange(len(lengths)) << 32, lengths) | at, return_counts=True)
        sizes.append(np.bincount(found >> 32, minlength=len(lengths)))
        places.append((found & 0xFFFFFFFF).astype(np.int32))
        repeats.append(times.astype(np.int32))
    # Differences between neighbours are small numbers, which compress well.
    steps = np.diff(np.concatenate(places), prepend=np.int32(0))
    offsets = pa.array(np.append(0, np.cumsum(np.concatenate(sizes))), pa.int32())
    for name, values in (("steps", steps), ("repeats", np.concatenate(repeats))):
        rows = rows.append_column(name, pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())))
    return distinct, weights, packed(rows)


def blocks_of_keys(rows: DataFrame, split: Split, key: str, limit: int = BLOCK_KEYS) -> DataFrame:
    """Store ``rows``, which have a column ``text``, in blocks of about ``limit`` keys (a row is never divided).

    For every distinct key of a block there is a row with ``block``, ``slot`` (the key's place),
    ``key`` and ``weight``, the summed counts of its occurrences.  One more row for each block
    has ``rows``: what ``split`` carries along, with the places of the keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = TaskContext.get().partitionId() << 24, [], 0

        def closed() -> Iterator[pa.RecordBatch]:
            keys, weights, content = pack_block(held)
            n = len(keys)
            yield from slices(pa.RecordBatch.from_arrays([pa.repeat(block, n).cast(pa.int64()), keys, pa.array(np.arange(n), pa.int32()),
                                                          pa.array(weights), pa.nulls(n, pa.binary())], names))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.nulls(1, keys.type), pa.nulls(1, pa.int32()),
                                              pa.nulls(1, pa.int64()), pa.array([content])], names)

        for chunk in (c for batch in batches for c in chunks(batch)):
            about, keys, counts = split(chunk)
            # Repeated keys are held as numbers, so a block takes little more memory than its distinct ones.
            held.append((about, pa.ListArray.from_arrays(keys.offsets, keys.values.dictionary_encode()), counts))
            size += len(keys.values)
            if size >= limit:
                yield from closed()
                block, held, size = block + 1, [], 0
        if held:
            yield from closed()

    names = ["block", "key", "slot", "weight", "rows"]
    return written(rows.mapInArrow(run, f"block bigint, key {key}, slot int, weight bigint, rows binary"), "blocks-of-keys")


def with_sums(content: pa.Scalar, by_slot: dict[str, np.ndarray]) -> pa.Table:
    """The rows that :func:`pack_block` has packed, with every value summed over the keys of a row."""
    rows = unpacked(content)
    sizes = rows["steps"].value_lengths().to_numpy()
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    slots, repeats = np.cumsum(rows["steps"].flatten().to_numpy(), dtype=np.int64), rows["repeats"].flatten().to_numpy()
    out = rows.drop_columns(["steps", "repeats"])
    for name, values in by_slot.items():
        total = np.zeros(len(sizes), values.dtype)
        if len(filled):
            total[filled] = np.add.reduceat(values[slots] * repeats, starts)
        out = out.append_column(name, pa.array(total))
    return pa.Table.from_batches([out])
