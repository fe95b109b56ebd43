"""Near-duplicate documents by SimHash fingerprints and deletion variants."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.components import components
from lexiflow.llm.tables import written

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Bytes are enough here: separators and A-Z are ASCII, and UTF-8 never uses their values
    inside another character.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - last].tolist(), ends[last:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``doc`` (the id) and ``print`` (the fingerprint) of every row."""
    rows = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc", "print"])

    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, print bigint")


def linked_prints(prints: DataFrame, max_bits: int, bucket_limit: int = 8) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    The 64 bits are cut into ``max_bits // 2 + 1`` segments; two linked fingerprints then have
    a segment in which they differ by one bit at most.  Every segment is indexed once for each
    of its bits, with that bit blanked, and fingerprints that share an entry are compared.

    An entry with more than ``bucket_limit`` fingerprints would give too many pairs.  Its
    fingerprints are linked exactly in another way: each one lists the values within
    ``max_bits // 2`` flipped bits, and two that list the same value are ``max_bits`` apart at
    most, so all of them are linked to the smallest.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    segments = max_bits // 2 + 1
    edges = [BITS * i // segments for i in range(segments + 1)]
    masks = [_signed(((1 << hi) - (1 << lo)) & ~(1 << bit))
             for lo, hi in zip(edges, edges[1:], strict=False) for bit in range(lo, hi)]
    entry = Window.partitionBy("bit", "part")
    variants = (prints.select("print", F.posexplode(F.lit(masks)).alias("bit", "mask"))
                .select("print", "bit", F.col("print").bitwiseAND(F.col("mask")).alias("part"))
                .withColumn("size", F.count("*").over(entry)).where("size > 1"))
    shared = written(variants, "shared-variants")
    few = shared.where(F.col("size") <= bucket_limit)
    near = (few.select("bit", "part", F.col("print").alias("a"))
            .join(few.select("bit", "part", F.col("print").alias("b")), ["bit", "part"])
            .where(F.col("a") < F.col("b"))
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))
    flips = [_signed(sum(1 << i for i in at)) for n in range(max_bits // 2 + 1) for at in combinations(range(BITS), n)]
    around = (shared.where(F.col("size") > bucket_limit).select("print").distinct()
              .select("print", F.explode(F.lit(flips)).alias("flip"))
              .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value")))
    crowded = (around.withColumn("b", F.min("print").over(Window.partitionBy("value")))
               .where("print <> b").select(F.col("print").alias("a"), "b"))
    return near.union(crowded).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The near-duplicate group of every document.

    Words are split at ASCII white space, A-Z are lower-cased, and the fingerprint is taken
    over the ``shingle``-word sequences, repeats included; a shorter text counts as one
    sequence.  Returns one row per input row: ``doc_id`` (under the name ``id_column``),
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that can be reached
    over links of ``max_bits`` or fewer differing bits.

    Null and blank texts have the fingerprint zero and are linked like any other.  Rows without
    an id are grouped, but never name a group; a group without any id has a null
    ``component_id``.  Repeated rows are returned as often as they occur.
    """
    rows = written(with_fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    prints = rows.groupBy("print").agg(F.min("doc").alias("first"))
    roots = components(linked_prints(prints.select("print"), max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.select("print", "root").join(groups, "root").select("print", "component_id")
    return rows.join(named, "print").select(
        F.col("doc").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest id.

    Rows without an id stay, since nothing can refer to them, and stand for no group.  Rows that
    repeat an id are told apart by their texts; those that repeat both count once.
    """
    same_text = F.md5(F.coalesce(F.col(text_column), F.lit("")))
    named = docs.where(F.col(id_column).isNotNull()).select(F.struct(id_column, same_text.alias("digest")).alias("key"), F.col(text_column).alias("text"))
    groups = near_duplicates(named, "key", "text", shingle, max_bits)
    dropped = groups.where("key <> component_id").select("key.*").toDF("id", "digest").distinct()
    rows = docs.select(F.struct("*").alias("own"), F.col(id_column).alias("id"), same_text.alias("digest"))
    kept = rows.join(dropped, ["id", "digest"], "left_anti")
    once = kept.where("id is not null").dropDuplicates(["id", "digest"])
    return once.union(kept.where("id is null")).select("own.*")


def _signed(value: int) -> int:
    """A 64-bit pattern as the signed integer that Spark stores."""
    value &= (1 << BITS) - 1
    return value - (1 << BITS) if value >> (BITS - 1) else value
