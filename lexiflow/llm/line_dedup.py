"""Near-duplicate lines across documents: MinHash bands, exact comparison, and one line kept per group."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.components import components
from lexiflow.llm.tables import let, may_contain, membership_filter, written

SEED = 42  # of Spark's xxhash64, so both sides number lines alike
BLOCK = 1 << 17  # characters hashed at a time
HELD = 256  # lines that a comparing task keeps
PASSING = 1 << 16  # lines that it compares with them
MAP_BITS = 1 << 24
SKETCH_BITS = 4096


def shingle_hashes(lines: list[str], shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every ``shingle`` characters of the joined lines, and where each line starts and ends there."""
    ends = np.cumsum([len(x) for x in lines])
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    hashes = np.zeros(len(codes) - shingle + 1, np.uint32)
    for k in range(shingle):
        hashes = hashes * np.uint32(0x01000193) ^ codes[k:k + len(hashes)]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x2C1B3C6D)
    hashes ^= hashes >> np.uint32(12)
    return hashes, np.concatenate(([0], ends[:-1])), ends


def blocks(lines: list[str]) -> Iterator[list[str]]:
    """The lines in runs of about ``BLOCK`` characters."""
    at, size = 0, 0
    for i, line in enumerate(lines):
        size += len(line)
        if size >= BLOCK or i == len(lines) - 1:
            yield lines[at:i + 1]
            at, size = i + 1, 0


def sketches(lines: list[str], shingle: int) -> np.ndarray:
    """A bit map per line with one bit set for each of its shingles.

    Two maps never differ in more bits than the lines have shingles of their own, so a large
    difference proves that lines are not similar, without comparing their shingles.
    """
    out = [np.zeros((0, SKETCH_BITS // 64), np.uint64)]
    for part in blocks(lines):
        hashes, starts, ends = shingle_hashes(part, shingle)
        line = np.repeat(np.arange(len(part)), ends - starts)[:len(hashes)]
        own = np.arange(len(hashes)) <= ends[line] - shingle
        bits = np.zeros((len(part), SKETCH_BITS), bool)
        bits[line[own], hashes[own] % SKETCH_BITS] = True
        out.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.concatenate(out)


def may_be_similar(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether lines with these sketches, of ``sizes`` shingles together, can have a similarity of ``least``."""
    return np.bitwise_count(one ^ other).sum(axis=-1, dtype=np.int64) * (1 + least) <= sizes * (1 - least) + 1e-6


def band_values(lines: list[str], shingle: int, bands: int, rows: int) -> np.ndarray:
    """One 64-bit value per line and band; lines with equal sets of shingles have equal values.

    Every line must have ``shingle`` characters or more.  Each band combines ``rows`` MinHash
    values over the line's ``shingle``-character sequences.
    """
    draw = np.random.default_rng(1)
    odd = draw.integers(1 << 31, size=(bands, rows), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    mix = draw.integers(1 << 32, size=(bands, rows), dtype=np.uint32)
    hashes, starts, ends = shingle_hashes(lines, shingle)
    # Pairs of a line's first shingle and the first one that reaches into the next line.
    edges = np.stack([starts, ends - shingle + 1], axis=1).ravel()
    edges = edges[edges < len(hashes)]
    out, now = np.empty((len(lines), bands), np.uint64), np.empty_like(hashes)
    for band in range(bands):
        value = np.full(len(lines), band + 1, np.uint64)
        for row in range(rows):
            np.bitwise_xor(hashes, mix[band, row], out=now)
            np.multiply(now, odd[band, row], out=now)
            least = np.minimum.reduceat(now, edges)[::2]
            value = (value ^ least) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        out[:, band] = value
    return out.view(np.int64)


def banded(docs: DataFrame, text_column: str, shingle: int, bands: int, rows: int) -> DataFrame:
    """``band`` and ``line`` for every distinct line that a task reads together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, None] = {}
            for text in batch.column(0):
                found.update(dict.fromkeys(x for x in text.as_py().split("\n") if len(x) >= shingle and not x.isspace()))
            for part in blocks(list(found)):
                keys = np.array([xxhash.xxh64_intdigest(x.encode(), SEED) for x in part], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(band_values(part, shingle, bands, rows).ravel()),
                                                  pa.array(np.repeat(keys, bands))], ["band", "line"])

    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
    return texts.mapInArrow(run, "band bigint, line bigint")


@lru_cache(maxsize=32)
def shingles(line: str, size: int) -> frozenset[str]:
    """The set of character sequences of a line; a group's centre comes up again and again."""
    return frozenset(line[i:i + size] for i in range(len(line) - size + 1))


def similar(pairs: DataFrame, texts: DataFrame, shingle: int, least: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets of shingles have a Jaccard similarity of ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            sizes = np.array([len(x) + len(y) - 2 * shingle + 2 for x, y in zip(ones, others, strict=True)])
            alike = may_be_similar(sketches(ones, shingle), sketches(others, shingle), sizes, least)
            for i in np.flatnonzero(alike):
                x, y = shingles(ones[i], shingle), shingles(others[i], shingle)
                both = len(x & y)
                alike[i] = both >= least * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = texts.select(F.col("line").alias("a"), F.col("words").alias("one"))
    second = texts.select(F.col("line").alias("b"), F.col("words").alias("other"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "one", "other").mapInArrow(run, "a bigint, b bigint")


def line_groups(docs: DataFrame, text_column: str = "text", similarity: float = 0.8, shingle: int = 9,
                bands: int = 12, rows: int = 4) -> DataFrame:
    """Groups of similar lines: ``node`` and ``root`` for every line that is not its group's root.

    Lines are known by Spark's 64-bit hash of their text.  Lines that agree in one of ``bands``
    bands of ``rows`` MinHash values are candidates; at the default settings a pair of similarity
    0.8 is missed once in 500 times.  Candidates are compared by the exact Jaccard similarity of their
    ``shingle``-character sequences, and union-find joins the similar ones.

    A band that many lines share is not compared pair by pair.  First all its lines are
    compared with the smallest one; then only lines that are still in different groups are
    compared with each other.  That leaves the same groups as all pairs would.
    """
    entry = Window.partitionBy("band")
    crowded = (banded(docs, text_column, shingle, bands, rows)
               .withColumn("centre", F.min("line").over(entry)).withColumn("last", F.max("line").over(entry))
               .where("centre <> last").select("band", "line", "centre").distinct())
    shared = written(crowded, "line-bands")
    wanted = shared.select("line").distinct()
    lines = docs.select(F.explode(F.split(F.col(text_column), "\n")).alias("words"),
                        membership_filter(wanted, "line", MAP_BITS).scalar().alias("known"))
    lines = lines.select(F.xxhash64("words").alias("line"), "words", "known").where(may_contain(F.col("known"), F.col("line"), MAP_BITS))
    texts = written(lines.select("line", "words").dropDuplicates(["line"]).join(wanted, "line", "left_semi"), "line-texts")
    stars = shared.where("line <> centre").select(F.col("line").alias("a"), F.col("centre").alias("b")).distinct()
    links = written(similar(stars, texts, shingle, similarity), "line-links")
    groups = components(links)

    grouped = shared.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    apart = (grouped.withColumn("main", F.min(F.when(F.col("line") == F.col("centre"), F.col("root"))).over(entry))
             .withColumn("split", F.min("root").over(entry) != F.max("root").over(entry)).where("split and line <> centre"))
    more = written(links_between(apart, texts, shingle, similarity), "more-line-links")
    return groups if more.isEmpty() else components(links.union(more))


def joining_links(batches: Iterator[pa.RecordBatch], shingle: int, least: float) -> Iterator[pa.RecordBatch]:
    """What a task of ``links_between`` does: compare the lines after ``role`` 0 of each share with those of role 0."""
    place, waiting, joined = None, [], {}
    maps, sizes = np.zeros((HELD, SKETCH_BITS // 64), np.uint64), np.zeros(HELD, np.int64)

    def group(root: int) -> int:
        while root in joined:
            root = joined[root]
        return root

    for batch in batches:
        found = []
        columns = [c.to_pylist() for c in batch.columns]
        for band, block, share, role, line, root, words, sketch in zip(*columns, sketches(columns[-1], shingle), strict=True):
            if place != (band, block, share):
                place, waiting, joined = (band, block, share), [], {}
            size, n = len(words) - shingle + 1, len(waiting)
            if not role:
                maps[n], sizes[n] = sketch, size
                waiting.append((line, root, words))
                continue
            for i in np.flatnonzero(may_be_similar(maps[:n], sketch, sizes[:n] + size, least)):
                other, other_root, other_words = waiting[i]
                if group(root) != group(other_root):
                    x, y = shingles(words, shingle), shingles(other_words, shingle)
                    if len(x & y) * (1 + least) >= least * (len(x) + len(y)):
                        joined[group(root)] = group(other_root)
                        found.append((line, other))
        columns = list(zip(*found, strict=True)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def links_between(apart: DataFrame, texts: DataFrame, shingle: int, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join the groups (``root``) that similar lines of one ``band`` are still in.

    The lines outside the band's ``main`` group are compared with all its lines.  A task holds at
    most ``HELD`` of the former and reads up to ``PASSING`` of the latter one by one, so even a
    band with very many lines is spread over tasks and no pair becomes a row.  Two groups that a
    task has linked are not compared again.
    """
    entry = Window.partitionBy("band")
    outside = F.col("root") != F.col("main")
    placed = (apart.withColumn("lines", F.count("*").over(entry)).withColumn("at", F.row_number().over(entry.orderBy("line")) - 1)
              .withColumn("others", F.count(F.when(outside, 1)).over(entry))
              .withColumn("other", F.count(F.when(outside, 1)).over(entry.orderBy("line")) - 1).join(texts, "line"))
    held = placed.where(outside).select("band", F.expr(f"other div {HELD}").alias("block"),
                                        F.explode(F.expr(f"sequence(0, (lines - 1) div {PASSING})")).alias("share"), F.lit(0).alias("role"), "line", "root", "words")
    passing = placed.where("others > 0").select("band", F.explode(F.expr(f"sequence(0, (others - 1) div {HELD})")).alias("block"),
                                                F.expr(f"at div {PASSING}").alias("share"), F.lit(1).alias("role"), "line", "root", "words")

    return (held.union(passing).repartition("band", "block", "share").sortWithinPartitions("band", "block", "share", "role")
            .mapInArrow(lambda batches: joining_links(batches, shingle, least), "a bigint, b bigint"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that repeat a similar line, and ``removed_lines`` with their numbers from 0.

    Of every group of similar lines (see ``line_groups`` for the options) the first stays: that in
    the document with the smallest id, and there the uppermost.  Lines without a word stay
    where they are; lines shorter than a shingle are repeated only if they are equal.  Null
    texts stay null.  Documents without an id come last; rows that repeat both id and text
    count as one document and keep the same lines.  A column named ``removed_lines`` is replaced.
    """
    own = docs.drop("removed_lines")
    owner = F.xxhash64(F.col(id_column), F.col(text_column))
    number = docs.select(owner.alias("owner"), F.col(id_column).alias("doc"), F.posexplode(F.split(F.col(text_column), "\n")).alias("at", "words"))
    places = written(number.where(r"words rlike '[^ \\t\\r\\f\\x0B]'").select("owner", "doc", "at", F.xxhash64("words").alias("line")), "line-places")
    groups = line_groups(docs, text_column, **options).withColumnRenamed("node", "line")
    grouped = places.join(groups, "line", "left").select("owner", "doc", "at", F.coalesce("root", "line").alias("root"))
    place = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "owner", "at")
    firsts = grouped.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("size")).where("size > 1")
    repeated = (grouped.join(firsts, "root").where((F.col("first.owner") != F.col("owner")) | (F.col("first.at") != F.col("at")))
                .groupBy("owner").agg(F.array_sort(F.collect_set("at")).alias("removed_lines")))
    whole = F.col("own")[text_column]

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("removed_lines").isNull(), whole).otherwise(let(F.split(whole, "\n"), rest))
    return (own.select(F.struct("*").alias("own"), owner.alias("owner")).join(repeated.hint("shuffle_hash"), "owner", "left")
            .select(*[text.alias(c) if c == text_column else F.col("own")[c].alias(c) for c in own.columns],
                    F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines")))
