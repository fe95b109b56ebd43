"""Intermediate tables and compact membership filters shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.session import written as written

FILTER_BITS = 1 << 22


def membership_filter(hashes: DataFrame, column: str, bits: int = FILTER_BITS) -> DataFrame:
    """One row with the array ``words``: a bit map in which the bit ``hash mod bits`` is set for every hash.

    Its size is fixed, whatever the number of hashes.  A lookup never misses a hash; with
    many hashes it only lets more strangers through, which a later join removes.
    """
    cells = (hashes.select(F.pmod(F.col(column), F.lit(bits)).alias("bit"))
             .groupBy(F.expr("bit div 64").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("word")))
    every = hashes.sparkSession.range(0, bits // 64, 1, 1).withColumnRenamed("id", "cell")
    return every.join(cells, "cell", "left").agg(F.expr(
        "transform(array_sort(collect_list(struct(cell, coalesce(word, 0L) AS word))), x -> x.word)").alias("words"))


def may_contain(words: Column, hash_: Column, bits: int = FILTER_BITS) -> Column:
    """Whether the bit map ``words`` has the bit of ``hash_``."""
    bit = F.pmod(hash_, F.lit(bits))
    return F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
