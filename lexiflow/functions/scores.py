"""Decoding per-class score arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def argmax(scores: str | Column) -> Column:
    """0-based position of the largest score; the first one on ties."""
    s = col_of(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def max_abs_diff(a: str | Column, b: str | Column) -> Column:
    """Largest absolute difference between scores at the same position."""
    return F.array_max(
        F.zip_with(col_of(a), col_of(b), lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    )
