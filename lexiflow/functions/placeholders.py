"""Seeded filling of ``{{Slot}}`` placeholders.

Each known slot is replaced by a value drawn from its pool.  The draw is a hash
of (seed, slot, original text), so it is repeatable, independent of row order
and partitioning, and the same for every occurrence of a slot in one text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Known slots and their value pools.  A pool is either a list of literal values
# or (prefix, low, high) for prefix + an integer in [low, high].
SLOT_POOLS: dict[str, list[str] | tuple[str, int, int]] = {
    "Order Number": ("ORD-", 100000, 999999),
    "Account Type": ["personal account", "business account", "premium account"],
    "Person Name": ["Alex Morgan", "Sam Taylor", "Jamie Smith", "Jordan Lee"],
    "Account Category": ["personal", "business", "student", "premium"],
    "Refund Amount": ("", 10, 500),
    "Currency Symbol": ["$", "€", "£"],
    "Delivery City": ["Cairo", "London", "Madrid", "Toronto"],
    "Delivery Country": ["Egypt", "Canada", "Spain", "United Kingdom"],
    "Invoice Number": ("INV-", 100000, 999999),
}

KNOWN_PLACEHOLDERS = tuple("{{" + s + "}}" for s in SLOT_POOLS)


def slot_hash(seed: int, slot: str, text: Column) -> Column:
    """Non-negative 60-bit integer from md5(seed|slot|text)."""
    digest = F.md5(F.concat(F.lit(f"{seed}|{slot}|"), text))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def slot_value(seed: int, slot: str, text: Column) -> Column:
    pool = SLOT_POOLS[slot]
    h = slot_hash(seed, slot, text)
    if isinstance(pool, tuple):
        prefix, low, high = pool
        return F.concat(F.lit(prefix), (F.lit(low) + h % (high - low + 1)).cast("string"))
    return F.element_at(F.array(*[F.lit(v) for v in pool]), (h % len(pool) + 1).cast("int"))


def fill(c: str | Column, seed: int = 42) -> Column:
    """Replace every known ``{{Slot}}`` in a text; other characters stay."""
    original = col_of(c)
    out = original
    for slot in SLOT_POOLS:
        token = "{{" + slot + "}}"
        # The value is only computed for texts holding the slot; elsewhere the
        # token is replaced by itself, which keeps the expression linear.
        value = F.when(F.instr(original, token) > 0, slot_value(seed, slot, original)).otherwise(F.lit(token))
        out = F.replace(out, F.lit(token), value)
    return out


def sql_fill(expr: str, seed: int = 42) -> str:
    """DuckDB expression equal to :func:`fill`."""
    out = expr
    for slot, pool in SLOT_POOLS.items():
        token = "{{" + slot + "}}"
        h = f"('0x' || substr(md5('{seed}|{slot}|' || {expr}), 1, 15))::BIGINT"
        if isinstance(pool, tuple):
            prefix, low, high = pool
            value = f"('{prefix}' || CAST({low} + {h} % {high - low + 1} AS VARCHAR))"
        else:
            items = ", ".join("'" + v + "'" for v in pool)
            value = f"([{items}])[CAST({h} % {len(pool)} AS INTEGER) + 1]"
        out = f"replace({out}, '{token}', CASE WHEN strpos({expr}, '{token}') > 0 THEN {value} ELSE '{token}' END)"
    return out
