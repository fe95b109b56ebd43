"""Property tests: the JVM text rules agree with Python's string semantics on generated texts."""

import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.functions import placeholders, text

WHITESPACE = [c for c in map(chr, range(0x3001)) if c.isspace()]
PIECES = st.sampled_from(WHITESPACE + list("aZé٣7{}-,\n") + ["😀", "{{", "}}", "{{Order Number}}",
                                                           "{{Currency Symbol}}", "{{Person Name}}", "{{Nope}}"])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=25)


def python_fill(s: str, seed: int = 42) -> str:
    """The fill rule in plain Python: md5(seed|slot|text), first 15 hex digits, modulo the pool."""
    out = s
    for slot, pool in placeholders.SLOT_POOLS.items():
        token = "{{" + slot + "}}"
        if token not in s:
            continue
        h = int(hashlib.md5(f"{seed}|{slot}|{s}".encode()).hexdigest()[:15], 16)
        if isinstance(pool, tuple):
            prefix, low, high = pool
            value = f"{prefix}{low + h % (high - low + 1)}"
        else:
            value = pool[h % len(pool)]
        out = out.replace(token, value)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_text_rules_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = df.select("i", text.strip("t").alias("s"), text.word_count("t").alias("w"),
                    text.has_digit("t").alias("d"), text.has_non_ascii("t").alias("a"),
                    text.has_placeholder("t").alias("p"), placeholders.fill("t").alias("f")).collect()
    placeholder = re.compile(r"\{\{[^\n]*?\}\}")
    for r in got:
        t = texts[r.i]
        assert r.s == t.strip()
        assert r.w == len(t.split())
        assert r.d == any(c.isdecimal() for c in t)
        assert r.a == any(ord(c) > 127 for c in t)
        assert r.p == bool(placeholder.search(t))
        assert r.f == python_fill(t)


def python_quotas(sizes: dict[str, int], held_of) -> dict[str, int]:
    """Largest-remainder quotas: floor shares, spare rows to the largest remainders, ties by name."""
    sizes = {c: k for c, k in sizes.items() if k > 0}
    n = sum(sizes.values())
    if n == 0:
        return {}
    keep = n - held_of(n, len(sizes))
    base = {c: k * keep // n for c, k in sizes.items()}
    spare = keep - sum(base.values())
    order = sorted(sizes, key=lambda c: (-(sizes[c] * keep % n), c))
    return {c: base[c] + (1 if i < spare else 0) for i, c in enumerate(order)}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.dictionaries(st.sampled_from([f"c{i}" for i in range(12)]), st.integers(1, 40), min_size=1))
def test_split_sizes_follow_the_quota_law(spark, sizes):
    from lexiflow.operators import splits as sp
    rows = [(i, f"{c} text {j}", c) for i, (c, j) in enumerate((c, j) for c, k in sizes.items() for j in range(k))]
    df = spark.createDataFrame(rows, "row_id BIGINT, instruction STRING, intent STRING")
    got = {(r.split, r.intent): r.rows for r in sp.split_counts_by_intent(sp.stratified_split(df)).collect()}
    first = python_quotas(sizes, lambda n, c: (n + 4) // 5)
    second = python_quotas(first, lambda n, c: (n + 7) // 8)
    want = {}
    for c in sizes:
        kept, trained = first.get(c, 0), second.get(c, 0)
        for split, k in (("test", sizes[c] - kept), ("validation", kept - trained), ("train", trained)):
            if k:
                want[(split, c)] = k
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.dictionaries(st.sampled_from([f"c{i}" for i in range(8)]), st.integers(1, 30), min_size=1))
def test_holdout_follows_the_quota_law(spark, sizes):
    from lexiflow.operators import splits as sp
    rows = [(7, f"{c} text {j}", c) for c, k in sizes.items() for j in range(k)]
    df = spark.createDataFrame(rows, "batch_id BIGINT, instruction STRING, intent STRING")
    n, classes = sum(sizes.values()), len(sizes)
    held = max(classes, round(n * 0.2))
    failing = sp.holdout_failures(df).count()
    assert failing == (1 if n - held < classes else 0)
    if failing:
        return
    kept = python_quotas(sizes, lambda n_, c_: max(c_, round(n_ * 0.2)))
    out = sp.stratified_holdout(df)
    got = {r.intent: r.n for r in out.where("split = 'train'").groupBy("intent").agg(F.count("*").alias("n"))
           .collect()}
    assert got == {c: k for c, k in kept.items() if k}
    assert out.count() == n
