"""Near-duplicate documents and repeated lines against brute force, on rows made up here."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from lexiflow.llm import decontaminate, line_dedup, near_duplicates
from lexiflow.llm.components import components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rd", "st", "p", "lk")]


def prose(draw, n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(n, linked):
    """Component of every index, by repeated merging."""
    own = list(range(n))
    for i, j in linked:
        old, new = own[i], own[j]
        own = [new if x == old else x for x in own]
    return own


def test_near_duplicates_match_brute_force(make_docs):
    draw = random.Random(3)
    base = prose(draw, 300)
    rows = [(i, re.sub(r"\w+", "Changed", base, count=i % 4)) for i in range(40)]
    rows += [(100 + i, prose(draw, 30)) for i in range(20)] + [(200, None), (201, ""), (202, " \n"), (7, rows[7][1]), (None, rows[5][1]), (203, "É É")]
    prints = [simhash(t) for _, t in rows]
    own = groups(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    want = [(r[0], f"{p:016x}", min(x for (x, _), o in zip(rows, own, strict=True) if o == g and x is not None))
            for r, p, g in zip(rows, prints, own, strict=True)]
    got = near_duplicates.near_duplicates(make_docs(rows)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_crowded_entries_link_like_pairs(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(63)
    values = {centre ^ sum(1 << draw.randrange(40) for _ in range(draw.randrange(5))) for _ in range(300)}
    table = spark.createDataFrame([(v,) for v in values], "print BIGINT")
    results = []
    for limit in (1, 4, 1000):
        found = components(near_duplicates.linked_prints(table, 2, limit))
        results.append({r.node: r.root for r in found.collect()})
    assert results[0] == results[1] == results[2] and results[0]


def test_one_document_of_each_group_stays(make_docs):
    rows = [(3, "a b c d e"), (1, "a b c d e"), (2, "something else entirely here now"), (2, "something else entirely here now"), (None, "a b c d e")]
    kept = near_duplicates.keep_first(make_docs(rows))
    assert kept.columns == ["doc_id", "text", "line", "root"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None"]


def test_empty_tables(make_docs):
    none = make_docs([])
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.keep_first(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0


@pytest.mark.parametrize("held", [2, 256])
def test_repeated_lines_match_brute_force(make_docs, monkeypatch, held):
    monkeypatch.setattr(line_dedup, "HELD", held)
    draw = random.Random(11)
    bases = [prose(draw, n) for n in (8, 20, 40)]
    rows = []
    for i in range(60):
        lines = [re.sub(r"\w+", lambda m: draw.choice(WORDS) if draw.random() < 0.03 else m[0], b) for b in bases]
        rows.append((i, "\n".join([prose(draw, 12), "", *draw.sample(lines, 2), "short", f"own {i}"])))
    rows += [(90, None), (91, ""), (92, "\n \n"), (93, "short"), (94, rows[0][1])]
    places = [(i, at, line) for i, text in rows for at, line in enumerate((text or "").split("\n")) if line.strip()]
    texts = list(dict.fromkeys(line for _, _, line in places))
    sets = [{t[k:k + 9] for k in range(len(t) - 8)} for t in texts]
    own = groups(len(texts), [(i, j) for i in range(len(texts)) for j in range(i)
                              if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])])
    seen, want = set(), {}
    for i, at, line in places:
        group = own[texts.index(line)]
        if group in seen:
            want.setdefault(i, []).append(at)
        seen.add(group)
    got = line_dedup.drop_repeated_lines(make_docs(rows))
    found = {r.doc_id: r for r in got.collect()}
    assert {i: r.removed_lines for i, r in found.items() if r.removed_lines} == want
    for i, text in rows:
        expected = text and "\n".join(x for at, x in enumerate(text.split("\n")) if at not in want.get(i, ()))
        assert found[i].text == expected
    assert got.columns == ["doc_id", "text", "line", "root", "removed_lines"]


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(links).collect()} == {0}


def test_rows_are_dropped_by_id_and_text(spark):
    text = "one two three four five six"
    rows = [(1, text, "a"), (2, text, "b"), (2, "something else entirely, seen nowhere", "c"), (None, text, "d"), (None, text, "e"), (1, text, "f")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, digest STRING")
    kept = near_duplicates.keep_first(docs)
    assert kept.columns == docs.columns
    found = sorted(r.digest for r in kept.collect())
    assert found in (["a", "c", "d", "e"], ["c", "d", "e", "f"])


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a line of its own\nanother line here", "x", "y"), (2, None, "x", "y")],
                                 "doc_id BIGINT, text STRING, owner STRING, text_digest STRING")
    items = spark.createDataFrame([("i", "nothing in common with the rest")], "item_id STRING, text STRING")
    for kept in (line_dedup.drop_repeated_lines(docs).drop("removed_lines"), decontaminate.keep_clean(docs, items)):
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
