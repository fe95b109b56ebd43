"""Context trees, vector clusters and token alignment against plain restatements on small made-up tables."""

import collections
import hashlib
import math
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexiflow.llm import clusters, context_trees, key_sums, packing, token_alignment

TEXTS = [(1, "the cat  sat\ton the mat"), (2, "The CAT ran"), (3, None), (4, ""), (5, " \n "), (6, "the cat sat on the mat"),
         (7, "naïve café 日本語 the"), (8, "unseen words only"), (9, "a " * 3000), (None, "no id"), (2, "The CAT ran")]


def log_kt(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


class Tree:
    """A context tree over bits, by the recursion that defines it."""

    def __init__(self, depth):
        self.depth, self.counts = depth, collections.defaultdict(lambda: [0, 0])

    def add(self, context, known, bit):
        for d in range(self.depth + 1):
            self.counts[context[len(context) - d:], known][bit] += 1

    def weighted(self, context, known, extra=None):
        """log of the weighted probability of all bits at a node; ``extra`` is (full context, bit) to add to them."""
        a, b = self.counts.get((context, known), (0, 0))
        inside = extra is not None and extra[0].endswith(context)
        a, b = a + (inside and extra[1] == 0), b + (inside and extra[1] == 1)
        own = log_kt(a, b)
        if len(context) == self.depth:
            return own
        longer = {c for c, k in self.counts if k == known and len(c) == len(context) + 1 and c.endswith(context)}
        if inside:
            longer.add(extra[0][len(extra[0]) - len(context) - 1:])
        below = sum(self.weighted(c, known, extra) for c in longer)
        return math.log(0.5) + np.logaddexp(own, below)


def bits(words, depth):
    coded = b"".join(w + (b" " if w else b"\n") for w in words)
    padded = b" " * depth + coded
    for i, byte in enumerate(coded):
        for k in range(8):
            yield padded[i:i + depth], (1 << k) | byte >> (8 - k), byte >> (7 - k) & 1


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_follow_the_recursion(make_docs, depth):
    docs = make_docs(TEXTS[:8])
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in TEXTS[:8]}
    learnt = [w for i, ws in words.items() if i != 8 for w in ws]
    tree, count = Tree(depth), collections.Counter(learnt)
    for i, ws in words.items():
        for context, known, bit in bits(ws, depth) if i != 8 else ():
            tree.add(context, known, bit)

    def log_p(ws):
        return sum(tree.weighted(b"", known, (context, bit)) - tree.weighted(b"", known) for context, known, bit in bits(ws, depth))

    for r in context_trees.score(docs, F.col("doc_id") != 8, depth=depth).collect():
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), len(learnt))
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (len(learnt) + len(count) + 1)) for w in own))
        assert r.score == pytest.approx(log_p(own) / math.log(10), rel=1e-6)


def test_the_word_before_tells_the_next(make_docs):
    docs = make_docs([(i, "ab cd ef gh") for i in range(20)] + [(20, "ab cd ef gh"), (21, "ab gh ef cd")])
    known, mixed = context_trees.score(docs, F.col("doc_id") < 20).orderBy("doc_id").tail(2)
    assert known.base_score == pytest.approx(mixed.base_score) and known.score > mixed.score + 1


def test_odd_texts_are_scored(make_docs):
    rows = context_trees.score(make_docs(TEXTS), F.col("doc_id") < 7).collect()
    assert len(rows) == len(TEXTS) and all(r.score < 0 and r.bits_per_byte > 0 for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (3, 4, 5)} == {1}
    even = context_trees.score(make_docs(TEXTS[:1]), F.lit(False)).first()
    assert even.bits_per_byte == pytest.approx(8) and even.train_tokens == 0
    assert context_trees.score(make_docs([]), F.lit(True)).count() == 0


def test_texts_are_taken_apart_a_few_at_a_time(make_docs):
    def split(batch):
        together = pa.array([batch.num_rows] * batch.num_rows)
        return pa.RecordBatch.from_arrays([together], ["together"]), context_trees.words_of(batch["text"]), np.ones(batch.num_rows, int)

    docs = make_docs([(i, "a long text " * 50_000) for i in range(8)]).coalesce(1)
    blocks = key_sums.blocks_of_keys(docs, split, "string")
    together = key_sums.unpacked(pa.scalar(bytes(blocks.where("rows is not null").first().rows)))["together"].to_pylist()
    assert len(together) == 8 and max(together) <= 2


def expected_clusters(rows, k, rounds):
    kept = [(i, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    centres = [v for i, v in sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1].tolist()))[:k]]

    def nearest(v):
        gaps = [int(((v - c) ** 2).sum()) for c in centres]
        return gaps.index(min(gaps)), min(gaps)

    for _ in range(rounds):
        of = [nearest(v)[0] for _, v in kept]
        centres = [sum(v for (_, v), o in zip(kept, of, strict=True) if o == c) // of.count(c) if c in of else centres[c] for c in range(len(centres))]
    return sorted((str(i), *nearest(v)) for i, v in kept)


def test_clusters_equal_plain_k_means(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=4).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0]), (302, [1.0, None, 0.0, 0.0]), (303, [float("nan"), 0.0, 0.0, 0.0]), (304, [0.0, float("-inf"), 0.0, 0.0]),
             (None, [0.1, 0.2, 0.3, 0.4]), (5, rows[5][1]), *[(400 + i, [0.5] * 4) for i in range(50)]]
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    found = clusters.cluster(df, clusters=7, rounds=3, width=4, pivots=3).collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in found) == expected_clusters(exact, 7, 3)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    assert clusters.cluster(df.limit(0)).count() == 0 and clusters.cluster(df, width=9).count() == 0


def test_pairs_and_maxima_are_those_of_all_documents(make_docs, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = packing.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    aligner = token_alignment.Aligner(vocabulary, model)
    texts = [*TEXTS, (20, "<|endoftext|> <s> tokens"), (21, "two  spaces"), (22, "▁ is changed")]
    links = {}
    for i, (_, text) in enumerate(texts):
        a, b = aligner.tokens(text)
        ends = [dict(zip(np.cumsum(aligner.sizes[k][ids]).tolist(), ids, strict=True)) if ids else {} for k, ids in enumerate((a, b))]
        links[i] = [(ends[1][e], ends[0][e]) for e in ends[0] if e in ends[1]]
    count = collections.Counter(p for found in links.values() for p in found)
    highest = {b: max(n for (other, _), n in count.items() if other == b) for b, _ in count}
    wanted = sorted((str(texts[i][0]), len(f), sum(count[p] for p in f), sum(count[p] == highest[p[0]] for p in f)) for i, f in links.items())
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # several levels of merging
    found = token_alignment.align(make_docs(texts).repartition(7), vocabulary, model).collect()
    assert sorted((str(r.doc_id), r.n_links, r["count"], r.best) for r in found) == wanted
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in found) and {r.n_a for r in found if r.doc_id in (3, 4, 22)} == {0}
    assert token_alignment.align(make_docs([]), vocabulary, model).count() == 0


def test_packing_a_block_sorts_a_part_of_its_keys_at_a_time():
    per_row, rows, batches = 100, 1000, []
    for i in range(16):
        keys = pa.array(np.random.default_rng(i).integers(0, 50_000, rows * per_row)).cast(pa.string()).dictionary_encode()
        about = pa.RecordBatch.from_arrays([pa.array(range(rows))], ["id"])
        batches.append((about, pa.ListArray.from_arrays(pa.array(range(0, rows * per_row + 1, per_row), pa.int32()), keys), np.ones(rows, np.int64)))
    tracemalloc.start()
    distinct, weights, content = key_sums.pack_block(batches)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 28 * 16 * rows * per_row  # bytes for each key
    assert len(distinct) == 50_000 and weights.sum() == 16 * rows * per_row
    sums = key_sums.with_sums(pa.scalar(content), {"n": np.ones(len(distinct), np.int64)})
    assert sums["n"].to_pylist() == [per_row] * 16 * rows
