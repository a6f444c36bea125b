"""Ranked search, nearest vectors and collocations against brute force over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import neighbours, phrases, ranked

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(seed, n, words=("the", "of", "Éa", "x1", "über", "rare", "fox", "dog", "run", "far", "sea")):
    rng = random.Random(seed)
    common = [w for i, w in enumerate(words) for _ in range(len(words) - i)]
    return ["".join(rng.choice(common) + rng.choice([" ", "  ", ", ", ". ", "\n", "-", "_"]) for _ in range(rng.randint(0, 40)))
            for _ in range(n)]


# ---------------------------------------------------------------- ranked search

def _ranked(docs, items, k):
    found = [(i, Counter(TERM.findall(_lower(t)))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n_docs, length = len(found), sum(c.total() for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in found:
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(_lower(text))) if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows)


@pytest.mark.parametrize("table", [ranked.TABLE, 40])
def test_ranked_search_equals_brute_force(spark, monkeypatch, table):
    monkeypatch.setattr(ranked, "TABLE", table)
    monkeypatch.setattr(ranked, "ITEMS", 3)
    docs = list(enumerate(_texts(1, 300))) + [(900, None), (901, ""), (None, "the fox"), (902, "fox " * 5000)]
    docs += [(1000 + i, "the same fox text") for i in range(150)]
    items = [(0, "the fox"), (1, "rare SEA ÉA über"), (2, ""), (3, "unknown"), (4, "same text"), (5, "x1 x1 run, far"), (6, None)]
    got = ranked.ranked(spark, spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                        spark.createDataFrame(items + items[:1], "item_id long, text string"), k=20)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 20)


def test_ranked_search_of_nothing(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert ranked.ranked(spark, no_docs, items).count() == 0
    assert ranked.ranked(spark, odd_docs, items.limit(0)).count() == 0
    assert {r.doc_id for r in ranked.ranked(spark, odd_docs, items).collect()} == {1, 2, 3}


def test_bounds_never_lie_below_a_document():
    rng = np.random.default_rng(3)
    frequencies = (rng.integers(0, 9, (500, 12)) * (rng.random((500, 12)) < 0.3)).astype(np.int32)
    paths, m = [np.flatnonzero(f) for f in frequencies], rng.integers(50, 200, 500)
    tree = ranked.build(np.arange(500), paths, frequencies, m, leaf=4)

    def below(node):
        if tree.children[node]:
            return [d for c in tree.children[node] for d in below(c)]
        return list(range(*tree.leaves[node]))

    assert sorted(below(0)) == list(range(500)) and len(tree.children) > 50
    for node in range(len(tree.children)):
        docs = below(node)
        assert (tree.most[node] >= tree.frequencies[docs].max(axis=0)).all() and tree.least_m[node] <= tree.m[docs].min()


# ---------------------------------------------------------------- nearest vectors

def _vectors(seed, n=600, dims=12):
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, dims)) + 3 * rng.normal(size=(8, dims))[rng.integers(0, 8, n)]).astype(np.float32)
    x[n // 2:n // 2 + 90] = x[7]
    return x


def _product(a, b):
    total = 0.0
    for x, y in zip(a.tolist(), b.tolist()):
        total += x * y
    return total


def _nearest(rows, k):
    rows = [(i, np.array(v, float)) for i, v in rows]
    out = []
    for q, a in rows:
        if q % 20 == 0:
            found = sorted((-_product(a, b), i) for i, b in rows if i != q and len(a) == len(b))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found[:k], start=1)]
    return sorted(out)


def test_exact_neighbours_equal_brute_force(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(_vectors(1))] + [(2000, [1.0, 2.0]), (2001, [3.0, 0.5])]
    odd = [(3000, None), (3020, []), (3040, [0.0] * 12), (3060, [float("nan")] * 12), (3080, [None] + [1.0] * 11),
           (3100, [float("inf")] + [1.0] * 11), (None, rows[0][1]), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    for size in (neighbours.SHARD, 100):
        got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, factor=1, shard=size, block=7, leaf=16)
        assert sorted(map(tuple, got.collect())) == _nearest(rows, 20)


def test_relaxed_pruning_keeps_recall(spark):
    for dims, unit in ((32, False), (32, True), (4, True)):
        vectors = _vectors(2, 2000, dims)
        rows = [(i, (v / np.linalg.norm(v) if unit else v).tolist()) for i, v in enumerate(vectors)]
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        got = {(r.query_id, r.vec_id) for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, shard=700, leaf=64).collect()}
        want = {(q, i) for q, _, i, _ in _nearest(rows, 20)}
        assert len(got & want) >= 0.9 * len(want)


def test_larger_factors_visit_less(spark):
    tree = neighbours.build(_vectors(4, 4000, 3), leaf=16)
    queries = tree.vectors[:50]
    least = neighbours._leaf_distances(tree, queries, (queries ** 2).sum(axis=1))
    for number, (start, end) in enumerate(tree.leaves):
        gaps = ((queries ** 2).sum(axis=1)[:, None] + tree.length2 - 2 * queries @ tree.vectors[start:end].T).clip(0) ** 0.5
        assert (least[:, number] <= gaps.min(axis=1) + 1e-6).all()
    exact, _ = neighbours.search(tree, queries, 5, 1.0)
    assert np.allclose(exact, -np.sort(-(queries @ tree.vectors.T), axis=1)[:, :5])


def test_neighbours_of_nothing_and_of_one(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for df in (one, one.limit(0)):
        assert neighbours.nearest(df, F.lit(True)).count() == 0


# ---------------------------------------------------------------- collocations

def _collocations(rows, least, longest, top):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    out = []
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inner = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if p[i:j] != p and a >= known[p[i:j]]}
        scored = []
        for p, a in known.items():
            if p not in inner:
                score, k = min((1000 * a * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], start=1)]
    return sorted(out)


@pytest.mark.parametrize("chunk", [phrases.CHUNK, 50])
def test_collocations_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(phrases, "CHUNK", chunk)
    rng = random.Random(6)
    rows = [(t, rng.choice(["en", "en", None, "fr", "odd\nname"])) for t in _texts(5, 400)]
    rows += [("New York City hall is open", "en")] * 9 + [(None, "en"), ("", None), ("a\x00b \xa0 c\td", "fr")] + [("to be or not to be", "de")] * 8
    df = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    for least, top in ((8, 2000), (20, 7)):
        got = phrases.collocations(spark, df, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == _collocations(rows, least, 5, top)


def test_collocations_of_odd_tables(spark, no_docs, odd_docs):
    assert phrases.collocations(spark, no_docs).count() == 0
    found = phrases.collocations(spark, odd_docs, least=2000).collect()
    assert {r.phrase: r.a for r in found} == {" ".join(["long"] * k): 3001 - k for k in range(2, 6)}


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "", 0, 4 * 10**12), ("en", "a", 1, 3 * 10**11), ("en", "b", 1, 2 * 10**11),
                                    ("en", "a b", 2, 10**11)], "lang string, phrase string, size int, n long")
    row = phrases.scored(counts, top=5).first()
    assert row.score == 1000 * 10**11 * 4 * 10**12 // (6 * 10**22) and (row.l, row.r) == (3 * 10**11, 2 * 10**11)
