"""SimHash groups, components and source mixing against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from tarmac.llm import mixing, simhash


def _groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    rows = simhash.components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = _groups({n for e in edges if e[0] != e[1] for n in e}, edges[:-1])
    assert {r.node for r in rows} == set(want)
    found = {}
    for r in rows:
        found.setdefault(r.root, set()).add(want[r.node])
    assert all(len(g) == 1 for g in found.values()) and len(found) == 3


@pytest.mark.parametrize("max_bits", [2, 4])
def test_close_groups_lose_no_link(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:12]:  # dense clusters and chains that wander off
        at = centre
        for _ in range(25):
            for _ in range(rng.randint(1, max_bits)):
                at ^= 1 << rng.randrange(64)
            prints.add(at)
            prints.add(centre ^ (1 << rng.randrange(64)))
    prints = sorted(p - (1 << 63) for p in prints)
    close = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits]
    want = _groups(prints, close)
    rows = simhash.close_groups(spark.createDataFrame([(p,) for p in prints], "f long"), max_bits).collect()
    root = {p: p for p in prints} | {r.node: r.root for r in rows}
    assert len({(want[p], root[p]) for p in prints}) == len(set(want.values())) == len(set(root.values()))


def test_simhash_bits():
    text = "The cat SAT on  the\tmat É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text, 4) % (1 << 64) == want
    assert simhash.simhash("one two", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 1 and {1, 4, 6, 7} <= set(ids) and not {3, 5, 8} & set(ids) and len(ids) == len(set(ids))
    assert simhash.keep_one_of_each_group(no_docs).count() == 0


def test_repeated_id_keeps_each_text_of_its_own(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(80)) for w in ("red", "green", "blue"))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, c), (3, c), (3, a), (4, b), (5, "x"), (5, "y")], "doc_id long, text string")
    kept = sorted(map(tuple, simhash.keep_one_of_each_group(docs).collect()))
    assert kept == [(1, a), (2, b), (3, c), (5, "x"), (5, "y")]


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["big"] * 8 + ["a", "b", None]), rng.randint(0, 60)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = lambda: sorted(map(tuple, mixing.take(df, mixing.cycled_weights(df)).collect()), key=str)
    first = mix()
    assert first == mix() and len(first) == len(rows)
    weights, total = {"a": 5, "b": 2, "big": 1, None: 5}, sum(r[2] for r in rows)
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in weights}
    target, open_, left = {}, set(weights), total
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * size[s]}
        if not full:
            target |= share
            break
        target |= {s: 3 * size[s] for s in full}
        left, open_ = left - sum(3 * size[s] for s in full), open_ - full
    for source in weights:
        own = [r for r in mixing.take(df, mixing.cycled_weights(df)).collect() if r.source == source]
        assert abs(own[0].target - target[source]) < 1e-6 * total and max(r.copies for r in own) <= 3
        assert abs(sum(r.copies * r["size"] for r in own) - target[source]) <= 130


def test_mix_on_odd_rows(odd_docs, no_docs):
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mixed_documents(odd_docs).count() > 0 and mixing.mixed_documents(no_docs).count() == 0


def test_groups_need_no_broadcast(spark):
    # 300 fingerprints in 35 buckets each; a table of more than 4 kB must not pass through the driver.
    prints = spark.range(300).selectExpr("id * 3 AS f")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4k")
    try:
        assert simhash.close_groups(prints).count() == 300
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
