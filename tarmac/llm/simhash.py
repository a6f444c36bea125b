"""SimHash near-duplicate groups, searched with pivot distance tables.

A fingerprint is 64 bits; two documents are linked when their fingerprints
differ in few bits, and groups are the connected components of those links.
Texts with one fingerprint count once in the search.

Search. Cut into ``BLOCKS`` blocks, two fingerprints within ``max_bits`` agree
in at least ``BLOCKS - max_bits`` whole blocks, so they share one of the
buckets keyed by that many blocks. In a bucket:

1. every member is compared with one centre, which joins dense clusters with
   one link per member instead of all pairs;
2. what is left are members of different clusters. All but the bucket's
   largest cluster are compared with the rest of it. Each fingerprint carries
   its distances to fixed reference fingerprints; a pair with a coordinate
   that differs by more than ``max_bits`` cannot be close (triangle
   inequality) and is dropped; survivors are verified bit by bit.

No link between clusters is lost and no cap applies.

Both sides of every join here grow with the texts, so all are sorted and
merged. Spark would broadcast some of them: it takes a table of buckets for as
small as the fingerprints it is made from.

Defined results: null and empty texts have fingerprint zero and are linked
like any other; rows that repeat a document id count as that one document;
rows without an id are grouped but never name a group that has an id.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import all_of, free_name, stored

BLOCKS = 7
#: Fixed reference fingerprints.
REFERENCES = [xxhash.xxh64_intdigest(bytes([i])) - (1 << 63) for i in range(8)]


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    k = min(shingle, len(words))
    starts, ends = (ends - sizes)[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[at:at + (1 << 14)], ends[at:at + (1 << 14)])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """SimHash over the hashes (XXH64, seed 42) of all word shingles, A-Z lower-cased."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)


def _merged(df: DataFrame) -> DataFrame:
    """``df`` for the right side of a join that must not be broadcast."""
    return df.hint("merge")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in ``edges`` (bigint columns a, b).

    In each round every node moves to the neighbour (or itself) that comes
    first in a new random order, which shrinks any shape of graph, long chains
    included, by a constant share. Equal roots mean connected nodes.
    """
    edges, roots, turn = stored(edges.filter("a <> b").distinct(), "links"), None, 0
    while not edges.isEmpty():
        rank = lambda c: F.xxhash64(F.lit(turn), c)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("r"), "b")).alias("first"))
                       .select(F.col("a").alias("node"), F.when(F.col("first.r") < rank(F.col("a")), F.col("first.b"))
                               .otherwise(F.col("a")).alias("to")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            later = moves.withColumnRenamed("node", "root")
            roots = stored(roots.join(_merged(later), "root", "left")
                           .select("node", F.coalesce("to", "root").alias("root")), "roots")
        for end in ("a", "b"):
            edges = edges.join(_merged(moves.withColumnRenamed("node", end)), end).drop(end).withColumnRenamed("to", end)
        edges, turn = stored(edges.select("a", "b").filter("a <> b").distinct(), "links"), turn + 1
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots


def _buckets(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint ``f`` and bucket ``key`` that holds others too, with the bucket's ``centre``."""
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    masks = []
    for kept in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("f").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    rows = prints.select("f", F.explode(keys).alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("f").alias("centre")).filter("n > 1").drop("n")
    return stored(rows.join(_merged(shared), "key"), "buckets")


def _differ(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``node`` and ``root`` for every fingerprint (distinct bigints in column ``f``) within ``max_bits`` of another."""
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    buckets = _buckets(prints, max_bits)
    stars = components(buckets.filter(_differ(F.col("f"), F.col("centre")) <= max_bits)
                       .select(F.col("f").alias("a"), F.col("centre").alias("b")))
    members = (buckets.join(_merged(stars.withColumnRenamed("node", "f")), "f", "left")
               .select("key", "f", F.coalesce("root", "f").alias("c")))
    clusters = members.groupBy("key", "c").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.count("*").alias("clusters"), F.max_by("c", F.struct("n", "c")).alias("largest"))
    mixed = stored(members.join(_merged(clusters.filter("clusters > 1").drop("clusters")), "key").select(
        "*", *[_differ(F.col("f"), F.lit(r)).cast("byte").alias(f"d{i}") for i, r in enumerate(REFERENCES)]), "mixed")
    few, rest = mixed.filter("c <> largest").alias("x"), mixed.alias("y")
    near = all_of([F.abs(F.col(f"x.d{i}") - F.col(f"y.d{i}")) <= max_bits for i in range(len(REFERENCES))])
    links = few.join(_merged(rest), (F.col("x.key") == F.col("y.key")) & (F.col("x.c") != F.col("y.c")) & near
                     & (_differ(F.col("x.f"), F.col("y.f")) <= max_bits)).select(
        F.col("x.c").alias("a"), F.col("y.c").alias("b"))
    merged = components(links).select(F.col("node").alias("c"), F.col("root").alias("merged"))
    grouped = members.select("f", "c").distinct()
    return grouped.join(_merged(merged), "c", "left").select(F.col("f").alias("node"), F.coalesce("merged", "c").alias("root"))


def _grouped(docs: DataFrame, max_bits: int, shingle: int, doc_id: str, text: str, *more: Column) -> DataFrame:
    """``doc_id``, fingerprint ``f``, ``root`` of its group, the group's smallest id, and ``more``, for every row."""
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("f"), *more), "prints")
    unique = prints.groupBy("f").agg(F.min("doc_id").alias("first_id"))
    groups = stored(unique.join(_merged(close_groups(unique.select("f"), max_bits).withColumnRenamed("node", "f")), "f", "left")
                    .withColumn("root", F.coalesce("root", "f")), "groups")
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(_merged(groups.join(_merged(smallest), "root").select("f", "root", "component_id")), "f")


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` (smallest id of the group) of every row."""
    return _grouped(docs, max_bits, shingle, doc_id, text).select("doc_id", F.col("f").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, max_bits: int = 4, shingle: int = 4,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group, with the group's smallest id; rows without an id stay as they are.

    An id that occurs with different texts stays with each text that stands for its group.
    """
    body = F.xxhash64(F.col(text))
    found = _grouped(docs, max_bits, shingle, doc_id, text, body.alias("body"))
    own, mark = free_name(docs, "kept_id"), free_name(docs, "kept_body")
    kept = (found.filter("doc_id = component_id").groupBy("root", "doc_id").agg(F.min("body").alias(mark))
            .select(F.col("doc_id").alias(own), mark).distinct())
    named = (docs.withColumn(mark, body).join(_merged(kept.withColumnRenamed(mark, mark + "_")), (F.col(doc_id) == F.col(own))
                                              & (F.col(mark) == F.col(mark + "_")), "left_semi")
             .dropDuplicates([doc_id, mark]).drop(mark))
    return named.unionByName(docs.filter(F.col(doc_id).isNull()))
