"""Nearest neighbours by inner product, with one vantage-point tree per shard of vectors.

The largest inner product is the smallest distance once every vector gets one
more coordinate that gives all of them the same length (0 for a query), so a
metric tree can search it.

Equal vectors are indexed once, with as many of their smallest ids as a result
can hold. Vectors are spread over shards of bounded size by hash, each shard
builds its tree, and every block of queries visits every shard. A tree halves
its vectors by their distance from a vantage point; a query skips a half that
the triangle inequality puts beyond its worst result so far. In spaces of many
dimensions that bound is weak, so it is multiplied by ``factor``: 1 makes the
search exact, larger values skip more and may miss neighbours. Unless it is
given, the factor is fitted on one shard and up to ``FITTED_ON`` queries: the
largest one that finds the wanted share of their true neighbours there.

Defined results: vectors that are null, empty, zero, or hold null or
non-finite components take no part; vectors are compared with those of equal
length only; of rows with one id and vector one counts; rows without an id are
left out. Equal scores go by id.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import stored

SHARD = 8192
BLOCK = 8192
LEAF = 256
FITTED_ON = 200
FACTORS = (8.0, 6.0, 4.0, 3.0, 2.0, 1.5)
#: Keeps rounding errors from pruning what lies exactly on a bound.
SLACK = 1e-9


@dataclass
class Tree:
    """Vectors in leaf order; ``halves`` has (vantage point, first leaf, end leaf, nearest, farthest) of each half."""

    vectors: np.ndarray
    places: np.ndarray
    leaves: list[tuple[int, int]]
    vantage: np.ndarray
    halves: list[tuple[int, int, int, float, float]]
    length2: float


def build(vectors: np.ndarray, leaf: int = LEAF, seed: int = 0) -> Tree:
    x = vectors.astype(np.float64)
    norms = np.einsum("ij,ij->i", x, x)
    length2 = float(norms.max(initial=0.0))
    x = np.column_stack([x, np.sqrt(np.maximum(length2 - norms, 0))])
    draw, order = np.random.default_rng(seed), np.arange(len(x))
    leaves, vantage, halves = [], [], []

    def split(start: int, end: int) -> None:
        if end - start <= leaf:
            leaves.append((start, end))
            return
        rows = order[start:end]
        point = x[draw.choice(rows)]
        far = np.sqrt(np.maximum(((x[rows] - point) ** 2).sum(axis=1), 0))
        by = np.argsort(far, kind="stable")
        order[start:end], far, middle = rows[by], far[by], (end - start) // 2
        number = len(vantage)
        vantage.append(point)
        for a, b in ((0, middle), (middle, end - start)):
            first = len(leaves)
            split(start + a, start + b)
            halves.append((number, first, len(leaves), far[a], far[b - 1]))

    split(0, len(x))
    return Tree(x[order, :-1], order, leaves, np.array(vantage).reshape(len(vantage), x.shape[1]), halves, length2)


def _leaf_distances(tree: Tree, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The least distance that the triangle inequality allows from each query to each leaf."""
    least = np.zeros((len(queries), len(tree.leaves)))
    if len(tree.vantage):
        to = np.sqrt(np.maximum(norms[:, None] + tree.length2 - 2 * queries @ tree.vantage[:, :-1].T, 0))
        for number, first, end, nearest, farthest in tree.halves:
            gap = np.maximum(nearest - to[:, number], to[:, number] - farthest)
            np.maximum(least[:, first:end], gap[:, None], out=least[:, first:end])
    return least


def search(tree: Tree, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """Scores and places in the shard of the ``k`` nearest found for each query, -inf and -1 beyond the last."""
    queries = queries.astype(np.float64)
    norms = np.einsum("ij,ij->i", queries, queries)
    least = _leaf_distances(tree, queries, norms)
    scores = np.full((len(queries), k), -np.inf)
    places = np.full((len(queries), k), -1)

    def visit(who: np.ndarray, number: int) -> None:
        start, end = tree.leaves[number]
        found = queries[who] @ tree.vectors[start:end].T
        better = found.max(axis=1) > scores[who, -1]
        who, found = who[better], found[better]
        both = np.concatenate([scores[who], found], axis=1)
        ids = np.concatenate([places[who], np.broadcast_to(tree.places[start:end], found.shape)], axis=1)
        best = np.argpartition(-both, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(both, best, 1), axis=1), 1)
        scores[who], places[who] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)

    home = least.argmin(axis=1)
    for number in range(len(tree.leaves)):
        visit(np.flatnonzero(home == number), number)
    for number in range(len(tree.leaves)):
        worst = np.sqrt(np.maximum(norms + tree.length2 - 2 * scores[:, -1], 0))
        visit(np.flatnonzero((home != number) & (factor * (least[:, number] - SLACK) <= worst)), number)
    return scores, places


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row in double precision, added from the first component to the last."""
    total = np.zeros(len(a))
    for x, y in zip(a.T.astype(np.float64), b.T.astype(np.float64)):
        total += x * y
    return total


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    v = F.col("v")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists(v, lambda x: x != 0)
    return (vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"))
            .filter(F.col("id").isNotNull() & v.isNotNull()).filter(sound).withColumn("dims", F.size("v")))


def shards(rows: DataFrame, k: int, shard: int = SHARD, leaf: int = LEAF) -> DataFrame:
    """The index: ``dims``, ``shard`` and the pickled ``tree`` with the ids of each of its vectors.

    ``rows`` has ``id``, ``v`` and ``dims``. Of equal vectors the ``k`` smallest ids are kept: no more can be in a result.
    """
    copies = Window.partitionBy("v").orderBy("id")
    unique = stored(rows.select("id", "v", "dims").distinct().withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k)
                    .groupBy("v", "dims").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    parts = max(1, -(-unique.count() // shard))

    def one(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first")
        packed = pickle.dumps((build(np.stack(part["v"]), leaf), part["ids"].tolist()))
        return pd.DataFrame({"dims": part["dims"].iloc[:1], "shard": part["shard"].iloc[:1], "tree": [packed]})

    dealt = unique.withColumn("first", F.col("ids")[0]).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(parts)).cast("int"))
    return stored(dealt.groupBy("dims", "shard").applyInPandas(one, "dims int, shard int, tree binary"), "trees")


def fitted_factor(index: DataFrame, queries: DataFrame, k: int, recall: float) -> float:
    """The largest of ``FACTORS`` that finds ``recall`` of the neighbours within the largest shard, else 1."""
    shard = index.orderBy(F.length("tree").desc(), "dims", "shard").first()
    if shard is None:
        return 1.0
    sample = queries.filter(F.col("dims") == shard["dims"]).orderBy(F.xxhash64("id"), "id").limit(FITTED_ON).toPandas()
    if sample.empty:
        return 1.0
    tree, points = pickle.loads(shard["tree"])[0], np.stack(sample["v"])
    true, _ = search(tree, points, k, 1.0)
    for factor in FACTORS:
        found, _ = search(tree, points, k, factor)
        if (found >= true[:, -1:] - SLACK).mean() >= recall:
            return factor
    return 1.0


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, factor: float | None = None, recall: float = 0.98,
            vec_id: str = "vec_id", vector: str = "embedding", shard: int = SHARD, block: int = BLOCK,
            leaf: int = LEAF) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest other vectors of each query.

    ``is_query`` picks the queries from ``vectors``. ``recall`` counts only where ``factor`` is not given.
    """
    index = shards(_usable(vectors, vec_id, vector), k + 1, shard, leaf)
    queries = stored(_usable(vectors.filter(is_query), vec_id, vector).distinct(), "queries")
    if factor is None:
        factor = fitted_factor(index, queries, k, recall)
    blocks = max(1, -(-queries.count() // block))
    visits = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).join(
        index.groupBy("dims").agg(F.collect_set("shard").alias("shards")), "dims").withColumn("shard", F.explode("shards"))
    trees = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def visit(asked: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        if asked.empty or trees.empty:
            return found
        tree, ids = pickle.loads(trees["tree"].iloc[0])
        points, own = np.stack(asked["v"]), asked["id"].to_numpy()
        _, places = search(tree, points, k + 1, factor)
        who, nth = np.nonzero(places >= 0)
        vector_at = np.argsort(tree.places)[places[who, nth]]
        exact = inner_products(points[who], tree.vectors[vector_at])
        copies = [ids[p] for p in places[who, nth]]
        sizes = np.fromiter(map(len, copies), np.int64, len(copies))
        found = pd.DataFrame({"query_id": np.repeat(own[who], sizes), "vec_id": np.concatenate(copies),
                              "score": np.repeat(exact, sizes)})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    keys = ["dims", "shard", "block"]
    found = visits.groupBy(*keys).cogroup(trees.groupBy(*keys)).applyInPandas(visit, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
