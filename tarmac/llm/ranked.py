"""Ranked lexical search: the best documents for each item, found in trees of shared terms.

1. Each document is reduced to the terms that some item asks for, with how
   often they occur, and its length.
2. Each task builds trees (FP-trees) from its documents: terms are sorted from
   the most to the least frequent, and documents that start with the same terms
   share a path.
3. Each item searches the trees depth first. In a subtree no document scores
   more than one with the subtree's largest frequency of every term and its
   smallest length factor ``m``; a subtree whose bound is below the item's worst
   result so far is skipped.

Tasks return their best documents for each item, and the best of these are the
result. Items are searched in blocks of ``ITEMS``, so that what a task holds
does not grow with their number.

Defined results: terms are maximal runs of letters and digits (anything beyond
ASCII counts as a letter), A-Z lower-cased. Documents without an id are
counted but not returned, null and empty texts have no terms, repeated rows of
an item count once, other columns are ignored. Equal scores go by document id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import stored

ITEMS = 256
LEAF = 32
#: Frequencies that a tree's tables may hold; a tree has as many documents as fit.
TABLE = 1 << 24
_TERMS = bytes((c + 32 if 65 <= c <= 90 else c) if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERMS).split()


def weight(n_docs: int, with_term: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term + 1)))


def gain(frequency: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight."""
    return 1_000_000_000 * frequency // (1000 * frequency + 20 * m)


@dataclass
class Tree:
    """Documents in path order. A node without children spans the documents from ``leaves[node, 0]`` to ``leaves[node, 1]``.

    ``most`` and ``least_m`` bound each node's subtree.
    """

    ids: np.ndarray
    frequencies: np.ndarray
    m: np.ndarray
    leaves: np.ndarray
    children: list[list[int]]
    most: np.ndarray
    least_m: np.ndarray


def build(ids: np.ndarray, paths: list[np.ndarray], frequencies: np.ndarray, m: np.ndarray, leaf: int = LEAF) -> Tree:
    """``paths`` has each document's terms in order; ``frequencies`` one column for each term."""
    keys = [p.astype(">u4").tobytes() for p in paths]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    paths = [paths[i] for i in order]
    ids, frequencies, m = ids[order], frequencies[order], m[order]
    children, spans = [[]], []

    def shared(a: np.ndarray, b: np.ndarray, depth: int) -> int:
        n = min(len(a), len(b))
        other = np.flatnonzero(a[depth:n] != b[depth:n])
        return depth + int(other[0]) if len(other) else n

    # Node, its documents, and how many terms they are known to share.
    todo = [(0, 0, len(order), 0)]
    while todo:
        node, a, b, depth = todo.pop()
        same = shared(paths[a], paths[b - 1], depth) if b > a else 0
        if b - a <= leaf or same == len(paths[b - 1]):
            spans.append((node, a, b))
            continue
        next_terms = np.array([p[same] if len(p) > same else -1 for p in paths[a:b]])
        cuts = [a, *(a + 1 + np.flatnonzero(np.diff(next_terms))), b]
        # Small neighbouring branches stay together in one leaf.
        groups = [[cuts[0], cuts[1]]]
        for start, end in zip(cuts[1:], cuts[2:]):
            if end - groups[-1][0] <= leaf:
                groups[-1][1] = end
            else:
                groups.append([start, end])
        for start, end in groups:
            children.append([])
            children[node].append(len(children) - 1)
            todo.append((len(children) - 1, start, end, same))
    most = np.zeros((len(children), frequencies.shape[1]), frequencies.dtype)
    least_m, leaves = np.zeros(len(children), np.int64), np.zeros((len(children), 2), np.int64)
    for node, a, b in spans:
        leaves[node] = a, b
        if b > a:
            most[node], least_m[node] = frequencies[a:b].max(axis=0), m[a:b].min()
    for node in range(len(children) - 1, -1, -1):
        if children[node]:
            most[node], least_m[node] = most[children[node]].max(axis=0), least_m[children[node]].min()
    return Tree(ids, frequencies, m, leaves, children, most, least_m)


class Best:
    """The ``k`` best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def worst(self) -> int:
        """What a document must score at least; with equal scores its id may still win."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.worst()
        if good.any():
            scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def search(tree: Tree, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Adds the tree's documents to an item's best, the most promising branches first."""
    def scores(frequencies: np.ndarray, m: np.ndarray) -> np.ndarray:
        return gain(frequencies[:, terms].astype(np.int64), m[:, None]) @ weights

    todo = [(best.worst(), 0)]
    while todo:
        bound, node = todo.pop()
        if bound < best.worst():
            continue
        below = tree.children[node]
        if below:
            bounds = scores(tree.most[below], tree.least_m[below])
            todo += sorted((b, c) for b, c in zip(bounds.tolist(), below) if b >= best.worst())
        else:
            a, b = tree.leaves[node]
            best.add(scores(tree.frequencies[a:b], tree.m[a:b]), tree.ids[a:b])


def restricted(spark: SparkSession, texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of ``vocabulary`` it holds (``terms``), how often (``tf``)."""
    shared = spark.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, tf = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                found = Counter(map(shared.value.get, words))
                found.pop(None, None)
                n.append(len(words))
                terms.append(list(found))
                tf.append(list(found.values()))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()),
                                   "terms": pa.array(terms, pa.list_(pa.int32())), "tf": pa.array(tf, pa.list_(pa.int32()))})

    return texts.mapInArrow(of, "doc_id long, n long, terms array<int>, tf array<int>")


def _search_block(spark: SparkSession, texts: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score`` of each task's best documents."""
    vocabulary = sorted({t for _, terms in items for t in terms})
    vectors = stored(restricted(spark, texts, vocabulary).filter("n > 0"), "terms")
    totals = vectors.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    with_term = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        with_term[term] = n
    by_frequency = np.argsort(-with_term, kind="stable")
    column = np.argsort(by_frequency)
    weights = np.array([weight(totals.docs, int(n)) for n in with_term[by_frequency]], np.int64)
    number = {t: int(column[i]) for i, t in enumerate(vocabulary)}
    asked = [np.array([number[t] for t in terms], np.int64) for _, terms in items]
    docs_in_tree = max(1, TABLE // max(1, len(vocabulary)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in asked]
        for batch in batches:
            for at in range(0, batch.num_rows, docs_in_tree):
                part = batch.slice(at, docs_in_tree)
                terms, tf = part.column("terms"), part.column("tf")
                sizes = np.diff(terms.offsets.to_numpy())
                rows, columns = np.repeat(np.arange(len(sizes)), sizes), column[terms.flatten().to_numpy()]
                frequencies = np.zeros((len(sizes), len(column)), np.int32)
                frequencies[rows, columns] = tf.flatten().to_numpy()
                paths = np.split(columns[np.lexsort((columns, rows))], np.cumsum(sizes)[:-1])
                m = 50 + 50 * part.column("n").to_numpy() * totals.docs // totals.terms
                tree = build(part.column("doc_id").to_numpy(), paths, frequencies, m)
                for terms_asked, found in zip(asked, best):
                    search(tree, terms_asked, weights[terms_asked], found)
        yield pa.record_batch({"item": np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best]),
                               "doc_id": np.concatenate([b.ids for b in best]), "score": np.concatenate([b.scores for b in best])})

    found = vectors.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(find, "item int, doc_id long, score long")
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return found.join(F.broadcast(names), "item")


def ranked(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id",
           text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item.

    Only documents that share a term with the item are returned. Texts of one
    item id are asked as one.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    asked = stored(items.groupBy(F.col(item_id).cast("long").alias("item_id"))
                   .agg(F.array_join(F.collect_set(item_text), " ").alias("text")), "items")
    found = [_search_block(spark, texts, block, k) for block in _blocks(asked)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items with a term, up to ``ITEMS`` at a time."""
    block = []
    for item_id, text in items.toLocalIterator():
        terms = sorted(set(terms_of(text.encode())))
        if terms:
            block.append((item_id, terms))
        if len(block) == ITEMS:
            yield block
            block = []
    if block:
        yield block
