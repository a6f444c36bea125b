"""Collocations: phrases whose words meet more often than chance, from a weighted de Bruijn graph.

Texts are lower-cased (A-Z only) and cut at punctuation and line ends into
pieces of words. The graph's nodes are phrases of ``longest - 1`` words; a
phrase of ``longest`` words is an edge between two nodes that overlap.

1. At every word, the longest phrase that starts there is counted: an edge, or
   near the end of a piece the shorter phrase that is left.
2. A shorter phrase occurs as often as edges leave it, plus the pieces that
   end with it, so one sum over the starts of the counted phrases gives the
   counts of all lengths.
3. Unary paths are compacted: a phrase that always occurs inside the same
   longer one is dropped in its favour.

A phrase cannot be more frequent than the pairs of words in it. A first pass
counts hashes of words and pairs, and the second ends phrases where a pair is
too rare. What the tasks know of the frequent pairs is a table of ``SLOTS``
bits, the same size for any corpus; hashes that collide cost time, no counts
are lost or added.

Defined results: null and empty texts have no words, a null language is
``und``, repeated rows count as often as they occur, other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.llm.common import stored

SLOTS = 1 << 26
#: Characters worked on at once.
CHUNK = 4_000_000
REMEMBERED = 500_000
#: Phrases a task adds up before it hands them on.
HELD = 400_000
BREAK = b"."
_MARKS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers words as they appear; the end of a piece is number 0."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.words, self.hashes = [BREAK], np.zeros(1, np.uint64)

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def hash_of(self, numbers: np.ndarray) -> np.ndarray:
        new = [xxhash.xxh64_intdigest(w) for w in self.words[len(self.hashes):]]
        self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
        return self.hashes[numbers]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = h * _MIX
    return h ^ (h >> np.uint64(32))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], WordNumbers, np.ndarray, np.ndarray]]:
    """Languages, the word numbering, and for each word its number and its language's place in the list."""
    known = WordNumbers()

    def chunk(texts: list[bytes], langs: list[str]):
        nonlocal known
        if len(known) > REMEMBERED:
            known = WordNumbers()
        numbers, sizes = [], []
        for t in texts:
            words = t.translate(_MARKS).replace(BREAK, b" . ").split()
            words.append(BREAK)
            numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            sizes.append(len(words))
        names = sorted(set(langs))
        places = np.array([names.index(x) for x in langs], np.int64)
        return names, known, np.concatenate(numbers), np.repeat(places, sizes)

    for batch in batches:
        texts, langs, held = [], [], 0
        for t, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang").to_pylist()):
            texts.append(t.as_py())
            langs.append(lang)
            held += len(texts[-1])
            if held >= CHUNK:
                yield chunk(texts, langs)
                texts, langs, held = [], [], 0
        if texts:
            yield chunk(texts, langs)


def _hashes(names: list[str], known: WordNumbers, numbers: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in its language, and of each word with the next."""
    of_lang = np.array([xxhash.xxh64_intdigest(n, 1) for n in names], np.uint64)
    words = _mixed(known.hash_of(numbers) ^ of_lang[places])
    return words, _mixed(words[:-1] * np.uint64(3) + words[1:])


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names, known, numbers, places in _chunks(batches):
        words, pairs = _hashes(names, known, numbers, places)
        real = numbers > 0
        found, n = np.unique(np.concatenate([words[real], pairs[real[:-1] & real[1:]]]), return_counts=True)
        yield pa.record_batch({"h": found.view(np.int64), "n": n.astype(np.int64)})


def _frequent_slots(texts: DataFrame, least: int) -> np.ndarray:
    """Bit table of the hashes of words and pairs that occur ``least`` times or more."""
    slot = F.pmod("h", F.lit(SLOTS))
    rows = (texts.mapInArrow(_count_hashes, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least).groupBy((slot / 64).cast("int").alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(h, {SLOTS}) % 64 AS int))")).alias("bits")).toPandas())
    table = np.zeros(SLOTS // 64, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _is_set(table: np.ndarray, h: np.ndarray) -> np.ndarray:
    # A signed hash modulo a power of two keeps its lowest bits, as the unsigned one does.
    slot = h & np.uint64(SLOTS - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _longest_phrases(numbers: np.ndarray, words: np.ndarray, pairs: np.ndarray, longest: int) -> np.ndarray:
    """For each word, how many words the longest phrase of frequent pairs from there has; 0 for rare words."""
    sizes = words.astype(np.int64)
    # Nothing follows the last word.
    link = np.append(pairs & words[:-1] & words[1:], np.zeros(longest, bool))
    run = link[:len(words)]
    for j in range(1, longest):
        sizes += run
        run = run & link[j:j + len(words)]
    return sizes


def edges(spark: SparkSession, texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: edges and ends of the graph; the empty phrase stands for all words.

    A phrase may come in several rows.
    """
    shared = spark.sparkContext.broadcast(_frequent_slots(texts, least))

    def rows_of(sums: dict[str, dict[bytes, int]]) -> pa.RecordBatch:
        return pa.record_batch({
            "lang": pa.array([lang for lang, phrases in sums.items() for _ in phrases], pa.string()),
            "phrase": pa.array([p for phrases in sums.values() for p in phrases], pa.binary()).cast(pa.string()),
            "n": pa.array([n for phrases in sums.values() for n in phrases.values()], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, dict[bytes, int]] = {}
        for names, known, numbers, places in _chunks(batches):
            words, pairs = (_is_set(shared.value, h) for h in _hashes(names, known, numbers, places))
            sizes = _longest_phrases(numbers, words & (numbers > 0), pairs, longest)
            of = [sums.setdefault(name, {}) for name in names]
            for place, n in enumerate(np.bincount(places[numbers > 0], minlength=len(names)).tolist()):
                of[place][b""] = of[place].get(b"", 0) + n
            for size in range(1, longest + 1):
                at = np.flatnonzero(sizes == size)
                if not len(at):
                    continue
                code = places[at]
                for j in range(size):
                    _, first, code, n = np.unique((code << 32) | numbers[at + j], return_index=True,
                                                  return_inverse=True, return_counts=True)
                starts = at[first]
                rows = numbers[starts[:, None] + np.arange(size)].tolist()
                for place, row, more in zip(places[starts].tolist(), rows, n.tolist()):
                    phrase = b" ".join([known.words[w] for w in row])
                    of[place][phrase] = of[place].get(phrase, 0) + more
            if sum(map(len, sums.values())) >= HELD:
                yield rows_of(sums)
                sums = {}
        yield rows_of(sums)

    return texts.mapInArrow(count, "lang string, phrase string, n long")


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int, longest: int,
                  text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``n`` of every phrase of up to ``longest`` words that occurs ``least`` times or more.

    The empty phrase (size 0) has the number of all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    starts = edges(spark, texts, least, longest).withColumn("size", words)
    return (starts.withColumn("size", F.explode(F.sequence(F.least(F.lit(1), "size"), "size")))
            .withColumn("phrase", F.expr("substring_index(phrase, ' ', size)"))
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    Cut in two, a phrase that occurs ``a`` times in ``n`` words scores
    floor(1000 * a * n / (l * r)), with ``l`` and ``r`` the counts of its parts;
    its lowest-scoring cut counts, the first of equal ones. Equal scores go by
    ``a``, then by phrase.
    """
    return scored(stored(phrase_counts(spark, docs, least, longest, text, lang), "phrases"), top)


def scored(counts: DataFrame, top: int) -> DataFrame:
    """The result of :func:`collocations` from phrase counts as :func:`phrase_counts` returns them."""
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    inner = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    longer = phrases.select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").filter("within IS NULL OR within < a").drop("within")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = (kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
           .withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
           .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
           .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
           .join(counts.filter("size = 0").select("lang", "n"), "lang"))
    score = F.expr("(1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(17,0))) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    lowest = (cut.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
