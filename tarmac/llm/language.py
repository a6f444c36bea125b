"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and one binary classifier on letter
n-grams predicts each bit. A text gets the language whose codeword loses least
against the predicted bits, each weighted by how well its classifier did in
training; a few wrong bits don't change the answer. Texts whose two best
codewords are close are marked ambiguous.

Classifiers are linear, so a text's outputs are sums over its words, and each
distinct word is valued once per worker.

Defined results: ``und`` with score 0 for null texts and texts without a
letter; rows are judged by their text alone. Without labelled texts every text
is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.words import WordValues, fixed_width, letter_table, share_of_each_class

FEATURES = 1 << 13
UNKNOWN = "und"
AMBIGUOUS = 0.1
TEXTS = 500
_LETTERS = re.compile(r"[^\W\d_]+")


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1: every way to split a few classes in two, random splits for many."""
    if n <= 6:
        bits = range(1, max(2 ** (n - 1), 2))
        return np.array([[-1 if b >> i & 1 else 1 for b in bits] for i in range(n)])
    return np.random.default_rng(n).choice([-1, 1], (n, int(10 * np.ceil(np.log2(n)))))


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, feature) of every run of one to three letters, word ends included."""
    codes, sizes = letter_table(words, "^", "$")
    row, gram = [], []
    for k in range(3):
        n = codes.shape[1] - k
        r, i = np.nonzero(np.arange(n) < (sizes - k)[:, None])
        code = sum(codes[r, i + j] << (21 * j) for j in range(k + 1)) + 1
        row.append(r)
        gram.append(((code * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(51)).astype(np.int64))
    return np.concatenate(row), np.concatenate(gram)


def words_of_text(text: str | None) -> list[str]:
    words = _LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, words)):
        # Fractions, powers and circled numbers are word characters, but no letters.
        words = [letters for w in words if (letters := "".join(filter(str.isalpha, w)))]
    return fixed_width(words)


@dataclass
class Model:
    languages: list[str]
    codes: np.ndarray
    table: np.ndarray
    offset: np.ndarray
    trust: np.ndarray

    def word_values(self, words: list[str]) -> np.ndarray:
        """Summed classifier weights of each word's n-grams, and their number."""
        row, gram = _grams(words)
        out = [np.bincount(row, self.table[gram, b], len(words)) for b in range(self.table.shape[1])]
        return np.stack([*out, np.bincount(row, minlength=len(words))], axis=1)

    def identify(self, texts: list[str | None], values: WordValues) -> pd.DataFrame:
        """Language, score and ambiguity of each text."""
        words, begins, at = [], [], []
        for i, text in enumerate(texts):
            if (own := words_of_text(text)) and self.languages:
                begins.append(len(words))
                at.append(i)
                words += own
        found = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "ambiguous": False})
        if words:
            sums = np.add.reduceat(values.of(words), begins, dtype=float)
            bits = sums[:, :-1] / sums[:, -1:] + self.offset
            agree, differ = np.exp(-2 * bits) * self.trust, np.exp(2 * bits) * self.trust
            loss = (agree @ (self.codes.T > 0) + differ @ (self.codes.T < 0)) / self.trust.sum()
            chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
            chance /= chance.sum(1, keepdims=True)
            top = np.sort(chance, axis=1)[:, ::-1]
            best = chance.argmax(1)
            found.loc[at, "lang_pred"] = np.array(self.languages, dtype=object)[best]
            found.loc[at, "score"] = top[:, 0]
            found.loc[at, "ambiguous"] = (top[:, 0] - top[:, 1] < AMBIGUOUS) if top.shape[1] > 1 else False
        return found


def _shares(texts: list[str]) -> np.ndarray:
    """Share of each feature among a text's n-grams; a row for each text."""
    x = np.zeros((len(texts), FEATURES), np.float32)
    for i, text in enumerate(texts):
        gram = _grams(words_of_text(text))[1]
        x[i] = np.bincount(gram, minlength=FEATURES) / len(gram)
    return x


def train(texts: list[str], languages: list[str], ridge: float = 1e-3, at_once: int = 6000) -> Model:
    """Fits one least-squares classifier for each bit.

    Up to ``at_once`` texts are solved for by a table of texts by texts. More are read in blocks, twice, and solved for
    by a table of features by features: 1 GB while solving, however many texts there are. Both give the same.
    """
    known = [(t, lang) for t, lang in zip(texts, languages) if words_of_text(t)]
    texts, n = [t for t, _ in known], len(known)
    names = sorted({lang for _, lang in known})
    codes = codewords(len(names))
    if not names:
        return Model([], codes, np.zeros((FEATURES, 1)), np.zeros(1), np.ones(1))
    place = {lang: i for i, lang in enumerate(names)}
    y = codes[[place[lang] for _, lang in known]].astype(float)
    middle = y.mean(0)
    if n <= at_once:
        x = _shares(texts)
        scale = 1 / np.sqrt(x.mean(0) + 1e-5)
        x *= scale
        kernel = (x @ x.T).astype(float)
        weights = x.T @ np.linalg.solve(kernel + ridge * np.trace(kernel) / n * np.eye(n), y - middle)
        right = (np.sign(x @ weights + middle) == y).mean(0)
    else:
        parts = [slice(at, at + 1000) for at in range(0, n, 1000)]
        total, kernel, goal = np.zeros(FEATURES), np.zeros((FEATURES, FEATURES)), np.zeros((FEATURES, y.shape[1]))
        for part in parts:
            x = _shares(texts[part])
            total += x.sum(0)
            kernel += x.T @ x
            goal += x.T @ (y[part] - middle)
        scale = 1 / np.sqrt(total / n + 1e-5)
        kernel *= scale
        kernel *= scale[:, None]
        kernel.flat[::FEATURES + 1] += ridge * np.trace(kernel) / n
        weights = np.linalg.solve(kernel, goal * scale[:, None])
        right = sum((np.sign(_shares(texts[part]) * scale @ weights + middle) == y[part]).sum(0) for part in parts) / n
    return Model(names, codes, weights * scale[:, None], middle, np.maximum(2 * right - 1, 0.05))


def labelled_texts(docs: DataFrame, per_language: int = 500, max_chars: int = 8000) -> pd.DataFrame:
    """Text and lang of about ``per_language`` documents of each language, all of a rarer one.

    A text of more than ``max_chars`` characters is represented by its first ``max_chars``. The sample grows with the
    number of languages; repeated ids can't take it beyond twice ``per_language`` rows for each.
    """
    known = docs.select("doc_id", F.substring("text", 1, max_chars).alias("text"), "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("doc_id", "text"))
    return (share_of_each_class(known, "lang", "doc_id", per_language).withColumn("place", place)
            .filter(F.col("place") <= 2 * per_language).drop("place").orderBy("doc_id", "text", "lang").toPandas())


def language(spark: SparkSession, text: Column, model: Model) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""
    shared = spark.sparkContext.broadcast(model)
    memory: list[WordValues] = []

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        if not memory:
            memory.append(WordValues(shared.value.word_values))
        # Few texts at a time, as their words take many times the room of the texts.
        return pd.concat([shared.value.identify(texts[at:at + TEXTS].tolist(), memory[0])
                          for at in range(0, max(len(texts), 1), TEXTS)], ignore_index=True)

    return of(text)
