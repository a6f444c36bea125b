"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the letter triples they share in order, gaps
allowed: a triple weighs less the further it is spread out. An insult with
dots, digits or doubled letters pushed in therefore still resembles the plain
one. The kernel of two sentences adds up those of their words.

Comparing every word with every training word would not scale, so words are
described by their kernels with a few landmark words (Nyström's method), chosen
from the labelled texts for the letter triples that mark toxic ones. A linear
machine is trained on the sentences of labelled documents. Only some sentences
of a toxic document are toxic, so after each pass it keeps as positive the
sentence that scores highest. A document scores as its worst sentence does.

Defined results: null and empty texts score as a sentence without words;
every row is scored by its text alone. Without labels of both classes all
documents score 0.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.words import WIDTH, WordValues, collected, fixed_width, letter_table, share_of_each_class

START = "^"
SPREAD = 5
DECAY = 0.6
#: Second and third letter of a triple, counted from the first.
GAPS = [(j, k) for k in range(2, SPREAD) for j in range(1, k)]
SENTENCE_WORDS = 32
#: Training texts summed up at once.
TEXTS = 100
_EDGES = ".,;:!?\"'()[]{}<>#*$%&|-"
_ENDS = (".", "!", "?")
_MARKS = re.compile(r"[\W_]+")


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, triple, weight) of every letter triple of the words."""
    codes, sizes = letter_table(words, START)
    row, code, weight = [], [], []
    for j, k in GAPS:
        if codes.shape[1] <= k:
            continue
        n = codes.shape[1] - k
        r, i = np.nonzero(np.arange(n) < (sizes - k)[:, None])
        row.append(r)
        code.append((codes[r, i] << 42) | (codes[r, i + j] << 21) | codes[r, i + k])
        weight.append(np.full(len(r), DECAY ** (k - 2)))
    return np.concatenate(row), np.concatenate(code), np.concatenate(weight)


def _norms(words: list[str]) -> np.ndarray:
    """Self-similarity of words of these lengths, were all their triples different."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(START)
    return np.sqrt(sum(np.maximum(sizes - k, 0) * DECAY ** (2 * (k - 2)) for _, k in GAPS)) + 1e-9


class Landmarks:
    """Kernels between words and a fixed list of landmark words."""

    def __init__(self, words: list[str], power: int = 2):
        self.words, self.power = words, power
        row, code, weight = _triples(words)
        self.codes, at = np.unique(code, return_inverse=True)
        self.table = np.zeros((len(self.codes), len(words)), np.float32)
        np.add.at(self.table, (at, row), weight)
        self.table /= _norms(words)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self._bucket(self.codes)] = True

    @staticmethod
    def _bucket(codes: np.ndarray) -> np.ndarray:
        return (codes * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(48)

    def kernels(self, words: list[str]) -> np.ndarray:
        row, code, weight = _triples(words)
        maybe = self.likely[self._bucket(code)]
        row, code, weight = row[maybe], code[maybe], weight[maybe]
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        same = self.codes[at] == code
        row, at, weight = row[same], at[same], weight[same]
        out = np.zeros((len(words), len(self.words)), np.float32)
        if len(row):
            order = np.argsort(row, kind="stable")
            row, at, weight = row[order], at[order], weight[order].astype(np.float32)
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            out[row[first]] = np.add.reduceat(self.table[at] * weight[:, None], first)
        return (out / _norms(words)[:, None]) ** self.power


def sentences(text: str | None) -> tuple[list[str], np.ndarray]:
    """The words of a text, and where its sentences begin.

    Marks inside a word are dropped, letters spaced out one by one form one
    word, and very long words are cut to pieces.
    """
    raw, words, begins, since = (text or "").lower().split(), [], [0], 0
    single = 0
    for w in raw:
        bare = w.strip(_EDGES)
        if not bare.isalnum():
            bare = _MARKS.sub("", bare)
        if bare:
            if len(bare) == 1 and single and len(words[-1]) == single:
                words[-1] += bare
                single += 1
            else:
                words.append(bare)
                single = len(bare) == 1
            since += 1
        if since and (w.endswith(_ENDS) and not single or since >= SENTENCE_WORDS):
            begins.append(len(words))
            since = single = 0
    if len(begins) > 1 and begins[-1] == len(words):
        begins.pop()
    begins = np.array(begins)
    if max(map(len, words), default=0) > WIDTH:
        begins = np.r_[0, np.cumsum([len(fixed_width([w])) for w in words])][begins]
        words = fixed_width(words)
    return words, begins


def _sums(texts: list[str | None], values: WordValues) -> tuple[np.ndarray, np.ndarray]:
    """Summed word values of all sentences that have words, and the number of each one's text."""
    words, begins, owner = [], [], []
    for i, text in enumerate(texts):
        own, at = sentences(text)
        if own:
            begins.append(at + len(words))
            owner.append(np.full(len(at), i))
            words += own
    if not words:
        return np.zeros((0, 1)), np.zeros(0, int)
    return np.add.reduceat(values.of(words), np.concatenate(begins), dtype=float), np.concatenate(owner)


@dataclass
class Model:
    landmarks: Landmarks | None
    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def word_values(self, words: list[str]) -> np.ndarray:
        return self.landmarks.kernels(words) @ self.weights[:, None]

    def raw(self, texts: list[str | None], values: WordValues) -> np.ndarray:
        sums, owner = _sums(texts, values)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, sums[:, 0])
        return np.where(np.isfinite(worst), worst, 0.0) + self.offset

    def score(self, raw: np.ndarray) -> np.ndarray:
        if self.landmarks is None:
            return np.zeros(len(raw))
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))


def _choose(docs: list[list[str]], toxic: np.ndarray, n: int) -> list[str]:
    """Words of toxic texts whose triples are the most typical of these, no two nearly alike."""
    words = sorted(set().union(*docs))
    place = {w: i for i, w in enumerate(words)}
    row, code, weight = _triples(words)
    codes, code = np.unique(code, return_inverse=True)
    of_word = np.split(code[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row, minlength=len(words)))[:-1])
    seen = np.zeros((2, len(codes)))
    for doc, label in zip(docs, toxic):
        if doc:
            seen[int(label), np.unique(np.concatenate([of_word[place[w]] for w in doc]))] += 1
    share = seen / np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)[:, None]
    # Signed root of the chi-squared statistic of each triple.
    typical = (share[1] - share[0]) / np.sqrt(share.mean(0) * (1 - share.mean(0)) + 0.002)
    marks = np.bincount(row, typical[code] * weight, len(words)) / _norms(words) ** 2
    candidates = {w for doc, label in zip(docs, toxic) if label for w in doc}
    best = sorted(candidates, key=lambda w: (-marks[place[w]], w))[:12 * n]
    alike = Landmarks(best, 1).kernels(best)
    chosen: list[int] = []
    for i in range(len(best)):
        if len(chosen) < n and (not chosen or alike[i, chosen].max() < 0.8):
            chosen.append(i)
    common = sorted(words, key=lambda w: (-len(w), w))[::max(1, len(words) // (n // 8))][:n // 8]
    return list(dict.fromkeys([best[i] for i in chosen] + common))


def _disguise(text: str, seed: int) -> str:
    """The text with one digit pushed into every longer word, as insults are often hidden."""
    rng = random.Random(seed)

    def push(word: re.Match) -> str:
        at = rng.randint(2, len(word[0]) - 2)
        return f"{word[0][:at]}{rng.randint(0, 9)}{word[0][at:]}"

    return re.sub(r"[^\W\d_]{4,}", push, text)


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, solved by Newton steps; last weight: offset."""
    x = np.c_[x, np.ones(len(x))]
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        new = np.linalg.solve(ridge + xa.T @ x[active], xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _fit(landmarks: Landmarks, texts: list[str], toxic: np.ndarray, passes: int, cost: float) -> tuple[Model, np.ndarray]:
    """The machine on these landmarks, and the score of each text's worst sentence."""
    values, root = np.linalg.eigh(landmarks.kernels(landmarks.words).astype(float))
    whiten = root / np.sqrt(np.maximum(values, 1e-3)) @ root.T
    # In parts, as the values of all words take many times the room of their sums.
    memory, parts = WordValues(landmarks.kernels), range(0, len(texts), TEXTS)
    sums = [(x @ whiten, owner + at) for at in parts for x, owner in [_sums(texts[at:at + TEXTS], memory)] if len(owner)]
    if not sums:
        return Model(None, np.zeros(0), 0.0), np.zeros(len(texts))
    x, owner = np.concatenate([x for x, _ in sums]), np.concatenate([o for _, o in sums])
    del memory, sums
    y = np.where(toxic[owner], 1.0, -1.0)
    used = np.ones(len(x), bool)
    for _ in range(passes):
        weight = np.where(y > 0, (y[used] < 0).sum() / max((y[used] > 0).sum(), 1), 1.0) * cost / used.sum() * 100
        w = _machine(x[used], y[used], weight[used])
        f = x @ w[:-1] + w[-1]
        worst = np.full(len(toxic), -np.inf)
        np.maximum.at(worst, owner, f)
        used = (y < 0) | (f >= worst[owner] - 1e-12)
    return Model(landmarks, whiten @ w[:-1], float(w[-1])), np.where(np.isfinite(worst), worst, w[-1])


def train(texts: list[str], toxic: np.ndarray, n_landmarks: int = 96, rounds: int = 3, passes: int = 4, cost: float = 10.0) -> Model:
    """Fits the machine to labelled texts.

    After the first round, further landmarks come from the toxic texts that it
    still misses, such as those in a language with few texts.
    """
    toxic = np.asarray(toxic, bool)
    if not len(texts) or toxic.all() or not toxic.any():
        return Model(None, np.zeros(0), 0.0)
    docs = [sorted(set(sentences(t)[0])) for t in texts]
    disguised = [_disguise(t, i) for i, t in enumerate(texts) if toxic[i]]
    both, labels = [*texts, *disguised], np.r_[toxic, np.ones(len(disguised), bool)]
    asked, words = np.ones(len(texts), bool), []
    for turn in range(rounds):
        chosen = _choose([d for d, a in zip(docs, asked) if a], toxic[asked], n_landmarks if not turn else n_landmarks // 3)
        words = list(dict.fromkeys(words + chosen))
        model, f = _fit(Landmarks(words), both, labels, passes, cost)
        f = f[:len(texts)]
        # Clean texts reach this high only now and then.
        missed = toxic & (f < np.quantile(f[~toxic], 0.98))
        if missed.sum() < 3:
            break
        asked = missed | ~toxic
    # Logistic curve through the documents' own scores.
    target, a, b = toxic.astype(float), 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * f + b, -30, 30)))
        v = p * (1 - p) + 1e-6
        h = np.array([[np.sum(v * f * f) + 1, np.sum(v * f)], [np.sum(v * f), np.sum(v) + 1e-3]])
        step = np.linalg.solve(h, [np.sum((target - p) * f) - a, np.sum(target - p)])
        a, b = a + step[0], b + step[1]
    model.slope, model.shift = max(float(a), 1e-3), float(b)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, per_class: int = 600, max_chars: int = 4000) -> pd.DataFrame:
    """Text and label (0 or 1) of up to about ``per_class`` documents of each class, of at most ``max_chars`` characters.

    ``labels`` has columns doc_id and toxic. Only the drawn ids meet the texts.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = share_of_each_class(known, "toxic", "doc_id", per_class).limit(3 * per_class)
    rows = docs.select("doc_id", "text").filter(F.length("text") <= max_chars)
    return collected(rows.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic"), 3 * per_class)


def toxicity(spark: SparkSession, text: Column, model: Model) -> Column:
    """Score of a text from 0 to 1; 1 is toxic."""
    shared = spark.sparkContext.broadcast(model)
    memory: list[WordValues] = []

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        m = shared.value
        if m.landmarks is None:
            return pd.Series(np.zeros(len(texts)))
        if not memory:
            memory.append(WordValues(m.word_values))
        return pd.Series(m.score(m.raw(texts.tolist(), memory[0])))

    return of(text)
