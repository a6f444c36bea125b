"""Word-wise text models: training samples, letter tables, and remembered word values.

Models that add up values of single words need each distinct word only once
per worker, which makes them cheap on long texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 24
#: Words valued at once, so that their tables fit a processor's cache.
BLOCK = 1000
MAX_CLASSES = 1000


def fixed_width(words: list[str]) -> list[str]:
    """The words, those of more than ``WIDTH`` letters cut into pieces of that length."""
    if max(map(len, words), default=0) <= WIDTH:
        return words
    return [w[i:i + WIDTH] for w in words for i in range(0, len(w), WIDTH)]


def letter_table(words: list[str], before: str = "", after: str = "") -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words as rows of one table, zero beyond their ends, and their lengths."""
    marked = [before + w + after for w in words]
    codes = np.array(marked, dtype=f"<U{WIDTH + len(before) + len(after)}").view(np.uint32)
    return codes.reshape(len(words), -1).astype(np.int64), np.fromiter(map(len, marked), np.int64, len(words))


class WordValues:
    """Rows of ``value(words)``, remembered for up to ``limit`` words."""

    def __init__(self, value: Callable[[list[str]], np.ndarray], limit: int = 300_000):
        self.value, self.limit = value, limit
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, 0), np.float32)
        self.used = 0

    def of(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.place))
        if self.used + len(new) > self.limit:
            self.place, self.used, new = {}, 0, list(set(words))
        for at in range(0, len(new), BLOCK):
            part = new[at:at + BLOCK]
            found = self.value(part).astype(np.float32)
            end = self.used + len(part)
            if end > len(self.rows):
                grown = np.zeros((max(end, 2 * len(self.rows)), found.shape[1]), np.float32)
                if self.used:
                    grown[:self.used] = self.rows[:self.used]
                self.rows = grown
            self.rows[self.used:end] = found
            self.place.update(zip(part, range(self.used, end)))
            self.used = end
        place = self.place
        return self.rows[[place[w] for w in words]]


def share_of_each_class(rows: DataFrame, label: str, key: str, per_class: int, seed: int = 0) -> DataFrame:
    """About ``per_class`` rows of each class (all of a smaller one), chosen by a hash of ``key``.

    One count per class reaches the driver; there may be ``MAX_CLASSES``.
    """
    counts = rows.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    if not counts:
        return rows
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)
    chosen: Column = F.lit(False)
    for value, n in counts:
        chosen = chosen | ((F.col(label) == F.lit(value)) & (draw < min(1.0, per_class / n)))
    return rows.filter(chosen)


def collected(sample: DataFrame, most: int) -> pd.DataFrame:
    """A sample on the driver, in a fixed order and never more than ``most`` rows."""
    return sample.orderBy(*sample.columns).limit(most).toPandas()
