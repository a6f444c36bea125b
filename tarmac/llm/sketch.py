"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the sorted list of the ``k`` smallest 64-bit hashes of a text's
distinct five-word shingles (its whole word sequence if it is shorter). The
sketches of two parts merge into the sketch of both, and two sketches estimate
the texts' resemblance and containment and the number of distinct shingles.
Estimates are exact while a text has at most ``k`` shingles.

Everything is a column expression. Defined results: null texts and texts
without words have an empty sketch; two empty sketches resemble each other
fully; equal texts have equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.common import let, words_of

SHINGLE = 5
K = 128


def shingle_hashes(text: Column) -> Column:
    """Hashes of all word shingles, in text order."""
    def hashes(words: Column) -> Column:
        n = F.size(words)
        return F.transform(
            F.slice(words, 1, F.when(n == 0, 0).otherwise(F.greatest(n - SHINGLE + 1, F.lit(1)))),
            lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, SHINGLE)]))

    return let(words_of(text), hashes)


def _lowest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def sketch(text: Column, k: int = K) -> Column:
    return _lowest(F.array_distinct(shingle_hashes(text)), k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two parts taken together."""
    return _lowest(F.array_union(a, b), k)


def distinct_shingles(s: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles behind a sketch."""
    share = F.element_at(s, -1) / float(1 << 64) + 0.5
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of both texts' shingles that they have in common, 0 to 1."""
    return let(merge(a, b, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles behind ``a`` that are also behind ``b``, 0 to 1."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(s: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.lower(F.array_join(F.transform(s, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
