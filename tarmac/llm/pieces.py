"""SentencePiece encoding and decoding with a max-plus scan over text chunks.

A vocabulary of merges has one valid split of a text: the one in which every
pair of neighbouring pieces, encoded by itself, stays that pair. Splitting a
text is therefore a best-path search whose steps weigh 0 if the pair is stable
and minus infinity if not, and best paths can be found in parallel:

* A giant text is cut into chunks of fixed length. The state at a cut is the
  piece that covers the character before it.
* Each chunk gives a transfer matrix: which state at its end can follow which
  state at its start. Only the few finite entries are kept.
* The matrices of a text are combined in order, which fixes the state at every
  cut, and each chunk then lists its own pieces.

Chunks are rows, so a text of any length is spread over the cluster. Shorter
texts are one chunk. Pieces never reach over the start of a word, so words are
split once and remembered.

Defined results: a null text has null ids, an empty text none; repeated rows
are encoded one by one; other columns pass through. The ids equal those of the
SentencePiece library for the same model file. A text decodes to itself, but
the library's own mark for a space (U+2581) decodes to a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from tarmac.llm.common import free_name, stored

SPACE = "▁"
REMEMBERED = 150_000
MERGED_WHOLE = 64
#: Texts encoded before their ids are handed over.
AT_ONCE = 500
NEVER = float("inf")
_WORD = f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n"
State = tuple[int, int]


class Remembered(dict):
    """Values of ``value`` by word; those of short words that were met lately are kept."""

    def __init__(self, value: Callable[[str], bytes]):
        super().__init__()
        self.value, self.earlier = value, {}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            found = self.value(word)
        if len(word) <= MERGED_WHOLE:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[word] = found
        return found


class Vocabulary:
    """Pieces of a SentencePiece merge model, with the search for the stable split."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        source = SentencePieceProcessor(model_proto=model)
        size = range(source.get_piece_size())
        self.unknown = source.unk_id()
        self.byte_ids = {int(source.id_to_piece(i)[3:-1], 16): i for i in size if source.is_byte(i)}
        plain = [i for i in size if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        self.costs = {source.id_to_piece(i): -source.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids), default=1)
        if any(SPACE in p.lstrip(SPACE) or ("\n" in p and p != "\n") for p in self.ids):
            raise ValueError("pieces of this model reach over the start of a word")
        if source.encode("a  b", out_type=str) != source.encode(" a  b".removeprefix(" "), out_type=str) \
                or source.decode(source.encode(" a  b ")) != " a  b ":
            raise ValueError("this model changes white space before encoding")
        known = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        known |= {i: bytes([b]) for b, i in self.byte_ids.items()} | {self.unknown: " ⁇ ".encode()}
        self.bytes = [known.get(i, b"") for i in size]
        # Signs that no piece joins to the letters before them: words end there, so fewer different ones are left.
        joined = {b for p in self.ids for a, b in zip(p, p[1:]) if a.isalnum()}
        ends = re.escape("".join(c for c in ".,;:!?" if c not in joined))
        self.word = re.compile((f"{SPACE}*[^\\W_]++(?=[{ends}])|" if ends else "") + _WORD)
        self.stable_pairs: dict[tuple[str, str], bool] = {}
        self.words = Remembered(self._packed_ids)

    def merged(self, text: str) -> list[str]:
        """The split of a short text by merging its best pair, leftmost first, until none is left."""
        parts, cost = list(text), self.costs.get
        costs = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < NEVER:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
            if i < len(costs):
                costs[i] = cost(parts[i] + parts[i + 1], NEVER)
        return parts

    def stable(self, left: str, right: str) -> bool:
        """Whether the step from piece ``left`` to ``right`` weighs 0; an empty ``left`` is a word start."""
        known = self.stable_pairs.get((left, right))
        if known is None:
            if len(self.stable_pairs) > REMEMBERED:
                self.stable_pairs.clear()
            known = self.merged(left + right) == ([left, right] if left else [right])
            self.stable_pairs[left, right] = known
        return known

    def last_pieces(self, text: str, start: int, before: str, end: int) -> list[str | None]:
        """For each place from ``start`` to ``end``: the last piece of the stable path that ends there, if any.

        The path begins at ``start`` after piece ``before``.
        """
        last: list[str | None] = [before] + [None] * (end - start)
        for j in range(start + 1, end + 1):
            for i in range(max(start, j - self.longest), j):
                left = last[i - start]
                if left is not None:
                    piece = text[i:j]
                    if (piece in self.ids or j - i == 1) and self.stable(left, piece):
                        last[j - start] = piece
                        break
        return last

    def path(self, text: str, start: int, before: str, end: int) -> list[str]:
        last, pieces = self.last_pieces(text, start, before, end), []
        while end > start:
            pieces.append(last[end - start])
            end -= len(pieces[-1])
        return pieces[::-1]

    def to_ids(self, pieces: list[str]) -> list[int]:
        ids = []
        for p in pieces:
            if p in self.ids:
                ids.append(self.ids[p])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in p.encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
        return ids

    def _packed_ids(self, word: str) -> bytes:
        # Merging is the quickest way to the path of a short word.
        pieces = self.merged(word) if len(word) <= MERGED_WHOLE else self.path(word, 0, "", len(word))
        return array("i", self.to_ids(pieces)).tobytes()

    def words_to_ids(self, text: str) -> np.ndarray:
        """Ids of a text that begins and ends at word borders."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.word.findall(text))), np.int32)

    def decode(self, ids) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")

    # A chunk is text[start:stop]; the text around it is there to see the pieces over its ends.

    def _borders(self, text: str, start: int, stop: int) -> tuple[int | None, int | None]:
        """First and last word border from ``start`` to ``stop``."""
        border = lambda i: 0 < i < len(text) and (
            text[i] == "\n" or text[i - 1] == "\n" or (text[i] == SPACE and text[i - 1] != SPACE))
        first = next((i for i in range(start, stop + 1) if border(i)), None)
        return first, None if first is None else next(i for i in range(stop, first - 1, -1) if border(i))

    def _over(self, text: str, at: int) -> list[State]:
        """Pieces that cover the character before ``at``, as (start, end)."""
        return [(a, b) for a in range(max(0, at - self.longest), at)
                for b in range(at, min(a + self.longest, len(text)) + 1) if text[a:b] in self.ids or b - a == 1]

    def transfers(self, text: str, start: int, stop: int) -> list[tuple[State, State]]:
        """The finite entries of a chunk's matrix: (state over its start, state over its end)."""
        ends = self._over(text, stop)
        entries = self._over(text, start) if start else [(0, 0)]

        def exits(begin: int, before: str) -> list[State]:
            last = self.last_pieces(text, begin, before, stop)
            return [(a, b) for a, b in ends if a >= begin and last[a - begin] is not None
                    and self.stable(last[a - begin], text[a:b])]

        pairs, after_border = [], None
        for a, b in entries:
            first, final = self._borders(text, b, stop - 1)
            if first is None:
                found = exits(b, text[a:b])
            elif self.last_pieces(text, b, text[a:b], first)[-1] is None:
                continue
            else:
                # From the last border on, all entries go the same way.
                found = after_border = after_border or exits(final, "")
            pairs += [((a, b), end) for end in found]
        return pairs

    def between(self, text: str, entry: State, end: State) -> list[int]:
        """Ids of the pieces after ``entry`` up to and including ``end``."""
        (a, b), (c, d) = entry, end
        first, final = self._borders(text, b, c)
        if first is None:
            return self.to_ids([*self.path(text, b, text[a:b], c), text[c:d]])
        return [*self.to_ids(self.path(text, b, text[a:b], first)), *self.words_to_ids(text[first:final]),
                *self.to_ids([*self.path(text, final, "", c), text[c:d]])]


def states_at_cuts(chunks: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """Combines the matrices of a text's chunks in order; the one finite path as (entry, end) of each chunk."""
    reached, steps = {(0, 0)}, []
    for pairs in chunks:
        steps.append({end: entry for entry, end in pairs if entry in reached})
        reached = set(steps[-1])
    end, path = next(iter(reached)), []
    for step in reversed(steps):
        path.append((step[end], end))
        end = step[end]
    return path[::-1]


@cache
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(spark: SparkSession, docs: DataFrame, model: bytes, text: str = "text", into: str = "ids",
           lossless: str | None = None, chunk_chars: int = 50_000) -> DataFrame:
    """``docs`` with ``into``: the piece ids of ``text`` as array<int>, and with ``lossless`` whether they decode to it.

    Columns of ``docs`` with these names are replaced. ``model`` is the content of a SentencePiece merge model (a few
    megabytes at most), sent to the executors once.
    """
    shared = spark.sparkContext.broadcast(model)
    margin = _vocabulary(model).longest
    if chunk_chars <= 2 * margin:
        raise ValueError("chunks must be longer than two pieces")
    docs = docs.select(*[c for c in docs.columns if c.lower() not in {into.lower(), (lossless or into).lower()}])
    added = [StructField(into, ArrayType(IntegerType()))] + ([StructField(lossless, BooleanType())] if lossless else [])
    place = docs.columns.index(text)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                texts = part.column(place).to_pylist()
                ids = [None if t is None else v.words_to_ids(SPACE + t.replace(" ", SPACE) if t else "") for t in texts]
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32()))]
                if lossless:
                    columns.append(pa.array([t is None or v.decode(i.tolist()) == t for t, i in zip(texts, ids)], pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *[f.name for f in added]])

    pair = "array<struct<a:bigint,b:bigint,c:bigint,d:bigint>>"

    @F.pandas_udf(pair)
    def matrix(slices: pd.Series, starts: pd.Series, sizes: pd.Series, offsets: pd.Series) -> pd.Series:
        v = _vocabulary(shared.value)
        found = []
        for s, start, size, at in zip(slices, starts, sizes, offsets):
            stop = start + size
            found.append([{"a": a + at, "b": b + at, "c": c + at, "d": d + at}
                          for (a, b), (c, d) in v.transfers(s, start, stop)])
        return pd.Series(found, dtype=object)

    @F.udf(pair, useArrow=False)
    def joined(chunks: list) -> list:
        path = states_at_cuts([[((p.a, p.b), (p.c, p.d)) for p in pairs] for pairs in chunks])
        return [(a, b, c, d) for (a, b), (c, d) in path]

    @F.pandas_udf("array<int>")
    def listed(slices: pd.Series, offsets: pd.Series, steps: pd.DataFrame) -> pd.Series:
        v = _vocabulary(shared.value)
        return pd.Series([np.array(v.between(s, (a - at, b - at), (c - at, d - at)), np.int32) for s, at, a, b, c, d in
                          zip(slices, offsets, steps["a"], steps["b"], steps["c"], steps["d"])], dtype=object)

    giant = F.coalesce(F.length(text) >= chunk_chars, F.lit(False))
    schema = StructType([*docs.schema.fields, *added])
    short = docs.filter(~giant).mapInArrow(whole, schema)
    row = free_name(docs, "giant_row")
    giants = stored(docs.filter(giant).withColumn(row, F.monotonically_increasing_id()), "giants")
    marked = F.concat(F.lit(SPACE), F.replace(F.col(text), F.lit(" "), F.lit(SPACE)))
    chunks = stored(
        giants.select(F.col(row).alias("row"), marked.alias("t"))
        .withColumn("n", F.length("t")).withColumn("k", F.explode(F.sequence(F.lit(0), F.floor(
            (F.col("n") - 1 - margin) / chunk_chars).cast("int"))))
        .withColumn("from", F.greatest(F.col("k") * chunk_chars - margin, F.lit(0)))
        .withColumn("final", (F.col("k") + 1) * chunk_chars + margin >= F.col("n"))
        .withColumn("size", F.when(F.col("final"), F.col("n") - F.col("k") * chunk_chars).otherwise(F.lit(chunk_chars)))
        .select("row", "k", F.col("from").cast("long").alias("from"), "size", (F.col("k") * chunk_chars - F.col("from")).alias("start"),
                F.substring("t", F.col("from") + 1, F.lit(chunk_chars + 3 * margin)).alias("slice")), "chunks")
    paths = (chunks.select("row", "k", matrix("slice", "start", "size", "from").alias("m")).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("k", "m"))).alias("ms"))
             .select("row", F.posexplode(joined(F.col("ms.m"))).alias("k", "step")))
    ids = (chunks.join(paths, ["row", "k"]).select("row", "k", listed("slice", "from", "step").alias("part"))
           .groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("k", "part")))["part"]).alias(into)))
    joined_back = giants.join(ids.withColumnRenamed("row", row), row).drop(row)
    if lossless:
        joined_back = joined_back.withColumn(lossless, decode(spark, F.col(into), model) == F.col(text))
    return short.unionByName(joined_back)


def decode(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text of an array of piece ids."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        v = _vocabulary(shared.value)
        return pd.Series([None if r is None else v.decode(r.tolist()) for r in rows], dtype=object)

    return of(ids)
