"""Token ids in binary files, found through a minimal perfect hash index.

A shard is one file of raw little-endian ids (two bytes each if the vocabulary
allows), documents in ascending id order, each closed by an end id. Beside it
lies an index: a minimal perfect hash function sends each document key to a
slot of its own, which holds the document's offset and size and a fingerprint
of the key. A lookup takes a constant number of steps, reads only the wanted
ids, and the fingerprint tells keys that were never stored.

Each task writes its own shard under a temporary name and renames it when it
is complete, so a lost or repeated task leaves whole files only.

Defined results: null and empty texts are stored as the end id alone; rows
that repeat an id are told apart by their copy number, 0 upwards, in the order
of their texts; documents without an id come first. An empty table makes an
empty store. The folder may be any that pyarrow opens (``file:``, ``hdfs:``,
``s3:``, ``gs:``).
"""

from __future__ import annotations

import io
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.zones import zones_for

_SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stretches that a byte-level vocabulary encodes by themselves: a word with one space before it, without the signs after
#: it, or white space.
UNITS = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[.,;:!?()%$#&*])| ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
REMEMBERED = 450_000
GAMMA = 2


class Encoder:
    """A tokenizer that remembers the ids of recent units.

    Once ``REMEMBERED`` units are known they become the older half of the
    memory; those met again move back, and the rest go with the next turn.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        # Tokens that are looked for in the text before anything else, such as an end mark.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, as the tokenizer gives them for the whole text without special tokens around it."""
        marked = {i: t for i, t in enumerate(texts) if t and any(a in t for a in self.added)}
        units = [UNITS.findall(t or "") if i not in marked else [] for i, t in enumerate(texts)]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        missing = set().union(*units).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update((u, self.older.pop(u)) for u in again)
        new, code = list(missing.difference(again)), "H" if self.dtype.itemsize == 2 else "I"
        for at in range(0, len(new), 10_000):
            part = new[at:at + 10_000]
            for unit, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[unit] = array(code, found.ids).tobytes()
        known = self.known
        whole = {i: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, self.dtype).tobytes()
                 for i, t in marked.items()}
        return (whole[i] if i in whole else b"".join(map(known.__getitem__, own)) for i, own in enumerate(units))


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a worker, so that later tasks know the words of earlier ones."""
    return Encoder(tokenizer)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys_of(ids: np.ndarray, missing: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit keys of (document id or none, copy number)."""
    with np.errstate(over="ignore"):
        key = _mixed(ids.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        return _mixed(key + copies.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03) + missing.astype(np.uint64))


class PerfectHash:
    """Sends ``n`` distinct keys to the numbers 0 to n - 1.

    Keys that have a place of a level's bit table to themselves are settled
    there; the others go on to the next level. A key's number is the count of
    set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        total = 0
        for bits in levels:
            counts = np.cumsum(bits, dtype=np.int64)
            self.before.append(total + counts - bits)
            total += int(counts[-1]) if len(counts) else 0

    @staticmethod
    def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (_mixed(keys + np.uint64(level) * np.uint64(0xA24BAED4963EE407)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(GAMMA * len(keys), 8)
            at = cls.place(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
            if len(levels) > 200:
                raise ValueError("keys are not distinct")
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some keys that were not built in, any number for the rest of those."""
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(zip(self.levels, self.before)):
            at = self.place(keys[open_], level, len(bits))
            here = bits[at]
            out[open_[here]] = before[at[here]]
            open_ = open_[~here]
        return out


@dataclass
class ShardIndex:
    """Where each document of one shard lies."""
    function: PerfectHash
    fingerprints: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, sizes: np.ndarray) -> ShardIndex:
        function = PerfectHash.build(keys)
        slots, starts = function.slots(keys), np.cumsum(sizes) - sizes
        out = [np.zeros(len(keys), t) for t in (np.uint32, np.int64, np.int64)]
        for table, values in zip(out, (keys & np.uint64(0xFFFFFFFF), starts, sizes)):
            table[slots] = values
        return cls(function, *out)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size in ids of each key; -1 for keys that are not stored."""
        if not len(self.starts):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        slots = self.function.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == (keys & np.uint64(0xFFFFFFFF)))
        return np.where(known, self.starts[slots], -1), np.where(known, self.sizes[slots], -1)

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, fingerprints=self.fingerprints, starts=self.starts, sizes=self.sizes,
                 lengths=np.array([len(b) for b in self.function.levels], np.int64),
                 bits=np.packbits(np.concatenate([*self.function.levels, np.zeros(0, bool)])))
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> ShardIndex:
        f = np.load(io.BytesIO(data))
        lengths = f["lengths"]
        bits = np.unpackbits(f["bits"], count=int(lengths.sum())).astype(bool)
        return cls(PerfectHash(np.split(bits, np.cumsum(lengths)[:-1]) if len(lengths) else []),
                   f["fingerprints"], f["starts"], f["sizes"])


@dataclass
class Store:
    """A written set of shards, in document order."""
    folder: str
    dtype: str
    first_ids: np.ndarray
    names: list[str]
    starts: np.ndarray


def write_store(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                doc_id: str = "doc_id", text: str = "text") -> Store:
    """Encodes ``docs`` with ``tokenizer`` (its JSON text) and writes shards and indexes to a new folder."""
    folder = folder or zones_for(spark, "token-files").uri("output", "shards")
    shared = spark.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(shared.value), TaskContext.get()
        end = np.array([end_id], encoder.dtype).tobytes()
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"{path}/shard-{task.partitionId():06d}"
        draft = f"{name}.{task.taskAttemptId()}.part"
        ids, missing, sizes = [], [], []
        with files.open_output_stream(f"{draft}.ids") as out:
            for batch in batches:
                ids.append(batch.column(0).fill_null(0).to_numpy())
                missing.append(batch.column(0).is_null().to_numpy(zero_copy_only=False))
                for at in range(0, batch.num_rows, 500):
                    for payload in encoder.encode(batch.column(1).slice(at, 500).to_pylist()):
                        out.write(payload + end)
                        sizes.append(len(payload) // encoder.dtype.itemsize + 1)
        if not sizes:
            files.delete_file(f"{draft}.ids")
            return
        ids, missing, sizes = np.concatenate(ids), np.concatenate(missing), np.array(sizes, np.int64)
        new = np.r_[True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])]
        copies = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        with files.open_output_stream(f"{draft}.index") as out:
            out.write(ShardIndex.build(keys_of(ids, missing, copies), sizes).dump())
        for kind in ("ids", "index"):
            files.move(f"{draft}.{kind}", f"{name}.{kind}")
        first = int(ids[~missing][0]) if not missing.all() else None
        yield pa.RecordBatch.from_pylist([{
            "part": task.partitionId(), "first_id": first, "n_ids": int(sizes.sum()), "dtype": encoder.dtype.str}],
            pa.schema([("part", pa.int64()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("dtype", pa.string())]))

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # One small row per shard.
    shards = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(write, "part long, first_id long, n_ids long, dtype string").collect())
    shards.sort(key=lambda s: s.part)
    sizes = np.array([s.n_ids for s in shards], np.int64)
    lowest = np.iinfo(np.int64).min
    return Store(folder, shards[0].dtype if shards else "<u2",
                 np.array([lowest if s.first_id is None else s.first_id for s in shards], np.int64),
                 [f"shard-{s.part:06d}" for s in shards], np.cumsum(sizes) - sizes)


def look_up(spark: SparkSession, keys: DataFrame, store: Store) -> DataFrame:
    """Reads documents back: ``start`` among all ids, ``n_tokens`` and ``ids_crc32`` of each key.

    ``keys`` has doc_id and copy (bigint). Keys that are not stored get nulls.
    Each shard's file is opened once, by the task that holds its keys.
    """
    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        at = np.searchsorted(store.first_ids, ids.fillna(np.iinfo(np.int64).min).astype("int64"), "right") - 1
        return pd.Series(np.maximum(at, 0).astype(np.int32))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(store.folder)
        opened, index, source = -1, None, None
        width = np.dtype(store.dtype).itemsize
        for batch in batches:
            shards, ids = batch.column(0).to_numpy(), batch.column(1)
            keys = keys_of(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False),
                           batch.column(2).to_numpy())
            start, size, crc = (np.full(len(keys), -1, np.int64) for _ in range(3))
            for shard in np.unique(shards) if store.names else []:
                if shard != opened:
                    name, opened = f"{path}/{store.names[shard]}", shard
                    with files.open_input_stream(f"{name}.index") as f:
                        index = ShardIndex.load(f.read())
                    source = files.open_input_file(f"{name}.ids")
                rows = np.flatnonzero(shards == shard)
                begins, sizes = index.find(keys[rows])
                for row, begin, n in zip(rows, begins.tolist(), sizes.tolist()):
                    if n >= 0:
                        payload = np.frombuffer(source.read_at(n * width, begin * width), store.dtype)
                        start[row], size[row] = store.starts[shard] + begin, n
                        crc[row] = zlib.crc32(payload.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([ids, batch.column(2), *(
                pa.array(v, mask=size < 0) for v in (start, size, crc))],
                names=["doc_id", "copy", "start", "n_tokens", "ids_crc32"])

    placed = keys.select(shard_of("doc_id").alias("shard"), F.col("doc_id").cast("long"), F.col("copy").cast("long"))
    return placed.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(
        read, "doc_id long, copy long, start long, n_tokens long, ids_crc32 long")


def document_keys(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The key (doc_id, copy) of every row."""
    return (docs.groupBy(F.col(doc_id).cast("long").alias("doc_id")).count()
            .select("doc_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("copy")))
