"""Queries without a SQL statement, checked against plain-Python versions.

Each test recomputes a result from the stored tables with pandas, pyarrow,
zipfile and a hand-written MurmurHash3, following the rules in the
docstrings of the library, and compares it with the Spark job.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import os
import re
import zipfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.operators import vectorize as vec
from tarmac.plans import flights, modelling, scoring

# ---------------------------------------------------------------- helpers


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Signed 32-bit MurmurHash3 (x86) of ``data``."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data)
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail, k = data[n - n % 4:], 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if tail:
        k ^= tail[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        h ^= (k * c2) & mask
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def slot_of(column: str, value: str, slots: int = presets.HASH_SLOTS) -> int:
    return murmur3_32(f"{column}={value}".encode("utf-8")) % slots


def split_fields(text: str) -> list[str]:
    """Split at commas outside double quotes, then drop surrounding quotes."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


_INT = re.compile(r"^\s*[+-]?\d+\s*$")
_DEC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def typed(text: str | None, kind: str):
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind == "int":
        if not _INT.match(text):
            return None
        v = int(text)
        return v if -2**31 <= v < 2**31 else None
    if kind == "double":
        return float(text) if _DEC.match(text) else None
    if kind == "date":
        if not _DATE.match(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    raise ValueError(kind)


def parse_file(lines: list[tuple[int, str]]) -> list[tuple]:
    """Typed rows of one file's (line_no, line) pairs, or [] if its header is wrong."""
    text = {no: line[:-1] if line.endswith("\r") else line for no, line in lines}
    if text.get(1) != presets.EXPORT_HEADER:
        return []
    out = []
    for no in sorted(text):
        if no == 1 or text[no] == "":
            continue
        f = split_fields(text[no])
        vals = [typed(f[i] if i < len(f) else None, k) for i, (_, k) in enumerate(presets.EXPORT_COLUMNS)]
        out.append((no, *vals))
    return out


def _cells(rows):
    def cell(v):
        if v is None:
            return ("null",)
        if isinstance(v, float):
            return ("nan",) if math.isnan(v) else ("f", round(v, 9))
        return ("v", v)
    return sorted(tuple(cell(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    """The sf0.01 tables and the small tables with nulls, repeats and repeated keys."""
    return os.path.join(data_root, request.param)


# ---------------------------------------------------------------- ingest


def _archive_outcome(content: bytes):
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        member = next((m for m in zf.namelist() if "On_Time" in m and m.endswith(".csv")), None)
        if member is None:
            return ("no_member", None, None, None)
        data = zf.read(member).decode("utf-8", errors="replace")
    except Exception:
        return ("corrupt", None, None, None)
    lines = data.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    count = sum(1 for ln in lines[1:] if (ln[:-1] if ln.endswith("\r") else ln) != "")
    return ("landed", member, count, lines)


# ---------------------------------------------------------------- profile and schema


def test_profile_and_schema_listing_match_pyarrow(spark, folder):
    path = os.path.join(folder, "flight_legs.parquet")
    schema = pq.read_schema(path)
    table = pq.read_table(path)
    short = {"int32": "int", "int64": "bigint", "double": "double", "string": "string",
             "large_string": "string", "date32[day]": "date"}
    listing = [(r.position, r.name, r.type) for r in flights.raw_schema_listing(spark, folder).collect()]
    assert [(p, n) for p, n, _ in listing] == [(i, f.name) for i, f in enumerate(schema, start=1)]
    for (_, name, t), f in zip(listing, schema):
        assert t == short.get(str(f.type), "timestamp" if str(f.type).startswith("timestamp") else "?")
    prof = flights.profile_raw_flights(spark, folder).first()
    keys = [c for c in presets.PROFILE_COLUMNS if c in schema.names]
    assert prof.total_rows == table.num_rows and prof.total_cols == len(schema.names)
    assert prof.key_columns == keys
    assert prof.null_counts == {c: table.column(c).null_count for c in keys}


# ---------------------------------------------------------------- vectors


def _enriched_pandas(spark, folder):
    return flights.enriched_rows(spark, folder).toPandas()


def test_hashed_slots_match_python_murmur(spark, sf0001):
    enriched = _enriched_pandas(spark, sf0001).drop_duplicates("record_id")
    want = {}
    for _, row in enriched.iterrows():
        for c in presets.HASHED_FEATURES:
            if row[c] is not None:
                key = (int(row.record_id), slot_of(c, row[c]))
                want[key] = want.get(key, 0.0) + 1.0
    got = {(r.record_id, r.slot): r.weight for r in modelling.hashed_category_slots(spark, sf0001).collect()}
    assert got == want


def test_fixture_hash_slots():
    assert [slot_of(c, v) for c, v in [("Origin", "JFK"), ("Dest", "LAX"), ("Route", "JFK-LAX"),
                                        ("Season", "Winter"), ("DayPeriod", "Morning"),
                                        ("Reporting_Airline", "AA")]] == [97, 137, 157, 210, 158, 136]


def _raw_matrix(enriched: pd.DataFrame) -> np.ndarray:
    x = np.zeros((len(enriched), len(presets.NUMERIC_FEATURES) + presets.HASH_SLOTS))
    for j, c in enumerate(presets.NUMERIC_FEATURES):
        x[:, j] = enriched[c].astype(float).to_numpy()
    base = len(presets.NUMERIC_FEATURES)
    for i, (_, row) in enumerate(enriched.iterrows()):
        for c in presets.HASHED_FEATURES:
            x[i, base + slot_of(c, row[c])] += 1.0
    return x


def test_slot_stddev_and_scaled_vectors_match_numpy(spark, sf0001):
    enriched = _enriched_pandas(spark, sf0001)
    x = _raw_matrix(enriched)
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    got = {r.slot: (r.mean, r.stddev) for r in modelling.feature_slot_stddev(spark, sf0001).collect()}
    assert np.allclose([got[i][0] for i in range(310)], mean, rtol=1e-9, atol=1e-12)
    assert np.allclose([got[i][1] for i in range(310)], std, rtol=1e-9, atol=1e-12)
    vecs = {r.record_id: (r.features, r.label) for r in modelling.build_feature_vectors(spark, sf0001).collect()}
    scaled = np.where(std > 0, x / np.where(std > 0, std, 1.0), 0.0)
    for i, rid in enumerate(enriched.record_id):
        f, label = vecs[int(rid)]
        assert np.allclose(f, scaled[i], rtol=1e-9, atol=1e-12)
        assert label == float(enriched.ArrDel15.iloc[i])


# ---------------------------------------------------------------- scores


def test_binned_auc_within_bound_on_stored_scores(spark, sf001):
    exact = {r.model: r.auc for r in scoring.roc_auc_exact(spark, sf001).collect()}
    for r in scoring.roc_auc_binned(spark, sf001).collect():
        assert abs(r.auc - exact[r.model]) <= 0.002


def test_split_laws_at_scale(spark, sf01):
    split = modelling.split_and_balance(spark, sf01)
    clean = flights.clean_rows(spark, sf01)
    stats = split.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("split") == "test").alias("test"),
                      F.count_if((F.col("split") == "train") & (F.col("label") == 0)).alias("n0"),
                      F.count_if((F.col("split") == "train") & (F.col("label") == 1)).alias("n1"),
                      F.count_if(F.col("kept") & (F.col("label") == 0)).alias("kept0"),
                      F.count_if((F.col("split") == "test") & F.col("kept").isNotNull()).alias("bad")).first()
    assert stats.n == clean.count() >= 100_000
    assert abs(stats.test / stats.n - 0.2) <= 0.01
    assert abs(stats.kept0 - min(stats.n0, stats.n1)) <= 0.05 * min(stats.n0, stats.n1)
    assert stats.bad == 0


def test_feature_vectors_have_310_slots(spark, sf0001):
    feats = modelling.build_feature_vectors(spark, sf0001)
    assert {r[0] for r in feats.select(F.size("features")).distinct().collect()} == {310}
    assert vec.manifest(spark).count() == 310
    assert {r.label for r in feats.select("label").distinct().collect()} <= {0.0, 1.0}


def test_ratio_and_summary_laws_at_scale(spark, sf01):
    clean = flights.clean_rows(spark, sf01)
    classes = {r[0]: r[1] for r in clean.groupBy("ArrDel15").count().collect()}
    p, n = classes.get(1, 0), classes.get(0, 0)
    total = p + n
    ratio = modelling.sampling_ratio(spark, sf01).first()
    assert total >= 100_000
    assert ratio.ratio == min(1.0, ratio.n1 / max(1, ratio.n0))
    assert abs((ratio.n0 + ratio.n1) - 0.8 * total) <= 0.01 * 0.8 * total
    assert abs(ratio.ratio - (1.0 if p >= n else p / n)) <= 0.03 * (1.0 if p >= n else p / n)
    summary = modelling.dataset_summary(spark, sf01).first()
    raw = pq.read_metadata(os.path.join(sf01, "flight_legs.parquet"))
    assert (summary.raw_rows, summary.raw_cols, summary.clean_rows) == (raw.num_rows, raw.num_columns, total)
    assert abs(summary.test_rows - 0.2 * total) <= 0.01 * 0.2 * total
    split = modelling.split_and_balance(spark, sf01)
    train_pos = split.where("split = 'train' AND label = 1").count()
    assert abs(summary.train_rows - 2 * train_pos) <= 0.05 * 2 * train_pos
