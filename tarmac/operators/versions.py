"""Re-delivered records: exact copies, flight versions and upserts.

A delivered line carries a load id (``record_id``); copies of one line share
it and are identical. A flight is identified by its schedule key and may be
re-delivered under new load ids with corrected values; the latest landing
wins, ties broken by the larger load id.

All operators are aggregations, partially combined before their shuffle, so
a key holding a large share of the rows only sends one partial per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import presets

# Rows that one task groups. Whole flight records take about 1 kB each in a task's memory.
TASK_ROWS = 250_000


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, about ``TASK_ROWS`` rows in a partition.

    More rows then mean more tasks, not larger ones, however well their files are compressed.
    """
    wanted = -(-df.count() // TASK_ROWS)
    return df.repartition(wanted, *keys) if wanted > 1 else df


def dedup_records(df: DataFrame, key: str = presets.ROW_KEY, copies_identical: bool = True) -> DataFrame:
    """One row per distinct ``key``.

    When rows sharing the key are identical copies (as delivered load ids
    are), a hash ``distinct`` over all columns gives exactly that and is
    combined map-side; otherwise one arbitrary row per key is kept with
    ``dropDuplicates`` (a sort-based aggregate).
    """
    df = dealt(df, key)
    return df.distinct() if copies_identical else df.dropDuplicates([key])


def _latest_struct(order: Sequence[str], payload: Sequence[str]):
    # Struct ordering is lexicographic: the order columns decide, payload rides along.
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                    *[F.col(c) for c in payload])


def latest_versions(df: DataFrame, key: Sequence[str] = tuple(presets.FLIGHT_KEY),
                    payload: Sequence[str] = tuple(presets.VERSION_COLUMNS),
                    order: Sequence[str] = ("landed_at", "record_id"),
                    id_col: str = presets.ROW_KEY) -> DataFrame:
    """One row per flight: the payload of its latest version and ``versions``,
    the number of distinct load ids. Independent of delivery order."""
    key, payload = list(key), list(payload)
    best = df.groupBy(*key).agg(F.max(_latest_struct(order, payload)).alias("b"),
                                F.count_distinct(id_col).alias("versions"))
    return best.select(*key, *[F.col(f"b.{c}").alias(c) for c in payload],
                       F.col("versions").cast("long"))


def redeliveries(df: DataFrame, key: Sequence[str] = tuple(presets.FLIGHT_KEY),
                 id_col: str = presets.ROW_KEY, target: str = presets.TARGET) -> DataFrame:
    """Flights delivered under more than one load id, with first and last
    landing time and whether the target differs between their rows (null
    counts as a value of its own)."""
    key = list(key)
    g = dealt(df, *key, id_col).groupBy(*key).agg(
        F.count_distinct(id_col).alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(target).alias("lowest"),
        F.max(target).alias("highest"),
        F.max(F.col(target).isNull().cast("int")).alias("has_null"))
    return g.where(F.col("versions") > 1).select(
        *key, F.col("versions").cast("long"), "first_landed_at", "last_landed_at",
        (F.col("lowest").isNotNull() & ((F.col("lowest") != F.col("highest")) | (F.col("has_null") == 1))).alias(
            "target_changed"))


def new_ids(seen: DataFrame, updates: DataFrame, key: Sequence[str] = tuple(presets.FLIGHT_KEY),
            id_col: str = presets.ROW_KEY) -> DataFrame:
    """The distinct (key..., id) pairs of ``updates`` that are not in ``seen``; nulls count as equal."""
    pair = [*key, id_col]
    both = (seen.select(*pair, F.lit(False).alias("new"))
            .unionByName(updates.select(*pair, F.lit(True).alias("new"))))
    return both.groupBy(*pair).agg(F.min("new").alias("new")).where("new").drop("new")


def with_updates(current: DataFrame, new: DataFrame, updates: DataFrame,
                 key: Sequence[str] = tuple(presets.FLIGHT_KEY),
                 payload: Sequence[str] = tuple(presets.VERSION_COLUMNS),
                 order: Sequence[str] = ("landed_at", "record_id")) -> DataFrame:
    """``current`` after ``updates``, whose ids not met before are ``new`` (see :func:`new_ids`).

    Stored rows, updates and new ids meet in one aggregate, without a join.
    """
    key, payload = list(key), list(payload)
    version = _latest_struct(order, payload).alias("b")
    rows = (current.select(*key, version, F.col("versions").cast("long").alias("versions"))
            .unionByName(updates.select(*key, version, F.lit(0).cast("long").alias("versions")))
            .unionByName(new.select(*key, F.lit(1).cast("long").alias("versions")), allowMissingColumns=True))
    merged = rows.groupBy(*key).agg(F.max("b").alias("b"), F.sum("versions").alias("versions"))
    return merged.select(*key, *[F.col(f"b.{c}").alias(c) for c in payload], "versions")


def merge_latest(current: DataFrame, seen: DataFrame, updates: DataFrame,
                 key: Sequence[str] = tuple(presets.FLIGHT_KEY),
                 payload: Sequence[str] = tuple(presets.VERSION_COLUMNS),
                 order: Sequence[str] = ("landed_at", "record_id"),
                 id_col: str = presets.ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """Upsert ``updates`` into a current-versions table.

    ``current`` holds (key..., payload..., versions) and ``seen`` the distinct
    (key..., id) pairs merged so far. New flights are inserted; a stored row is
    replaced only by a later version. Only ids not met before are counted, so
    replaying a batch changes nothing. Returns the new (current, seen).
    """
    new = new_ids(seen, updates, key, id_col)
    return with_updates(current, new, updates, key, payload, order), seen.select(*key, id_col).unionByName(new)
