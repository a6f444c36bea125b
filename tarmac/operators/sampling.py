"""Train/test split and undersampling of the majority class.

Each row draws two independent uniforms with ``rand(seed)`` in the same
narrow projection as the scan, before any shuffle. Spark seeds ``rand`` per
partition, so a recomputation after a lost executor sees the same scan
partition and redraws the same values; callers store the result (see
:func:`tarmac.plans.modelling`) so later stages never depend on recomputing
it. Repeated input rows draw separately, as the split is per row.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import presets

# Spark seeds each partition with seed + partition number, so two draws need seeds
# further apart than any table has partitions.
SEED_GAP = 1 << 40


def with_draws(df: DataFrame, seed: int = presets.SEED) -> DataFrame:
    """Add ``u_split`` and ``u_sample``, independent uniforms in [0, 1)."""
    return df.withColumns({"u_split": F.rand(seed), "u_sample": F.rand(seed + SEED_GAP)})


def assign_split(df: DataFrame, test_fraction: float = presets.TEST_FRACTION) -> DataFrame:
    """``split`` is 'test' with probability ``test_fraction``, else 'train' (not stratified)."""
    return df.withColumn("split", F.when(F.col("u_split") < test_fraction, "test").otherwise("train"))


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row (n0, n1, ratio) over train rows; ratio = min(1, n1 / max(1, n0))."""
    train = df.where(F.col("split") == "train")
    c = train.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    return c.select(F.col("n0").cast("long"), F.col("n1").cast("long"),
                    F.least(F.lit(1.0), F.col("n1") / F.greatest(F.col("n0"), F.lit(1))).alias("ratio"))


def mark_kept(df: DataFrame, ratio: float, label: str = "label") -> DataFrame:
    """``kept``: every train positive, each train negative with probability
    ``ratio``; other labels are dropped from training; null for test rows."""
    keep = F.when(F.col(label) == 1, True).when(F.col(label) == 0, F.col("u_sample") < ratio).otherwise(False)
    return df.withColumn("kept", F.when(F.col("split") == "train", keep))


def balance_classes(df: DataFrame, label: str) -> DataFrame:
    """Train rows undersampled until each class is about as large as the smallest one present.

    ``df`` has ``split`` and ``u_sample``; one count per class reaches the driver.
    """
    train = df.where(F.col("split") == "train")
    sizes = {r[label]: r["count"] for r in train.groupBy(label).count().collect()}
    keep = F.lit(False)
    for value, n in sizes.items():
        keep = keep | ((F.col(label) == value) & (F.col("u_sample") < min(sizes.values()) / n))
    return train.where(keep)


def numbered(df: DataFrame, path: str, seed: int = presets.SEED) -> DataFrame:
    """``df`` stored at ``path`` in random order, with ``place`` from 0 to the number of rows less one.

    Rows are numbered within their partition; the sizes of the partitions (one
    small row each) give each its start.
    """
    drawn = df.withColumn("draw", F.rand(seed)).repartitionByRange("draw").sortWithinPartitions("draw")
    part = F.spark_partition_id()
    # The id counts rows from 0 in its low 33 bits.
    drawn.drop("draw").select("*", part.alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")) \
        .write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return stored.join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("at")).drop("part", "start", "at")


def permuted(df: DataFrame, columns: Sequence[str], name: str = "column_name", seed: int = presets.SEED) -> DataFrame:
    """For each of ``columns`` all rows of ``df``, with the values of that column dealt anew among them.

    ``df`` comes from :func:`numbered`. As its order is random, taking each
    value from a fixed number of places further on, around the end, is a random
    permutation; no task sees a whole column. ``name`` says which column moved.
    Both sides are sorted and merged: Spark would take the repeated rows for as
    few as ``df`` has and broadcast them.
    """
    n = max(df.count(), 1)
    draw = random.Random(seed)
    shift = F.array(*[F.struct(F.lit(c).alias(name), F.lit(draw.randrange(1, n) if n > 1 else 0).cast("long").alias("by"))
                      for c in columns])
    given = (df.select("place", F.struct(*columns).alias("given"), F.inline(shift))
             .select(((F.col("place") + F.col("by")) % n).alias("place"), name, "given"))
    own = [F.when(F.col(name) == c, F.col(f"given.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in df.columns]
    return df.join(given.hint("merge"), "place").select(name, *own)
