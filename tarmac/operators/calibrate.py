"""Calibration: from model scores to observed probabilities (isotonic regression).

The calibrated value is the non-decreasing function of the score with the
smallest squared error against the labels. Plotting positives against rows,
both counted from the highest score down, it is the slope of the tightest
concave line above all points. Corners of that line are corners of the line of
their own stretch of scores too, so every bucket of scores first reduces its
points to corners, and one task per model joins these. Corners lie on whole
numbers, which leaves few: at most about n^(2/3) for n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.evaluate import running_counts, score_counts


def corners(points: list[tuple[int, int]]) -> list[int]:
    """Places in ``points``, sorted by x, of the corners of the concave line above them."""
    line: list[int] = []
    for i, (x, y) in enumerate(points):
        while len(line) > 1:
            (ax, ay), (bx, by) = points[line[-2]], points[line[-1]]
            # The last corner stays only if it lies above the way from the one before it to this point.
            if (by - ay) * (x - ax) > (y - ay) * (bx - ax):
                break
            line.pop()
        line.append(i)
    return line


def calibrate(scored: DataFrame, group: Sequence[str], score: str = "score", label: str = "label",
              buckets: int | None = None) -> DataFrame:
    """(group..., score, flights, delayed, calibrated) of every distinct score.

    Rows with a label other than 0 or 1 are ignored. ``buckets`` is the number
    of score ranges, as many as shuffle partitions by default.
    """
    group = list(group)
    counts = running_counts(score_counts(scored, group, score, label), group, buckets).select(
        *group, "bucket", "score", (F.col("pos") + F.col("neg")).alias("flights"), F.col("pos").alias("delayed"),
        (F.col("tp") + F.col("fp")).alias("x"), F.col("tp").alias("y"))

    def reduce_bucket(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("x")
        return part.iloc[corners(list(zip(part["x"].tolist(), part["y"].tolist())))]

    def join_buckets(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("x")
        points = [(0, 0), *zip(part["x"].tolist(), part["y"].tolist())]
        line = corners(points)
        slopes = [(points[b][1] - points[a][1]) / (points[b][0] - points[a][0]) for a, b in zip(line, line[1:])]
        return part.iloc[[i - 1 for i in line[1:]]].assign(slope=slopes)

    columns = counts.select(*group, "bucket", "x", "y")
    local = columns.groupBy(*group, "bucket").applyInPandas(reduce_bucket, columns.schema)
    line = local.groupBy(*group).applyInPandas(join_buckets, columns.schema.add("slope", "double"))
    # Every score takes the slope up to the next corner, in its own bucket or a lower one. The windows run towards
    # the row, from the far end: one that runs from the row to the end is read anew for each row.
    onwards = Window.partitionBy(*group, "bucket").orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, 0)
    lower = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = line.groupBy(*group, "bucket").agg(F.min_by("slope", "x").alias("slope"))
    later = counts.select(*group, "bucket").distinct().join(first, [*group, "bucket"], "left").select(
        *group, "bucket", F.last("slope", ignorenulls=True).over(lower).alias("later"))
    return (counts.join(line.select(*group, "bucket", "x", "slope"), [*group, "bucket", "x"], "left")
            .withColumn("slope", F.last("slope", ignorenulls=True).over(onwards))
            .join(later, [*group, "bucket"])
            .select(*group, "score", "flights", "delayed", F.coalesce("slope", "later").alias("calibrated")))
