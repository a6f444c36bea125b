"""Late-arrival shares and completion rates by any grouping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.functions.columns import pct


def delay_share(df: DataFrame, by: Sequence[str], target: str = presets.TARGET) -> DataFrame:
    """(by..., flights, on_time, delayed, delayed_pct) over clean rows.

    ``delayed`` counts target = 1 and ``on_time`` the rest. The grouped count
    is combined map-side before the shuffle, so a hub airport or a dominant
    carrier only sends one partial row per task.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("flights"),
                                 F.count_if(F.col(target) == 1).alias("delayed"))
    return counts.select(*by, F.col("flights").cast("long"),
                         (F.col("flights") - F.col("delayed")).cast("long").alias("on_time"),
                         F.col("delayed").cast("long"),
                         pct("delayed", "flights").alias("delayed_pct"))


def ranked_shares(df: DataFrame, within: str, member: str, least: int = 10) -> DataFrame:
    """Late share of each ``member`` of ``within``, with its ``rank`` from the latest on.

    Members with fewer than ``least`` flights have no rank. Equal shares go by
    member, in code-point order.
    """
    enough = F.col("flights") >= least
    order = Window.partitionBy(within, enough).orderBy(F.desc("delayed_pct"), member)
    return delay_share(df, [within, member]).drop("on_time").withColumn(
        "rank", F.when(enough, F.row_number().over(order)))


def shares_by_spelling(df: DataFrame, column: str, name: str) -> DataFrame:
    """Late share per value of ``column`` without outer spaces and in upper case, called ``name``.

    ``spellings`` counts the values as given, and ``split_flights`` the rows
    that would fall into other groups without this. Null is a group of its own.
    """
    given = delay_share(df.withColumn("given", F.col(column)), ["given"])
    groups = given.groupBy(F.upper(F.trim("given")).alias(name)).agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"), F.count("given").alias("spellings"),
        (F.sum("flights") - F.max("flights")).alias("split_flights"))
    return groups.select(name, "flights", "delayed", pct("delayed", "flights").alias("delayed_pct"), "spellings", "split_flights")


def completion_rates(df: DataFrame, by: Sequence[str], flags: Sequence[str] = ("Cancelled", "Diverted")) -> DataFrame:
    """(by..., rows, cancelled, diverted, unknown, cancelled_pct, diverted_pct) over raw rows.

    A flag counts when it equals 1; ``unknown`` counts rows where any flag is null.
    """
    cancelled, diverted = flags
    counts = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(cancelled) == 1).alias("cancelled"),
        F.count_if(F.col(diverted) == 1).alias("diverted"),
        F.count_if(F.col(cancelled).isNull() | F.col(diverted).isNull()).alias("unknown"))
    return counts.select(*by, *[F.col(c).cast("long") for c in ("rows", "cancelled", "diverted", "unknown")],
                         pct("cancelled", "rows").alias("cancelled_pct"),
                         pct("diverted", "rows").alias("diverted_pct"))


def class_balance(df: DataFrame, target: str = presets.TARGET, positive: int = 1,
                  names: tuple[str, str] = ("delayed", "on-time")) -> DataFrame:
    """(target, class_name, n, pct) per target value present, ascending."""
    from tarmac.operators.profile import with_total
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("n"))
    return with_total(counts, "n").select(
        F.col(target), F.when(F.col(target) == positive, names[0]).otherwise(names[1]).alias("class_name"),
        F.col("n").cast("long"), pct("n", "total").alias("pct")).orderBy(target)


def cancellation_causes(df: DataFrame, by: Sequence[str], code: str = "CancellationCode",
                        flag: str = "Cancelled") -> DataFrame:
    """(by..., code, cancelled, pct_of_cancelled): cancelled rows per cause code
    (null is a group), with the code's share of the group's cancellations."""
    counts = (df.where(F.col(flag) == 1).groupBy(*by, code)
              .agg(F.count(F.lit(1)).alias("cancelled")))
    total = F.sum("cancelled").over(Window.partitionBy(*by))
    return counts.select(*by, code, F.col("cancelled").cast("long"),
                         pct("cancelled", total).alias("pct_of_cancelled"))


def delay_minutes_by_cause(df: DataFrame, by: Sequence[str], causes: Sequence[str],
                           target: str = presets.TARGET) -> DataFrame:
    """(by..., delayed_flights, <cause>_minutes...) over delayed arrivals.

    Cause minutes are summed with nulls and NaN counting as zero, so a flight
    without a cause breakdown still counts as delayed."""
    sums = [F.sum(F.when(F.isnan(c) | F.col(c).isNull(), 0.0).otherwise(F.col(c))).alias(f"{c}_minutes")
            for c in causes]
    return (df.where(F.col(target) == 1).groupBy(*by)
            .agg(F.count(F.lit(1)).cast("long").alias("delayed_flights"), *sums))
