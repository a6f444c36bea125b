"""Helpers shared by the corpus operators.

A word is a maximal run of characters other than space and the five ASCII
control spaces (tab to carriage return). Nothing here gathers a table on the
driver: totals over an ordered table are taken per partition and joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.zones import zones_for

BLANK = r"[ \t\n\x0B\f\r]"
NOT_BLANK = r"[^ \t\n\x0B\f\r]"


def words_of(text: Column) -> Column:
    """The words of a text; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and later steps all see the same rows.
    """
    path = zones_for(df.sparkSession, f"corpus-{label}").uri("processed", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[Column], value: str, label: str) -> DataFrame:
    """Adds ``total_before``: the sum of ``value`` over all rows sorted before this one.

    ``order`` should tell rows apart. Each range partition sums its own rows;
    the sums of whole partitions (one small row each) give every partition's
    start. ``value`` must be a bigint column without nulls. Rows that tie keep
    one arbitrary order between them, fixed by the stored table.
    """
    own = Window.partitionBy("part_").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(df.repartitionByRange(*order).withColumn("part_", F.spark_partition_id())
                    .withColumn("local_", F.coalesce(F.sum(value).over(own), F.lit(0))), label)
    earlier = Window.orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part_").agg(F.sum(value).alias("sum_"))
              .select("part_", F.coalesce(F.sum("sum_").over(earlier), F.lit(0)).alias("start_")))
    # One row per partition: small whatever the table holds.
    return (placed.join(F.broadcast(starts), "part_")
            .withColumn("total_before", F.col("start_") + F.col("local_"))
            .drop("part_", "start_", "local_"))


def all_of(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)
