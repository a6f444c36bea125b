"""How differently two tables are distributed, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def column_drift(current: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, distance, unseen_pct) of ``other`` against ``current``.

    ``distance`` lies between 0 and 1: half the summed difference of the
    shares of each value for text, the largest difference of the shares up to
    a value for numbers. ``unseen_pct`` is the percentage of ``other`` whose
    value ``current`` lacks. Both are null if a table is empty. Values must
    not be null.
    """
    text = {f.name for f in current.schema.fields if isinstance(f.dataType, StringType)}

    def long(df: DataFrame, name: str) -> DataFrame:
        """One row for each distinct value; identical values are counted before any shuffle."""
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), (F.col(c) if c in text else F.lit("")).alias("word"),
                                   (F.lit(0.0) if c in text else F.col(c).cast("double")).alias("number")) for c in columns])
        return df.select(F.inline(cells)).groupBy("column_name", "word", "number").agg(F.count("*").alias(name))

    both = long(current, "a").join(long(other, "b"), ["column_name", "word", "number"], "full").fillna(0, ["a", "b"])
    column = Window.partitionBy("column_name")
    upto = column.orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    share = lambda n, w: F.try_divide(F.sum(n).over(w).cast("double"), F.sum(n).over(column))
    gaps = both.withColumns({"below": F.abs(share("a", upto) - share("b", upto)),
                             "apart": F.abs(F.try_divide(F.col("a").cast("double"), F.sum("a").over(column))
                                            - F.try_divide(F.col("b").cast("double"), F.sum("b").over(column)))})
    found = gaps.groupBy("column_name").agg(
        F.when(F.col("column_name").isin(list(text)), F.sum("apart") / 2).otherwise(F.max("below")).alias("distance"),
        F.when(F.sum("a") > 0, F.try_divide(F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0)) * 100.0, F.sum("b"))).alias("unseen_pct"))
    listed = current.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(found, "column_name", "left")
