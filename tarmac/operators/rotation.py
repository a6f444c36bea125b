"""Aircraft rotations: each flight with what its aircraft did earlier the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac import presets


def rotations(flights: DataFrame, tail: str = "tail_number", target: str = presets.TARGET) -> DataFrame:
    """Add ``leg``, ``previous_record_id``, ``previous_delay``, ``connected`` and ``late_streak``.

    Legs of one aircraft and date are in the order of their scheduled
    departure, and each sees earlier ones only. Flights without a tail number
    belong to no aircraft: their columns are null, and they are spread by
    record id, as they may be many.
    """
    known = F.coalesce(F.col(tail) != "", F.lit(False))
    aircraft = [F.when(known, F.col(tail)), F.when(~known, F.col(presets.ROW_KEY)), F.col("FlightDate")]
    legs = Window.partitionBy(*aircraft).orderBy("CRSDepTime", presets.ROW_KEY)
    before = legs.rowsBetween(Window.unboundedPreceding, -1)
    rows = flights.withColumn("leg", F.row_number().over(legs))
    # The last earlier leg that was not late ends the streak.
    broken = F.max(F.when(~(F.coalesce(F.col(target) == 1, F.lit(False))), F.col("leg"))).over(before)
    added = {"previous_record_id": F.lag(presets.ROW_KEY).over(legs), "previous_delay": F.lag("ArrDelay").over(legs),
             "connected": F.lag("Dest").over(legs) == F.col("Origin"),
             "late_streak": (F.col("leg") - 1 - F.coalesce(broken, F.lit(0))).cast("int")}
    rows = rows.withColumns(added)
    return rows.withColumns({c: F.when(known, F.col(c)) for c in ("leg", *added)})
