"""Boundary cases of the scalar column functions and the derived features."""

from pyspark.sql import functions as F

from tarmac import presets
from tarmac.functions import columns as fc
from tarmac.operators.derive import derive


def _values(spark, values, expr, dtype="int"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_hhmm_hour_truncates(spark):
    assert _values(spark, [5, 1759, 2359, 2400, None], fc.hhmm_hour) == [0, 17, 23, 24, None]


def test_day_period_ranges_are_inclusive(spark):
    got = _values(spark, [4, 21, 24, None, 5, 11, 12, 16, 17, 20],
                  lambda c: fc.label_ranges(c, presets.DAY_PERIODS, presets.DAY_PERIOD_DEFAULT))
    assert got == ["Night", "Night", "Night", "Night", "Morning", "Morning", "Afternoon", "Afternoon",
                   "Evening", "Evening"]


def test_season_sets(spark):
    got = _values(spark, [12, 2, 3, 5, 6, 8, 9, 11, 13, None],
                  lambda c: fc.label_sets(c, presets.SEASONS, presets.SEASON_DEFAULT))
    assert got == ["Winter", "Winter", "Spring", "Spring", "Summer", "Summer", "Fall", "Fall", "Fall", "Fall"]


def test_flags(spark):
    assert _values(spark, [6, 7, 1, 5, None], lambda c: fc.flag_in(c, [6, 7])) == [1, 1, 0, 0, 0]
    assert _values(spark, [1500.0, None, 1501.0], lambda c: fc.flag_above(c, 1500), "double") == [0, 0, 1]


def test_route_skips_null_parts(spark):
    df = spark.createDataFrame([("JFK", "LAX"), ("JFK", None), ("jfk", "LAX")], "o string, d string")
    got = [r[0] for r in df.select(fc.composite_key(["o", "d"])).collect()]
    assert got == ["JFK-LAX", "JFK", "jfk-LAX"]


def test_text_numbers(spark):
    got = _values(spark, ["1.00", " 85.00", "x", None, "NaN", "0.00"],
                  lambda c: fc.as_double(c, __import__("pyspark.sql.types", fromlist=["StringType"]).StringType()),
                  "string")
    assert got[:4] == [1.0, 85.0, None, None] and got[4] != got[4] and got[5] == 0.0
    from pyspark.sql.types import StringType
    assert _values(spark, ["1.00", "0.00", "x", None, "1.00d", "0x1p3", "NaN", "1f"],
                   lambda c: fc.as_int(c, StringType()), "string") == [1, 0, None, None, None, None, None, None]


def test_derive_adds_seven_columns(spark):
    df = spark.createDataFrame(
        [(2400, 5, 12, 6, "JFK", "LAX", 1501.0), (455, 1759, 3, 1, "BOS", "jfk", 1500.0)],
        "CRSDepTime int, CRSArrTime int, Month int, DayOfWeek int, Origin string, Dest string, Distance double")
    rows = derive(df).collect()
    assert [(r.DepHour, r.DayPeriod, r.IsWeekend, r.Route, r.Season, r.ArrHour, r.IsLongHaul) for r in rows] == [
        (24, "Night", 1, "JFK-LAX", "Winter", 0, 1), (4, "Night", 0, "BOS-jfk", "Spring", 17, 0)]
