"""Feature vectors: hashed slots, layout, scaling and slot statistics."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tarmac.operators import vectorize as vec

# Slots of 'column=value' under MurmurHash3 (x86 32-bit, seed 42) modulo 300,
# as computed by MLlib's FeatureHasher.
KNOWN_SLOTS = {("Origin", "JFK"): 97, ("Dest", "LAX"): 137, ("Route", "JFK-LAX"): 157,
               ("Season", "Winter"): 210, ("DayPeriod", "Morning"): 158, ("Reporting_Airline", "AA"): 136}


def _enriched(spark):
    return spark.createDataFrame(
        [(1, 1, 2, 5, 9, 12, 300.0, 2475.0, 1, 1, 10, "AA", "JFK", "LAX", "JFK-LAX", "Morning", "Winter", 1),
         (2, 1, 3, 6, 9, 12, 300.0, 2475.0, 1, 1, 10, "AA", "JFK", "LAX", "JFK-LAX", "Morning", "Winter", 0),
         (3, 2, 4, 7, 17, 19, 150.0, 900.0, 1, 0, 4, "AA", "BOS", "JFK", "BOS-JFK", "Evening", "Winter", 1)],
        "record_id long, Month int, DayofMonth int, DayOfWeek int, DepHour int, ArrHour int, "
        "CRSElapsedTime double, Distance double, IsWeekend int, IsLongHaul int, DistanceGroup int, "
        "Reporting_Airline string, Origin string, Dest string, Route string, DayPeriod string, "
        "Season string, ArrDel15 int")


def test_known_hash_slots(spark):
    slots = {r.slot for r in vec.hashed_slots(_enriched(spark)).where("record_id = 1").collect()}
    assert slots == set(KNOWN_SLOTS.values())
    weights = [r.weight for r in vec.hashed_slots(_enriched(spark)).collect()]
    assert all(1.0 <= w <= 6.0 for w in weights)


def test_layout_and_scaling(spark):
    df = _enriched(spark)
    model = vec.feature_pipeline().fit(df)
    out = vec.to_labeled(model.transform(df)).select("record_id", vector_to_array("features").alias("f"), "label")
    rows = {r.record_id: r for r in out.collect()}
    assert len(rows[1].f) == 310 and rows[1].label == 1.0
    # Month is 1, 1, 2: sample std 0.57735; the weekend flag is constant 1: scaled to 0.
    assert rows[3].f[0] == pytest.approx(2 / (1 / 3) ** 0.5)
    assert rows[1].f[7] == 0.0
    assert rows[1].f[10 + KNOWN_SLOTS[("Reporting_Airline", "AA")]] == 0.0
    assert rows[1].f[10 + KNOWN_SLOTS[("Origin", "JFK")]] > 0


def test_constant_slot_scales_to_zero(spark):
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([2.0, 5.0]),),
                                (Vectors.dense([3.0, 5.0]),)], ["features_raw"])
    scaled = StandardScaler(inputCol="features_raw", outputCol="s", withMean=False).fit(df).transform(df)
    assert [list(r.s) for r in scaled.collect()] == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_slot_statistics(spark):
    stats = {r.slot: (r.mean, r.stddev) for r in vec.slot_statistics(vec.unscaled(_enriched(spark))).collect()}
    assert len(stats) == 310
    assert stats[0] == pytest.approx((4 / 3, (1 / 3) ** 0.5))
    assert stats[7] == (1.0, 0.0)
    single = vec.slot_statistics(vec.unscaled(_enriched(spark).where(F.col("record_id") == 1)))
    assert all(r.stddev == 0.0 for r in single.collect())


def test_manifest(spark):
    m = vec.manifest(spark).orderBy("slot").collect()
    assert len(m) == 310 and m[0].name == "Month" and m[9].name == "DistanceGroup"
    assert {r.name for r in m[10:]} == {"hashed_categorical"}
