"""Cleaning rules on hand-built rows, and the funnel's single-pass accounting."""

from pyspark.sql import functions as F

from tarmac.operators.clean import clean, cleaning_funnel, resolve_aliases

RAW = ("record_id long, Year int, Quarter int, Month int, DayofMonth int, DayOfWeek int, "
       "Reporting_Airline string, Origin string, Dest string, CRSDepTime int, CRSArrTime int, "
       "CRSElapsedTime double, Distance double, DistanceGroup int, ArrDel15 double, "
       "Cancelled double, Diverted double, Tail_Number string")


def _row(rid, **kw):
    base = dict(record_id=rid, Year=2015, Quarter=1, Month=1, DayofMonth=2, DayOfWeek=5,
                Reporting_Airline="AA", Origin="JFK", Dest="LAX", CRSDepTime=900, CRSArrTime=1200,
                CRSElapsedTime=300.0, Distance=2475.0, DistanceGroup=10, ArrDel15=1.0, Cancelled=0.0,
                Diverted=0.0, Tail_Number=None)
    base.update(kw)
    return tuple(base[k.split()[0]] for k in RAW.split(", "))


def _frame(spark):
    rows = [
        _row(1),                                  # kept (null in an unselected column)
        _row(2, Cancelled=1.0),                   # cancelled
        _row(3, Cancelled=None),                  # unknown flag: dropped
        _row(4, Diverted=1.0),                    # diverted
        _row(5, ArrDel15=None),                   # no target
        _row(6, CRSElapsedTime=float("nan")),     # NaN is incomplete
        _row(7, Origin=None),                     # null selected column
        _row(8, Distance=0.0),                    # bounds are exclusive
        _row(9, Distance=5000.0),
        _row(10, Distance=1.0, ArrDel15=0.0),     # kept
        _row(11, Distance=4999.0),                # kept
        _row(12, CRSElapsedTime=1000.0),          # duration upper bound
        _row(13, CRSElapsedTime=999.0),           # kept
        _row(14, CRSDepTime=2400, Reporting_Airline="aa "),  # kept exactly as given
        _row(14, CRSDepTime=2400, Reporting_Airline="aa "),  # a repeated row stays repeated
    ]
    return spark.createDataFrame(rows, RAW)


def test_clean_keeps_expected_rows(spark):
    out = clean(_frame(spark))
    assert sorted(r.record_id for r in out.collect()) == [1, 10, 11, 13, 14, 14]
    assert dict(out.dtypes)["ArrDel15"] == "int"
    assert "Tail_Number" not in out.columns and "Cancelled" not in out.columns
    row = out.where(F.col("record_id") == 14).first()
    assert row.CRSDepTime == 2400 and row.Reporting_Airline == "aa "


def test_funnel_charges_first_rule_and_adds_up(spark):
    f = {r.rule: (r.remaining, r.removed) for r in cleaning_funnel(_frame(spark)).collect()}
    assert f["cancelled"] == (13, 2)
    assert f["diverted"] == (12, 1)
    assert f["null_target"] == (11, 1)
    assert f["incomplete"] == (9, 2)
    assert f["distance"] == (7, 2)
    assert f["duration"] == (6, 1)
    assert f["duration"][0] == clean(_frame(spark)).count()


def test_alias_only_when_canonical_absent(spark):
    old = spark.createDataFrame([("AA",)], "UniqueCarrier string")
    both = spark.createDataFrame([("AA", "BB")], "UniqueCarrier string, Reporting_Airline string")
    aliases = {"Reporting_Airline": ["UniqueCarrier"]}
    assert resolve_aliases(old, aliases).columns == ["Reporting_Airline"]
    assert resolve_aliases(both, aliases).columns == ["UniqueCarrier", "Reporting_Airline"]


def test_legacy_text_columns(spark):
    schema = ("record_id long, Year int, Month int, DayofMonth int, DayOfWeek int, UniqueCarrier string, "
              "Origin string, Dest string, CRSDepTime int, CRSArrTime int, CRSElapsedTime string, "
              "Distance string, DistanceGroup int, Cancelled double, Diverted double, ArrDel15 string")
    base = [2014, 10, 1, 3, "AA", "JFK", "LAX", 900, 1200]
    rows = [
        (1, *base, "85.00", "1024.00", 5, 0.0, 0.0, "1.00"),
        (2, *base, " 85.00", "1024.00", 5, 0.0, 0.0, "0.00"),
        (3, *base, "x", "1024.00", 5, 0.0, 0.0, "0.00"),
        (4, *base, "85.00", "NaN", 5, 0.0, 0.0, "0.00"),
        (5, *base, "85.00", "0.00", 5, 0.0, 0.0, "0.00"),
        (6, *base, None, "1024.00", 5, 0.0, 0.0, "1.00"),
        (7, *base, "85.00", "1024.00", 5, 0.0, 0.0, None),
    ]
    out = clean(spark.createDataFrame(rows, schema))
    got = {r.record_id: (r.CRSElapsedTime, r.ArrDel15) for r in out.collect()}
    assert got == {1: (85.0, 1), 2: (85.0, 0)}
    assert "Quarter" not in out.columns and "Reporting_Airline" in out.columns
