"""Property tests on generated rows: funnel accounting, ROC shape, metric identities."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.operators import evaluate as ev
from tarmac.operators.clean import clean, cleaning_funnel

RAW = ("record_id long, Year int, Quarter int, Month int, DayofMonth int, DayOfWeek int, "
       "Reporting_Airline string, Origin string, Dest string, CRSDepTime int, CRSArrTime int, "
       "CRSElapsedTime double, Distance double, DistanceGroup int, ArrDel15 double, "
       "Cancelled double, Diverted double")

flag = st.sampled_from([0.0, 0.0, 0.0, 1.0, None])
num = st.one_of(st.floats(-10, 6000, allow_nan=False), st.just(float("nan")), st.none(),
                st.sampled_from([0.0, 1000.0, 5000.0]))
row = st.tuples(st.integers(1, 50), flag, flag, st.sampled_from([0.0, 1.0, None]), num, num,
                st.sampled_from(["AA", None, "bb "]))


@settings(max_examples=12, deadline=None)
@given(st.lists(row, min_size=0, max_size=30))
def test_funnel_accounts_for_every_row(spark, rows):
    data = [(rid, 2015, 1, 1, 2, 5, carrier, "JFK", "LAX", 900, 1200, el, dist, 3, target, canc, div)
            for rid, canc, div, target, el, dist, carrier in rows]
    df = spark.createDataFrame(data, RAW)
    steps = cleaning_funnel(df).orderBy("step").collect()
    remaining = [s.remaining for s in steps]
    assert remaining == sorted(remaining, reverse=True)
    assert sum(s.removed for s in steps) == len(data) - remaining[-1]
    assert remaining[-1] == clean(df).count()


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 1)), min_size=2, max_size=40))
def test_roc_is_monotone_from_origin_to_one(spark, data):
    scored = spark.createDataFrame([("m", s / 9.0, float(l), float(s > 4)) for s, l in data],
                                   "model string, score double, label double, prediction double")
    pts = [(r.rank, r.threshold, r.fpr, r.tpr) for r in ev.roc_curve(scored, ["model"]).orderBy("rank").collect()]
    labels = {l for _, l in data}
    if labels != {0, 1}:
        assert pts == []
        return
    assert pts[0] == (0, math.inf, 0.0, 0.0)
    assert (pts[-1][2], pts[-1][3]) == (1.0, 1.0)
    assert [p[0] for p in pts] == list(range(len(pts)))
    for a, b in zip(pts, pts[1:]):
        assert b[1] < a[1] and b[2] >= a[2] and b[3] >= a[3]


@settings(max_examples=20, deadline=None)
@given(st.tuples(*[st.integers(0, 10_000)] * 4).filter(lambda t: sum(t) > 0))
def test_recall_equals_accuracy(spark, counts):
    cm = spark.createDataFrame([("m", *counts)], "model string, tn long, fp long, fn long, tp long")
    m = ev.metrics_from_confusion(cm, places=None).first()
    assert abs(m.recall - m.accuracy) < 1e-12
    assert 0.0 <= m.precision <= 1.0 and 0.0 <= m.f1_score <= 1.0
