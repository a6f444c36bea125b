"""Isotonic calibration and distribution distances against their definitions."""

import random
import re

import pytest

from tarmac.operators.calibrate import calibrate
from tarmac.operators.drift import column_drift
from tarmac.plans import scoring
from tarmac.plans.flights import clean_rows


def _isotonic(rows):
    scores = sorted({s for s, _ in rows})
    mean = {}
    for i, a in enumerate(scores):
        n = late = 0
        for b in scores[i:]:
            labels = [y for s, y in rows if s == b]
            n, late = n + len(labels), late + sum(labels)
            mean[a, b] = late / n
    return {s: max(min(mean[a, b] for b in scores if b >= s) for a in scores if a <= s) for s in scores}


@pytest.mark.parametrize("buckets", [1, 3, 20])
def test_calibration_equals_its_definition(spark, buckets):
    rng = random.Random(buckets)
    rows = [(m, s := rng.randint(0, 40) / 40, float(rng.random() < (s if m == "a" else 1 - s))) for m in "ab" for _ in range(400)]
    rows += [("c", 0.5, 1.0), ("d", 0.1, 0.0), ("d", 0.2, 1.0)]
    got = calibrate(spark.createDataFrame(rows, "model string, score double, label double"), ["model"], buckets=buckets).collect()
    for model in "abcd":
        mine = [(s, y) for m, s, y in rows if m == model]
        found = {r.score: r.calibrated for r in got if r.model == model}
        assert found == pytest.approx(_isotonic(mine))
        assert {r.score: (r.flights, r.delayed) for r in got if r.model == model} == {
            s: (sum(t == s for t, _ in mine), sum(y for t, y in mine if t == s)) for s in found}


def test_calibrated_scores_add_up_to_the_delayed_rows(spark, sf001):
    rows = scoring.calibrate_delay_scores(spark, sf001).collect()
    for model in {r.model for r in rows}:
        mine = sorted((r for r in rows if r.model == model), key=lambda r: r.score)
        assert sum(r.flights * r.calibrated for r in mine) == pytest.approx(sum(r.delayed for r in mine))
        assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(mine, mine[1:]))
        assert 0 <= mine[0].calibrated and mine[-1].calibrated <= 1


def test_drift_of_equal_and_of_empty_tables(spark):
    df = spark.createDataFrame([("x", 1), ("y", 2)], "a string, b int")
    assert all((r.distance, r.unseen_pct) == (0, 0) for r in column_drift(df, df, ["a", "b"]).collect())
    for pair in ((df, df.limit(0)), (df.limit(0), df)):
        assert all((r.distance, r.unseen_pct) == (None, None) for r in column_drift(*pair, ["a", "b"]).collect())


def test_calibration_reads_no_window_anew_for_each_row(spark):
    scored = spark.range(10).selectExpr("'a' AS model", "id / 10 AS score", "double(id % 2) AS label")
    plan = calibrate(scored, ["model"])._jdf.queryExecution().toString().lower()
    assert "rowframe, unboundedpreceding" in plan
    assert not re.search("rowframe, (?!unboundedpreceding)[^,]*, unboundedfollowing", plan)
