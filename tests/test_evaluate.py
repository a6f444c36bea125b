"""ROC, AUC, Youden, confusion metrics and model comparison.

Hand-worked cases, published golden metrics, brute-force cross-checks and a
check that the bucketed running sums equal the single-window result.
"""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.operators import evaluate as ev

TIES = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.6, 0), (0.5, 1), (0.3, 0), (0.1, 0)]


def _scored(spark, rows, model="m"):
    return spark.createDataFrame(
        [(model, float(s), float(l), 1.0 if s > 0.5 else 0.0) for s, l in rows],
        "model string, score double, label double, prediction double")


def _brute_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_with_ties(spark):
    curve = ev.roc_curve(_scored(spark, TIES), ["model"]).orderBy("rank").collect()
    got = [(r.threshold, r.fpr, r.tpr) for r in curve]
    assert got == [(math.inf, 0.0, 0.0), (0.9, 0.0, 0.25), (0.8, 0.0, 0.5), (0.7, 0.25, 0.5),
                   (0.6, 0.5, 0.75), (0.5, 0.5, 1.0), (0.1, 1.0, 1.0)]
    full = ev.roc_curve(_scored(spark, TIES), ["model"], drop_intermediate=False).count()
    assert full == 8


def test_auc_and_youden_with_ties(spark):
    a = ev.auc_exact(_scored(spark, TIES), ["model"]).first()
    assert a.auc == pytest.approx(0.78125) and a.positives == 4 and a.negatives == 4
    y = ev.youden_threshold(_scored(spark, TIES), ["model"]).first()
    assert y.threshold == 0.8 and y.j == pytest.approx(0.5)


def test_youden_defaults_to_infinity_without_signal(spark):
    rows = [(0.9, 0), (0.1, 1)]
    y = ev.youden_threshold(_scored(spark, rows), ["model"]).first()
    assert y.threshold == math.inf and y.j == 0.0


def test_one_class_gives_null_auc_and_no_curve(spark):
    s = _scored(spark, [(0.2, 1), (0.4, 1)])
    assert ev.auc_exact(s, ["model"]).first().auc is None
    assert ev.roc_curve(s, ["model"]).count() == 0
    assert ev.youden_threshold(s, ["model"]).count() == 0


def test_metrics_from_fixture_matrix(spark):
    m = ev.model_metrics(_scored(spark, TIES), ["model"]).first()
    assert (m.tn, m.fp, m.fn, m.tp) == (2, 2, 1, 3)
    assert (m.accuracy, m.recall, m.precision, m.f1_score) == (0.625, 0.625, 0.6333, 0.619)


def test_all_negative_predictions(spark):
    cm = spark.createDataFrame([("m", 4, 0, 4, 0)], "model string, tn long, fp long, fn long, tp long")
    m = ev.metrics_from_confusion(cm).first()
    assert (m.accuracy, m.recall, m.precision, m.f1_score) == (0.5, 0.5, 0.25, 0.3333)


GOLDEN = [
    ("logistic_regression", 128570, 85578, 22746, 34435, 0.6008, 0.6372, 0.7311, 0.6008),
    ("random_forest", 121741, 92407, 20006, 37175, 0.5857, 0.6239, 0.7383, 0.5857),
    ("gbt", 123641, 90507, 21776, 35405, 0.5862, 0.6243, 0.7303, 0.5862),
]


def test_golden_metrics_and_comparison(spark):
    cm = spark.createDataFrame([g[:5] for g in GOLDEN], "model string, tn long, fp long, fn long, tp long")
    got = {r.model: (r.accuracy, r.f1_score, r.precision, r.recall) for r in ev.metrics_from_confusion(cm).collect()}
    for g in GOLDEN:
        assert got[g[0]] == g[5:]
    metrics = ev.metrics_from_confusion(cm).withColumn(
        "auc_roc", F.when(F.col("model") == "logistic_regression", 0.6433)
        .when(F.col("model") == "random_forest", 0.6608).otherwise(0.6369))
    best = {(r.model, r.metric) for r in ev.compare_models(metrics).where("is_best").collect()}
    assert best == {("random_forest", "auc_roc"), ("random_forest", "precision"),
                    ("logistic_regression", "accuracy"), ("logistic_regression", "f1_score"),
                    ("logistic_regression", "recall")}
    winners = {r.metric: r.model for r in ev.best_model(metrics).collect()}
    assert winners == {"auc_roc": "random_forest", "f1_score": "logistic_regression"}


def test_best_model_ties_go_to_first_in_order(spark):
    m = spark.createDataFrame([("gbt", 0.7, 0.5), ("random_forest", 0.7, 0.6), ("logistic_regression", 0.6, 0.6)],
                              "model string, auc_roc double, f1_score double")
    winners = {r.metric: (r.model, r.display_name) for r in ev.best_model(m).collect()}
    assert winners == {"auc_roc": ("random_forest", "Random Forest"),
                       "f1_score": ("logistic_regression", "Logistic Regression")}


def test_any_number_of_buckets_gives_the_same_curve(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 2), rnd.random() < 0.3) for _ in range(3000)]
    rows = [(s, int(l)) for s, l in rows] + [(0.5, 1)] * 400  # a heavily tied score
    s = _scored(spark, rows)
    before, curves = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for buckets in (1, 8, 60):
            spark.conf.set("spark.sql.shuffle.partitions", buckets)
            assert ev.auc_exact(s, ["model"]).first().auc == pytest.approx(_brute_auc(rows), abs=1e-12)
            curves.append([tuple(r) for r in ev.roc_curve(s, ["model"]).orderBy("rank").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert curves[0] == curves[1] == curves[2]


def test_auc_follows_a_replaced_table(spark, tmp_path):
    path = f"file://{tmp_path}/scores"
    results = []
    for flip in (0, 1):
        rows = [(i / 50, int(i % 50 > 20) ^ flip) for i in range(50)]
        _scored(spark, rows).coalesce(1).write.mode("overwrite").parquet(path)
        results.append(ev.auc_exact(spark.read.parquet(path), ["model"]).first().auc)
    assert results == [1.0, 0.0]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_binned_auc_is_close(spark):
    rnd = random.Random(3)
    rows = [(rnd.gauss(0.1 * l, 1.0), l) for l in (rnd.random() < 0.4 for _ in range(20000))]
    rows = [(s, int(l)) for s, l in rows]
    s = _scored(spark, rows)
    exact = ev.auc_exact(s, ["model"]).first().auc
    binned = ev.auc_binned(s, ["model"]).first().auc
    assert abs(exact - binned) <= 0.002


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=1, max_size=40))
def test_auc_matches_brute_force(spark, data):
    rows = [(s / 6.0, l) for s, l in data]
    got = ev.auc_exact(_scored(spark, rows), ["model"]).first().auc
    want = _brute_auc(rows)
    assert (got is None and want is None) or got == pytest.approx(want, abs=1e-12)


def test_weighted_rows_equal_repeated_rows(spark):
    rnd = random.Random(11)
    rows = [(round(rnd.random(), 1), int(rnd.random() < 0.4)) for _ in range(300)]
    rows += [(0.7, 1)] * 500  # one hot record repeated: a large share of all rows
    raw = _scored(spark, rows)
    weighted = ev.collapse(raw, ["model", "score", "label", "prediction"])
    assert weighted.count() < 60
    a = ev.auc_exact(raw, ["model"]).first()
    b = ev.auc_exact(weighted, ["model"], weight="n").first()
    assert (b.positives, b.negatives) == (a.positives, a.negatives)
    assert b.auc == pytest.approx(a.auc, abs=1e-15)
    assert ev.confusion(raw, ["model"]).first() == ev.confusion(weighted, ["model"], weight="n").first()
