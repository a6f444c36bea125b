"""Model laws at sf0.01: quality floor, consistent counts, identical reloads."""

import pytest
from pyspark.sql import functions as F

from tarmac.plans import modelling


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return modelling.train_delay_models(spark, sf001).collect()


def test_training_laws(trained):
    assert [r.model for r in trained] == ["logistic_regression", "random_forest", "gbt"]
    assert len({(r.train_rows, r.test_rows) for r in trained}) == 1
    assert all(r.test_auc >= 0.58 for r in trained)


def test_evaluation_laws(spark, sf001):
    rows = modelling.evaluate_delay_models(spark, sf001).collect()
    sizes = {r.tn + r.fp + r.fn + r.tp for r in rows}
    assert len(sizes) == 1
    for r in rows:
        assert r.recall == r.accuracy and r.auc_roc >= 0.58
        assert r.accuracy == round((r.tp + r.tn) / (r.tn + r.fp + r.fn + r.tp), 4)


def test_reload_scores_identically(spark, sf001):
    for r in modelling.reload_and_rescore(spark, sf001).collect():
        assert r.rows > 0 and r.max_abs_diff == 0.0 and r.mismatches == 0


def test_single_model_scores(spark, sf001):
    scored = modelling.train_boosted_trees(spark, sf001)
    bad = scored.where((F.col("score") < 0) | (F.col("score") > 1)
                       | ((F.col("score") > 0.5) != (F.col("prediction") == 1.0))).count()
    assert bad == 0


def test_importances(spark, sf001):
    rows = modelling.feature_importances(spark, sf001).collect()
    assert 0 < len(rows) <= 15
    imps = [r.importance for r in rows]
    assert imps == sorted(imps, reverse=True) and all(0 < v <= 1 for v in imps)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
