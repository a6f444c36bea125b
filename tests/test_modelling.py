"""Counting a split, and using a stored training run again."""

from pyspark.ml import Pipeline

from tarmac.operators import models as mops
from tarmac.plans import flights, modelling
from tarmac.sources.tables import write_table
from tarmac.sources.zones import zones_for


def test_counts_need_no_features(spark, sf0001, monkeypatch):
    monkeypatch.setattr(modelling, "features_job", None)
    row = modelling.sampling_ratio(spark, sf0001).first()
    assert row.n0 > 0 and row.n1 > 0 and row.ratio == min(1, row.n1 / row.n0)
    size = modelling.dataset_summary(spark, sf0001).first()
    assert size.clean_rows == flights.enriched_rows(spark, sf0001).count()
    assert 0 < size.train_rows < size.clean_rows and 0 < size.test_rows < size.clean_rows


def test_stored_run_evaluates_and_scores_without_fitting(spark, sf0001, monkeypatch):
    zones = zones_for(spark, "test_stored_run")
    rows = flights.enriched_rows(spark, sf0001)
    split, stats = modelling.split_job(spark, modelling.features_job(spark, rows, zones), zones)
    modelling.train_job(spark, split, zones)

    def refuse(*_, **__):
        raise AssertionError("fitted again")

    monkeypatch.setattr(mops, "fit", refuse)
    monkeypatch.setattr(Pipeline, "fit", refuse)
    metrics = modelling.evaluate_stored_run(spark, zones.root).collect()
    assert len(metrics) == 3
    assert all(m.tn + m.fp + m.fn + m.tp == stats["test_rows"] for m in metrics)
    assert modelling.score_job(spark, rows, zones).count() == 3 * rows.count()


def test_whole_flow_reaches_its_floor(spark, sf001):
    rows = modelling.end_to_end_delay_model(spark, sf001).collect()
    assert {r.model for r in rows} == {"logistic_regression", "random_forest", "gbt"}
    sizes = {r.tn + r.fp + r.fn + r.tp for r in rows}
    assert len(sizes) == 1 and abs(sizes.pop() / flights.clean_rows(spark, sf001).count() - 0.2) < 0.02
    assert all(r.auc_roc >= 0.58 for r in rows)


def test_larger_training_sets_have_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(modelling.presets, "FIT_PARTITION_ROWS", 100)
    rows = spark.range(2000, numPartitions=2)
    sizes = modelling.spread_for_fit(rows).rdd.glom().map(len).collect()
    assert len(sizes) == 20 and sum(sizes) == 2000 and max(sizes) <= 150


def test_split_is_stored_without_sorting(spark, monkeypatch):
    def write(df, path, partition_by=None):
        assert not partition_by, "writing several folders at once sorts the rows"
        write_table(df, path)

    monkeypatch.setattr(modelling, "write_table", write)
    features = spark.range(100).selectExpr("id AS record_id", "array(id) AS features", "double(id % 2) AS label",
                                           "id / 100 AS u_split", "0.5D AS u_sample")
    split, stats = modelling.split_job(spark, features, zones_for(spark, "test_split"))
    assert set(split.columns) == {*features.columns, "split", "kept"}
    assert {r.record_id for r in split.where("split = 'test'").collect()} == set(range(20))
    assert {r.record_id for r in split.where("split = 'train'").collect()} == set(range(20, 100))
    assert stats == {"n0": 40, "n1": 40, "ratio": 1.0, "train_rows": 80, "test_rows": 20}
