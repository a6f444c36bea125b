"""Split and undersampling: ratio rule, disjoint split, laws at scale."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import sampling


@pytest.mark.parametrize("n0,n1,ratio", [(80, 20, 0.25), (20, 80, 1.0), (0, 5, 1.0), (5, 0, 0.0)])
def test_ratio_rule(spark, n0, n1, ratio):
    rows = [(0.0, "train")] * n0 + [(1.0, "train")] * n1 + [(0.0, "test")] * 3
    df = spark.createDataFrame(rows, "label double, split string")
    got = sampling.class_counts(df).first()
    assert (got.n0, got.n1, got.ratio) == (n0, n1, ratio)


def test_split_and_keep_laws(spark):
    n = 200_000
    df = spark.range(n).select(F.col("id").alias("record_id"),
                               (F.col("id") % 5 == 0).cast("double").alias("label"))
    split = sampling.assign_split(sampling.with_draws(df))
    c = sampling.class_counts(split).first()
    marked = sampling.mark_kept(split, c.ratio).persist()
    stats = marked.agg(F.count_if(F.col("split") == "test").alias("test"),
                       F.count_if(F.col("kept") & (F.col("label") == 0)).alias("kept0"),
                       F.count_if(F.col("kept") & (F.col("label") == 1)).alias("kept1"),
                       F.count_if((F.col("split") == "test") & F.col("kept").isNotNull()).alias("bad")).first()
    assert abs(stats.test / n - 0.2) <= 0.01
    assert stats.kept1 == c.n1 and stats.bad == 0
    assert abs(stats.kept0 - min(c.n0, c.n1)) <= 0.05 * min(c.n0, c.n1)
    again = sampling.assign_split(sampling.with_draws(df)).where("split = 'test'").count()
    assert again == stats.test
    marked.unpersist()


def test_repeated_rows_draw_separately(spark):
    df = spark.createDataFrame([(1, 0.0)] * 2000, "record_id long, label double")
    splits = {r.split for r in sampling.assign_split(sampling.with_draws(df)).collect()}
    assert splits == {"train", "test"}


def test_permuted_columns_need_no_broadcast(spark):
    df = spark.range(500).selectExpr("id AS place", "id AS a", "id AS b")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4k")
    try:
        rows = sampling.permuted(df, ["a", "b"]).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    for moved, other in (("a", "b"), ("b", "a")):
        own = [r for r in rows if r.column_name == moved]
        assert sorted(r[moved] for r in own) == list(range(500))
        assert all(r[other] == r.place != r[moved] for r in own)
