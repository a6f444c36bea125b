"""Laws of the model studies: no looking ahead, stored folds, true permutations."""

from collections import Counter

import pytest

from tarmac import presets
from tarmac.operators import sampling
from tarmac.operators.clean import clean
from tarmac.plans import flights
from tarmac.sources.tables import read_table


def test_permutation_keeps_every_value_and_row(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id AS a", "id % 7 AS b", "cast(id AS string) AS c").repartition(5)
    numbered = sampling.numbered(rows, f"file://{tmp_path}/numbered")
    assert sorted(r.place for r in numbered.collect()) == list(range(1000))
    moved = sampling.permuted(numbered, ["a", "b"]).collect()
    assert Counter(r.column_name for r in moved) == {"a": 1000, "b": 1000}
    a = [r for r in moved if r.column_name == "a"]
    assert sorted(r.a for r in a) == list(range(1000)) and all(r.b == int(r.c) % 7 for r in a)
    assert sum(r.a == int(r.c) for r in a) < 20
    b = [r for r in moved if r.column_name == "b"]
    assert all(r.a == int(r.c) for r in b) and Counter(r.b for r in b) == Counter(i % 7 for i in range(1000))


def test_permuting_a_table_of_one_row_or_none(spark, tmp_path):
    for n in (0, 1):
        numbered = sampling.numbered(spark.range(n).withColumnRenamed("id", "a"), f"file://{tmp_path}/{n}")
        assert sampling.permuted(numbered, ["a"]).count() == n


def test_classes_are_balanced_to_the_smallest(spark):
    rows = spark.range(60_000).selectExpr("CASE WHEN id < 40000 THEN 0D WHEN id < 55000 THEN 1D ELSE 2D END AS c")
    train = sampling.assign_split(sampling.with_draws(rows))
    sizes = {r.c: r["count"] for r in sampling.balance_classes(train, "c").groupBy("c").count().collect()}
    smallest = train.where("split = 'train' AND c = 2").count()
    assert sizes[2.0] == smallest and all(abs(n - smallest) < 0.06 * smallest for n in sizes.values())
