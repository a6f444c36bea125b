"""Streaming jobs over a landing folder the test builds from sf0.001 rows.

The final tables must equal the batch jobs over the same rows, whatever the
micro-batch boundaries, across a stop and a restart.
"""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tarmac.operators.clean import clean
from tarmac.operators.versions import latest_versions
from tarmac.sources.tables import read_table
from tarmac.streaming import jobs


@pytest.fixture()
def landing(spark, sf0001):
    legs = read_table(spark, sf0001, "flight_legs")
    root = tempfile.mkdtemp(prefix="tarmac-stream-")
    files = [r.source_file for r in legs.groupBy("source_file").agg(F.min("landed_at").alias("t"))
             .orderBy("t").collect()]

    def land(names, start):
        for i, name in enumerate(names, start=start):
            legs.where(F.col("source_file") == name).repartition(2).write.parquet(f"{root}/in/d{i:04d}")

    return legs, files, root, land


def _source(spark, legs, root):
    return spark.readStream.schema(legs.schema).option("maxFilesPerTrigger", 4).parquet(f"{root}/in/d*/*.parquet")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_stream_with_restart(spark, landing):
    legs, files, root, land = landing
    half = len(files) // 2
    land(files[:half], 0)
    jobs.append_clean(_source(spark, legs, root), f"{root}/clean", f"{root}/ck").awaitTermination()
    land(files[half:], half)
    jobs.append_clean(_source(spark, legs, root), f"{root}/clean", f"{root}/ck").awaitTermination()
    jobs.append_clean(_source(spark, legs, root), f"{root}/clean", f"{root}/ck").awaitTermination()
    assert _sorted(spark.read.parquet(f"{root}/clean")) == _sorted(clean(legs))


def test_upsert_stream_equals_batch(spark, landing):
    legs, files, root, land = landing
    half = len(files) // 2
    land(files[:half], 0)
    jobs.upsert_flights(_source(spark, legs, root), f"{root}/cur", f"{root}/ck").awaitTermination()
    land(files[half:], half)
    jobs.upsert_flights(_source(spark, legs, root), f"{root}/cur", f"{root}/ck").awaitTermination()
    got = jobs.read_current_flights(spark, f"{root}/cur")
    want = latest_versions(legs)
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_upserts_hold_nothing_between_batches(spark, landing):
    legs, files, root, land = landing
    land(files, 0)
    jobs.upsert_flights(_source(spark, legs, root), f"{root}/cur", f"{root}/ck").awaitTermination()
    assert os.path.isdir(f"{root}/ck/commits") and not os.path.exists(f"{root}/ck/state")


def test_daily_counts_stream(spark, landing):
    legs, files, root, land = landing
    land(files, 0)
    jobs.keep_daily_counts(_source(spark, legs, root), f"{root}/counts", f"{root}/ck").awaitTermination()
    got = jobs.read_daily_counts(spark, f"{root}/counts")
    want = jobs.daily_delay_counts(legs)
    assert _sorted(got) == _sorted(want)
    assert os.path.isdir(f"{root}/ck/state") and os.path.isdir(f"{root}/counts/changes")


def test_running_stream_is_stopped_and_resumed(spark, landing):
    legs, files, root, land = landing
    land(files, 0)
    start = lambda: jobs.append_bronze(
        spark.readStream.schema(legs.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/d*/*.parquet"),
        f"{root}/bronze", f"{root}/ck")
    query = start()
    while not query.recentProgress:
        time.sleep(0.02)
    query.stop()
    assert 0 < spark.read.parquet(f"{root}/bronze").count() < legs.count()
    start().awaitTermination()
    assert sorted(map(repr, spark.read.parquet(f"{root}/bronze").select(*legs.columns).collect())) == sorted(map(repr, legs.collect()))
