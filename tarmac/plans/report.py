"""One overview of a run, read back from the JSON summaries its stages stored.

Any stage may be missing or still to come: its items are there without a
value. Nothing is computed anew, so the report costs a few small reads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.functions.columns import pct
from tarmac.operators import evaluate as ev
from tarmac.plans import flights, scoring
from tarmac.sources.tables import read_summary, write_summary
from tarmac.sources.zones import Zones, zones_for

_METRICS = "model string, " + ", ".join(f"{m} double" for m in presets.HEADLINE_METRICS)


def _row(spark: SparkSession, run: Zones, name: str, schema: str) -> DataFrame:
    """A summary of one row; all null if it is missing."""
    rows = read_summary(spark, run.uri("output", name), schema)
    return rows.agg(*[F.first(c).alias(c) for c in rows.columns])


def _items(row: DataFrame, section: str, items: dict[str, Column]) -> DataFrame:
    values = F.array(*[F.struct(F.lit(item).alias("item"), value.cast("double").alias("value")) for item, value in items.items()])
    return row.select(F.inline(values)).select(F.lit(section).alias("section"), "item", F.lit("").alias("model"), "value",
                                               F.lit(None).cast("boolean").alias("is_best"))


def run_overview(spark: SparkSession, run: Zones) -> DataFrame:
    """(section, item, model, value, is_best) of the run folder ``run``.

    Sections: 'dataset' and 'training' (sizes), 'classes' (shares of the clean
    rows), 'models' (each metric of each model) and 'winners' (the best model).
    """
    raw = _row(spark, run, "dataset_summary", "total_rows long, total_cols int")
    clean = _row(spark, run, "preprocessing_stats", "final_rows long, class_distribution map<string,bigint>")
    split = _row(spark, run, "split_stats", "train_rows long, test_rows long")
    delayed = F.coalesce(F.try_element_at("class_distribution", F.lit("1")), F.lit(0))
    share = lambda n: F.when(F.col("final_rows").isNotNull(), pct(n, "final_rows"))

    metrics = read_summary(spark, run.uri("output", "all_metrics"), _METRICS)
    known = spark.createDataFrame([(m,) for m in presets.MODEL_ORDER], "model string")
    models = ev.compare_models(metrics.join(known, "model", "full")).select(
        F.lit("models").alias("section"), F.col("metric").alias("item"), "model", "value", "is_best")
    winners = spark.createDataFrame([("auc_roc",), ("f1_score",)], "metric string").join(ev.best_model(metrics), "metric", "left").select(
        F.lit("winners").alias("section"), F.col("metric").alias("item"), "model", "value", F.lit(None).cast("boolean").alias("is_best"))
    return reduce(DataFrame.unionByName, [
        _items(raw, "dataset", {"raw_rows": F.col("total_rows"), "raw_cols": F.col("total_cols")}),
        _items(clean, "dataset", {"clean_rows": F.col("final_rows")}),
        _items(clean, "classes", {"delayed_pct": share(delayed), "on_time_pct": share(F.col("final_rows") - delayed)}),
        _items(split, "training", {"train_rows": F.col("train_rows"), "test_rows": F.col("test_rows")}),
        models, winners])


def report_on_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview of an earlier run, whose folder is ``data_dir``."""
    return run_overview(spark, Zones(data_dir))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles, cleans and evaluates, storing a summary of each, and reports from these summaries."""
    run, raw = zones_for(spark, "report"), flights.raw_flights(spark, data_dir)
    flights.profile_job(spark, raw, run, write_raw=False)
    flights.clean_job(spark, raw, run)
    write_summary(scoring.model_metrics(spark, data_dir), run.uri("output", "all_metrics"))
    return run_overview(spark, run)
