"""Jobs over stored test-set scores: curves, areas, confusion, metrics, comparison.

The ``predictions`` table holds one row per scored test row and model:
``(model, record_id, label, probability, prediction)``; a model's score is
P(delayed), element 1 of ``probability``. All jobs group by model in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import round_half_up
from tarmac.operators import evaluate as ev
from tarmac.operators.calibrate import calibrate
from tarmac.operators.derive import day_period_of
from tarmac.sources.tables import kept, read_table, write_csv
from tarmac.sources.zones import zones_for


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, record_id, label, score, prediction) from the stored predictions."""
    p = read_table(spark, data_dir, "predictions")
    return p.select("model", "record_id", "label",
                    F.col("probability").getItem(1).alias("score"), "prediction")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC points per model, intermediate collinear points dropped."""
    return ev.roc_curve(scored_rows(spark, data_dir), ["model"])


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model, with class counts."""
    return ev.auc_exact(scored_rows(spark, data_dir), ["model"])


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under a curve of at most 1000 quantile bins per model."""
    return ev.auc_binned(scored_rows(spark, data_dir), ["model"], bins=1000)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tn, fp, fn, tp) per model at the stored predictions."""
    cm = ev.confusion(scored_rows(spark, data_dir), ["model"])
    return cm.select("model", *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")])


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and weighted F1 / precision / recall (4 places) with the confusion counts."""
    return ev.model_metrics(scored_rows(spark, data_dir), ["model"])


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best threshold per model by Youden's J."""
    return ev.youden_threshold(scored_rows(spark, data_dir), ["model"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models against the five headline metrics, best values flagged."""
    return ev.compare_models(model_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning model for AUC and for F1."""
    return ev.best_model(model_metrics(spark, data_dir))


def sample_predictions(scored: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows by record id in export form (integer label and
    prediction, P(delayed) to 4 places)."""
    return (scored.orderBy("record_id").limit(n)
            .select("record_id", F.col("label").cast("int").alias("label"),
                    F.col("prediction").cast("int").alias("prediction"),
                    round_half_up("score", 4).alias("probability_delayed")))


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty boosted-tree test predictions, exported as one CSV with a header."""
    sample = sample_predictions(scored_rows(spark, data_dir).where(F.col("model") == "gbt"))
    zones = zones_for(spark, "prediction_sample")
    path = zones.uri("output", "sample_predictions")
    write_csv(sample, path)
    return spark.read.schema(sample.schema).option("header", True).csv(path).orderBy("record_id")


def _with_flight_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Scored rows, collapsed to distinct rows with a weight ``n``, joined to
    columns of their flight.

    Both sides are reduced before the join shuffle: repeated scored rows
    become one weighted row, and flight copies (identical rows per record_id)
    one row, so a record repeated any number of times is one join key row.
    The joined rows are stored, as every metric reads them again.
    """
    legs = read_table(spark, data_dir, "flight_legs").select("record_id", *columns).distinct()
    scored = ev.collapse(scored_rows(spark, data_dir),
                         ["model", "record_id", "label", "score", "prediction"])
    return kept(scored.join(legs, "record_id", "inner"), zones_for(spark, "scored_flights").uri("processed", "scored"))


def _metrics_by(scored: DataFrame, group: list[str]) -> DataFrame:
    """(group..., rows, tn, fp, fn, tp, accuracy, auc) over weighted scored rows."""
    cm = ev.confusion(scored, group, weight="n")
    auc = ev.auc_exact(scored, group, weight="n").select(*group, "auc")
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return cm.join(auc, group, "left").select(
        *group, n.cast("long").alias("rows"),
        *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")],
        ((F.col("tp") + F.col("tn")) / n).alias("accuracy"), "auc")


def auc_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of each model per reporting carrier."""
    scored = _with_flight_columns(spark, data_dir, "Reporting_Airline")
    auc = ev.auc_exact(scored, ["model", "Reporting_Airline"], weight="n")
    rows = scored.groupBy("model", "Reporting_Airline").agg(F.sum("n").alias("rows"))
    return rows.join(auc, ["model", "Reporting_Airline"], "left").select(
        "model", "Reporting_Airline", F.col("rows").cast("long"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), "auc")


def model_metrics_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and AUC per model and part of the day."""
    scored = (_with_flight_columns(spark, data_dir, "CRSDepTime")
              .withColumn("DayPeriod", day_period_of(F.col("CRSDepTime"))))
    return _metrics_by(scored, ["model", "DayPeriod"])


def model_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy and AUC of each model per flight (year, month),
    to see whether models drift across months."""
    scored = _with_flight_columns(spark, data_dir, "Year", "Month")
    return _metrics_by(scored, ["model", "Year", "Month"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and tenth of the score range: rows, mean P(delayed) and the
    observed delay rate (a reliability table)."""
    return ev.calibration(scored_rows(spark, data_dir), ["model"], bins=10)


def calibrate_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay probability behind every score of each model; stored for calibrating later scores."""
    return kept(calibrate(scored_rows(spark, data_dir), ["model"]),
                zones_for(spark, "calibration").uri("output", "calibration"))
