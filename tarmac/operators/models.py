"""Classifiers: MLlib estimators built from specs, fitted, scored, saved and loaded."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import classification as cls
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import positive_probability
from tarmac.presets import ModelSpec

_MODEL_CLASSES = {
    "LogisticRegression": cls.LogisticRegressionModel,
    "RandomForestClassifier": cls.RandomForestClassificationModel,
    "GBTClassifier": cls.GBTClassificationModel,
}


def estimator(spec: ModelSpec, features: str = "features", label: str = "label"):
    return getattr(cls, spec.estimator)(featuresCol=features, labelCol=label, **spec.params, **spec.tuning)


def fit(spec: ModelSpec, train: DataFrame):
    """Fit one classifier; returns (model, wall seconds of the fit)."""
    start = time.perf_counter()
    model = estimator(spec).fit(train)
    return model, time.perf_counter() - start


def score(model, df: DataFrame, keep: tuple[str, ...] = ("record_id", "label")) -> DataFrame:
    """(keep..., score, prediction): score is P(class 1) and prediction the
    model's own 0.5 cut."""
    out = model.transform(df)
    return out.select(*[c for c in keep if c in out.columns],
                      positive_probability("probability").alias("score"),
                      F.col("prediction"))


def score_all(models: dict, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(model, keep..., score, prediction) for every model, from one pass over ``df`` with its ``features``."""
    rows = []
    for i, (name, model) in enumerate(models.items()):
        own = model.copy()
        for setter, column in (("setRawPredictionCol", "raw"), ("setProbabilityCol", "p"), ("setPredictionCol", "cut")):
            getattr(own, setter)(f"{column}_{i}_")
        df = own.transform(df)
        score = positive_probability(f"p_{i}_")
        rows.append(F.struct(F.lit(name).alias("model"), score.alias("score"), (score > 0.5).cast("double").alias("prediction")))
    return df.select(*keep, F.inline(F.array(*rows))).select("model", *keep, "score", "prediction")


def save(model, path: str) -> None:
    model.write().overwrite().save(path)


def load(spec: ModelSpec, path: str, spark: SparkSession | None = None):
    reader = _MODEL_CLASSES[spec.estimator].read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)
