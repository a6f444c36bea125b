"""The delay-model flow: features -> split and balance -> train -> evaluate.

Stages hand each other stored Parquet tables, which cuts lineage (a lost
executor never forces a recomputation of earlier stages or a redraw of the
random split) and lets a later session pick up where an earlier one stopped.
Only scalars (class counts, the sampling ratio) and model parameters reach
the Python driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.operators import evaluate as ev
from tarmac.operators import models as mops
from tarmac.operators import sampling
from tarmac.operators import vectorize as vec
from tarmac.operators.derive import derive
from tarmac.plans import flights
from tarmac.plans.legacy import clean_legacy_flights
from tarmac.plans.scoring import sample_predictions
from tarmac.sources.tables import kept, write_csv, write_json, write_summary, write_table
from tarmac.sources.zones import Zones, zones_for

SPECS = {s.name: s for s in presets.MODEL_SPECS}


# ---------------------------------------------------------------- stages

def spread(df: DataFrame) -> tuple[DataFrame, bool]:
    """Repartition to the cluster's parallelism when the input has fewer
    partitions than cores (a few large files); large inputs keep their scan
    partitioning. Returns the frame and whether it was repartitioned."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores), True
    return df, False


def spread_for_fit(df: DataFrame) -> DataFrame:
    """The training rows ``df`` in partitions that learners can hold in memory.

    There are at most about ``presets.FIT_PARTITION_ROWS`` rows in each, so a
    larger training set means more tasks, not larger ones.
    """
    wanted = -(-df.count() // presets.FIT_PARTITION_ROWS)
    if wanted > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(wanted)
    return spread(df)[0]


def features_job(spark: SparkSession, enriched: DataFrame, zones: Zones) -> DataFrame:
    """Fit the feature transform on ``enriched``, save it, store the feature
    table (record_id, features, label, draws) and the feature manifest.

    The split draws are taken in the scan's own projection, before any
    repartitioning, so they do not depend on shuffle order.
    """
    drawn, spread_out = spread(sampling.with_draws(enriched))
    if spread_out:
        drawn = drawn.persist()
    try:
        model = vec.feature_pipeline().fit(drawn)
        model.write().overwrite().save(zones.uri("models", "feature_transform"))
        table = model.transform(drawn).select("record_id", vec.FEATURES_COL,
                                              F.col(presets.TARGET).cast("double").alias("label"),
                                              "u_split", "u_sample")
        path = zones.uri("processed", "flights_features")
        write_table(table, path)
    finally:
        drawn.unpersist()
    manifest = vec.manifest(spark)
    write_summary(manifest.agg(
        F.array(*[F.lit(c) for c in presets.NUMERIC_FEATURES]).alias("numerical"),
        F.array(*[F.lit(c) for c in presets.HASHED_FEATURES]).alias("categorical_hashed"),
        F.transform(F.array_sort(F.collect_list(F.struct("slot", "name"))), lambda e: e["name"])
        .alias("all_features")), zones.uri("output", "feature_names"))
    return spark.read.parquet(path)


def balanced(rows: DataFrame, test_fraction: float = presets.TEST_FRACTION) -> tuple[DataFrame, dict]:
    """``rows`` (stored, with label and draws) with their split and undersampling decision, and {n0, n1, ratio}."""
    split = sampling.assign_split(rows, test_fraction)
    counts = sampling.class_counts(split).first()
    return (sampling.mark_kept(split, float(counts["ratio"])),
            {"n0": int(counts["n0"]), "n1": int(counts["n1"]), "ratio": float(counts["ratio"])})


def split_sizes(split: DataFrame) -> dict:
    return split.agg(F.count_if(F.col("kept")).alias("train_rows"),
                     F.count_if(F.col("split") == "test").alias("test_rows")).first().asDict()


def stored_test_rows(spark: SparkSession, zones: Zones) -> DataFrame:
    """The test rows that :func:`split_job` stored in this run."""
    return (spark.read.parquet(zones.uri("processed", "flights_split")).where(F.col("split") == "test")
            .select("record_id", "features", "label"))


def split_job(spark: SparkSession, features: DataFrame, zones: Zones,
              test_fraction: float = presets.TEST_FRACTION) -> tuple[DataFrame, dict]:
    """Split 80/20, undersample train negatives; store the rows once, in a folder for each side.

    Each side is written by itself: writing both at once would sort the vectors by side first.

    Returns the stored split table and the counts {n0, n1, ratio, train_rows, test_rows}.
    """
    marked, counts = balanced(features, test_fraction)
    path = zones.uri("processed", "flights_split")
    for side in ("train", "test"):
        write_table(marked.where(F.col("split") == side).drop("split"), f"{path}/split={side}")
    stored = spark.read.schema(marked.schema).parquet(path)
    stats = counts | split_sizes(stored)
    write_summary(spark.createDataFrame([stats], "n0 long, n1 long, ratio double, train_rows long, "
                                                 "test_rows long"), zones.uri("output", "split_stats"))
    return stored, stats


def train_job(spark: SparkSession, split: DataFrame, zones: Zones,
              names: Sequence[str] = tuple(presets.MODEL_ORDER)) -> tuple[dict, DataFrame]:
    """Fit the named models on the kept train rows (cached once for all fits),
    save each under models/<name> and write the training summary."""
    train = spread_for_fit(split.where(F.col("kept")).select("features", "label")).persist()
    test = split.where(F.col("split") == "test").select("record_id", "features", "label")
    fitted, rows = {}, []
    try:
        train_rows = train.count()
        test_rows = test.count()
        for name in names:
            model, seconds = mops.fit(SPECS[name], train)
            mops.save(model, zones.uri("models", name))
            fitted[name] = model
            rows.append((name, train_rows, test_rows, round(seconds, 2)))
    finally:
        train.unpersist()
    summary = spark.createDataFrame(rows, "model string, train_rows long, test_rows long, fit_seconds double")
    write_summary(summary, zones.uri("output", "train_results"))
    return fitted, summary


def scored_test(models: dict, test: DataFrame) -> DataFrame:
    """(model, record_id, label, score, prediction) for every model over the test rows."""
    parts = [mops.score(m, test).withColumn("model", F.lit(name)) for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "record_id", "label", "score", "prediction")


def evaluate_job(spark: SparkSession, zones: Zones, test: DataFrame,
                 names: Sequence[str] = tuple(presets.MODEL_ORDER)) -> DataFrame:
    """Reload the saved models, score the test set once per model, and store
    metrics with best thresholds, curve points, a prediction sample and the
    forest's top importances. Returns the stored metrics table."""
    models = {n: mops.load(SPECS[n], zones.uri("models", n), spark) for n in names}
    scored_path = zones.uri("processed", "scored_test")
    write_table(scored_test(models, test), scored_path)
    scored = spark.read.parquet(scored_path)
    metrics = ev.model_metrics(scored, ["model"])
    best = ev.youden_threshold(scored, ["model"]).select("model", F.col("threshold").alias("best_threshold"))
    table = metrics.join(best, "model", "left")
    path = zones.uri("output", "all_metrics")
    write_summary(table, path)
    write_json(ev.roc_curve(scored, ["model"]), zones.uri("output", "roc_points"))
    if "gbt" in models:
        write_csv(sample_predictions(scored.where(F.col("model") == "gbt")).drop("record_id"),
                  zones.uri("output", "sample_predictions"))
    if "random_forest" in models:
        write_summary(importances(spark, models["random_forest"]), zones.uri("output", "rf_importances"))
    return spark.read.schema(table.schema).json(path)


def importances(spark: SparkSession, forest, k: int = 15) -> DataFrame:
    """(rank, slot, name, importance): the forest's ``k`` largest non-zero importances,
    ties by slot, named from the feature manifest (``feature_<slot>`` otherwise)."""
    vals = forest.featureImportances.toArray().tolist()
    imp = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "slot int, importance double")
    names = vec.manifest(spark).select("slot", "name")
    joined = imp.where(F.col("importance") > 0).join(F.broadcast(names), "slot", "left")
    top = joined.orderBy(F.desc("importance"), "slot").limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.desc("importance"), "slot")).cast("int")
                      .alias("rank"), "slot",
                      F.coalesce("name", F.concat(F.lit("feature_"), F.col("slot").cast("string")))
                      .alias("name"), "importance")


# ---------------------------------------------------------------- flows

def _features(spark: SparkSession, data_dir: str, zones: Zones) -> DataFrame:
    return features_job(spark, flights.enriched_rows(spark, data_dir), zones)


def _split(spark: SparkSession, data_dir: str, zones: Zones) -> tuple[DataFrame, dict]:
    return split_job(spark, _features(spark, data_dir, zones), zones)


def build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 310-slot feature vector (as an array) and double label of every clean flight."""
    feats = _features(spark, data_dir, zones_for(spark, "features"))
    return feats.select("record_id", vector_to_array("features").alias("features"), "label")


def split_and_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test assignment and undersampling decision of every feature row."""
    split, _ = _split(spark, data_dir, zones_for(spark, "split"))
    return split.select("record_id", "label", "split", "kept")


def _split_counts(spark: SparkSession, data_dir: str, zones: Zones) -> dict:
    """Counts of a split of the clean flights; only labels and draws are stored for it."""
    labels = sampling.with_draws(flights.enriched_rows(spark, data_dir)).select(
        F.col(presets.TARGET).cast("double").alias("label"), "u_split", "u_sample")
    path = zones.uri("processed", "labels")
    write_table(labels, path)
    marked, counts = balanced(spark.read.parquet(path))
    return counts | split_sizes(marked)


def sampling_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the train split and the undersampling ratio of negatives."""
    stats = _split_counts(spark, data_dir, zones_for(spark, "sampling_ratio"))
    return spark.createDataFrame([(stats["n0"], stats["n1"], stats["ratio"])],
                                 "n0 long, n1 long, ratio double")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw size, clean rows, balanced train rows and test rows in one row."""
    raw = flights.raw_flights(spark, data_dir)
    stats = _split_counts(spark, data_dir, zones_for(spark, "dataset_summary"))
    # One aggregate gives both sizes: rows before the first rule and after the last.
    steps = flights.cleaning_funnel(spark, data_dir).orderBy("step").collect()
    raw_rows = steps[0]["remaining"] + steps[0]["removed"]
    clean_rows = steps[-1]["remaining"]
    return spark.createDataFrame(
        [(raw_rows, len(raw.columns), clean_rows, stats["train_rows"], stats["test_rows"])],
        "raw_rows long, raw_cols int, clean_rows long, train_rows long, test_rows long")


def _train_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    zones = zones_for(spark, name)
    split, _ = _split(spark, data_dir, zones)
    models, _ = train_job(spark, split, zones, [name])
    test = split.where(F.col("split") == "test")
    return mops.score(models[name], test)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on the balanced train set; test-set scores."""
    return _train_one(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the balanced train set; test-set scores."""
    return _train_one(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the balanced train set; test-set scores."""
    return _train_one(spark, data_dir, "gbt")


def train_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three classifiers, save them and report counts, fit time and test AUC."""
    zones = zones_for(spark, "train")
    split, _ = _split(spark, data_dir, zones)
    models, summary = train_job(spark, split, zones)
    test = split.where(F.col("split") == "test").select("record_id", "features", "label")
    scored = kept(scored_test(models, test), zones.uri("processed", "scored_test"))
    auc = ev.auc_exact(scored, ["model"]).select("model", F.col("auc").alias("test_auc"))
    return summary.join(auc, "model", "left").select("model", "train_rows", "test_rows", "fit_seconds",
                                                     "test_auc")


def evaluate_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, then reload the saved models and evaluate them on the stored test set."""
    zones = zones_for(spark, "evaluate")
    split, _ = _split(spark, data_dir, zones)
    train_job(spark, split, zones)
    test = stored_test_rows(spark, zones)
    return evaluate_job(spark, zones, test)


def end_to_end_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flight records to three evaluated delay models in one job.

    Profile (stores the raw table and its summary), clean (stores the clean
    table and its summary), derive, vectorize, split and balance, train and
    evaluate; each stage reads what the previous one stored, so a failure
    stops the job before later stages run.
    """
    zones = zones_for(spark, "end_to_end")
    raw = flights.raw_flights(spark, data_dir)
    flights.profile_job(spark, raw, zones)
    stored_raw = spark.read.parquet(zones.uri("processed", "flights_raw"))
    clean = flights.clean_job(spark, stored_raw, zones)
    feats = features_job(spark, derive(clean), zones)
    split, _ = split_job(spark, feats, zones)
    train_job(spark, split, zones)
    test = stored_test_rows(spark, zones)
    metrics = evaluate_job(spark, zones, test)
    return metrics.select("model", "auc_roc", "accuracy", "f1_score", "precision", "recall",
                          "tn", "fp", "fn", "tp")


def hashed_category_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero hashed-category slots (before scaling) of each distinct clean flight."""
    # Rows sharing a record_id are identical copies: a hash distinct on the
    # hashed columns leaves one row per record.
    enriched = (flights.enriched_rows(spark, data_dir)
                .select("record_id", *presets.HASHED_FEATURES).distinct())
    return vec.hashed_slots(enriched)


def feature_slot_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every unscaled slot: the fitted scaler."""
    return vec.slot_statistics(vec.unscaled(flights.enriched_rows(spark, data_dir)))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest's fifteen most important slots with their names."""
    zones = zones_for(spark, "importances")
    split, _ = _split(spark, data_dir, zones)
    models, _ = train_job(spark, split, zones, ["random_forest"])
    return importances(spark, models["random_forest"])


def score_legacy_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the older export's clean flights with the saved transform and models."""
    zones = zones_for(spark, "score_legacy")
    split, _ = _split(spark, data_dir, zones)
    train_job(spark, split, zones)
    return score_job(spark, derive(clean_legacy_flights(spark, data_dir)), zones)


def score_job(spark: SparkSession, enriched: DataFrame, zones: Zones) -> DataFrame:
    """Scores derived flights with the transform and models stored in an earlier run; nothing is fitted."""
    transform = PipelineModel.load(zones.uri("models", "feature_transform"))
    models = {n: mops.load(SPECS[n], zones.uri("models", n), spark) for n in presets.MODEL_ORDER}
    return scored_test(models, vec.to_labeled(transform.transform(enriched)))


def evaluate_stored_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the models in a training run's folder on its stored test rows, without fitting again."""
    zones = Zones(data_dir)
    return evaluate_job(spark, zones, stored_test_rows(spark, zones))


def reload_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model, reload it in a fresh session and compare its test scores
    with the fitted model's, row by row in one pass."""
    zones = zones_for(spark, "reload")
    split, _ = _split(spark, data_dir, zones)
    models, _ = train_job(spark, split, zones)
    fresh = spark.newSession()
    test = split.where(F.col("split") == "test").select("record_id", "features", "label")
    parts = []
    for name, model in models.items():
        loaded = mops.load(SPECS[name], zones.uri("models", name), fresh)
        a = model.transform(test).select("features", vector_to_array("probability").getItem(1).alias("s1"),
                                         F.col("prediction").alias("p1"))
        for c, v in (("setRawPredictionCol", "raw2"), ("setProbabilityCol", "prob2"),
                     ("setPredictionCol", "pred2")):
            getattr(loaded, c)(v)
        b = loaded.transform(a).select(F.col("s1"), F.col("p1"),
                                       vector_to_array("prob2").getItem(1).alias("s2"),
                                       F.col("pred2").alias("p2"))
        parts.append(b.agg(F.count(F.lit(1)).alias("rows"),
                           F.coalesce(F.max(F.abs(F.col("s1") - F.col("s2"))), F.lit(0.0)).alias("max_abs_diff"),
                           F.count_if(F.col("p1") != F.col("p2")).alias("mismatches"))
                     .select(F.lit(name).alias("model"), F.col("rows").cast("long"), "max_abs_diff",
                             F.col("mismatches").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
