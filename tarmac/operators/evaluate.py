"""Evaluation of binary scores, distributed end to end.

Input is any table of ``(group..., label, score, prediction)`` rows, for
example the test-set scores of several models with ``group = ["model"]``.
One pass serves every group.

Exact ROC and AUC
-----------------
Rows are first aggregated to one row per distinct ``(group, score)`` with
its positive and negative counts, which collapses heavy ties (a score shared
by a third of all rows becomes one row). The curve needs running sums over
scores in descending order. A window partitioned only by the group would put
a whole model into one task, so the distinct scores are cut into ordered
buckets at approximate quantiles (``Bucketizer`` binary-searches the edges in
the JVM). Bucket totals form a tiny table whose prefix sums give each bucket
an offset; the running sum inside a bucket is a window partitioned by
``(group, bucket)``. Offsets plus local sums equal the global running sums
exactly. Nothing is cached, so every call sees the table as it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.functions.columns import round_half_up

# Rank error of the bucket edges, as a share of all distinct scores.
EDGE_ERROR = 0.001

_EXACT = "decimal(38,0)"


def _weighted(cond: Column, weight: str | None) -> Column:
    """Rows meeting ``cond``, counted once each or by their ``weight`` column."""
    if weight is None:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("long")


def collapse(scored: DataFrame, cols: Sequence[str], weight: str = "n") -> DataFrame:
    """Identical rows of ``cols`` collapsed into one row with their count as
    ``weight`` (combined map-side), so repeated rows never pile onto one key."""
    return scored.groupBy(*cols).agg(F.count(F.lit(1)).alias(weight))


def score_counts(scored: DataFrame, group: Sequence[str], score: str = "score",
                 label: str = "label", weight: str | None = None) -> DataFrame:
    """(group..., score, pos, neg): label 1 and label 0 rows per distinct score.

    Rows whose label is neither 0 nor 1 are ignored; with ``weight`` a row
    counts as that many rows. The aggregate is partially computed before the
    shuffle, so hot scores cost nothing extra.
    """
    return (scored.where(F.col(label).isin(0, 1))
            .groupBy(*group, F.col(score).alias("score"))
            .agg(_weighted(F.col(label) == 1, weight).alias("pos"),
                 _weighted(F.col(label) == 0, weight).alias("neg")))


def _with_buckets(counts: DataFrame, buckets: int | None) -> DataFrame:
    """Add an ordered ``bucket`` column: ranges of ``score`` of about equal row counts,
    as many as the session has shuffle partitions unless ``buckets`` says otherwise."""
    n = buckets or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = [i / n for i in range(1, n)] or [0.5]
    edges = counts.where(~F.isnan("score")).approxQuantile("score", at, EDGE_ERROR)
    splits = [float("-inf"), *sorted(set(edges)), float("inf")]
    if len(splits) < 3:
        return counts.withColumn("bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="score", outputCol="bucket",
                      handleInvalid="keep").transform(counts)


def running_counts(counts: DataFrame, group: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Per distinct score: tp / fp = positives / negatives scoring at least it,
    P / N = group totals, and the next-lower score's (pos, neg) as
    ``next_pos`` / ``next_neg`` (null at the lowest score)."""
    group = list(group)
    b = _with_buckets(counts, buckets)
    totals = (b.groupBy(*group, "bucket")
              .agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"),
                   F.max_by(F.struct("pos", "neg"), "score").alias("b_first")))
    gw = Window.partitionBy(*group).orderBy(F.desc("bucket"))
    before = gw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "bucket",
        F.coalesce(F.sum("b_pos").over(before), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("b_neg").over(before), F.lit(0)).alias("off_neg"),
        F.sum("b_pos").over(Window.partitionBy(*group)).alias("P"),
        F.sum("b_neg").over(Window.partitionBy(*group)).alias("N"),
        F.lead("b_first").over(gw).alias("next_first"))
    joined = b.join(offsets, group + ["bucket"], "left")
    w = Window.partitionBy(*group, "bucket").orderBy(F.desc("score"))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.lead(F.struct("pos", "neg")).over(w)
    out = joined.select(
        *group, "bucket", "score", "pos", "neg", "P", "N",
        (F.col("off_pos") + F.sum("pos").over(upto)).alias("tp"),
        (F.col("off_neg") + F.sum("neg").over(upto)).alias("fp"),
        F.coalesce(nxt, F.col("next_first")).alias("nxt"))
    return out.select(*group, "bucket", "score", "pos", "neg", "P", "N", "tp", "fp",
                      F.col("nxt.pos").alias("next_pos"), F.col("nxt.neg").alias("next_neg"))


def auc_exact(scored: DataFrame, group: Sequence[str], score: str = "score",
              label: str = "label", weight: str | None = None) -> DataFrame:
    """(group..., auc, positives, negatives): exact trapezoid area, ties count one half.

    AUC = sum over scores of neg * (2 * tp - pos) / (2 * P * N), with the sum
    kept exact in decimal(38,0). Null when a label is absent.
    """
    group = list(group)
    counts = score_counts(scored, group, score, label, weight)
    return _auc_from_counts(counts, group)


def _auc_from_counts(counts: DataFrame, group: list[str]) -> DataFrame:
    # The area needs each negative's count of strictly higher positives, i.e.
    # a running sum; per distinct score that equals tp - pos.
    rc = running_counts(counts, group)
    area = F.sum(F.col("neg").cast(_EXACT) * (F.col("tp") * 2 - F.col("pos")).cast(_EXACT))
    agg = rc.groupBy(*group).agg(area.alias("area"), F.first("P").alias("P"),
                                 F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("area").cast("double") / (F.col("P").cast("double") * F.col("N") * 2.0))
    return agg.select(*group, auc.alias("auc"), F.col("P").cast("long").alias("positives"),
                      F.col("N").cast("long").alias("negatives"))


def roc_curve(scored: DataFrame, group: Sequence[str], score: str = "score",
              label: str = "label", drop_intermediate: bool = True) -> DataFrame:
    """(group..., rank, threshold, fpr, tpr): one point per kept distinct score.

    Points are the distinct scores in descending order, predicting positive
    when ``score >= threshold``; a start point (+inf, 0, 0) has rank 0. With
    ``drop_intermediate`` an interior point is dropped when its step in and
    its step out are equal. Groups lacking either label give no rows.
    """
    group = list(group)
    rc = running_counts(score_counts(scored, group, score, label), group)
    rc = rc.where((F.col("P") > 0) & (F.col("N") > 0))
    if drop_intermediate:
        first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
        last = F.col("next_pos").isNull()
        same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        rc = rc.where(first | last | ~same_step)
    pts = rc.select(*group, "bucket", F.col("score").alias("threshold"),
                    (F.col("fp") / F.col("N")).alias("fpr"),
                    (F.col("tp") / F.col("P")).alias("tpr"))
    ranked = _running_index(pts, group, "threshold")
    start = (rc.select(*group).distinct()
             .select(*group, F.lit(0).alias("rank"), F.lit(float("inf")).alias("threshold"),
                     F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")))
    return start.unionByName(ranked.select(*group, F.col("idx").cast("int").alias("rank"),
                                           "threshold", "fpr", "tpr"))


def _running_index(df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``idx`` = 1-based position by ``order`` descending within the group.

    ``df`` carries the ordered ``bucket`` of :func:`running_counts`; kept rows
    per bucket give offsets from a tiny prefix table, and the row number
    inside a bucket completes the index, so no task holds a whole group.
    """
    totals = df.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("b_n"))
    gw = Window.partitionBy(*group).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "bucket",
                            F.coalesce(F.sum("b_n").over(gw), F.lit(0)).alias("off"))
    joined = df.join(offsets, group + ["bucket"], "left")
    w = Window.partitionBy(*group, "bucket").orderBy(F.desc(order))
    keep = [c for c in df.columns if c != "bucket"]
    return joined.select(*keep, (F.col("off") + F.row_number().over(w)).alias("idx"))


def youden_threshold(scored: DataFrame, group: Sequence[str], score: str = "score",
                       label: str = "label") -> DataFrame:
    """(group..., threshold, j): the ROC point maximising J = tpr - fpr.

    J is compared exactly as tp * N - fp * P in decimal(38,0); among equal J
    the highest threshold wins, so the start point (+inf, j = 0) is returned
    when no point beats the diagonal. Groups lacking a label give no row.
    Dropped intermediate points never change the answer: J is linear along a
    dropped point's segment, so a kept neighbour with a higher threshold ties.
    """
    group = list(group)
    rc = running_counts(score_counts(scored, group, score, label), group)
    rc = rc.where((F.col("P") > 0) & (F.col("N") > 0))
    jnum = (F.col("tp").cast(_EXACT) * F.col("N").cast(_EXACT)
            - F.col("fp").cast(_EXACT) * F.col("P").cast(_EXACT))
    cand = rc.select(*group, jnum.alias("jnum"), F.col("score").alias("threshold"),
                     (F.col("tp") / F.col("P") - F.col("fp") / F.col("N")).alias("j"))
    start = rc.select(*group).distinct().select(
        *group, F.lit(0).cast(_EXACT).alias("jnum"), F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("j"))
    best = cand.unionByName(start).groupBy(*group).agg(
        F.max(F.struct("jnum", "threshold", "j")).alias("best"))
    return best.select(*group, F.col("best.threshold").alias("threshold"),
                       F.col("best.j").alias("j"))


def auc_binned(scored: DataFrame, group: Sequence[str], score: str = "score",
               label: str = "label", bins: int = 1000) -> DataFrame:
    """(group..., auc) from a curve of at most ``bins`` points per group taken
    at score quantiles: one approximate-quantile pass, one bucketing pass with
    partial aggregation, and a trapezoid over the small (group, bin) table."""
    group = list(group)
    base = scored.where(F.col(label).isin(0, 1)).select(*group, F.col(score).alias("score"), label)
    probs = [i / bins for i in range(1, bins)]
    q = base.where(~F.isnan("score")).groupBy(*group).agg(
        F.percentile_approx("score", probs, 10 * bins).alias("edges"))
    edges_rows = q.collect()  # groups x bins doubles: bounded by the bin count
    q = scored.sparkSession.createDataFrame(edges_rows, q.schema)
    splits = sorted({float(e) for r in edges_rows for e in (r["edges"] or []) if e is not None
                     and not math.isnan(e)})
    splits = [float("-inf")] + splits + [float("inf")]
    if len(splits) >= 3:
        bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket",
                              handleInvalid="keep").transform(base)
    else:
        bucketed = base.withColumn("bucket", F.lit(0.0))
    per_bucket = bucketed.groupBy(*group, "bucket").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.min("score").alias("low"))
    # Coarsen global buckets to the group's own quantile bins (small table).
    own = per_bucket.join(q, group, "left").select(
        *group, "pos", "neg",
        F.coalesce(F.size(F.filter(F.array_distinct(F.col("edges")),
                                   lambda e: e <= F.col("low"))), F.lit(0)).alias("bin"),
        F.isnan("low").alias("nan_bin"))
    per_bin = own.groupBy(*group, F.when(F.col("nan_bin"), F.lit(bins + 1)).otherwise(F.col("bin"))
                          .alias("bin")).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(*group).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bin.select(*group, "pos", "neg", F.sum("pos").over(w).alias("tp"))
    agg = cum.groupBy(*group).agg(
        F.sum(F.col("neg").cast(_EXACT) * (F.col("tp") * 2 - F.col("pos")).cast(_EXACT)).alias("area"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("area").cast("double") / (F.col("P").cast("double") * F.col("N") * 2.0))
    return agg.select(*group, auc.alias("auc"))


def confusion(scored: DataFrame, group: Sequence[str], label: str = "label",
              prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """(group..., tn, fp, fn, tp) from the stored predictions; an empty cell is 0."""
    lab, pred = F.col(label), F.col(prediction)
    return scored.groupBy(*group).agg(
        _weighted((lab == 0) & (pred == 0), weight).alias("tn"),
        _weighted((lab == 0) & (pred == 1), weight).alias("fp"),
        _weighted((lab == 1) & (pred == 0), weight).alias("fn"),
        _weighted((lab == 1) & (pred == 1), weight).alias("tp"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_from_confusion(cm: DataFrame, places: int | None = 4) -> DataFrame:
    """Accuracy and class-weighted F1, precision and recall from (tn, fp, fn, tp).

    Per class c: precision_c = correct / predicted c (0 when none), recall_c =
    correct / actual c, F1_c = 2pr / (p + r) (0 when p + r = 0); weights are
    the class shares of actual rows.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    p1, p0 = _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    r1, r0 = _ratio(tp, tp + fn), _ratio(tn, tn + fp)
    f1_1 = F.when(p1 + r1 > 0, 2 * p1 * r1 / (p1 + r1)).otherwise(0.0)
    f1_0 = F.when(p0 + r0 > 0, 2 * p0 * r0 / (p0 + r0)).otherwise(0.0)
    values = {
        "accuracy": _ratio(tp + tn, n),
        "f1_score": w0 * f1_0 + w1 * f1_1,
        "precision": w0 * p0 + w1 * p1,
        "recall": w0 * r0 + w1 * r1,
    }
    if places is not None:
        values = {k: round_half_up(v, places) for k, v in values.items()}
    return cm.withColumns(values)


def model_metrics(scored: DataFrame, group: Sequence[str] = ("model",), places: int = 4) -> DataFrame:
    """One row per group: auc_roc, accuracy, f1_score, precision, recall (rounded)
    and the confusion counts, from one confusion aggregate and one AUC pass."""
    group = list(group)
    cm = metrics_from_confusion(confusion(scored, group), places)
    auc = auc_exact(scored, group).select(*group, round_half_up("auc", places).alias("auc_roc"))
    out = cm.join(auc, group, "left")
    return out.select(*group, "auc_roc", "accuracy", "f1_score", "precision", "recall",
                      *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")])


def compare_models(metrics: DataFrame, names: dict | None = None,
                   metric_names: Sequence[str] = tuple(presets.HEADLINE_METRICS),
                   tolerance: float = 1e-6) -> DataFrame:
    """(model, metric, display_name, value, is_best): every value within
    ``tolerance`` of its metric's maximum is flagged, so ties flag all."""
    names = names or presets.DISPLAY_NAMES
    long = metrics.select("model", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metric_names])))
    best = F.max("value").over(Window.partitionBy("metric"))
    display = _display_name("model", names)
    return long.select("model", "metric", display.alias("display_name"), "value",
                       F.coalesce(F.col("value") >= best - tolerance, F.lit(False)).alias("is_best"))


def _display_name(col: str, names: dict) -> Column:
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    fallback = F.initcap(F.translate(F.col(col), "_", " "))
    return F.coalesce(mapping[F.col(col)], fallback)


def best_model(metrics: DataFrame, metric_names: Sequence[str] = ("auc_roc", "f1_score"),
               order: Sequence[str] = tuple(presets.MODEL_ORDER), names: dict | None = None) -> DataFrame:
    """(metric, model, display_name, value): the largest value per metric; ties go
    to the first model in ``order``."""
    names = names or presets.DISPLAY_NAMES
    position = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model")),
                          F.lit(len(order) + 1))
    long = metrics.select("model", position.alias("position"), F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metric_names])))
    best = long.groupBy("metric").agg(F.max_by(
        F.struct("model", "value"), F.struct(F.col("value"), -F.col("position"), F.col("model"))
    ).alias("b"))
    return best.select("metric", F.col("b.model").alias("model"),
                       _display_name("b.model", names).alias("display_name"),
                       F.col("b.value").alias("value"))


def calibration(scored: DataFrame, group: Sequence[str], bins: int = 10, score: str = "score",
                label: str = "label") -> DataFrame:
    """Reliability table: per group and fixed-width score bin [k/bins, (k+1)/bins)
    (the top bin includes 1), the rows, mean score and observed positive rate."""
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    g = (scored.where(F.col(label).isin(0, 1) & ~F.isnan(score))
         .groupBy(*group, b.alias("bin"))
         .agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
              F.avg(F.col(label)).alias("positive_rate")))
    return g.select(*group, "bin", (F.col("bin") / bins).alias("bin_low"),
                    ((F.col("bin") + 1) / bins).alias("bin_high"), F.col("rows").cast("long"),
                    "mean_score", "positive_rate")
