"""Feature vectors: numeric slots, hashed categories, scaling.

Layout: the numeric features in list order, then ``HASH_SLOTS`` slots shared
by all hashed categorical columns. A category adds 1.0 at the non-negative
remainder of MurmurHash3 (x86 32-bit, seed 42) of ``"<column>=<value>"``;
collisions add up and nulls add nothing (MLlib's ``FeatureHasher``). Every
slot is then divided by its sample standard deviation without centring
(``StandardScaler``), which keeps the vectors sparse. All stages run in the
JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets

HASHED_COL = "cat_features"
RAW_COL = "features_raw"
FEATURES_COL = "features"


def unscaled_stages(numeric: Sequence[str] = tuple(presets.NUMERIC_FEATURES),
                    hashed: Sequence[str] = tuple(presets.HASHED_FEATURES),
                    slots: int = presets.HASH_SLOTS) -> list:
    hasher = FeatureHasher(inputCols=list(hashed), outputCol=HASHED_COL, numFeatures=slots)
    assembler = VectorAssembler(inputCols=list(numeric) + [HASHED_COL], outputCol=RAW_COL,
                                handleInvalid="keep")
    return [hasher, assembler]


def feature_pipeline(numeric: Sequence[str] = tuple(presets.NUMERIC_FEATURES),
                     hashed: Sequence[str] = tuple(presets.HASHED_FEATURES),
                     slots: int = presets.HASH_SLOTS) -> Pipeline:
    """Hasher -> assembler -> scaler (sample standard deviation, no centring)."""
    scaler = StandardScaler(inputCol=RAW_COL, outputCol=FEATURES_COL, withStd=True, withMean=False)
    return Pipeline(stages=unscaled_stages(numeric, hashed, slots) + [scaler])


def unscaled(df: DataFrame, **kw) -> DataFrame:
    """Add the unscaled vector ``features_raw`` (and the hashed part ``cat_features``)."""
    return PipelineModel(stages=unscaled_stages(**kw)).transform(df)


def manifest(spark: SparkSession, numeric: Sequence[str] = tuple(presets.NUMERIC_FEATURES),
             hashed: Sequence[str] = tuple(presets.HASHED_FEATURES),
             slots: int = presets.HASH_SLOTS) -> DataFrame:
    """(slot, name, kind): the numeric names, then one hashed slot name per hashed slot."""
    rows = [(i, n, "numeric") for i, n in enumerate(numeric)]
    rows += [(len(numeric) + j, presets.HASHED_SLOT_NAME, "hashed") for j in range(slots)]
    return spark.createDataFrame(rows, "slot int, name string, kind string")


def slot_statistics(df: DataFrame, col: str = RAW_COL) -> DataFrame:
    """(slot, mean, stddev) of every slot: one distributed ``Summarizer`` pass.

    The standard deviation is the sample one (divisor n - 1) and 0 for a
    constant slot or a single row.
    """
    s = df.select(Summarizer.metrics("mean", "std", "count").summary(F.col(col)).alias("s"))
    arrays = s.select(vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std"),
                      F.col("s.count").alias("n"))
    return arrays.select(F.posexplode(F.arrays_zip("mean", "std")).alias("slot", "v"), "n").select(
        F.col("slot").cast("int"), F.col("v.mean").alias("mean"),
        F.when(F.col("n") > 1, F.coalesce(F.col("v.std"), F.lit(0.0))).otherwise(0.0).alias("stddev"))


def hashed_slots(df: DataFrame, key: str = presets.ROW_KEY,
                 hashed: Sequence[str] = tuple(presets.HASHED_FEATURES),
                 slots: int = presets.HASH_SLOTS) -> DataFrame:
    """(key, slot, weight): the non-zero hashed-category slots of each row.

    The hasher's vectors are sparse, so their stored entries are all there is to list.
    """
    hasher = FeatureHasher(inputCols=list(hashed), outputCol=HASHED_COL, numFeatures=slots)
    h = hasher.transform(df.select(key, *hashed))
    v = F.unwrap_udt(HASHED_COL)
    return (h.select(key, F.explode(F.arrays_zip(v["indices"].alias("slot"), v["values"].alias("weight"))).alias("e"))
            .select(key, F.col("e.slot").alias("slot"), F.col("e.weight").alias("weight"))
            .where(F.col("weight") != 0))


def to_labeled(df: DataFrame, target: str = presets.TARGET, key: str | None = presets.ROW_KEY) -> DataFrame:
    """Keep the key, ``features`` and the target as a double ``label``."""
    lead = [key] if key and key in df.columns else []
    return df.select(*lead, FEATURES_COL, F.col(target).cast("double").alias("label"))
