"""Parquet tables and small summaries.

Tables move between stages as Parquet. Summaries (one row of nested values)
are written as JSON by Spark, so they go to whatever filesystem the path
names (local, HDFS or an object store) without any local file handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite an (optionally partitioned) Parquet table; vector columns included."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once to ``path`` and read back, so that later steps know its size.

    A small list kept this way is sent to the rows it is joined with; without a
    known size, Spark would shuffle these rows to meet it.
    """
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_summary(df: DataFrame, path: str) -> None:
    """Store a small summary frame as JSON (one file)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Store a table of any size as JSON lines, one file per partition."""
    df.write.mode("overwrite").json(path)


def read_summary(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Load a JSON summary; a missing path gives an empty frame, not an error."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Export rows as one CSV file with a header line and no index column."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
