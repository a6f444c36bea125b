"""Structured Streaming jobs over arriving flight deliveries and archives.

Every job takes a streaming DataFrame (for example
``spark.readStream.schema(s).parquet(landing_folder)``), the table it keeps
and a checkpoint folder, and returns the started ``StreamingQuery``. The
checkpoint records source offsets and committed batches, so a job stopped at
any point resumes where it stopped without losing or repeating rows:

- appends go through Spark's file sink, which commits each batch exactly once;
- running daily counts live in the checkpoint's state store; each batch appends
  only the rows it changed to a changelog folder named by batch id, so a
  replayed batch rewrites the same rows;
- the latest version of each flight is merged into a stored table, date by
  date, under the number of the batch. Nothing is held between batches, so
  memory does not grow with the number of flights.

No watermark is set: deliveries may land weeks after the flight date and
still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import presets
from tarmac.operators.clean import clean
from tarmac.plans.ingest import land_archives_job
from tarmac.plans.upcoming import score_schedules
from tarmac.plans.versions import read_current, upsert_job
from tarmac.sources.zones import Zones


# Columns of Spark's binaryFile source, which a streaming read must declare.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def append_clean(source: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Clean each batch by the rules of the clean table and append it."""
    writer = (clean(source).writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def append_bronze(source: DataFrame, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every delivered row unchanged to a bronze table."""
    writer = (source.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def daily_delay_counts(source: DataFrame) -> DataFrame:
    """Running (FlightDate, Reporting_Airline) -> flights, delayed over clean rows."""
    rows = clean(source, carry=["FlightDate"])
    return rows.groupBy("FlightDate", "Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col(presets.TARGET) == 1).alias("delayed"))


def _changelog(table: str):
    """foreachBatch sink: the batch's changed rows go to ``changes/batch=<id>``.

    Overwriting that one folder makes a replayed batch write the same rows
    again, so replays change nothing; each batch costs only its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/changes/batch={batch_id}")
    return write


def read_changelog(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """Current rows of a changelog table: per key, the row of the latest batch.

    A grouped ``max_by`` (partially aggregated before its shuffle), so reading
    scales with the table like any aggregate.
    """
    changes = spark.read.parquet(f"{table.rstrip('/')}/changes")
    payload = [c for c in changes.columns if c not in key and c != "batch"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*payload), "batch").alias("r"))
    return latest.select(*key, *[F.col(f"r.{c}").alias(c) for c in payload])


def keep_daily_counts(source: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep running daily counts: the aggregation state lives in the
    checkpoint's state store and each batch appends its updated counts to the
    changelog of ``table`` (read with :func:`read_daily_counts`)."""
    writer = (daily_delay_counts(source).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(_changelog(table)))
    return _trigger(writer, available_now).start()


def read_daily_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_changelog(spark, table, ["FlightDate", "Reporting_Airline"])


def upsert_flights(source: DataFrame, table: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Merge deliveries into the current-flights table as they land.

    A batch reads and writes only the flight dates that it touches (see
    :func:`tarmac.plans.versions.upsert_job`); a replayed batch writes its own
    merge again. Read the table with :func:`read_current_flights`.
    """
    spark = source.sparkSession
    rows = source.select(*presets.FLIGHT_KEY, *presets.VERSION_COLUMNS)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: upsert_job(spark, batch, table, batch_id))
    return _trigger(writer, available_now).start()


def read_current_flights(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table)


def score_flights(source: DataFrame, run: Zones, table: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score flights as their records land, with the transform and models stored in ``run``.

    Each batch adds its scores to ``table`` (read with :func:`read_scores`);
    nothing is fitted, and only columns known before departure are used.
    """
    write = _changelog(table)
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write(score_schedules(source.sparkSession, batch, run), batch_id))
    return _trigger(writer, available_now).start()


def read_scores(spark: SparkSession, table: str) -> DataFrame:
    """One score per model and flight record, however often the record landed."""
    return read_changelog(spark, table, ["model", presets.ROW_KEY])


def land_archive_stream(source: DataFrame, landing_log: DataFrame, zones: Zones, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Land archives as they arrive (``binaryFile`` stream), one batch at a time,
    skipping names a landing log marks 'landed'; outcomes are kept per batch."""
    spark = source.sparkSession

    def land(batch: DataFrame, batch_id: int) -> None:
        land_archives_job(spark, batch, landing_log, zones, batch=batch_id)

    archives = source.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
                             F.col("modificationTime").alias("landed_at"),
                             F.col("length").alias("size_bytes"), "content")
    writer = archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return _trigger(writer, available_now).start()


def archive_outcomes(spark: SparkSession, zones: Zones) -> DataFrame:
    """Outcomes of every landed batch (archive_name, status, member_name, data_lines)."""
    return spark.read.parquet(zones.uri("output", "archive_outcomes")).drop("batch")
