"""Jobs over re-delivered flight records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.operators import versions as vops
from tarmac.operators.rotation import rotations
from tarmac.sources.tables import read_table, write_table
from tarmac.sources.zones import zones_for

BY, VERSION = "FlightDate", "merge"
_KEY = ("FlightDate date, Reporting_Airline string, Flight_Number_Reporting_Airline int, Origin string, Dest string, "
        "CRSDepTime int, record_id long")
_SCHEMAS = {"seen": f"{_KEY}, {VERSION} int",
            "current": f"{_KEY}, source_file string, landed_at timestamp, ArrDelay double, ArrDel15 double, "
                       f"Cancelled double, Diverted double, versions long, {VERSION} int"}
CURRENT_COLUMNS = list(presets.FLIGHT_KEY) + list(presets.VERSION_COLUMNS) + ["versions"]


def dedup_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flight table with exactly repeated deliveries removed."""
    return vops.dedup_records(read_table(spark, data_dir, "flight_legs"))


def flight_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights delivered more than once, with when and whether the label changed."""
    return vops.redeliveries(read_table(spark, data_dir, "flight_legs"))


def upsert_job(spark: SparkSession, deliveries: DataFrame, table: str,
               version: int | None = None) -> DataFrame:
    """Merge deliveries into the current-flights table stored at ``table``; returns the table.

    The table keeps two parts: ``current`` (latest version per flight, with
    its version count) and ``seen`` (flight key and load id pairs), both by
    flight date. A merge reads only the dates that ``deliveries`` touch. It
    writes a new numbered version of their current flights, and the pairs that
    were not there before; every other date stays as it is. Given a
    ``version`` (a stream's batch id), the merge starts from the versions below
    it and rewrites that one, so replaying a batch changes nothing.
    """
    done = _committed(spark, table, below=version)
    number = version if version is not None else max(done, default=-1) + 1
    # At most one value for each day of the calendar.
    dates = [r[0] for r in deliveries.select(BY).distinct().collect()]
    touched = F.col(BY).isin([d for d in dates if d is not None])
    if None in dates:
        touched = F.coalesce(touched, F.lit(True))

    def write(part: str, rows: DataFrame) -> None:
        write_table(rows.hint("rebalance", BY), f"{table.rstrip('/')}/{part}/{VERSION}={number}", [BY])

    # ``current`` comes last: its success marker commits the merge.
    if done:
        write("seen", vops.new_ids(_stored(spark, table, "seen", done).where(touched), deliveries))
        new = _stored(spark, table, "seen", [number])
        write("current", vops.with_updates(_stored(spark, table, "current", done).where(touched), new, deliveries))
    else:
        # Nothing stored yet: the merge reduces to one aggregate per flight.
        write("seen", deliveries.select(*presets.FLIGHT_KEY, presets.ROW_KEY).distinct())
        write("current", vops.latest_versions(deliveries))
    return _stored(spark, table, "current", [*done, number])


def _committed(spark: SparkSession, table: str, below: int | None = None) -> list[int]:
    """Numbers of the finished merges, those below ``below`` if given."""
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/current")
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith(f"{VERSION}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.partition("=")[2]))
    return sorted(v for v in found if below is None or v < below)


def _stored(spark: SparkSession, table: str, part: str, versions: list[int]) -> DataFrame:
    """The rows of ``part``: of ``current``, for each flight date those of the newest of ``versions`` that has it."""
    base = f"{table.rstrip('/')}/{part}"
    rows = (spark.read.schema(_SCHEMAS[part]).option("basePath", base)
            .parquet(*[f"{base}/{VERSION}={v}" for v in versions]))
    if part == "seen" or len(versions) == 1:
        return rows.drop(VERSION)
    newest = rows.groupBy(F.col(BY).alias("day")).agg(F.max(VERSION).alias("newest"))
    return rows.join(newest, F.col(BY).eqNullSafe(F.col("day")) & (F.col(VERSION) == F.col("newest")),
                     "left_semi").drop(VERSION)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-flights table after its last finished merge."""
    return _stored(spark, table, "current", _committed(spark, table)).select(*CURRENT_COLUMNS)


def latest_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-flights table after merging every raw delivery, one row per flight."""
    table = zones_for(spark, "current_flights").uri("processed", "current_flights")
    merged = upsert_job(spark, read_table(spark, data_dir, "flight_legs"), table)
    return merged.select(*CURRENT_COLUMNS)


def aircraft_rotation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight that was flown, linked to its aircraft's earlier flights of the day."""
    tail = F.upper(F.trim("Tail_Number"))
    latest = vops.latest_versions(read_table(spark, data_dir, "flight_legs"),
                                  payload=[*presets.VERSION_COLUMNS, "Tail_Number"])
    flown = latest.where("Cancelled = 0").withColumn("tail_number_", tail)
    return rotations(flown, "tail_number_").select(
        "record_id", "FlightDate", F.col("tail_number_").alias("tail_number"), "leg", "previous_record_id", "previous_delay",
        "connected", "late_streak")
