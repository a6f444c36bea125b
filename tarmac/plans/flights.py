"""Jobs over the raw flight table: profile, clean, derive and aggregate.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns a DataFrame.
Jobs whose purpose includes storing results write them below a fresh run
folder of :func:`tarmac.sources.zones.zones_for` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import presets
from tarmac.operators import clean as clean_ops
from tarmac.operators import profile as profile_ops
from tarmac.operators.delay import (
    cancellation_causes,
    class_balance,
    completion_rates,
    delay_minutes_by_cause,
    delay_share,
    ranked_shares,
    shares_by_spelling,
)
from tarmac.operators.derive import derive
from tarmac.sources.tables import read_table, write_summary, write_table
from tarmac.sources.zones import Zones, zones_for


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_legs")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flight rows (lazy; one scan with pushed filters)."""
    return clean_ops.clean(raw_flights(spark, data_dir))


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flight rows with the seven derived schedule features (lazy)."""
    return derive(clean_rows(spark, data_dir))


# ---------------------------------------------------------------- profile

def raw_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw flight table in order, with short Spark SQL types."""
    return profile_ops.describe_schema(spark, raw_flights(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per present key column and their share of all rows (2 places)."""
    return profile_ops.null_profile(raw_flights(spark, data_dir), presets.PROFILE_COLUMNS)


def null_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the key columns per delivered source file."""
    return profile_ops.null_profile_by_group(raw_flights(spark, data_dir), "source_file",
                                             presets.PROFILE_COLUMNS)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per arrival-delay target value; null and NaN are groups of their own."""
    return profile_ops.value_counts(raw_flights(spark, data_dir), presets.TARGET)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per month number, years merged."""
    out = profile_ops.group_counts(raw_flights(spark, data_dir), "Month", "flights")
    return out.select("Month", F.col("flights").cast("long"))


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten carriers with the most raw rows."""
    return profile_ops.top_values(raw_flights(spark, data_dir), "Reporting_Airline", 10, "flights")


def profile_job(spark: SparkSession, raw: DataFrame, zones: Zones,
                write_raw: bool = True) -> DataFrame:
    """Ingest summary of a raw table, stored with the table itself.

    Writes the raw table as Parquet (when asked), then computes the summary
    from the stored copy in one aggregate and writes it as JSON together with
    the delivered file names and the column types.
    """
    if write_raw:
        raw_path = zones.uri("processed", "flights_raw")
        write_table(raw, raw_path)
        raw = spark.read.parquet(raw_path)
    # Delivered file names: one per file, so the set stays small.
    name = next((c for c in ("source_file", "file_name") if c in raw.columns), None)
    files = (F.array_sort(F.collect_set(name)) if name else F.array().cast("array<string>")).alias("csv_files")
    summary = profile_ops.ingest_summary(raw, presets.PROFILE_COLUMNS, extra=[files])
    types = F.create_map(*[x for f in raw.schema.fields
                           for x in (F.lit(f.name), F.lit(profile_ops.short_type(f.dataType)))])
    full = summary.withColumn("schema", types)
    out_path = zones.uri("output", "dataset_summary")
    write_summary(full, out_path)
    stored = spark.read.schema(full.schema).json(out_path)
    return stored.select("total_rows", "total_cols", "key_columns", "null_counts")


def profile_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, present key columns and their null counts of the raw flight table."""
    return profile_job(spark, raw_flights(spark, data_dir), zones_for(spark, "profile"))


# ---------------------------------------------------------------- clean

CLEAN_COLUMNS = ["record_id"] + presets.FEATURE_COLUMNS + [presets.TARGET]


def clean_job(spark: SparkSession, raw: DataFrame, zones: Zones) -> DataFrame:
    """Clean a raw table, store it as Parquet with a JSON summary, return the stored table."""
    cleaned = clean_ops.clean(raw)
    path = zones.uri("processed", "flights_clean")
    write_table(cleaned, path)
    stored = spark.read.parquet(path)
    features = [c for c in presets.FEATURE_COLUMNS if c in stored.columns]
    dist = stored.groupBy(presets.TARGET).agg(F.count(F.lit(1)).alias("n"))
    summary = dist.agg(
        F.sum("n").cast("long").alias("final_rows"),
        F.map_from_entries(F.array_sort(F.collect_list(
            F.struct(F.col(presets.TARGET).cast("string"), F.col("n"))))).alias("class_distribution"))
    summary = summary.select(
        F.coalesce("final_rows", F.lit(0)).alias("final_rows"),
        F.array(*[F.lit(c) for c in features]).alias("feature_columns"),
        F.lit(presets.TARGET).alias("target"), "class_distribution")
    write_summary(summary, zones.uri("output", "preprocessing_stats"))
    return stored


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean modelling table: completed, labelled flights with pre-departure columns."""
    return clean_job(spark, raw_flights(spark, data_dir), zones_for(spark, "clean"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed after each cleaning rule, from one aggregate."""
    return clean_ops.cleaning_funnel(raw_flights(spark, data_dir))


def clean_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed and on-time counts and shares of the clean table."""
    return class_balance(clean_rows(spark, data_dir))


def derive_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flights with DepHour, DayPeriod, IsWeekend, Route, Season, ArrHour, IsLongHaul."""
    return enriched_rows(spark, data_dir)


# ---------------------------------------------------------------- delay shares

def delay_share_by_day_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per part of the day."""
    return delay_share(enriched_rows(spark, data_dir), ["DayPeriod"])


def delay_share_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per reporting carrier."""
    return delay_share(enriched_rows(spark, data_dir), ["Reporting_Airline"])


def delay_share_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per directional route."""
    return delay_share(enriched_rows(spark, data_dir), ["Route"])


def delay_share_by_dep_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per scheduled departure hour."""
    return delay_share(enriched_rows(spark, data_dir), ["DepHour"])


def delay_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per (year, month)."""
    return delay_share(enriched_rows(spark, data_dir), ["Year", "Month"])


def delay_share_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per season."""
    return delay_share(enriched_rows(spark, data_dir), ["Season"])


def delay_share_by_haul_and_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share for long versus short haul on weekdays and weekends."""
    return delay_share(enriched_rows(spark, data_dir), ["IsLongHaul", "IsWeekend"])


def delay_share_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of completed flights per departure airport."""
    return delay_share(enriched_rows(spark, data_dir), ["Origin"])


def carrier_route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carriers of every route, ranked by their late-arrival share."""
    return ranked_shares(enriched_rows(spark, data_dir), "Route", "Reporting_Airline")


def delay_share_by_tail_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per aircraft, and how far unclean tail numbers would split it."""
    rows = clean_ops.clean(raw_flights(spark, data_dir), carry=["Tail_Number"])
    return shares_by_spelling(rows, "Tail_Number", "tail_number")


def cancel_divert_rates_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled and diverted shares of all raw rows per carrier (null is a group)."""
    return completion_rates(raw_flights(spark, data_dir), ["Reporting_Airline"])


def cancellation_causes_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled raw rows per carrier and cancellation code, with each code's
    share of the carrier's cancellations."""
    return cancellation_causes(raw_flights(spark, data_dir), ["Reporting_Airline"])


def delay_minutes_by_cause_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed arrivals per (year, month) and their summed minutes per delay cause."""
    raw = raw_flights(spark, data_dir)
    causes = [c for c in presets.DELAY_CAUSES if c in raw.columns]
    return delay_minutes_by_cause(raw, ["Year", "Month"], causes)
