"""Profiling and data quality jobs for ingested data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import quality
from flightlens.operators.selection import preview
from flightlens.operators.timeline import filter_departure_year
from flightlens.plans import BASE_YEAR
from flightlens.plans.outputs import JobOutputs
from flightlens.schemas import AIRCRAFT_KEYS
from flightlens.sources.datasets import read_flights, read_forecasts, scan_table
from flightlens.sources.scratch import materialize


def profile_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the flight table as stored: data type, missing and distinct values."""
    return quality.profile_table(scan_table(spark, data_dir, "flight_records"))


def preview_first_departures(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR, rows: int = 100
) -> DataFrame:
    """Return the earliest departures of a year in chronological order."""
    departures = filter_departure_year(read_flights(spark, data_dir), year).select(
        "flight_id",
        "departure_time",
        *AIRCRAFT_KEYS,
        "origin",
        "dest",
        "cancelled",
        "dep_delay"
    )
    return preview(departures, ["departure_time", "flight_id"], rows)


def validate_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid flights, quarantine invalid ones, and return one row per rule violation."""
    outputs = JobOutputs(spark, output_dir)
    is_valid = F.isnull("broken_rules")
    # Materialize to files: they are read in bounded splits, while a cached partition is read whole.
    validated_df = materialize(
        quality.with_rule_violations(read_flights(spark, data_dir))
    )
    quarantined_df = outputs.store("flight_quarantine", validated_df.filter(~is_valid))
    outputs.store("sound_flights", validated_df.filter(is_valid).drop("broken_rules"))
    return quarantined_df.select(
        "flight_id", F.explode("broken_rules").alias("rule_name")
    )


def complete_case_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts and mean delay of flights dropped from training for missing values."""
    return quality.compute_complete_case_losses(read_flights(spark, data_dir))


def dedupe_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate operated flights, keeping the first record and flagging conflicting delays."""
    return quality.dedupe_operated_flights(read_flights(spark, data_dir))


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month and airline, flights without a forecast and forecasts without a flight."""
    return quality.compute_forecast_coverage(
        read_flights(spark, data_dir), read_forecasts(spark, data_dir)
    )
