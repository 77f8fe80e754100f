"""Jobs that measure airport traffic around each departure and its effect on delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import traffic
from flightlens.operators.timeline import with_scheduled_departure
from flightlens.plans import BASE_YEAR
from flightlens.sources.datasets import read_flights
from flightlens.sources.frames import register_view


def clean_flights(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Add departure time and traffic to a year's flights; register the ``clean_flights`` view."""
    enriched_flights = traffic.clean_flights(
        read_flights(spark, data_dir), year
    ).select(
        "flight_id",
        "flight_date",
        "dept_string",
        F.col("departure_time").alias("flight_departure_time"),
        "tail_number",
        "origin",
        "airline",
        "dest",
        "diverted",
        "dep_delay_minutes",
        "dep_delay",
        "distance_miles",
        "flight_month",
        "day_of_week",
        "cancelled",
        "origin_yearly_flight_count",
        "rolling_day_flight_count",
    )
    return register_view(enriched_flights, "clean_flights")


def origin_traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count origin departures for each flight: yearly, within +/-24 hours and in the prior 24."""
    return traffic.with_origin_traffic(
        with_scheduled_departure(read_flights(spark, data_dir))
    ).select(
        "flight_id",
        "origin",
        "departure_time",
        "origin_yearly_flight_count",
        "rolling_day_flight_count",
        "past_day_flight_count",
    )


def congestion_delay_profile(
    spark: SparkSession, data_dir: str, bands: int = 5
) -> DataFrame:
    """Compute each airport's departure delay by traffic quantile band."""
    return traffic.compute_congestion_delay_profile(
        with_scheduled_departure(read_flights(spark, data_dir)), bands
    )
