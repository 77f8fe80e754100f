"""Jobs for departure delay percentiles and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import anomalies, percentiles
from flightlens.operators.timeline import (
    filter_departure_year,
    with_scheduled_departure,
)
from flightlens.plans import BASE_YEAR
from flightlens.sources.datasets import read_flights


def daily_delay_profile(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR, exact: bool = False
) -> DataFrame:
    """Compute the daily mean and seven percentiles of departure delay, skipping low-volume days."""
    departures = filter_departure_year(read_flights(spark, data_dir), year)
    return percentiles.compute_daily_delay_profile(departures, exact=exact)


def airport_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact departure delay percentiles by airport and year."""
    flights = read_flights(spark, data_dir)
    return percentiles.compute_exact_delay_percentiles(
        flights, ["origin", "flight_year"]
    )


def period_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delay percentiles per airline by day, month, year and overall."""
    return percentiles.compute_period_delay_percentiles(read_flights(spark, data_dir))


def daily_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous network-wide departure delay."""
    return anomalies.daily_delay_anomalies(
        with_scheduled_departure(read_flights(spark, data_dir))
    )


def airport_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with anomalous departure delay relative to each airport's own baseline."""
    return anomalies.airport_day_anomalies(
        with_scheduled_departure(read_flights(spark, data_dir))
    )


def flight_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each flight's delays and durations, given its route and time."""
    return anomalies.flight_anomaly_scores(read_flights(spark, data_dir))
