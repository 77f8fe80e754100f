"""Jobs that build the tables for the delay dashboard's map, bar chart, filters and search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import airports, timetable
from flightlens.plans import BASE_YEAR
from flightlens.plans.outputs import JobOutputs
from flightlens.sources.datasets import read_flights, read_forecasts, read_table


def schedule_delay_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the historical and forecast delay for each recurring schedule slot."""
    flights = read_flights(spark, data_dir)
    forecasts = read_forecasts(spark, data_dir)
    report = timetable.schedule_delay_report(flights, forecasts)
    return JobOutputs(spark, output_dir).store("schedule_delay_report", report)


def airport_airline_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mean departure and arrival delay by airport and airline."""
    report = airports.airport_airline_report(read_flights(spark, data_dir))
    return JobOutputs(spark, output_dir).store("airport_airline_report", report)


def airport_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's coordinates, flight counts and flight-weighted delay."""
    airport_locations = read_table(spark, data_dir, "airports")
    return airports.airport_delay_summary(
        read_flights(spark, data_dir), airport_locations
    )


def airline_delay_ranking(
    spark: SparkSession, data_dir: str, airport: str | None = None
) -> DataFrame:
    """Rank the airlines at each airport by mean departure delay."""
    return airports.airline_delay_ranking(read_flights(spark, data_dir), airport)


def dashboard_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate traffic and delay for every combination of the dashboard's four filters."""
    return airports.dashboard_delay_totals(read_flights(spark, data_dir))


def best_flights_for_date(
    spark: SparkSession,
    data_dir: str,
    target_date: date = date(BASE_YEAR, 8, 13),
    origin: str | None = None,
    dest: str | None = None,
    time_of_day: str | None = None,
) -> DataFrame:
    """Return the five flights with the lowest forecast delay per route for a target date."""
    flights = read_flights(spark, data_dir)
    forecasts = read_forecasts(spark, data_dir)
    return timetable.recommend_flights(
        flights, forecasts, target_date, origin, dest, time_of_day
    )


def best_flights_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least-delayed flights matching each trip request's route, date and time."""
    return timetable.recommend_flights_for_requests(
        read_table(spark, data_dir, "trip_requests"),
        read_flights(spark, data_dir),
        read_forecasts(spark, data_dir),
    )
