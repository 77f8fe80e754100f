"""Ingestion and export jobs for flights and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators.selection import Period
from flightlens.plans import BASE_YEAR
from flightlens.plans.outputs import JobOutputs
from flightlens.schemas import FLIGHTS, REPORT_FIELDS
from flightlens.sources import forecast_csv
from flightlens.sources.datasets import read_flights, read_forecasts, read_table
from flightlens.sources.imports import (
    STORED_YEAR,
    ingest_imports,
    with_stored_year,
    open_yearly_table,
)

JUNE_TO_OCTOBER = Period(date(BASE_YEAR, 6, 1), date(BASE_YEAR, 10, 31))


def ingest_yearly_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse staged rows into a year-partitioned flight table; quarantine rows without a date."""
    outputs = JobOutputs(spark, output_dir)
    flights_table = ingest_imports(
        read_table(spark, data_dir, "flight_imports"),
        open_yearly_table(spark, outputs.path("flight_records")),
        outputs.table("import_quarantine"),
    )
    return flights_table.read().select("flight_id", STORED_YEAR, *REPORT_FIELDS)


def extract_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = JUNE_TO_OCTOBER,
) -> DataFrame:
    """Write all flights partitioned by year, then read back ``period`` using partition pruning."""
    flights_table = open_yearly_table(
        spark, JobOutputs(spark, output_dir).path("flights_by_year")
    )
    flights_table.replace(with_stored_year(read_flights(spark, data_dir)))
    return period.select(flights_table.read(period.years)).select(FLIGHTS.names)


def load_forecast_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse downloaded CSV lines into a forecast table; quarantine malformed lines."""
    outputs = JobOutputs(spark, output_dir)
    forecasts_table = forecast_csv.load_forecast_lines(
        read_table(spark, data_dir, "forecast_lines"),
        outputs.table("flight_forecasts"),
        outputs.table("forecast_quarantine"),
    )
    return forecasts_table.read()


def export_forecast_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the forecasts to CSV with display names as headers, then read them back."""
    path = JobOutputs(spark, output_dir).path("forecast_export")
    forecast_csv.export_predictions(read_forecasts(spark, data_dir), path)
    return forecast_csv.read_predictions(spark, path)
