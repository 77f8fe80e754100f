"""Readers for the input tables in a data directory.

A table resolves to the Parquet file or directory ``<name>.parquet``, falling back to a ``Table``
written to ``<name>`` by a loading job, so one job's output directory can be the next job's data
directory. The two raw text tables can also be supplied as subdirectories of their source files.
"""

from pyspark.sql import DataFrame, SparkSession

from flightlens import schemas
from flightlens.sources import files
from flightlens.sources.forecast_csv import read_forecast_files
from flightlens.sources.frames import conform_to_schema
from flightlens.sources.imports import read_yearly_files
from flightlens.sources.tables import Table

TABLE_SCHEMAS = {
    "flight_records": schemas.FLIGHTS,
    "flight_imports": schemas.FLIGHT_IMPORTS,
    "flight_updates": schemas.FLIGHT_UPDATES,
    "flight_forecasts": schemas.FORECASTS,
    "forecast_lines": schemas.FORECAST_LINES,
    "trip_requests": schemas.TRIP_REQUESTS,
    "airports": schemas.AIRPORTS,
}

RAW_FOLDERS = {"flight_imports": "yearly_files", "forecast_lines": "forecast_files"}
_RAW_READERS = {
    "flight_imports": read_yearly_files,
    "forecast_lines": read_forecast_files,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the plain Parquet path for a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path where a table exists in the data directory, preferring plain Parquet."""
    candidate_paths = [
        table_path(data_dir, name),
        f"{data_dir}/{RAW_FOLDERS.get(name, name)}",
    ]
    for path in candidate_paths:
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {' nor '.join(candidate_paths)}")


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return a hash that changes when any of a table's files is added, replaced or removed."""
    return files.fingerprint(spark, locate_table(spark, data_dir, name))


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without enforcing its declared schema."""
    path = locate_table(spark, data_dir, name)
    if path == table_path(data_dir, name):
        return spark.read.parquet(path)
    if name in _RAW_READERS:
        return _RAW_READERS[name](
            spark, [f"{path}/{n}" for n in files.list_names(spark, path)]
        )
    return Table(spark, path).read()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, cast it to its declared schema and replace NaN with null."""
    return conform_to_schema(scan_table(spark, data_dir, name), TABLE_SCHEMAS[name])


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight records."""
    return read_table(spark, data_dir, "flight_records")


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored forecasts."""
    return read_table(spark, data_dir, "flight_forecasts")
